"""Customer segmentation: product holdings, value tiers and engagement clusters.

Product flags come from one union of customer keys tagged by product and one grouped
aggregate, instead of four separate joins. Value tiers use holder totals and exact quantiles
computed by a distributed sort. Engagement clusters are fitted on the at most 16 distinct
flag combinations, weighted by their customer counts, which gives the same centres as
clustering every customer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import literal_table, ratio
from ledgerlens.functions.stats import exact_quantiles

#: Product flags in label order, with the display names used by the adoption report.
PRODUCTS = (
    ("has_account", "Account", "Banking Account"),
    ("has_card", "Card", "Card Services"),
    ("has_loan", "Loan", "Loan Products"),
    ("has_support", "Support", "Support Services"),
)
FLAGS = tuple(p[0] for p in PRODUCTS)

#: Engagement labels, from the cluster with the fewest products to the one with the most.
ENGAGEMENT_LABELS = ("Low Engagement", "Moderate Engagement", "High Engagement")


def product_holdings(accounts: DataFrame, cards: DataFrame, loans: DataFrame, calls: DataFrame) -> DataFrame:
    """The four flags for every customer id that appears in any product table (ids as found)."""
    tagged = None
    for flag, table in zip(FLAGS, (accounts, cards, loans, calls)):
        keys = table.where(F.col("customer_id").isNotNull()).select(
            "customer_id", *[F.lit(f == flag).alias(f) for f in FLAGS]
        )
        tagged = keys if tagged is None else tagged.unionByName(keys)
    return tagged.groupBy("customer_id").agg(*[F.bool_or(f).alias(f) for f in FLAGS])


def product_flags(
    customers: DataFrame, accounts: DataFrame, cards: DataFrame, loans: DataFrame, calls: DataFrame
) -> DataFrame:
    """One row per customer: whether they hold an account, a card, a loan, and have called."""
    held = product_holdings(accounts, cards, loans, calls)
    return customers.select("customer_id").join(held, "customer_id", "left").select(
        "customer_id", *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS]
    )


def product_adoption(flags: DataFrame) -> DataFrame:
    """Percent of all customers per product; four rows."""
    agg = flags.agg(F.count("*").alias("_n"), *[F.count_if(f).alias(f) for f in FLAGS])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(display).alias("product"), ratio(F.col(flag) * 100, F.col("_n")).alias("adoption_rate"))
        for flag, _, display in PRODUCTS
    ])).alias("p")).select("p.product", "p.adoption_rate")


def _code() -> F.Column:
    return (
        F.col("has_account").cast("int") * 1000
        + F.col("has_card").cast("int") * 100
        + F.col("has_loan").cast("int") * 10
        + F.col("has_support").cast("int")
    )


def _label() -> F.Column:
    names = F.concat_ws(" + ", *[F.when(F.col(flag), F.lit(name)) for flag, name, _ in PRODUCTS])
    return F.when(names == "", F.lit("No Products")).otherwise(names)


def product_combinations(flags: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most common product combinations; code weights account 1000 down to support 1."""
    return (
        flags.groupBy(_code().alias("code"), _label().alias("label"))
        .agg(F.count("*").alias("customers"))
        .orderBy(F.desc("customers"), "code")
        .limit(k)
    )


def multi_product_share(flags: DataFrame) -> DataFrame:
    """Customers holding at least two of account, card and loan (support is ignored)."""
    held = F.col("has_account").cast("int") + F.col("has_card").cast("int") + F.col("has_loan").cast("int")
    agg = flags.agg(F.count("*").alias("customers"), F.count_if(held >= 2).alias("multi_product"))
    return agg.select(
        "customers", "multi_product", ratio(F.col("multi_product") * 100, F.col("customers")).alias("multi_product_percent")
    )


def standardize_flags(flags: DataFrame) -> DataFrame:
    """Population z-scores of the four flags; a constant flag scores 0 for everyone.

    For a 0/1 flag held by a share p of customers the mean is p and the population variance is
    exactly p(1 - p), so both come from two counts and the scores do not depend on the order
    in which rows are summed.
    """
    as_num = flags.select("customer_id", *[F.col(f).cast("double").alias(f) for f in FLAGS])
    counts = flags.agg(F.count("*").alias("_n"), *[F.count_if(f).alias(f"{f}_k") for f in FLAGS])
    shares = [(F.col(f"{f}_k").cast("double") / F.col("_n").cast("double")) for f in FLAGS]
    stats = counts.select(
        *[p.alias(f"{f}_m") for f, p in zip(FLAGS, shares)],
        *[F.sqrt(p * (F.lit(1.0) - p)).alias(f"{f}_s") for f, p in zip(FLAGS, shares)],
    )
    zcols = []
    for flag, name, _ in PRODUCTS:
        m, s = F.col(f"{flag}_m"), F.col(f"{flag}_s")
        zcols.append(F.when(s > 0, (F.col(flag) - m) / s).otherwise(F.lit(0.0)).alias(f"z_{name.lower()}"))
    return as_num.crossJoin(F.broadcast(stats)).select("customer_id", *zcols)


def flag_combinations(flags: DataFrame) -> DataFrame:
    """Customers per combination of the four flags, with each combination's z-scores.

    At most 16 rows, so the result is one partition. The z-scores use the same shares and
    population deviations as ``standardize_flags``, computed from the combination counts.
    """
    combos = flags.groupBy(*FLAGS).agg(F.count("*").alias("customers")).coalesce(1)
    totals = combos.agg(
        F.sum("customers").alias("_n"), *[F.sum(F.when(F.col(f), F.col("customers"))).alias(f"{f}_k") for f in FLAGS]
    )
    zcols = []
    for flag, name, _ in PRODUCTS:
        p = F.coalesce(F.col(f"{flag}_k"), F.lit(0)).cast("double") / F.col("_n").cast("double")
        sd = F.sqrt(p * (F.lit(1.0) - p))
        zcols.append(F.when(sd > 0, (F.col(flag).cast("double") - p) / sd).otherwise(F.lit(0.0)).alias(f"z_{name.lower()}"))
    return combos.crossJoin(F.broadcast(totals)).select(*FLAGS, "customers", *zcols)


def engagement_segments(combos: DataFrame, k: int = 3, seed: int = 42, starts: int = 10) -> DataFrame:
    """Engagement segment of every flag combination, from k-means on the standardized flags.

    The combinations are weighted by their customer counts, which gives the same centres as
    clustering every customer. ``starts`` seeded fits run concurrently and the lowest cost
    wins. Clusters are named by the mean number of products of their members, fewest first;
    ties go to the lexicographically smaller centre. Returns the four flags and ``segment``.
    """
    zcols = [f"z_{name.lower()}" for _, name, _ in PRODUCTS]
    points = VectorAssembler(inputCols=zcols, outputCol="features").transform(
        combos.withColumn("weight", F.col("customers").cast("double"))
    ).cache()

    def fit(s: int):
        model = KMeans(k=k, seed=s, weightCol="weight", maxIter=50, tol=1e-9).fit(points)
        return model.summary.trainingCost, s, model

    # The starts are independent small jobs, so they run concurrently (as cross-validation
    # does); the lowest cost wins, ties to the earliest seed.
    with ThreadPoolExecutor(max_workers=min(starts, 8)) as pool:
        fits = list(pool.map(fit, range(seed, seed + starts)))
    model = min(fits, key=lambda f: (f[0], f[1]))[2]
    assigned = model.transform(points).select(*FLAGS, "weight", F.col("prediction").alias("cluster"))
    # At most 16 rows: one per flag combination.
    rows = assigned.collect()
    points.unpersist()
    centres = model.clusterCenters()
    products, weights = {}, {}
    for r in rows:
        n = sum(int(r[f]) for f in FLAGS)
        products[r["cluster"]] = products.get(r["cluster"], 0.0) + n * r["weight"]
        weights[r["cluster"]] = weights.get(r["cluster"], 0.0) + r["weight"]
    order = sorted(weights, key=lambda c: (products[c] / weights[c], tuple(centres[c])))
    names = {c: ENGAGEMENT_LABELS[i] if len(order) == len(ENGAGEMENT_LABELS) else _label_for(i, len(order))
             for i, c in enumerate(order)}
    return literal_table(
        combos.sparkSession, (*FLAGS, "segment"),
        [tuple(bool(r[f]) for f in FLAGS) + (names[r["cluster"]],) for r in rows],
    )


def behavior_segments(flags: DataFrame, k: int = 3, seed: int = 42, starts: int = 10) -> DataFrame:
    """Engagement segment per customer: the segment of the customer's flag combination."""
    mapping = engagement_segments(flag_combinations(flags), k, seed, starts)
    return flags.join(F.broadcast(mapping), list(FLAGS)).select("customer_id", "segment")


def _label_for(position: int, clusters: int) -> str:
    """Label for fewer than three clusters: lowest and highest keep their names."""
    if clusters == 1:
        return ENGAGEMENT_LABELS[1]
    return ENGAGEMENT_LABELS[0] if position == 0 else ENGAGEMENT_LABELS[-1]


def behavior_segment_profile(flags: DataFrame, k: int = 3, seed: int = 42, starts: int = 10) -> DataFrame:
    """Size, percent and mean of each flag per segment, one row per (segment, product).

    Everything follows from the customers per flag combination and the combinations'
    segments, so no per-customer rows are touched after the combinations are counted.
    """
    combos = flag_combinations(flags)
    segmented = combos.join(F.broadcast(engagement_segments(combos, k, seed, starts)), list(FLAGS))
    per_segment = segmented.groupBy("segment").agg(
        F.sum("customers").alias("customers"),
        *[F.sum(F.when(F.col(f), F.col("customers")).otherwise(F.lit(0))).alias(f) for f in FLAGS],
    )
    total = combos.agg(F.sum("customers").alias("_total"))
    long = per_segment.select(
        "segment", "customers",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("product"), (F.col(flag).cast("double") / F.col("customers").cast("double")).alias("flag_mean"))
            for flag, name, _ in PRODUCTS
        ])).alias("p"),
    )
    return long.crossJoin(F.broadcast(total)).select(
        "segment", "p.product", F.col("customers").cast("bigint").alias("customers"),
        F.bround(F.col("customers") * 100.0 / F.col("_total"), 1).alias("percent"),
        "p.flag_mean",
    )


def holder_totals(accounts: DataFrame) -> DataFrame:
    """Summed non-null balances per non-null account holder (0 when all are null)."""
    return (
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(28,2)").alias("total_balance"))
    )


def _tier(total: F.Column, p50: F.Column, p75: F.Column) -> F.Column:
    t = total.cast("double")
    return F.when(t >= p75, F.lit("Platinum")).when(t >= p50, F.lit("Gold")).otherwise(F.lit("Silver"))


def holder_tiers(accounts: DataFrame) -> DataFrame:
    """(customer_id, total_balance, tier) for every account holder."""
    totals = holder_totals(accounts)
    cuts = exact_quantiles(totals, "total_balance", {"p50": 0.5, "p75": 0.75})
    return totals.crossJoin(F.broadcast(cuts)).select(
        "customer_id", "total_balance", _tier(F.col("total_balance"), F.col("p50"), F.col("p75")).alias("tier")
    )


def value_tiers(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Platinum at or above the exact p75 of holder totals, Gold at or above p50, else Silver."""
    return holder_tiers(accounts).join(customers.select("customer_id", "state"), "customer_id", "left")


def value_tiers_approx(accounts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Tiers from mergeable quantile sketches; cut-off ranks are within ``1/accuracy`` of exact."""
    totals = holder_totals(accounts)
    cuts = totals.agg(
        F.percentile_approx(F.col("total_balance").cast("double"), [0.5, 0.75], accuracy).alias("q")
    ).select(F.col("q")[0].alias("p50"), F.col("q")[1].alias("p75"))
    return totals.crossJoin(F.broadcast(cuts)).select(
        "customer_id", "total_balance", _tier(F.col("total_balance"), F.col("p50"), F.col("p75")).alias("tier")
    )


def value_tier_summary(tiers: DataFrame) -> DataFrame:
    per_tier = tiers.groupBy("tier").agg(
        F.count("*").alias("holders"), F.sum("total_balance").cast("decimal(28,2)").alias("total_balance")
    )
    total = tiers.agg(F.count("*").alias("_n"), F.sum("total_balance").alias("_b"))
    return per_tier.crossJoin(F.broadcast(total)).select(
        "tier", "holders", "total_balance",
        F.bround(F.col("holders") * 100.0 / F.col("_n"), 1).alias("holder_percent"),
        F.when(F.col("_b") != 0, F.bround(F.col("total_balance").cast("double") * 100.0 / F.col("_b").cast("double"), 1)).alias(
            "balance_percent"
        ),
    )


def high_value_customers(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Holders whose total is strictly above the exact p75, with name and state."""
    totals = holder_totals(accounts)
    cut = exact_quantiles(totals, "total_balance", {"threshold": 0.75})
    return (
        totals.crossJoin(F.broadcast(cut))
        .where(F.col("total_balance").cast("double") > F.col("threshold"))
        .join(customers.select("customer_id", "name", "state"), "customer_id", "left")
        .select("customer_id", "total_balance", "threshold", "name", "state")
    )


def high_value_kpis(accounts: DataFrame) -> DataFrame:
    totals = holder_totals(accounts)
    cut = exact_quantiles(totals, "total_balance", {"p75": 0.75})
    marked = totals.crossJoin(F.broadcast(cut)).withColumn("hv", F.col("total_balance").cast("double") > F.col("p75"))
    agg = marked.agg(
        F.count("*").alias("_n"),
        F.count_if("hv").alias("high_value"),
        F.sum(F.when(F.col("hv"), F.col("total_balance"))).alias("_hv_total"),
        F.sum("total_balance").alias("_total"),
    )
    hv_total = F.coalesce(F.col("_hv_total"), F.lit(0)).cast("decimal(28,2)")
    avg_hv = ratio(F.col("_hv_total"), F.col("high_value"))
    avg_all = ratio(F.col("_total"), F.col("_n"))
    return agg.select(
        "high_value",
        ratio(F.col("high_value"), F.col("_n")).alias("share_of_holders"),
        avg_hv.alias("avg_high_value"),
        F.when(avg_all != 0, avg_hv / avg_all - 1).alias("uplift"),
        hv_total.alias("high_value_total"),
        F.when(F.col("_total") != 0, ratio(hv_total, F.col("_total"))).alias("balance_share"),
    )


def customer_360(
    customers: DataFrame,
    last_activity: DataFrame,
    bands: F.Column,
    holdings: DataFrame,
    tiers: DataFrame,
) -> DataFrame:
    """One profile row per customer: activity, churn band, holdings, balance and tier.

    The inputs are per-holder results keyed by customer_id that have not been joined to the
    customer table, so the customer table is read and shuffled once; after that shuffle the
    later joins reuse the same hash partitioning of the customer side.
    """
    return (
        customers.select("customer_id", "state")
        .join(last_activity, "customer_id", "left")
        .withColumn("churn_band", bands)
        .join(holdings, "customer_id", "left")
        .join(tiers.select("customer_id", "total_balance", "tier"), "customer_id", "left")
        .select(
            "customer_id", "state", "last_transaction", "churn_band",
            *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS], "total_balance", "tier",
        )
    )
