"""Churn and fraud models: training sets, MLlib random forests, scores and decisions.

Models are ``pyspark.ml`` pipelines (feature assembly plus a random forest) fitted on
distributed training tables, saved with ``PipelineModel`` persistence and reloaded to score.
Identifiers are never features. Scores are ``model.transform`` over a table, so scoring is a
map-only stage after the feature joins.
"""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import date_lit, literal_table, parse_join_date, shift_months, ts_lit
from ledgerlens.operators.features import FEATURES, NO_ROW_DEFAULTS
from ledgerlens.operators.relational import hot_keys, salted_join
from ledgerlens.operators.transactions import one_row_per_transaction
from ledgerlens.session import durable

#: Churn risk bands by probability: below 0.3 Low, below 0.7 Medium, else High.
CHURN_BANDS = ((0.3, "Low Risk"), (0.7, "Medium Risk"))

#: Fraud actions by probability: at or above 0.5 hold, below 0.3 process, otherwise verify.
FRAUD_HOLD, FRAUD_PROCESS = 0.5, 0.3


#: The transaction's own inputs, beside its owner's features.
CONTEXT_TEXT, CONTEXT_NUMBER = "transaction_type", "hour"


def forest_pipeline(seed: int = 42, trees: int = 60, depth: int = 8, with_context: bool = False) -> Pipeline:
    """Feature assembly and a random forest, ``with_context`` also on the transaction's type and hour.

    A type that is null or was never seen in fitting has a place of its own among the inputs, and a
    null hour counts as -1, so every row gets a score.

    The forest grows all trees level by level, one pass over the data per group of nodes;
    a larger node-statistics budget and cached node ids mean fewer, cheaper passes.
    """
    inputs, steps = list(FEATURES), []
    if with_context:
        steps = [
            SQLTransformer(statement=f"SELECT *, double(coalesce({CONTEXT_NUMBER}, -1)) AS _number FROM __THIS__"),
            StringIndexer(inputCol=CONTEXT_TEXT, outputCol="_index", handleInvalid="keep"),
            OneHotEncoder(inputCol="_index", outputCol="_text", dropLast=False),
        ]
        inputs += ["_number", "_text"]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    forest = RandomForestClassifier(
        labelCol="label", featuresCol="features", numTrees=trees, maxDepth=depth, seed=seed,
        maxMemoryInMB=1024, cacheNodeIds=True,
    )
    return Pipeline(stages=[*steps, assembler, forest])


#: Most rows of one partition in fitting, about. A forest keeps some hundred bytes for each row and tree pass.
FIT_ROWS = 100_000


def spread(rows: DataFrame) -> DataFrame:
    """``rows`` in as many partitions as fitting needs: one per core, and one per ``FIT_ROWS`` rows.

    ``rows`` are stored ones, so that counting them and their partitions runs no plan.

    A small training table is often coalesced into one partition, which would make every
    pass of the forest a single task. In a large one, partitions that grow with the table would
    outgrow a task, since a row takes up far more room in fitting than it does when stored.
    """
    wanted = max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // FIT_ROWS))
    if rows.rdd.getNumPartitions() < wanted:
        return durable(rows.repartition(wanted))
    return rows


def fit_and_evaluate(rows: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """Fit on four fifths of ``rows`` (features + ``label``), save to ``path``, report quality.

    Returns one row: train_rows, test_rows, positive_rate and the held-out area under the
    ROC curve.
    """
    # Fixed once, so the two halves of the split are drawn from the same rows in the same order.
    rows = spread(durable(rows.select(*FEATURES, F.col("label").cast("double").alias("label"))))
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    model = forest_pipeline(seed).fit(train)
    model.write().overwrite().save(path)
    scored = PipelineModel.load(path).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(scored)
    sizes = train.agg(F.count("*").alias("train_rows"), F.sum("label").alias("_p1")).crossJoin(
        test.agg(F.count("*").alias("test_rows"), F.sum("label").alias("_p2"))
    )
    return sizes.select(
        "train_rows",
        "test_rows",
        F.try_divide(
            (F.coalesce(F.col("_p1"), F.lit(0.0)) + F.coalesce(F.col("_p2"), F.lit(0.0))),
            (F.col("train_rows") + F.col("test_rows")).cast("double"),
        ).alias("positive_rate"),
        F.lit(float(auc)).alias("test_auc"),
    )


def score(model_path: str, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of class 1 from the saved pipeline, with the ``keep`` columns."""
    model = PipelineModel.load(model_path)
    return model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("probability"))


def churn_training_rows(
    customers: DataFrame, accounts: DataFrame, txns: DataFrame, features_at_cutoff: DataFrame, as_of: datetime
) -> DataFrame:
    """Customers joined by the cutoff (as_of minus 6 months), labelled 1 if they then went quiet.

    The label is 1 when the customer has no transaction in ``[cutoff, as_of)``; features are
    taken at the cutoff, so recency cannot leak the label.
    """
    cutoff = shift_months(as_of, -6)
    eligible = customers.select("customer_id", parse_join_date("join_date").alias("j")).where(
        F.col("j") <= ts_lit(cutoff)
    )
    active_accounts = (
        txns.where(
            F.col("account_id").isNotNull()
            & (F.col("transaction_date") >= ts_lit(cutoff))
            & (F.col("transaction_date") < ts_lit(as_of))
        )
        .select("account_id")
        .distinct()
    )
    active = (
        accounts.where(F.col("customer_id").isNotNull())
        .join(active_accounts, "account_id", "left_semi")
        .select("customer_id")
        .distinct()
        .withColumn("active", F.lit(True))
    )
    return (
        features_at_cutoff.join(eligible, "customer_id", "left_semi")
        .join(active, "customer_id", "left")
        .withColumn("label", F.when(F.col("active"), F.lit(0)).otherwise(F.lit(1)))
        .drop("active")
    )


def churn_score_bands(scores: DataFrame) -> DataFrame:
    """Adds ``risk_level``: Low below 0.3, Medium below 0.7, else High."""
    p = F.col("probability")
    band = F.when(p < CHURN_BANDS[0][0], F.lit(CHURN_BANDS[0][1])).when(p < CHURN_BANDS[1][0], F.lit(CHURN_BANDS[1][1]))
    return scores.withColumn("risk_level", band.otherwise(F.lit("High Risk")))


def fraud_decisions(scores: DataFrame) -> DataFrame:
    """Adds risk_level (two levels), action (hold, verify, process) and alert (hold only)."""
    p = F.col("probability")
    hold = p >= FRAUD_HOLD
    return scores.select(
        "*",
        F.when(hold, F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("risk_level"),
        F.when(hold, F.lit("hold")).when(p < FRAUD_PROCESS, F.lit("process")).otherwise(F.lit("verify")).alias("action"),
        F.coalesce(hold, F.lit(False)).alias("alert"),
    )


def _with_owner_features(rows: DataFrame, features: DataFrame, amount_col: str, hot_owners: list) -> DataFrame:
    """Owner features by customer_id (salted for heavy owners), monetary set to the amount."""
    joined = salted_join(rows, features, "customer_id", spread_by=("transaction_id",), hot=hot_owners)
    filled = [
        F.coalesce(F.col(f), F.lit(NO_ROW_DEFAULTS[f])).alias(f) for f in FEATURES if f != "monetary"
    ]
    return joined.select(
        *[c for c in rows.columns if c not in FEATURES],
        *filled,
        F.coalesce(F.col(amount_col).cast("double"), F.lit(0.0)).alias("monetary"),
    )


def fraud_training_rows(fraud: DataFrame, features: DataFrame) -> DataFrame:
    """Reviewed transactions (one per id, non-null outcome) with owner features and the label."""
    reviewed = one_row_per_transaction(fraud.where(F.col("fraud").isNotNull()), ("customer_id", "amount", "fraud")).select(
        "transaction_id", "customer_id", "amount", F.when(F.col("fraud") == -1, 1).otherwise(0).alias("label")
    )
    return _with_owner_features(reviewed, features, "amount", hot_keys(fraud, "customer_id"))


def fraud_context_rows(fraud: DataFrame, features: DataFrame) -> DataFrame:
    """``fraud_training_rows`` with the transaction's type (without outer white space, lower-cased) and hour."""
    context = one_row_per_transaction(fraud, ("transaction_type", "transaction_date")).select(
        "transaction_id",
        F.lower(F.regexp_replace("transaction_type", r"^\s+|\s+$", "")).alias(CONTEXT_TEXT),
        F.hour("transaction_date").alias(CONTEXT_NUMBER),
    )
    return fraud_training_rows(fraud, features).join(context, "transaction_id")


def transaction_part(parts: int, seed: int = 42) -> Column:
    """A random part from 0 for every transaction, the same on every run."""
    return F.pmod(F.xxhash64("transaction_id", F.lit(seed)), F.lit(parts))


def fit_with_context(rows: DataFrame, path: str) -> DataFrame:
    """Fit on the ``fraud_context_rows`` outside a random fifth, save the model to ``path`` and score all rows with it."""
    rows = durable(rows.withColumns({"held_out": transaction_part(5) == 0, "label": F.col("label").cast("double")}))
    forest_pipeline(with_context=True).fit(spread(rows.where(~F.col("held_out")))).write().overwrite().save(path)
    keep = [F.col(c) for c in ("transaction_id", CONTEXT_TEXT, CONTEXT_NUMBER)] + [F.col("label").cast("int").alias("label"), F.col("held_out")]
    return PipelineModel.load(path).transform(rows).select(*keep, vector_to_array("probability")[1].alias("probability"))


def cross_fitted(rows: DataFrame, parts: int = 3) -> DataFrame:
    """Fraud probability of every ``fraud_training_rows`` row from a forest that was fitted without its part."""
    rows = durable(rows.withColumns({"part": transaction_part(parts), "label": F.col("label").cast("double")}))
    scored = []
    for part in range(parts):
        others = rows.where(F.col("part") != part)
        if others.isEmpty():  # a single reviewed part: nothing to learn from, so nothing is suspected
            scored.append(rows.where(F.col("part") == part).select("transaction_id", "amount", "label", F.lit(0.0).alias("probability")))
            continue
        model = forest_pipeline().fit(spread(others))
        mine = model.transform(rows.where(F.col("part") == part))
        scored.append(mine.select("transaction_id", "amount", "label", vector_to_array("probability")[1].alias("probability")))
    return reduce(DataFrame.unionByName, scored)


def detection_rates(scored: DataFrame) -> DataFrame:
    """How much of the reviewed fraud each action catches; ``scored`` has ``amount``, ``label`` and ``probability``."""
    fraudulent = F.col("label") == 1
    by_action = fraud_decisions(scored).groupBy("action").agg(
        F.count("*").alias("transactions"), F.count_if(fraudulent).alias("frauds"), F.sum(F.when(fraudulent, F.col("amount"))).alias("fraud_amount")
    )
    actions = literal_table(scored.sparkSession, ("action",), [("hold",), ("verify",), ("process",)])
    every = actions.join(by_action, "action", "left").na.fill(0)
    share = lambda part, whole: F.try_divide(part.cast("double"), whole.cast("double"))
    return every.select(
        "action", F.col("transactions").cast("bigint").alias("transactions"), F.col("frauds").cast("bigint").alias("frauds"), F.col("fraud_amount").cast("decimal(28,2)").alias("fraud_amount"),
        share(F.col("frauds"), F.col("transactions")).alias("precision"),
        share(F.col("frauds"), F.sum("frauds").over(Window.partitionBy())).alias("detection_rate"),
    )


def account_context(accounts: DataFrame, features: DataFrame, hot_owners: list | None = None) -> DataFrame:
    """Each account's owner and the owner's features (all but ``monetary``).

    Joining the two account- and customer-sized tables first means a transaction-sized table
    then needs a single join by account_id, instead of one join to find the owner and a second,
    again transaction-sized, to fetch the owner's features. Owners missing from the features
    keep null features. The owner join is salted for ``hot_owners`` (customers holding very
    many accounts).
    """
    owners = accounts.where(F.col("account_id").isNotNull()).select("account_id", "customer_id")
    joined = salted_join(owners, features, "customer_id", spread_by=("account_id",), hot=hot_owners)
    return joined.select("account_id", "customer_id", *[f for f in FEATURES if f != "monetary"])


def transactions_to_score(txns: DataFrame, accounts: DataFrame, features: DataFrame) -> DataFrame:
    """One row per distinct transaction with its owner (through accounts) and owner features.

    Unknown accounts or owners get the no-row defaults; ``monetary`` is the transaction amount.
    """
    distinct_tx = one_row_per_transaction(txns, ("account_id", "amount", "transaction_date"))
    context = account_context(accounts, features, hot_keys(accounts, "customer_id"))
    joined = salted_join(distinct_tx, context, "account_id", spread_by=("transaction_id",), hot=hot_keys(txns, "account_id"))
    return joined.select(
        "transaction_id", "account_id", "customer_id", "amount", "transaction_date",
        *[F.coalesce(F.col(f), F.lit(NO_ROW_DEFAULTS[f])).alias(f) for f in FEATURES if f != "monetary"],
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("monetary"),
    )


def fit_and_predict(train: DataFrame, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Fit a forest on ``train`` and return ``rows`` with ``keep``, ``label`` and ``probability``.

    If ``train`` has one outcome only, there is nothing to tell apart and every row gets that outcome.
    """
    outcomes = [r["label"] for r in train.select("label").distinct().collect()]
    if len(outcomes) < 2:
        return rows.select(*keep, "label", F.lit(float(outcomes[0]) if outcomes else 0.0).alias("probability"))
    model = forest_pipeline().fit(spread(train.withColumn("label", F.col("label").cast("double"))))
    return model.transform(rows).select(*keep, "label", vector_to_array("probability")[1].alias("probability"))


def ranking_quality(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``probability`` against ``label``; None if all outcomes are equal."""
    lowest, highest = scored.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        return None
    numbers = scored.select(F.col("label").cast("double").alias("label"), F.col("probability").cast("double").alias("probability"))
    return float(BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(numbers))


def backtest_report(predicted: DataFrame, cutoffs: list[date]) -> DataFrame:
    """One row per cutoff: customers, how many churned, how many were warned of and rightly so, and the AUC."""
    churned, warned = F.col("label") == 1, F.col("probability") >= CHURN_BANDS[-1][0]
    counts = predicted.groupBy("cutoff").agg(
        F.count("*").alias("customers"), F.count_if(churned).alias("churned"),
        F.count_if(warned).alias("high_risk"), F.count_if(warned & churned).alias("high_risk_churned"),
    )
    quality = [(c, ranking_quality(predicted.where(F.col("cutoff") == date_lit(c)))) for c in cutoffs]
    every = literal_table(predicted.sparkSession, ("cutoff", "auc"), quality)
    return every.join(counts, "cutoff", "left").na.fill(0, ["customers", "churned", "high_risk", "high_risk_churned"]).select(
        "cutoff", "customers", "churned", "high_risk", "high_risk_churned", F.col("auc").cast("double").alias("auc")
    )


#: The fraud factors by the names the dashboard shows, and the input that stands for each.
FACTORS = {
    "Transaction Time": "hour",
    "Transaction Amount": "amount",
    "Transaction Location": "state",
    "Transaction Frequency": "frequency",
    "Transaction Type": "transaction_type",
}

#: Rows that are shuffled together, about; rows fall into such a block at random.
SHUFFLE_BLOCK = 10_000


def fraud_factor_rows(fraud: DataFrame, features: DataFrame) -> DataFrame:
    """Reviewed transactions, one row each, with the five factors and the label."""
    columns = ("customer_id", "state", "transaction_date", "transaction_type", "amount", "fraud")
    reviewed = one_row_per_transaction(fraud, columns).where(F.col("fraud").isNotNull())
    frequency = features.select("customer_id", "frequency")
    joined = salted_join(reviewed, frequency, "customer_id", spread_by=("transaction_id",), hot=hot_keys(fraud, "customer_id"))
    plain = lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")).alias(c)
    return joined.select(
        "transaction_id", F.hour("transaction_date").cast("double").alias("hour"), F.col("amount").cast("double").alias("amount"),
        plain("state"), F.coalesce("frequency", F.lit(0.0)).alias("frequency"), plain("transaction_type"),
        (F.col("fraud") == -1).cast("double").alias("label"),
    )


def factor_pipeline(seed: int = 42) -> Pipeline:
    """A forest on the five factors; null numbers count as -1, null and unseen texts have a place of their own."""
    numbers, texts = ("hour", "amount", "frequency"), ("state", "transaction_type")
    filled = ", ".join(f"coalesce({c}, -1D) AS _{c}" for c in numbers)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"),
        StringIndexer(inputCols=list(texts), outputCols=[f"_{c}_index" for c in texts], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"_{c}_index" for c in texts], outputCols=[f"_{c}" for c in texts], dropLast=False),
        VectorAssembler(inputCols=[f"_{c}" for c in numbers + texts], outputCol="features"),
        RandomForestClassifier(
            labelCol="label", featuresCol="features", numTrees=60, maxDepth=8, seed=seed, featureSubsetStrategy="onethird",
            maxMemoryInMB=1024, cacheNodeIds=True,
        ),
    ])


def shuffled_factors(rows: DataFrame) -> DataFrame:
    """``rows`` with ``other``: the factors of another row, drawn so that every row's factors are used once.

    Rows are put into random blocks and there in a random order, and each takes the next one's values.
    """
    blocks = -(-rows.count() // SHUFFLE_BLOCK) or 1
    order = Window.partitionBy("_block").orderBy(F.xxhash64("transaction_id", F.lit(1)), "transaction_id")
    values = F.struct(*FACTORS.values())
    placed = rows.withColumn("_block", F.pmod(F.xxhash64("transaction_id", F.lit(2)), F.lit(blocks)))
    first = F.first(values).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("other", F.coalesce(F.lead(values).over(order), first)).drop("_block")


def factor_importance(rows: DataFrame) -> DataFrame:
    """What the ranking of unseen transactions loses when one factor's values are shuffled, per factor."""
    rows = durable(rows)
    held_out = transaction_part(5) == 0
    train, test = rows.where(~held_out), durable(shuffled_factors(rows.where(held_out)))
    lost = dict.fromkeys(FACTORS, 0.0)
    if train.select("label").distinct().count() == 2 and test.select("label").distinct().count() == 2:
        model = factor_pipeline().fit(spread(durable(train)))
        quality = lambda df: ranking_quality(model.transform(df).select("label", vector_to_array("probability")[1].alias("probability")))
        whole = quality(test)
        lost = {name: whole - quality(test.withColumn(c, F.col("other")[c])) for name, c in FACTORS.items()}
    ranked = sorted(lost, key=lambda name: (-lost[name], name))
    return literal_table(rows.sparkSession, ("factor", "importance", "rank"), [(n, lost[n], i) for i, n in enumerate(ranked, 1)])
