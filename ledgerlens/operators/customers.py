"""Customer activity, churn risk, growth and geography.

Transactions reach a customer only through an account. Every job here aggregates the
transaction feed by ``account_id`` first (a map-side partial aggregate, so a heavy account
costs one row per task), joins the much smaller per-account result to accounts, and only then
groups by customer.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import parse_join_date, ratio, shift_months, ts_lit

CHURN_BANDS = ("Low Risk", "Medium Risk", "High Risk", "Very High Risk")


def account_last_activity(txns: DataFrame) -> DataFrame:
    """Latest non-null transaction time per account: (account_id, last_transaction)."""
    return (
        txns.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id")
        .agg(F.max("transaction_date").alias("last_transaction"))
    )


def holder_last_activity(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Latest transaction per account holder with any dated transaction: (customer_id, last_transaction)."""
    owned = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    return (
        owned.join(account_last_activity(txns), "account_id")
        .groupBy("customer_id")
        .agg(F.max("last_transaction").alias("last_transaction"))
    )


def customer_last_activity(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per customer with the latest transaction over all their accounts, or null.

    Future-dated transactions count; null keys never match.
    """
    return customers.select("customer_id").join(holder_last_activity(accounts, txns), "customer_id", "left")


def churn_band(last_activity: Column, as_of: datetime) -> Column:
    """Churn band from the time of last activity.

    No activity is ``Very High Risk``; strictly before as_of minus 6 calendar months is
    ``High Risk``; strictly before minus 3 months ``Medium Risk``; anything later, future dates
    included, ``Low Risk``.
    """
    six, three = ts_lit(shift_months(as_of, -6)), ts_lit(shift_months(as_of, -3))
    return (
        F.when(last_activity.isNull(), F.lit("Very High Risk"))
        .when(last_activity < six, F.lit("High Risk"))
        .when(last_activity < three, F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def churn_risk_distribution(customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: datetime) -> DataFrame:
    """Customers per churn band; bands with no customer are absent."""
    activity = customer_last_activity(customers, accounts, txns)
    return (
        activity.select(churn_band(F.col("last_transaction"), as_of).alias("risk_band"))
        .groupBy("risk_band")
        .agg(F.count("*").alias("customers"))
    )


def _at_risk(last_activity: Column, as_of: datetime) -> Column:
    return last_activity.isNull() | (last_activity < ts_lit(shift_months(as_of, -6)))


def churn_risk_summary(customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: datetime) -> DataFrame:
    """Distinct customers, those with no activity or none in 6 months, and their share."""
    activity = customer_last_activity(customers, accounts, txns)
    return activity.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct(F.when(_at_risk(F.col("last_transaction"), as_of), F.col("customer_id"))).alias("at_risk"),
    ).select("customers", "at_risk", ratio(F.col("at_risk"), F.col("customers")).alias("at_risk_share"))


def top_churn_states(
    customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: datetime, k: int = 10
) -> DataFrame:
    """States with most High or Very High risk customers; ties by state, top ``k``."""
    activity = customers.select("customer_id", "state").join(holder_last_activity(accounts, txns), "customer_id", "left")
    banded = activity.select("state", churn_band(F.col("last_transaction"), as_of).alias("band"))
    return (
        banded.where(F.col("band").isin("High Risk", "Very High Risk"))
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count("*").alias("at_risk_customers"))
        .orderBy(F.desc("at_risk_customers"), F.asc("state"))
        .limit(k)
    )


def customer_activity_kpis(customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: datetime) -> DataFrame:
    """Total, active (a transaction since as_of minus 6 months) and inactive customers."""
    cutoff = ts_lit(shift_months(as_of, -6))
    recent_accounts = (
        txns.where(F.col("account_id").isNotNull() & (F.col("transaction_date") >= cutoff))
        .select("account_id")
        .distinct()
    )
    active = (
        accounts.where(F.col("customer_id").isNotNull())
        .join(recent_accounts, "account_id", "left_semi")
        .agg(F.count_distinct("customer_id").alias("active_customers"))
    )
    total = customers.agg(F.count_distinct("customer_id").alias("total_customers"))
    both = total.crossJoin(active)
    return both.select(
        "total_customers",
        "active_customers",
        (F.col("total_customers") - F.col("active_customers")).alias("inactive_customers"),
        ratio(F.col("active_customers"), F.col("total_customers")).alias("active_share"),
        ratio(F.col("total_customers") - F.col("active_customers"), F.col("total_customers")).alias(
            "inactive_share"
        ),
    )


def accounts_per_customer(accounts: DataFrame) -> DataFrame:
    """Distinct accounts over distinct account holders."""
    return accounts.agg(
        F.count_distinct("account_id").alias("accounts"),
        F.count_distinct("customer_id").alias("holders"),
    ).select("accounts", "holders", ratio(F.col("accounts"), F.col("holders")).alias("accounts_per_holder"))


def with_join_date(customers: DataFrame) -> DataFrame:
    """Adds ``joined_at``: the parsed join date, or null for blank or malformed text."""
    return customers.withColumn("joined_at", parse_join_date("join_date"))


def avg_monthly_new_customers(customers: DataFrame) -> DataFrame:
    """Mean joins per calendar month, over months with at least one join."""
    monthly = (
        with_join_date(customers)
        .where(F.col("joined_at").isNotNull())
        .groupBy(F.trunc(F.col("joined_at").cast("date"), "month").alias("month"))
        .agg(F.count("*").alias("joins"))
    )
    return monthly.agg(
        F.count("*").alias("months"), F.avg(F.col("joins").cast("double")).alias("avg_new_per_month")
    )


def customers_by_state(customers: DataFrame, k: int = 10, exclude: str = "Army") -> DataFrame:
    """Top ``k`` states by customers; shares are taken over all kept rows before the cut."""
    kept = customers.where(F.col("state").isNotNull() & (F.col("state") != F.lit(exclude)))
    counts = kept.groupBy("state").agg(F.count("*").alias("customers"))
    total = kept.agg(F.count("*").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("state", "customers", ratio(F.col("customers"), F.col("_total")).alias("share"))
        .orderBy(F.desc("customers"), F.asc("state"))
        .limit(k)
    )


def payments_by_state(txns: DataFrame, accounts: DataFrame, customers: DataFrame, regions: DataFrame) -> DataFrame:
    """Exact-``Payment`` transactions per map region, relative to the busiest state.

    The maximum is taken over all customer states, including those missing from the map;
    map regions without payments show 0.
    """
    per_account = (
        txns.where((F.col("transaction_type") == F.lit("Payment")) & F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(F.count("*").alias("n"))
    )
    per_customer = (
        per_account.join(accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("n"))
    )
    per_state = (
        per_customer.join(customers.where(F.col("state").isNotNull()).select("customer_id", "state"), "customer_id")
        .groupBy("state")
        .agg(F.sum("n").alias("payments"))
    )
    peak = per_state.agg(F.max("payments").alias("max_count"))
    return (
        regions.select("state_name")
        .join(per_state.withColumnRenamed("state", "state_name"), "state_name", "left")
        .crossJoin(F.broadcast(peak))
        .select(
            "state_name",
            F.coalesce(F.col("payments"), F.lit(0)).cast("bigint").alias("payments"),
            F.when(
                F.col("max_count") > 0,
                F.coalesce(F.col("payments"), F.lit(0)).cast("double") / F.col("max_count").cast("double"),
            )
            .otherwise(F.lit(0.0))
            .alias("relative"),
        )
    )


def customer_growth(customers: DataFrame) -> DataFrame:
    """New and cumulative customers per join month (``YYYY-MM``)."""
    monthly = (
        with_join_date(customers)
        .where(F.col("joined_at").isNotNull())
        .groupBy(F.date_format("joined_at", "yyyy-MM").alias("month"))
        .agg(F.count("*").alias("new_customers"))
    )
    # One row per month: a small table, so a running total over it is cheap.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "new_customers", F.sum("new_customers").over(running).alias("cumulative_customers"))


def new_customers_by_day(customers: DataFrame, year: int, month: int) -> DataFrame:
    """Joins per day of one month, with the month's total on every row."""
    in_month = with_join_date(customers).where(
        (F.year("joined_at") == F.lit(year)) & (F.month("joined_at") == F.lit(month))
    )
    daily = in_month.groupBy(F.dayofmonth("joined_at").alias("day")).agg(F.count("*").alias("new_customers"))
    total = in_month.agg(F.count("*").alias("month_total"))
    return daily.crossJoin(F.broadcast(total)).select(
        F.col("day").cast("int"), "new_customers", "month_total"
    )


def churn_band_transitions(
    customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: datetime, previous: datetime
) -> DataFrame:
    """Customers per (band at ``previous``, band at ``as_of``) pair.

    The earlier band uses only transactions dated at or before ``previous``, as that report saw
    them; the current band is the one churn_risk_distribution gives. Both come from one pass
    over the transactions: each account keeps its latest date overall and its latest date up
    to ``previous``.
    """
    cut = ts_lit(previous)
    per_account = (
        txns.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("account_id")
        .agg(
            F.max("transaction_date").alias("last_now"),
            F.max(F.when(F.col("transaction_date") <= cut, F.col("transaction_date"))).alias("last_then"),
        )
    )
    per_customer = (
        accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
        .join(per_account, "account_id")
        .groupBy("customer_id")
        .agg(F.max("last_then").alias("last_then"), F.max("last_now").alias("last_now"))
    )
    return (
        customers.select("customer_id").join(per_customer, "customer_id", "left")
        .groupBy(
            churn_band(F.col("last_then"), previous).alias("from_band"),
            churn_band(F.col("last_now"), as_of).alias("to_band"),
        )
        .agg(F.count("*").alias("customers"))
    )


def cohort_retention(customers: DataFrame, accounts: DataFrame, txns: DataFrame, first: date, last: date) -> DataFrame:
    """Share of each join month's customers who transact in each later month from ``first`` to ``last``.

    The feed is reduced to the months in which each account was active before it meets the accounts,
    so a heavy account brings one row a month. Months without activity are kept with 0.
    """
    month = lambda c: F.trunc(c, "month")
    joined = customers.select("customer_id", month(parse_join_date("join_date")).alias("cohort")).dropna().distinct()
    owners = accounts.select("account_id", "customer_id").dropna().distinct().join(joined, "customer_id")
    dated = txns.where((F.col("transaction_date") >= F.lit(first)) & (F.col("transaction_date") < F.add_months(F.lit(last), 1)))
    active = (
        dated.select("account_id", month("transaction_date").alias("activity_month")).distinct()
        .join(owners, "account_id").where("activity_month >= cohort")
        .select("cohort", "activity_month", "customer_id").distinct()
        .groupBy("cohort", "activity_month").agg(F.count("*").alias("active"))
    )
    sizes = joined.groupBy("cohort").agg(F.count("*").alias("customers")).where(F.col("cohort") <= F.lit(last))
    months = F.sequence(F.greatest("cohort", F.lit(first)), F.lit(last), F.expr("interval 1 month"))
    grid = sizes.select("cohort", "customers", F.explode(months).alias("activity_month"))
    counted = F.coalesce("active", F.lit(0))
    return grid.join(active, ["cohort", "activity_month"], "left").select(
        "cohort", "activity_month", F.months_between("activity_month", "cohort").cast("int").alias("months_since_join"),
        "customers", counted.alias("active"), (counted / F.col("customers")).alias("retention"),
    )
