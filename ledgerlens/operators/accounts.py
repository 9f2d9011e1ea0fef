"""Account portfolio: balances, type mix, activity segments and dormancy.

Transaction counts and last-activity times are aggregated by ``account_id`` before they meet
the accounts table, so each join sees at most one row per account on the transaction side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import literal_table, ratio, shift_months, ts_lit
from ledgerlens.functions.stats import equal_width_histogram
from ledgerlens.operators.customers import account_last_activity

#: Activity segments by transaction count: (ordinal, label, lowest count, highest count).
ACTIVITY_SEGMENTS = (
    (0, "Inactive", 0, 0),
    (1, "Low Activity", 1, 5),
    (2, "Medium Activity", 6, 10),
    (3, "High Activity", 11, None),
)


def _money_sum(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)")


def leader(label: str, value: str) -> Column:
    """Aggregate giving the label with the largest value; ties go to the smallest label."""
    return F.min_by(F.col(label), F.struct((-F.col(value)).alias("v"), F.col(label).alias("l")))


def account_kpis(accounts: DataFrame) -> DataFrame:
    """Distinct accounts, total balance and the mean of each holder's mean balance."""
    per_customer = (
        accounts.where(F.col("customer_id").isNotNull() & F.col("balance").isNotNull())
        .groupBy("customer_id")
        .agg(F.avg(F.col("balance").cast("double")).alias("m"))
        .agg(F.avg("m").alias("avg_customer_balance"))
    )
    totals = accounts.agg(
        F.count_distinct("account_id").alias("accounts"), _money_sum("balance").alias("total_balance")
    )
    return totals.crossJoin(per_customer)


def account_type_mix(accounts: DataFrame) -> DataFrame:
    """Accounts and balances per stored type, their shares, and the leading type by each."""
    typed = accounts.where(F.col("account_type").isNotNull())
    by_type = typed.groupBy("account_type").agg(
        F.count("*").alias("accounts"), _money_sum("balance").alias("balance")
    )
    summary = by_type.agg(
        F.sum("accounts").alias("_rows"),
        F.sum("balance").alias("_balance"),
        leader("account_type", "accounts").alias("_top_count"),
        leader("account_type", "balance").alias("_top_balance"),
    )
    return by_type.crossJoin(F.broadcast(summary)).select(
        "account_type",
        "accounts",
        "balance",
        ratio(F.col("accounts"), F.col("_rows")).alias("account_share"),
        F.when(F.col("_balance") != 0, ratio(F.col("balance"), F.col("_balance"))).alias("balance_share"),
        (F.col("account_type") == F.col("_top_count")).alias("top_by_count"),
        (F.col("account_type") == F.col("_top_balance")).alias("top_by_balance"),
    )


def transactions_per_account(txns: DataFrame) -> DataFrame:
    """Transaction rows (repeats included) per non-null account: (account_id, n)."""
    return txns.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(F.count("*").alias("n"))


def _segment(n: Column) -> Column:
    """Ordinal of the activity segment for a transaction count."""
    ordinal = None
    for o, _, lo, hi in ACTIVITY_SEGMENTS:
        cond = (n >= lo) if hi is None else n.between(lo, hi)
        ordinal = F.when(cond, F.lit(o)) if ordinal is None else ordinal.when(cond, F.lit(o))
    return ordinal


def account_activity_segments(accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Accounts per activity segment; all four segments are returned, empty ones with 0."""
    counted = accounts.select("account_id").join(transactions_per_account(txns), "account_id", "left")
    ordinal = _segment(F.coalesce(F.col("n"), F.lit(0)))
    per_segment = counted.groupBy(ordinal.alias("ordinal")).agg(F.count("*").alias("accounts"))
    total = accounts.agg(F.count("*").alias("_total"))
    domain = literal_table(accounts.sparkSession, ("ordinal", "segment"), [(o, name) for o, name, _, _ in ACTIVITY_SEGMENTS])
    return (
        domain.join(per_segment, "ordinal", "left")
        .crossJoin(F.broadcast(total))
        .select(
            "ordinal",
            "segment",
            F.coalesce(F.col("accounts"), F.lit(0)).cast("bigint").alias("accounts"),
            ratio(F.coalesce(F.col("accounts"), F.lit(0)), F.col("_total")).alias("share"),
        )
    )


def most_active_accounts(accounts: DataFrame, txns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` accounts with most transaction rows; ties by account_id."""
    return (
        accounts.join(transactions_per_account(txns), "account_id", "left")
        .select(
            "account_id", "account_type", "balance",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("transactions"),
        )
        .orderBy(F.desc("transactions"), F.asc("account_id"))
        .limit(k)
    )


def with_dormancy(accounts: DataFrame, txns: DataFrame, as_of: datetime) -> DataFrame:
    """Accounts rows with ``last_transaction`` and ``dormant``: none, or none in 6 months."""
    cutoff = ts_lit(shift_months(as_of, -6))
    return accounts.join(account_last_activity(txns), "account_id", "left").withColumn(
        "dormant", F.col("last_transaction").isNull() | (F.col("last_transaction") < cutoff)
    )


def dormancy_summary(accounts: DataFrame, txns: DataFrame, as_of: datetime) -> DataFrame:
    d = with_dormancy(accounts, txns, as_of)
    agg = d.agg(
        F.count_distinct(F.when(F.col("dormant"), F.col("account_id"))).alias("dormant_accounts"),
        _money_sum(F.when(F.col("dormant"), F.col("balance"))).alias("dormant_balance"),
        F.count_distinct("account_id").alias("_accounts"),
        F.sum("balance").alias("_balance"),
    )
    return agg.select(
        "dormant_accounts",
        "dormant_balance",
        ratio(F.col("dormant_accounts"), F.col("_accounts")).alias("dormant_share"),
        F.when(F.col("_balance") != 0, ratio(F.col("dormant_balance"), F.col("_balance"))).alias("balance_share"),
    )


def dormancy_by_type(accounts: DataFrame, txns: DataFrame, as_of: datetime) -> DataFrame:
    d = with_dormancy(accounts, txns, as_of).where(F.col("account_type").isNotNull())
    return (
        d.groupBy("account_type")
        .agg(F.count_if("dormant").alias("dormant_accounts"), F.count("*").alias("total_accounts"))
        .where(F.col("dormant_accounts") > 0)
        .select(
            "account_type", "dormant_accounts", "total_accounts",
            ratio(F.col("dormant_accounts"), F.col("total_accounts")).alias("dormancy_rate"),
        )
    )


def top_dormant_accounts(accounts: DataFrame, txns: DataFrame, as_of: datetime, k: int = 10) -> DataFrame:
    d = with_dormancy(accounts, txns, as_of)
    return (
        d.where(F.col("dormant") & F.col("balance").isNotNull())
        .select("account_id", "customer_id", "account_type", "balance", "last_transaction")
        .orderBy(F.desc("balance"), F.asc("account_id"))
        .limit(k)
    )


def balance_histogram(accounts: DataFrame, bins: int = 20) -> DataFrame:
    """Distribution of account balances, overdrafts included, in equal-width bins."""
    return equal_width_histogram(accounts, "balance", bins, "accounts")
