"""Transaction volume by type, season and calendar period, and the customer join.

Period filters are written as ranges on ``transaction_date`` itself, which Parquet can push
down to row-group statistics, instead of filtering on ``year(...)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import exact_mean, month_name, ts_lit
from ledgerlens.operators.relational import hot_keys, salted_join

ENRICHED_COLUMNS = ("transaction_id", "account_id", "transaction_date", "amount", "transaction_type")


def one_row_per_transaction(txns: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """One row per transaction_id with ``columns`` taken from its copies.

    Copies of a transaction agree on their non-null values but may differ in which fields are
    null (a re-delivery can lose a field), so each column takes its non-null value whichever
    copy carries it. This is a grouped aggregate, so it costs one shuffle like a de-duplication
    and is deterministic under any row order.
    """
    return txns.groupBy("transaction_id").agg(*[F.max(c).alias(c) for c in columns])


def transaction_kpis(txns: DataFrame) -> DataFrame:
    """Distinct transactions and the mean amount over all non-null rows."""
    return txns.agg(
        F.count_distinct("transaction_id").alias("transactions"),
        exact_mean("amount").alias("avg_amount"),
    )


def _count_by(txns: DataFrame, col: str) -> DataFrame:
    return txns.where(F.col(col).isNotNull()).groupBy(col).agg(F.count("*").alias("transactions"))


def transactions_by_type(txns: DataFrame) -> DataFrame:
    return _count_by(txns, "transaction_type")


def transactions_by_season(txns: DataFrame) -> DataFrame:
    """Rows per season as stored by the source, not recomputed from the date."""
    return _count_by(txns, "season")


def _in_period(txns: DataFrame, start: datetime, end: datetime) -> DataFrame:
    return txns.where((F.col("transaction_date") >= ts_lit(start)) & (F.col("transaction_date") < ts_lit(end)))


def transactions_by_month(txns: DataFrame, year: int) -> DataFrame:
    """Rows per month of ``year`` with English month names and the year's total."""
    rows = _in_period(txns, datetime(year, 1, 1), datetime(year + 1, 1, 1))
    monthly = rows.groupBy(F.month("transaction_date").alias("month")).agg(
        F.count("*").alias("transactions")
    )
    # At most twelve rows are left to sum up, so the feed is read once.
    return (
        monthly.withColumn("year_total", F.sum("transactions").over(Window.partitionBy()))
        .select(
            F.col("month").cast("int"),
            month_name(F.make_date(F.lit(year), F.col("month"), F.lit(1))).alias("month_name"),
            "transactions",
            "year_total",
        )
        .orderBy("month")
    )


def transactions_by_day(txns: DataFrame, year: int, month: int) -> DataFrame:
    """Rows per day of one month, with the month's total."""
    end = datetime(year + (month == 12), month % 12 + 1, 1)
    rows = _in_period(txns, datetime(year, month, 1), end)
    daily = rows.groupBy(F.dayofmonth("transaction_date").alias("day")).agg(F.count("*").alias("transactions"))
    return daily.select(F.col("day").cast("int"), "transactions", F.sum("transactions").over(Window.partitionBy()).alias("month_total"))


def transaction_heatmap(txns: DataFrame, year: int) -> DataFrame:
    """Rows per (month, day of month) within ``year``; empty pairs are absent."""
    rows = _in_period(txns, datetime(year, 1, 1), datetime(year + 1, 1, 1))
    return rows.groupBy(
        F.month("transaction_date").cast("int").alias("month"),
        F.dayofmonth("transaction_date").cast("int").alias("day"),
    ).agg(F.count("*").alias("transactions"))


def enrich_transactions(
    txns: DataFrame, accounts: DataFrame, customers: DataFrame, hot: list | None = None
) -> DataFrame:
    """Every transaction row with its owner's customer_id and state (null when unmatched).

    Accounts are first joined to their owners' state (account- and customer-sized tables), so
    the transaction rows need a single join by account_id. The transaction side can be
    dominated by one account, so that join is salted for the heaviest accounts (found from a
    sample unless ``hot`` is given); the owner join is salted for customers holding very many
    accounts.
    """
    tx = txns.select(*ENRICHED_COLUMNS, "ingested_at")
    owners = accounts.where(F.col("account_id").isNotNull()).select("account_id", "customer_id")
    states = customers.select("customer_id", "state")
    context = salted_join(owners, states, "customer_id", spread_by=("account_id",), hot=hot_keys(accounts, "customer_id"))
    if hot is None:
        hot = hot_keys(txns, "account_id")
    enriched = salted_join(tx, context, "account_id", spread_by=("transaction_id", "ingested_at"), hot=hot)
    return enriched.select(*ENRICHED_COLUMNS, "customer_id", "state")
