"""Rows that break the links between the bank tables or contradict the transaction feed.

The dashboard's joins lose such rows in silence. Every check first counts the rows of each value
and then looks up the values, so a value that fills a large part of a table is looked up once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.relational import salted_join
from ledgerlens.session import durable

#: Table, column, and the table and column that must know its values.
LINKS = (
    ("accounts", "customer_id", "bank_customers", "customer_id"),
    ("cards", "customer_id", "bank_customers", "customer_id"),
    ("loans", "customer_id", "bank_customers", "customer_id"),
    ("support_calls", "customer_id", "bank_customers", "customer_id"),
    ("fraud_txns", "customer_id", "bank_customers", "customer_id"),
    ("txns", "account_id", "accounts", "account_id"),
    ("fraud_txns", "transaction_id", "txns", "transaction_id"),
    ("bank_customers", "state", "geo_states", "state_name"),
)

#: Columns of the fraud-review export that must agree with the feed.
AGREEMENT = ("transaction_date", "transaction_type", "amount")


def _labels(table: str, column: str, target: str) -> list:
    return [F.lit(table).alias("table"), F.lit(column).alias("column"), F.lit(target).alias("target")]


def _summary(values: DataFrame, labels: list) -> DataFrame:
    """One row from ``values`` (value, n, failed): a value may come in several rows."""
    failed = F.col("failed")
    return values.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
        F.coalesce(F.sum(F.when(failed, F.col("n"))), F.lit(0)).alias("failed_rows"),
        F.count_distinct(F.when(failed, F.col("value"))).alias("failed_values"),
    ).select(*labels, "rows", "null_rows", "failed_rows", "failed_values")


def _set_aside(rows: DataFrame, labels: list) -> DataFrame:
    """Failing rows of any table in one form: the check, and the row as JSON with its nulls."""
    return rows.select(*labels, F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))


def _broken_link(tables: dict[str, DataFrame], table: str, column: str, target: str, key: str) -> tuple[DataFrame, DataFrame]:
    rows, labels = tables[table], _labels(table, column, target)
    known = tables[target].select(F.col(key).alias("value")).where(F.col("value").isNotNull()).distinct()
    values = durable(
        rows.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        .join(known.withColumn("known", F.lit(True)), "value", "left")
        .select("value", "n", (F.col("value").isNotNull() & F.col("known").isNull()).alias("failed"))
    )
    failed = values.where("failed")
    size = values.agg(F.sum("n")).first()[0] or 0
    # At most a hundred values can each fill a hundredth of the table.
    frequent = [r["value"] for r in failed.where(F.col("n") * 100 > size).select("value").collect()]
    broken = salted_join(rows, failed.select(F.col("value").alias(column)), column, spread_by=rows.columns, how="left_semi", hot=frequent)
    return _summary(values, labels), _set_aside(broken.select(rows.columns), labels)


def _contradictions(fraud: DataFrame, txns: DataFrame) -> tuple[list[DataFrame], list[DataFrame]]:
    """Reviewed values that differ from every value the feed has for the transaction.

    All three columns are compared together, as one row per transaction, column and value.
    """
    def long(df: DataFrame) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in AGREEMENT]
        return df.select("transaction_id", F.inline(F.array(*pairs)))

    reviewed = long(fraud).groupBy("transaction_id", "column", "value").agg(F.count("*").alias("n"))
    delivered = txns.join(fraud.select("transaction_id").distinct(), "transaction_id", "left_semi")
    known = long(delivered).where(F.col("value").isNotNull()).distinct()
    same = known.withColumn("same", F.lit(True))
    some = known.select("transaction_id", "column").distinct().withColumn("some", F.lit(True))
    values = durable(
        reviewed.join(same, ["transaction_id", "column", "value"], "left")
        .join(some, ["transaction_id", "column"], "left")
        .withColumn("failed", F.col("value").isNotNull() & F.col("same").isNull() & F.col("some").isNotNull())
        .select("transaction_id", "column", "value", "n", "failed")
    )
    summaries, aside = [], []
    for column in AGREEMENT:
        labels = _labels("fraud_txns", column, "txns")
        mine = values.where(F.col("column") == column)
        summaries.append(_summary(mine, labels))
        wrong = mine.where("failed").select("transaction_id", F.col("value").alias("_wrong"))
        rows = fraud.withColumn("_wrong", F.col(column).cast("string")).join(wrong, ["transaction_id", "_wrong"], "left_semi")
        aside.append(_set_aside(rows.select(fraud.columns), labels))
    return summaries, aside


def audit(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The outcome of every check, one row each, and the failing rows with the check they failed.

    Text is compared as stored. A row that fails several checks is set aside once for each.
    """
    links = [_broken_link(tables, *link) for link in LINKS]
    summaries, aside = _contradictions(tables["fraud_txns"], tables["txns"])
    return (
        reduce(DataFrame.unionByName, [s for s, _ in links] + summaries),
        reduce(DataFrame.unionByName, [a for _, a in links] + aside),
    )
