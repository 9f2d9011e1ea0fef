"""Ad-hoc chart aggregates over any table: the data behind bar, pie and line charts.

A chart request names a table, a category column ``x`` and optionally a measure ``y``. Each
aggregate is a single ``groupBy`` over the named columns, so only those columns are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import exact_mean


def named(column: str) -> F.Column:
    """A column by its plain name, which may hold dots and quotes."""
    return F.col("`" + column.replace("`", "``") + "`")


def measure_sum(df: DataFrame, y: str) -> F.Column:
    """Sum of ``y`` with 0 for no values; decimals widen by ten digits as Spark's ``sum`` does."""
    dtype = df.schema[y].dataType
    total = F.sum(named(y))
    if isinstance(dtype, T.DecimalType):
        return F.coalesce(total, F.lit(0)).cast(T.DecimalType(min(38, dtype.precision + 10), dtype.scale))
    return F.coalesce(total, F.lit(0))


def adhoc_frequency(df: DataFrame, x: str) -> DataFrame:
    """Rows per stored value of ``x`` (nulls dropped), value as text."""
    return df.where(named(x).isNotNull()).groupBy(named(x).cast("string").alias("value")).agg(
        F.count("*").alias("rows")
    )


def adhoc_measure(df: DataFrame, x: str, y: str) -> DataFrame:
    """Per value of ``x``: non-null ``y`` count (bar chart) and ``y`` sum (pie chart)."""
    return df.where(named(x).isNotNull()).groupBy(named(x).cast("string").alias("value")).agg(
        F.count(named(y)).alias("y_count"), measure_sum(df, y).alias("y_sum")
    )


def adhoc_series(df: DataFrame, x: str, y: str | None) -> DataFrame:
    """Line series: rows and ``y`` sum per calendar day of a date ``x``, else per value of ``x``.

    Non-date columns are grouped by their own value and never coerced to dates. Rows are in
    ascending order of the underlying value. Without a measure ``y_sum`` is null.
    """
    dtype = df.schema[x].dataType
    is_date = isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType))
    key = F.to_date(named(x)) if is_date else named(x)
    grouped = df.where(named(x).isNotNull()).groupBy(key.alias("_k")).agg(
        F.count("*").alias("rows"), (measure_sum(df, y) if y else F.lit(None).cast("double")).alias("y_sum")
    )
    text = F.date_format("_k", "yyyy-MM-dd") if is_date else F.col("_k").cast("string")
    return grouped.orderBy("_k").select(text.alias("x_value"), "rows", "y_sum")


def portfolio_summary(customers: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """Customers, accounts and transactions (distinct ids) and the plain mean balance."""
    c = customers.agg(F.count_distinct("customer_id").alias("customers"))
    a = accounts.agg(F.count_distinct("account_id").alias("accounts"), exact_mean("balance").alias("avg_balance"))
    t = txns.agg(F.count_distinct("transaction_id").alias("transactions"))
    return c.crossJoin(a).crossJoin(t).select("customers", "accounts", "transactions", "avg_balance")
