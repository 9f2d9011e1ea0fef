"""Profiling jobs over any table, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import profiling as ops
from ledgerlens.sources.uploads import open_table


def table_overview(spark: SparkSession, data_dir: str, table: str = "fraud_txns") -> DataFrame:
    return ops.table_overview(open_table(spark, data_dir, table))


TABLE_OVERVIEW_SQL = """SELECT count(*)::BIGINT AS row_count, 7 AS column_count,
  ['transaction_id', 'customer_id', 'state', 'transaction_date', 'transaction_type', 'amount', 'fraud'] AS column_names
FROM fraud_txns"""


def profile_columns(spark: SparkSession, data_dir: str, table: str = "fraud_txns") -> DataFrame:
    return ops.profile_columns(open_table(spark, data_dir, table))


def _numeric_profile(col: str, dtype: str) -> str:
    return f"""SELECT '{col}' AS "column", '{dtype}' AS data_type, count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS missing,
  count(*) FILTER (WHERE {col} IS NULL)::DOUBLE / count(*) AS missing_share, count(DISTINCT {col})::BIGINT AS distinct,
  count(*) FILTER (WHERE {col} = 0)::BIGINT AS zeros, avg({col}::DOUBLE) AS mean, stddev_samp({col}::DOUBLE) AS stddev,
  quantile_cont({col}::DOUBLE, 0.25) AS p25, quantile_cont({col}::DOUBLE, 0.5) AS p50,
  quantile_cont({col}::DOUBLE, 0.75) AS p75, min({col})::VARCHAR AS min_value, max({col})::VARCHAR AS max_value,
  NULL::INTEGER AS min_length, NULL::INTEGER AS max_length FROM fraud_txns"""


def _other_profile(col: str, dtype: str, text: bool) -> str:
    lengths = f"min(length({col}))::INTEGER, max(length({col}))::INTEGER" if text else "NULL::INTEGER, NULL::INTEGER"
    return f"""SELECT '{col}', '{dtype}', count(*) FILTER (WHERE {col} IS NULL)::BIGINT, count(*) FILTER (WHERE {col} IS NULL)::DOUBLE / count(*),
  count(DISTINCT {col})::BIGINT, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
  min({col})::VARCHAR, max({col})::VARCHAR, {lengths} FROM fraud_txns"""


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join([
    _numeric_profile("transaction_id", "bigint"),
    _numeric_profile("customer_id", "bigint"),
    _other_profile("state", "string", True),
    _other_profile("transaction_date", "timestamp_ntz", False),
    _other_profile("transaction_type", "string", True),
    _numeric_profile("amount", "decimal(18,2)"),
    _numeric_profile("fraud", "int"),
])


def profile_values(spark: SparkSession, data_dir: str, table: str = "fraud_txns", k: int = 5) -> DataFrame:
    return ops.profile_values(open_table(spark, data_dir, table), k)


_FRAUD_COLUMNS = ("transaction_id", "customer_id", "state", "transaction_date", "transaction_type", "amount", "fraud")

PROFILE_VALUES_SQL = """WITH l AS (""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c}::VARCHAR AS value FROM fraud_txns" for c in _FRAUD_COLUMNS
) + """),
  c AS (SELECT "column", value, count(*) AS rows FROM l WHERE value IS NOT NULL GROUP BY 1, 2),
  r AS (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS rank FROM c),
  d AS (SELECT (SELECT count(*) FROM fraud_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM fraud_txns)) AS dup)
SELECT "column", rank::INTEGER, value, rows::BIGINT, dup::BIGINT AS duplicate_rows FROM r, d WHERE rank <= 5"""


def profile_correlations(spark: SparkSession, data_dir: str, table: str = "fraud_txns") -> DataFrame:
    return ops.profile_correlations(open_table(spark, data_dir, table))


_NUMERIC = ("transaction_id", "customer_id", "amount", "fraud")

PROFILE_CORRELATIONS_SQL = "\nUNION ALL\n".join(
    [
        # Taken from the least value first, since ids are too large for the engine's running moments.
        f"SELECT 'value' AS kind, '{a}' AS col_a, '{b}' AS col_b, "
        f"corr(({a} - (SELECT min({a}) FROM fraud_txns))::DOUBLE, ({b} - (SELECT min({b}) FROM fraud_txns))::DOUBLE) AS corr FROM fraud_txns"
        for i, a in enumerate(_NUMERIC) for b in _NUMERIC[i + 1:]
    ]
    + [
        f"SELECT 'missing', '{a}', '{b}', corr(({a} IS NULL)::INT::DOUBLE, ({b} IS NULL)::INT::DOUBLE) FROM fraud_txns"
        for i, a in enumerate(_FRAUD_COLUMNS) for b in _FRAUD_COLUMNS[i + 1:]
    ]
)


def profile_histograms(spark: SparkSession, data_dir: str, table: str = "orders", bins: int = 20) -> DataFrame:
    return ops.profile_histograms(open_table(spark, data_dir, table), bins)
