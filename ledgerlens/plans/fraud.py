"""Fraud-export jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import cases
from ledgerlens.operators import fraud as ops
from ledgerlens.sources import BankTables


def histogram_sql(values: str, bins: int, count_name: str) -> str:
    """Equal-width histogram over the single column ``v`` produced by ``values``."""
    w = f"((hi - lo) / {float(bins)})"
    return f"""WITH v AS ({values}),
  b AS (SELECT min(v) AS lo, max(v) AS hi FROM v HAVING count(*) > 0),
  c AS (SELECT CASE WHEN hi = lo THEN 1 ELSE greatest(1, least({bins}, near + (v >= lo + near * {w})::INTEGER
          - (v < lo + (near - 1) * {w})::INTEGER)) END AS bin,
               count(*) AS n
        FROM (SELECT v, lo, hi, floor((v - lo) / nullif({w}, 0))::INTEGER + 1 AS near FROM v, b) GROUP BY 1),
  d AS (SELECT range AS bin FROM range(1, {bins + 1}))
SELECT d.bin::INTEGER AS bin, lo + (d.bin - 1) * {w} AS lower, lo + d.bin * {w} AS upper,
       coalesce(c.n, 0)::BIGINT AS {count_name}
FROM d CROSS JOIN b LEFT JOIN c ON c.bin = d.bin"""


def fraud_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_kpis(BankTables(spark, data_dir).fraud)


FRAUD_KPIS_SQL = """SELECT count(*) FILTER (WHERE fraud = -1)::BIGINT AS fraud_rows,
  (count(*) - count(*) FILTER (WHERE fraud = -1))::BIGINT AS legitimate_rows, count(*)::BIGINT AS total_rows,
  CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE fraud = -1)::DOUBLE / count(*) END AS fraud_share,
  coalesce(sum(CASE WHEN fraud = -1 THEN amount END), 0)::DECIMAL(28,2) AS fraud_amount
FROM fraud_txns"""


def fraud_by_type(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    return ops.fraud_by_type(BankTables(spark, data_dir).fraud, k)


FRAUD_BY_TYPE_SQL = """SELECT transaction_type, count(*)::BIGINT AS fraud_rows FROM fraud_txns
WHERE fraud = -1 AND transaction_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"""


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_by_hour(BankTables(spark, data_dir).fraud)


FRAUD_BY_HOUR_SQL = """SELECT hour(transaction_date)::INTEGER AS hour, count(*)::BIGINT AS fraud_rows FROM fraud_txns
WHERE fraud = -1 AND transaction_date IS NOT NULL GROUP BY 1"""


def fraud_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_by_weekday(BankTables(spark, data_dir).fraud)


FRAUD_BY_WEEKDAY_SQL = """SELECT (isodow(transaction_date) - 1)::INTEGER AS weekday, dayname(transaction_date) AS day_name,
  count(*)::BIGINT AS fraud_rows FROM fraud_txns WHERE fraud = -1 AND transaction_date IS NOT NULL GROUP BY 1, 2"""


def fraud_amount_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return ops.fraud_amount_histogram(BankTables(spark, data_dir).fraud, bins)


FRAUD_AMOUNT_HISTOGRAM_SQL = histogram_sql(
    "SELECT amount::DOUBLE AS v FROM fraud_txns WHERE fraud = -1 AND amount IS NOT NULL", 20, "rows"
)


def fraud_amount_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_amount_comparison(BankTables(spark, data_dir).fraud)


FRAUD_AMOUNT_COMPARISON_SQL = """SELECT 'Fraudulent' AS label, avg(CASE WHEN fraud = -1 THEN amount END)::DOUBLE AS avg_amount
FROM fraud_txns UNION ALL
SELECT 'Legitimate', avg(CASE WHEN fraud IS DISTINCT FROM -1 THEN amount END)::DOUBLE FROM fraud_txns"""


def fraud_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_by_state(BankTables(spark, data_dir).fraud)


FRAUD_BY_STATE_SQL = """SELECT state, count(*)::BIGINT AS fraud_rows FROM fraud_txns
WHERE fraud = -1 AND state IS NOT NULL GROUP BY 1"""


def fraud_masked_sample(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ops.fraud_masked_sample(BankTables(spark, data_dir).fraud, n)


FRAUD_MASKED_SAMPLE_SQL = """SELECT transaction_id,
  CASE WHEN customer_id IS NULL THEN NULL
       ELSE left(customer_id::VARCHAR, 3) || '***' || right(customer_id::VARCHAR, 2) END AS masked_customer,
  transaction_date, transaction_type, amount, state
FROM fraud_txns WHERE fraud = -1 ORDER BY transaction_id LIMIT 10"""


def fraud_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_search(BankTables(spark, data_dir).fraud)


FRAUD_SEARCH_SQL = """SELECT transaction_id, customer_id, transaction_date, transaction_type, amount, state
FROM fraud_txns WHERE fraud = -1 AND amount BETWEEN 5000.00 AND 50000.00
  AND transaction_type IN ('Transfer', 'Payment')"""


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.fraud_rate_by_type(BankTables(spark, data_dir).fraud)


FRAUD_RATE_BY_TYPE_SQL = """SELECT transaction_type, count(*)::BIGINT AS reviewed_rows,
  count(*) FILTER (WHERE fraud = -1)::BIGINT AS fraud_rows,
  (count(*) FILTER (WHERE fraud = -1))::DOUBLE / count(*) AS fraud_rate
FROM fraud_txns WHERE transaction_type IS NOT NULL GROUP BY 1"""


def fraud_case_files(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """For every transaction found fraudulent, what else happened on its account ``days`` before and after."""
    t = BankTables(spark, data_dir)
    return cases.fraud_case_files(t.fraud, t.txns, days)


FRAUD_CASE_FILES_SQL = """WITH f AS (SELECT DISTINCT transaction_id FROM fraud_txns WHERE fraud = -1),
  t AS (SELECT transaction_id, arg_max(account_id, ingested_at) FILTER (WHERE account_id IS NOT NULL) AS account_id,
          arg_max(transaction_date, ingested_at) FILTER (WHERE transaction_date IS NOT NULL) AS transaction_date,
          arg_max(amount, ingested_at) FILTER (WHERE amount IS NOT NULL) AS amount,
          transaction_id IN (SELECT transaction_id FROM f) AS is_fraud FROM txns GROUP BY transaction_id),
  c AS (SELECT f.transaction_id, t.account_id, t.transaction_date, t.amount FROM f LEFT JOIN t USING (transaction_id)),
  r AS (SELECT c.transaction_id, o.transaction_date <= c.transaction_date AS earlier, o.amount, o.is_fraud
        FROM c JOIN t o ON o.account_id = c.account_id AND o.transaction_id <> c.transaction_id
          AND o.transaction_date BETWEEN c.transaction_date - INTERVAL 7 DAY AND c.transaction_date + INTERVAL 7 DAY)
SELECT c.*, count(*) FILTER (WHERE earlier)::BIGINT AS transactions_before,
  coalesce(sum(r.amount) FILTER (WHERE earlier), 0)::DECIMAL(28,2) AS amount_before,
  count(*) FILTER (WHERE earlier AND is_fraud)::BIGINT AS frauds_before,
  count(*) FILTER (WHERE NOT earlier)::BIGINT AS transactions_after,
  coalesce(sum(r.amount) FILTER (WHERE NOT earlier), 0)::DECIMAL(28,2) AS amount_after,
  count(*) FILTER (WHERE NOT earlier AND is_fraud)::BIGINT AS frauds_after
FROM c LEFT JOIN r USING (transaction_id) GROUP BY ALL"""
