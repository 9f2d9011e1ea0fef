"""The daily report, delivered to the outbox, and its figures for past days."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import REPORT_AS_OF
from ledgerlens.functions.columns import date_lit
from ledgerlens.operators import reports as ops
from ledgerlens.operators.history import daily_history
from ledgerlens.session import dataset_output_dir, durable, path_exists
from ledgerlens.sources import BankTables
from ledgerlens.sources.outbox import replace_day
from ledgerlens.sources.sinks import replace_table


def daily_report(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """The report for ``as_of``; its outbox partition is replaced, so reruns keep one row per day."""
    t = BankTables(spark, data_dir)
    report = durable(ops.daily_report(t.customers, t.accounts, t.txns, as_of))
    replace_day(report, dataset_output_dir(spark, data_dir, "outbox", "daily_report"), "report_date")
    return report


DAILY_REPORT_FIGURES_SQL = """WITH
  acct AS (SELECT account_id, max(transaction_date) AS t FROM txns
           WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY account_id),
  cust AS (SELECT a.customer_id, max(acct.t) AS t FROM accounts a JOIN acct USING (account_id)
           WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id),
  last AS (SELECT c.customer_id, cust.t FROM bank_customers c LEFT JOIN cust USING (customer_id)),
  p AS (SELECT count(DISTINCT customer_id) AS total_customers,
    count(*) FILTER (WHERE coalesce(try_strptime(trim(join_date), '%Y-%m-%d %H:%M:%S'),
                      try_strptime(trim(join_date), '%Y-%m-%d'))::DATE = DATE '2024-07-01') AS new_today
    FROM bank_customers),
  r AS (SELECT count(DISTINCT CASE WHEN t IS NULL OR t < TIMESTAMP '2024-01-01' THEN customer_id END) AS at_risk FROM last),
  m AS (SELECT coalesce(sum(balance), 0)::DECIMAL(28,2) AS total_balance, sum(balance)::DOUBLE / count(balance) AS avg_balance
        FROM accounts),
  x AS (SELECT count(*) AS recent_transactions FROM txns WHERE transaction_date >= TIMESTAMP '2024-06-30')
SELECT DATE '2024-07-01' AS report_date, total_customers::BIGINT, new_today::BIGINT, at_risk::BIGINT,
  CASE WHEN total_customers = 0 THEN NULL ELSE at_risk::DOUBLE / total_customers END AS at_risk_share,
  total_balance, avg_balance, recent_transactions::BIGINT
FROM p, r, m, x"""


def daily_report_backfill(
    spark: SparkSession, data_dir: str, first: date = date(2021, 7, 1), last: date = date(2024, 7, 1)
) -> DataFrame:
    """The report's customer and transaction figures for every day from ``first`` to ``last``.

    They replace those days in the kept history, which holds one row per day; other days stay.
    """
    t = BankTables(spark, data_dir)
    days = daily_history(t.customers, t.accounts, t.txns, first, last)
    path = dataset_output_dir(spark, data_dir, "report_history")
    history = days
    if path_exists(spark, path):
        others = spark.read.parquet(path).where(~F.col("report_date").between(date_lit(first), date_lit(last)))
        history = days.unionByName(others)
    kept = replace_table(durable(history).coalesce(1), path)
    return kept.where(F.col("report_date").between(date_lit(first), date_lit(last)))


DAILY_REPORT_BACKFILL_SQL = """WITH
  d AS (SELECT range AS t, range::DATE AS day FROM range(TIMESTAMP '2021-07-01', TIMESTAMP '2024-07-02', INTERVAL 1 DAY)),
  j AS (SELECT customer_id, coalesce(try_strptime(trim(join_date), '%Y-%m-%d %H:%M:%S'),
                                     try_strptime(trim(join_date), '%Y-%m-%d'))::DATE AS joined FROM bank_customers),
  x AS (SELECT DISTINCT a.customer_id, t.transaction_date AS at FROM txns t JOIN accounts a USING (account_id)
        WHERE t.transaction_date IS NOT NULL AND a.customer_id IN (SELECT customer_id FROM j)),
  m AS (SELECT d.day, count(DISTINCT customer_id) AS total, count(DISTINCT customer_id) FILTER (WHERE joined = d.day) AS new
        FROM d LEFT JOIN j ON joined IS NULL OR joined <= d.day GROUP BY 1),
  a AS (SELECT d.day, count(DISTINCT x.customer_id) AS active FROM d JOIN x ON x.at BETWEEN d.t - INTERVAL 6 MONTH AND d.t
        JOIN j ON j.customer_id = x.customer_id AND (joined IS NULL OR joined <= d.day) GROUP BY 1),
  r AS (SELECT d.day, count(*) AS recent FROM d JOIN txns ON transaction_date BETWEEN d.t - INTERVAL 1 DAY AND d.t GROUP BY 1)
SELECT m.day AS report_date, total::BIGINT AS total_customers, new::BIGINT AS new_today,
  (total - coalesce(active, 0))::BIGINT AS at_risk,
  CASE WHEN total > 0 THEN (total - coalesce(active, 0))::DOUBLE / total END AS at_risk_share,
  coalesce(recent, 0)::BIGINT AS recent_transactions
FROM m LEFT JOIN a USING (day) LEFT JOIN r USING (day)"""
