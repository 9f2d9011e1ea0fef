"""Transaction jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import transactions as tx
from ledgerlens.operators.consolidation import take_in
from ledgerlens.session import dataset_output_dir
from ledgerlens.sources import BankTables


def transaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.transaction_kpis(BankTables(spark, data_dir).txns)


TRANSACTION_KPIS_SQL = """SELECT count(DISTINCT transaction_id)::BIGINT AS transactions, avg(amount)::DOUBLE AS avg_amount
FROM txns"""


def transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.transactions_by_type(BankTables(spark, data_dir).txns)


TRANSACTIONS_BY_TYPE_SQL = """SELECT transaction_type, count(*)::BIGINT AS transactions FROM txns
WHERE transaction_type IS NOT NULL GROUP BY 1"""


def transactions_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return tx.transactions_by_season(BankTables(spark, data_dir).txns)


TRANSACTIONS_BY_SEASON_SQL = """SELECT season, count(*)::BIGINT AS transactions FROM txns
WHERE season IS NOT NULL GROUP BY 1"""


def transactions_by_month(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    return tx.transactions_by_month(BankTables(spark, data_dir).txns, year)


TRANSACTIONS_BY_MONTH_SQL = """WITH y AS (SELECT transaction_date AS d FROM txns WHERE year(transaction_date) = 2023)
SELECT month(d)::INTEGER AS month, monthname(d) AS month_name, count(*)::BIGINT AS transactions,
       (SELECT count(*) FROM y)::BIGINT AS year_total FROM y GROUP BY 1, 2 ORDER BY 1"""


def transactions_by_day(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 6) -> DataFrame:
    return tx.transactions_by_day(BankTables(spark, data_dir).txns, year, month)


TRANSACTIONS_BY_DAY_SQL = """WITH m AS (SELECT transaction_date AS d FROM txns
  WHERE year(transaction_date) = 2024 AND month(transaction_date) = 6)
SELECT day(d)::INTEGER AS day, count(*)::BIGINT AS transactions, (SELECT count(*) FROM m)::BIGINT AS month_total
FROM m GROUP BY 1"""


def transaction_heatmap(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    return tx.transaction_heatmap(BankTables(spark, data_dir).txns, year)


TRANSACTION_HEATMAP_SQL = """SELECT month(transaction_date)::INTEGER AS month, day(transaction_date)::INTEGER AS day,
       count(*)::BIGINT AS transactions FROM txns WHERE year(transaction_date) = 2023 GROUP BY 1, 2"""


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return tx.enrich_transactions(t.txns, t.accounts, t.customers)


ENRICH_TRANSACTIONS_SQL = """SELECT x.transaction_id, x.account_id, x.transaction_date, x.amount, x.transaction_type,
       a.customer_id, c.state
FROM txns x LEFT JOIN accounts a ON x.account_id = a.account_id
LEFT JOIN bank_customers c ON a.customer_id = c.customer_id"""


def consolidate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One complete, current row per transaction; the table is kept, and each run merges the feed into it."""
    return take_in(BankTables(spark, data_dir).txns, dataset_output_dir(spark, data_dir, "transactions"))


def latest_sql(field: str) -> str:
    """The latest non-null value of a transaction's field."""
    return f"arg_max({field}, ingested_at) FILTER (WHERE {field} IS NOT NULL) AS {field}"


CONSOLIDATE_TRANSACTIONS_SQL = f"""SELECT transaction_id, {latest_sql("account_id")}, {latest_sql("transaction_date")},
  {latest_sql("amount")}, {latest_sql("transaction_type")}, {latest_sql("season")},
  count(DISTINCT ingested_at)::BIGINT AS deliveries, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM txns GROUP BY transaction_id"""
