"""Loading the bank tables and checking the links between them, with reference SQL for the counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators.audit import AGREEMENT, LINKS, audit
from ledgerlens.session import dataset_output_dir
from ledgerlens.sources import BANK_TABLES, BankTables, loader

#: Session options naming an operational database for accounts, cards, loans and calls.
JDBC_URL_CONF = "spark.ledgerlens.jdbc.url"
JDBC_USER_CONF = "spark.ledgerlens.jdbc.user"
JDBC_PASSWORD_CONF = "spark.ledgerlens.jdbc.password"


def load_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tables of ``data_dir`` (and the database, when one is configured)."""
    url = spark.conf.get(JDBC_URL_CONF, None)
    database = None
    if url:
        props = {
            "user": spark.conf.get(JDBC_USER_CONF, ""),
            "password": spark.conf.get(JDBC_PASSWORD_CONF, ""),
        }
        database = partial(loader.read_jdbc, spark, url, properties=props)
    counts = loader.load_bank_tables(spark, data_dir, dataset_output_dir(spark, data_dir, "loaded"), database)
    return counts.drop("source")


def _count(table: str, key: str, unparsed: str = "0") -> str:
    return f"""SELECT '{table}' AS "table", count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE {key} IS NULL)::BIGINT AS rows_rejected,
  (count(*) - count(*) FILTER (WHERE {key} IS NULL))::BIGINT AS rows_written, ({unparsed})::BIGINT AS unparsed_values FROM {table}"""


_JOIN_UNPARSED = """count(*) FILTER (WHERE join_date IS NOT NULL AND coalesce(try_strptime(trim(join_date), '%Y-%m-%d %H:%M:%S'),
  try_strptime(trim(join_date), '%Y-%m-%d')) IS NULL)"""
_RATE_UNPARSED = """count(*) FILTER (WHERE interest_rate IS NOT NULL AND (CASE WHEN regexp_full_match(
  translate(trim(interest_rate), ',٫', '..'), '([0-9]+\\.?[0-9]*|\\.[0-9]+)')
  THEN TRY_CAST(translate(trim(interest_rate), ',٫', '..') AS DECIMAL(9,4)) END) IS NULL)"""

LOAD_BANK_TABLES_SQL = "\nUNION ALL\n".join([
    _count("bank_customers", "customer_id", _JOIN_UNPARSED),
    _count("accounts", "account_id"),
    _count("txns", "transaction_id"),
    _count("fraud_txns", "transaction_id"),
    _count("cards", "card_id"),
    _count("loans", "loan_id", _RATE_UNPARSED),
    _count("support_calls", "call_id"),
    _count("chat_messages", "conv_id"),
    _count("geo_states", "state_name"),
])


def audit_bank_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break a link between the tables or contradict the feed, by check; they go to a quarantine table."""
    t = BankTables(spark, data_dir)
    checks, failing = audit({name: t.table(name) for name in BANK_TABLES})
    failing.write.mode("overwrite").partitionBy("table", "column").parquet(dataset_output_dir(spark, data_dir, "audit_quarantine"))
    return checks


def _check(table: str, column: str, target: str, fails: str) -> str:
    return f"""SELECT '{table}' AS "table", '{column}' AS "column", '{target}' AS target, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE {column} IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE {column} IS NOT NULL AND {fails})::BIGINT AS failed_rows,
  count(DISTINCT {column}) FILTER (WHERE {fails})::BIGINT AS failed_values FROM {table}"""


AUDIT_BANK_TABLES_SQL = "\nUNION ALL\n".join(
    [
        _check(table, column, target, f"{column} NOT IN (SELECT {key} FROM {target} WHERE {key} IS NOT NULL)")
        for table, column, target, key in LINKS
    ]
    + [
        _check("fraud_txns", c, "txns", f"""transaction_id IN (SELECT transaction_id FROM txns WHERE {c} IS NOT NULL)
    AND (transaction_id, {c}) NOT IN (SELECT (transaction_id, {c}) FROM txns WHERE {c} IS NOT NULL)""")
        for c in AGREEMENT
    ]
)
