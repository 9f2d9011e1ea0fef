"""Card jobs with their reference SQL."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import REPORT_AS_OF
from ledgerlens.operators import cards as ops
from ledgerlens.sources import BankTables

_STATUS = "CASE WHEN expiration_date > TIMESTAMP '2024-07-01' THEN 'Active' ELSE 'Expired' END"


def card_kpis(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return ops.card_kpis(BankTables(spark, data_dir).cards, as_of)


CARD_KPIS_SQL = """SELECT count(DISTINCT card_id)::BIGINT AS cards, count(DISTINCT customer_id)::BIGINT AS holders,
  CASE WHEN count(DISTINCT customer_id) = 0 THEN NULL
       ELSE count(DISTINCT card_id)::DOUBLE / count(DISTINCT customer_id) END AS cards_per_holder,
  count(*) FILTER (WHERE expiration_date > TIMESTAMP '2024-07-01' AND expiration_date <= TIMESTAMP '2024-09-29')::BIGINT AS expiring_90d,
  CASE WHEN count(DISTINCT card_id) = 0 THEN 0.0
       ELSE count(*) FILTER (WHERE expiration_date > TIMESTAMP '2024-07-01') * 100.0 / count(DISTINCT card_id) END AS active_percent
FROM cards"""


def cards_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cards_by_type(BankTables(spark, data_dir).cards)


CARDS_BY_TYPE_SQL = """WITH t AS (SELECT card_type, count(*) AS cards FROM cards WHERE card_type IS NOT NULL GROUP BY 1)
SELECT card_type, cards::BIGINT, cards::DOUBLE / (SELECT count(DISTINCT card_id) FROM cards) AS share,
  card_type = (SELECT arg_min(card_type, (-cards, card_type)) FROM t) AS is_top FROM t"""


def card_issuance_trend(
    spark: SparkSession, data_dir: str, start: date = date(2023, 1, 1), end: date = date(2023, 12, 31)
) -> DataFrame:
    return ops.card_issuance_trend(BankTables(spark, data_dir).cards, start, end)


CARD_ISSUANCE_TREND_SQL = """SELECT date_trunc('month', issued_date)::DATE AS month, card_type, count(*)::BIGINT AS cards
FROM cards WHERE issued_date >= TIMESTAMP '2023-01-01' AND issued_date < TIMESTAMP '2024-01-01'
  AND card_type IS NOT NULL GROUP BY 1, 2"""


def card_status(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return ops.card_status(BankTables(spark, data_dir).cards, as_of)


CARD_STATUS_SQL = f"""SELECT {_STATUS} AS status, count(*)::BIGINT AS cards,
  round_even(count(*) * 100.0 / (SELECT count(*) FROM cards), 1)::DOUBLE AS percent FROM cards GROUP BY 1"""


def card_status_by_type(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return ops.card_status_by_type(BankTables(spark, data_dir).cards, as_of)


CARD_STATUS_BY_TYPE_SQL = f"""SELECT card_type, {_STATUS} AS status, count(*)::BIGINT AS cards FROM cards
WHERE card_type IS NOT NULL GROUP BY 1, 2"""


def card_holdings_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.card_holdings_by_type(BankTables(spark, data_dir).cards)


CARD_HOLDINGS_BY_TYPE_SQL = """WITH h AS (SELECT customer_id, card_type, count(*) AS n FROM cards
  WHERE customer_id IS NOT NULL AND card_type IS NOT NULL GROUP BY 1, 2)
SELECT card_type, count(*)::BIGINT AS holders, round_even(avg(n), 2)::DOUBLE AS avg_cards FROM h GROUP BY 1"""


def card_expiry_buckets(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return ops.card_expiry_buckets(BankTables(spark, data_dir).cards, as_of)


CARD_EXPIRY_BUCKETS_SQL = """WITH a AS (SELECT date_diff('day', DATE '2024-07-01', expiration_date::DATE) AS d FROM cards
  WHERE expiration_date > TIMESTAMP '2024-07-01'),
  b AS (SELECT CASE WHEN d > 0 AND d <= 30 THEN 1 WHEN d > 30 AND d <= 90 THEN 2 WHEN d > 90 AND d <= 180 THEN 3
                    WHEN d > 180 AND d <= 365 THEN 4 WHEN d > 365 THEN 5 END AS ordinal FROM a),
  dom(ordinal, bucket) AS (VALUES (1, '< 30 days'), (2, '30-90 days'), (3, '90-180 days'), (4, '180-365 days'),
                                  (5, '> 365 days'))
SELECT dom.ordinal::INTEGER AS ordinal, dom.bucket, count(b.ordinal)::BIGINT AS cards
FROM dom LEFT JOIN b ON b.ordinal = dom.ordinal GROUP BY 1, 2"""


def cards_per_customer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cards_per_customer_distribution(BankTables(spark, data_dir).cards)


CARDS_PER_CUSTOMER_DISTRIBUTION_SQL = """WITH c AS (SELECT customer_id, count(*) AS n FROM cards
  WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT n::BIGINT AS cards_held, count(*)::BIGINT AS customers FROM c GROUP BY 1"""


def recently_expired_cards(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return ops.recently_expired_cards(BankTables(spark, data_dir).cards, as_of)


RECENTLY_EXPIRED_CARDS_SQL = """WITH e AS (SELECT * FROM cards
  WHERE expiration_date BETWEEN TIMESTAMP '2024-06-01' AND TIMESTAMP '2024-07-01')
SELECT card_type, count(*)::BIGINT AS cards, (SELECT count(*) FROM e)::BIGINT AS total_expired FROM e
WHERE card_type IS NOT NULL GROUP BY 1"""
