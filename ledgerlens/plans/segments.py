"""Segmentation, value-tier and customer-profile jobs with their reference SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import REPORT_AS_OF
from ledgerlens.operators import customers as cust
from ledgerlens.operators import segments as ops
from ledgerlens.session import dataset_output_dir
from ledgerlens.sources import BankTables
from ledgerlens.sources.sinks import replace_table

_FLAGS = """flags AS (SELECT c.customer_id,
    c.customer_id IN (SELECT customer_id FROM accounts WHERE customer_id IS NOT NULL) AS has_account,
    c.customer_id IN (SELECT customer_id FROM cards WHERE customer_id IS NOT NULL) AS has_card,
    c.customer_id IN (SELECT customer_id FROM loans WHERE customer_id IS NOT NULL) AS has_loan,
    c.customer_id IN (SELECT customer_id FROM support_calls WHERE customer_id IS NOT NULL) AS has_support
  FROM bank_customers c)"""

_TOTALS = """totals AS (SELECT customer_id, coalesce(sum(balance), 0)::DECIMAL(28,2) AS total_balance FROM accounts
    WHERE customer_id IS NOT NULL GROUP BY 1),
  q AS (SELECT quantile_cont(total_balance::DOUBLE, 0.5) AS p50, quantile_cont(total_balance::DOUBLE, 0.75) AS p75
        FROM totals),
  tiers AS (SELECT t.customer_id, t.total_balance,
    CASE WHEN t.total_balance::DOUBLE >= q.p75 THEN 'Platinum' WHEN t.total_balance::DOUBLE >= q.p50 THEN 'Gold'
         ELSE 'Silver' END AS tier, q.p50, q.p75 FROM totals t, q)"""


def _flags(t: BankTables) -> DataFrame:
    return ops.product_flags(t.customers, t.accounts, t.cards, t.loans, t.calls)


def product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flags(BankTables(spark, data_dir))


PRODUCT_FLAGS_SQL = f"WITH {_FLAGS} SELECT * FROM flags"


def product_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.product_adoption(_flags(BankTables(spark, data_dir)))


PRODUCT_ADOPTION_SQL = f"""WITH {_FLAGS}
SELECT 'Banking Account' AS product, count(*) FILTER (WHERE has_account) * 100.0 / count(*) AS adoption_rate FROM flags
UNION ALL SELECT 'Card Services', count(*) FILTER (WHERE has_card) * 100.0 / count(*) FROM flags
UNION ALL SELECT 'Loan Products', count(*) FILTER (WHERE has_loan) * 100.0 / count(*) FROM flags
UNION ALL SELECT 'Support Services', count(*) FILTER (WHERE has_support) * 100.0 / count(*) FROM flags"""


def product_combinations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.product_combinations(_flags(BankTables(spark, data_dir)), k)


PRODUCT_COMBINATIONS_SQL = f"""WITH {_FLAGS},
  c AS (SELECT has_account::INT * 1000 + has_card::INT * 100 + has_loan::INT * 10 + has_support::INT AS code,
    coalesce(nullif(concat_ws(' + ', CASE WHEN has_account THEN 'Account' END, CASE WHEN has_card THEN 'Card' END,
      CASE WHEN has_loan THEN 'Loan' END, CASE WHEN has_support THEN 'Support' END), ''), 'No Products') AS label
    FROM flags)
SELECT code::INTEGER AS code, label, count(*)::BIGINT AS customers FROM c GROUP BY 1, 2 ORDER BY 3 DESC, 1 LIMIT 10"""


def multi_product_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.multi_product_share(_flags(BankTables(spark, data_dir)))


MULTI_PRODUCT_SHARE_SQL = f"""WITH {_FLAGS}
SELECT count(*)::BIGINT AS customers,
  count(*) FILTER (WHERE has_account::INT + has_card::INT + has_loan::INT >= 2)::BIGINT AS multi_product,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE count(*) FILTER (WHERE has_account::INT + has_card::INT + has_loan::INT >= 2) * 100.0 / count(*) END AS multi_product_percent
FROM flags"""


def standardize_product_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.standardize_flags(_flags(BankTables(spark, data_dir)))


STANDARDIZE_PRODUCT_FLAGS_SQL = f"""WITH {_FLAGS},
  n AS (SELECT customer_id, has_account::DOUBLE AS a, has_card::DOUBLE AS c, has_loan::DOUBLE AS l,
               has_support::DOUBLE AS s FROM flags),
  p AS (SELECT count(*) FILTER (WHERE has_account)::DOUBLE / count(*) AS am,
               count(*) FILTER (WHERE has_card)::DOUBLE / count(*) AS cm,
               count(*) FILTER (WHERE has_loan)::DOUBLE / count(*) AS lm,
               count(*) FILTER (WHERE has_support)::DOUBLE / count(*) AS sm FROM flags),
  st AS (SELECT am, sqrt(am * (1.0 - am)) AS asd, cm, sqrt(cm * (1.0 - cm)) AS csd, lm, sqrt(lm * (1.0 - lm)) AS lsd,
                sm, sqrt(sm * (1.0 - sm)) AS ssd FROM p)
SELECT customer_id, CASE WHEN asd > 0 THEN (a - am) / asd ELSE 0.0 END AS z_account,
  CASE WHEN csd > 0 THEN (c - cm) / csd ELSE 0.0 END AS z_card,
  CASE WHEN lsd > 0 THEN (l - lm) / lsd ELSE 0.0 END AS z_loan,
  CASE WHEN ssd > 0 THEN (s - sm) / ssd ELSE 0.0 END AS z_support FROM n, st"""


def behavior_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.behavior_segments(_flags(BankTables(spark, data_dir)))


def behavior_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.behavior_segment_profile(_flags(BankTables(spark, data_dir)))


def value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.value_tiers(t.accounts, t.customers)


VALUE_TIERS_SQL = f"""WITH {_TOTALS}
SELECT tiers.customer_id, total_balance, tier, c.state FROM tiers LEFT JOIN bank_customers c USING (customer_id)"""


def value_tiers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.value_tiers_approx(BankTables(spark, data_dir).accounts)


def value_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.value_tier_summary(ops.holder_tiers(BankTables(spark, data_dir).accounts))


VALUE_TIER_SUMMARY_SQL = f"""WITH {_TOTALS}
SELECT tier, count(*)::BIGINT AS holders, sum(total_balance)::DECIMAL(28,2) AS total_balance,
  round_even(count(*) * 100.0 / (SELECT count(*) FROM tiers), 1)::DOUBLE AS holder_percent,
  CASE WHEN (SELECT sum(total_balance) FROM tiers) <> 0 THEN
    round_even(sum(total_balance)::DOUBLE * 100.0 / (SELECT sum(total_balance) FROM tiers)::DOUBLE, 1) END AS balance_percent
FROM tiers GROUP BY 1"""


def high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.high_value_customers(t.accounts, t.customers)


HIGH_VALUE_CUSTOMERS_SQL = f"""WITH {_TOTALS}
SELECT tiers.customer_id, total_balance, p75 AS threshold, c.name, c.state FROM tiers
LEFT JOIN bank_customers c USING (customer_id) WHERE total_balance::DOUBLE > p75"""


def high_value_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.high_value_kpis(BankTables(spark, data_dir).accounts)


HIGH_VALUE_KPIS_SQL = f"""WITH {_TOTALS},
  a AS (SELECT count(*) AS n, count(*) FILTER (WHERE total_balance::DOUBLE > p75) AS hv,
    coalesce(sum(CASE WHEN total_balance::DOUBLE > p75 THEN total_balance END), 0) AS hv_total,
    sum(total_balance) AS total FROM tiers)
SELECT hv::BIGINT AS high_value, CASE WHEN n > 0 THEN hv::DOUBLE / n END AS share_of_holders,
  CASE WHEN hv > 0 THEN hv_total::DOUBLE / hv END AS avg_high_value,
  CASE WHEN hv > 0 AND n > 0 AND total <> 0 THEN (hv_total::DOUBLE / hv) / (total::DOUBLE / n) - 1 END AS uplift,
  hv_total::DECIMAL(28,2) AS high_value_total,
  CASE WHEN total <> 0 THEN hv_total::DOUBLE / total::DOUBLE END AS balance_share FROM a"""


def customer_360(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Builds the customer profile table, replaces it on disk and returns the written table."""
    t = BankTables(spark, data_dir)
    profile = ops.customer_360(
        t.customers,
        cust.holder_last_activity(t.accounts, t.txns),
        cust.churn_band(F.col("last_transaction"), as_of),
        ops.product_holdings(t.accounts, t.cards, t.loans, t.calls),
        ops.holder_tiers(t.accounts),
    )
    return replace_table(profile, dataset_output_dir(spark, data_dir, "customer_360"))


CUSTOMER_360_SQL = f"""WITH {_FLAGS}, {_TOTALS},
  acct AS (SELECT account_id, max(transaction_date) AS t FROM txns
           WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY account_id),
  cust AS (SELECT a.customer_id, max(acct.t) AS t FROM accounts a JOIN acct USING (account_id)
           WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id)
SELECT c.customer_id, c.state, cust.t AS last_transaction,
  CASE WHEN cust.t IS NULL THEN 'Very High Risk' WHEN cust.t < TIMESTAMP '2024-01-01' THEN 'High Risk'
       WHEN cust.t < TIMESTAMP '2024-04-01' THEN 'Medium Risk' ELSE 'Low Risk' END AS churn_band,
  f.has_account, f.has_card, f.has_loan, f.has_support, tiers.total_balance, tiers.tier
FROM bank_customers c LEFT JOIN cust USING (customer_id) LEFT JOIN flags f USING (customer_id)
LEFT JOIN tiers USING (customer_id)"""
