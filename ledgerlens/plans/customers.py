"""Customer jobs: each reads the bank tables of ``data_dir`` and returns a lazy DataFrame.

The ``*_SQL`` constants state the same results in plain SQL over views named after the tables
(DuckDB dialect); the test suite checks each job against its statement.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import REPORT_AS_OF
from ledgerlens.functions.columns import shift_months
from ledgerlens.operators import customers as ops
from ledgerlens.sources import BankTables

# Join-date parsing shared by the statements below.
_JOINED = (
    "coalesce(try_strptime(trim(join_date), '%Y-%m-%d %H:%M:%S'), try_strptime(trim(join_date), '%Y-%m-%d'))"
)

_LAST_ACTIVITY = """
  acct AS (SELECT account_id, max(transaction_date) AS t FROM txns
           WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY account_id),
  cust AS (SELECT a.customer_id, max(acct.t) AS t FROM accounts a JOIN acct USING (account_id)
           WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id),
  last AS (SELECT c.customer_id, cust.t AS last_transaction FROM bank_customers c
           LEFT JOIN cust USING (customer_id))
"""

_BAND = """CASE WHEN last_transaction IS NULL THEN 'Very High Risk'
     WHEN last_transaction < TIMESTAMP '2024-01-01 00:00:00' THEN 'High Risk'
     WHEN last_transaction < TIMESTAMP '2024-04-01 00:00:00' THEN 'Medium Risk'
     ELSE 'Low Risk' END"""


def customer_last_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.customer_last_activity(t.customers, t.accounts, t.txns)


CUSTOMER_LAST_ACTIVITY_SQL = f"WITH {_LAST_ACTIVITY} SELECT customer_id, last_transaction FROM last"


def churn_risk_distribution(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.churn_risk_distribution(t.customers, t.accounts, t.txns, as_of)


CHURN_RISK_DISTRIBUTION_SQL = f"""WITH {_LAST_ACTIVITY}
SELECT {_BAND} AS risk_band, count(*)::BIGINT AS customers FROM last GROUP BY 1"""


def churn_risk_summary(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.churn_risk_summary(t.customers, t.accounts, t.txns, as_of)


CHURN_RISK_SUMMARY_SQL = f"""WITH {_LAST_ACTIVITY}
SELECT count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT CASE WHEN last_transaction IS NULL OR last_transaction < TIMESTAMP '2024-01-01'
                      THEN customer_id END)::BIGINT AS at_risk,
       CASE WHEN count(DISTINCT customer_id) = 0 THEN NULL ELSE
         count(DISTINCT CASE WHEN last_transaction IS NULL OR last_transaction < TIMESTAMP '2024-01-01'
                        THEN customer_id END)::DOUBLE / count(DISTINCT customer_id) END AS at_risk_share
FROM last"""


def top_churn_states(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, k: int = 10) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.top_churn_states(t.customers, t.accounts, t.txns, as_of, k)


TOP_CHURN_STATES_SQL = f"""WITH {_LAST_ACTIVITY}
SELECT c.state, count(*)::BIGINT AS at_risk_customers FROM last JOIN bank_customers c USING (customer_id)
WHERE ({_BAND}) IN ('High Risk', 'Very High Risk') AND c.state IS NOT NULL
GROUP BY c.state ORDER BY at_risk_customers DESC, c.state LIMIT 10"""


def customer_activity_kpis(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.customer_activity_kpis(t.customers, t.accounts, t.txns, as_of)


CUSTOMER_ACTIVITY_KPIS_SQL = """WITH
  tot AS (SELECT count(DISTINCT customer_id)::BIGINT AS total_customers FROM bank_customers),
  act AS (SELECT count(DISTINCT a.customer_id)::BIGINT AS active_customers FROM accounts a
          WHERE a.customer_id IS NOT NULL AND a.account_id IN (
            SELECT account_id FROM txns WHERE transaction_date >= TIMESTAMP '2024-01-01' AND account_id IS NOT NULL))
SELECT total_customers, active_customers, total_customers - active_customers AS inactive_customers,
       CASE WHEN total_customers = 0 THEN NULL ELSE active_customers::DOUBLE / total_customers END AS active_share,
       CASE WHEN total_customers = 0 THEN NULL
            ELSE (total_customers - active_customers)::DOUBLE / total_customers END AS inactive_share
FROM tot, act"""


def accounts_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.accounts_per_customer(BankTables(spark, data_dir).accounts)


ACCOUNTS_PER_CUSTOMER_SQL = """SELECT count(DISTINCT account_id)::BIGINT AS accounts,
  count(DISTINCT customer_id)::BIGINT AS holders,
  CASE WHEN count(DISTINCT customer_id) = 0 THEN NULL
       ELSE count(DISTINCT account_id)::DOUBLE / count(DISTINCT customer_id) END AS accounts_per_holder
FROM accounts"""


def avg_monthly_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.avg_monthly_new_customers(BankTables(spark, data_dir).customers)


AVG_MONTHLY_NEW_CUSTOMERS_SQL = f"""WITH m AS (
  SELECT date_trunc('month', {_JOINED}) AS month, count(*) AS joins FROM bank_customers
  WHERE {_JOINED} IS NOT NULL GROUP BY 1)
SELECT count(*)::BIGINT AS months, avg(joins)::DOUBLE AS avg_new_per_month FROM m"""


def customers_by_state(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.customers_by_state(BankTables(spark, data_dir).customers, k)


CUSTOMERS_BY_STATE_SQL = """WITH kept AS (SELECT state FROM bank_customers WHERE state IS NOT NULL AND state <> 'Army')
SELECT state, count(*)::BIGINT AS customers, count(*)::DOUBLE / (SELECT count(*) FROM kept) AS share
FROM kept GROUP BY state ORDER BY customers DESC, state LIMIT 10"""


def payments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.payments_by_state(t.txns, t.accounts, t.customers, t.regions)


PAYMENTS_BY_STATE_SQL = """WITH s AS (
  SELECT c.state, count(*) AS payments FROM txns x JOIN accounts a ON x.account_id = a.account_id
  JOIN bank_customers c ON a.customer_id = c.customer_id
  WHERE x.transaction_type = 'Payment' AND c.state IS NOT NULL GROUP BY c.state),
  m AS (SELECT max(payments) AS mx FROM s)
SELECT g.state_name, coalesce(s.payments, 0)::BIGINT AS payments,
       CASE WHEN m.mx > 0 THEN coalesce(s.payments, 0)::DOUBLE / m.mx ELSE 0.0 END AS relative
FROM geo_states g LEFT JOIN s ON s.state = g.state_name CROSS JOIN m"""


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.customer_growth(BankTables(spark, data_dir).customers)


CUSTOMER_GROWTH_SQL = f"""WITH m AS (
  SELECT strftime({_JOINED}, '%Y-%m') AS month, count(*) AS new_customers FROM bank_customers
  WHERE {_JOINED} IS NOT NULL GROUP BY 1)
SELECT month, new_customers::BIGINT AS new_customers,
       (sum(new_customers) OVER (ORDER BY month))::BIGINT AS cumulative_customers FROM m"""


def new_customers_by_day(spark: SparkSession, data_dir: str, year: int = 2024, month: int = 6) -> DataFrame:
    return ops.new_customers_by_day(BankTables(spark, data_dir).customers, year, month)


NEW_CUSTOMERS_BY_DAY_SQL = f"""WITH j AS (SELECT {_JOINED} AS d FROM bank_customers),
  m AS (SELECT d FROM j WHERE year(d) = 2024 AND month(d) = 6)
SELECT day(d)::INTEGER AS day, count(*)::BIGINT AS new_customers,
       (SELECT count(*) FROM m)::BIGINT AS month_total FROM m GROUP BY 1"""


def churn_band_transitions(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, months_back: int = 1
) -> DataFrame:
    """Customers moving between churn bands from the report ``months_back`` earlier to this one."""
    t = BankTables(spark, data_dir)
    return ops.churn_band_transitions(t.customers, t.accounts, t.txns, as_of, shift_months(as_of, -months_back))


CHURN_BAND_TRANSITIONS_SQL = """WITH
  acct AS (SELECT account_id, max(transaction_date) AS now_t,
                  max(CASE WHEN transaction_date <= TIMESTAMP '2024-06-01' THEN transaction_date END) AS then_t
           FROM txns WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY account_id),
  cust AS (SELECT a.customer_id, max(then_t) AS then_t, max(now_t) AS now_t FROM accounts a JOIN acct USING (account_id)
           WHERE a.customer_id IS NOT NULL GROUP BY a.customer_id),
  c AS (SELECT b.customer_id, cust.then_t, cust.now_t FROM bank_customers b LEFT JOIN cust USING (customer_id))
SELECT CASE WHEN then_t IS NULL THEN 'Very High Risk' WHEN then_t < TIMESTAMP '2023-12-01' THEN 'High Risk'
            WHEN then_t < TIMESTAMP '2024-03-01' THEN 'Medium Risk' ELSE 'Low Risk' END AS from_band,
       CASE WHEN now_t IS NULL THEN 'Very High Risk' WHEN now_t < TIMESTAMP '2024-01-01' THEN 'High Risk'
            WHEN now_t < TIMESTAMP '2024-04-01' THEN 'Medium Risk' ELSE 'Low Risk' END AS to_band,
       count(*)::BIGINT AS customers
FROM c GROUP BY 1, 2"""


def cohort_retention(spark: SparkSession, data_dir: str, first: date = date(2021, 1, 1), last: date = date(2024, 6, 1)) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.cohort_retention(t.customers, t.accounts, t.txns, first, last)


COHORT_RETENTION_SQL = """WITH
  j AS (SELECT DISTINCT customer_id, date_trunc('month', coalesce(try_strptime(trim(join_date), '%Y-%m-%d %H:%M:%S'),
          try_strptime(trim(join_date), '%Y-%m-%d')))::DATE AS cohort FROM bank_customers),
  s AS (SELECT cohort, count(*) AS customers FROM j WHERE cohort IS NOT NULL GROUP BY 1),
  m AS (SELECT unnest(generate_series(DATE '2021-01-01', DATE '2024-06-01', INTERVAL 1 MONTH))::DATE AS month),
  a AS (SELECT j.cohort, date_trunc('month', x.transaction_date)::DATE AS month, count(DISTINCT j.customer_id) AS active
        FROM txns x JOIN accounts c ON x.account_id = c.account_id JOIN j ON c.customer_id = j.customer_id GROUP BY 1, 2)
SELECT s.cohort, m.month, datediff('month', s.cohort, m.month)::INTEGER, s.customers::BIGINT, coalesce(a.active, 0)::BIGINT,
  coalesce(a.active, 0)::DOUBLE / s.customers
FROM s JOIN m ON m.month >= s.cohort LEFT JOIN a ON a.cohort = s.cohort AND a.month = m.month"""
