"""Account jobs with their reference SQL."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import REPORT_AS_OF
from ledgerlens.operators import accounts as acc
from ledgerlens.plans.fraud import histogram_sql
from ledgerlens.sources import BankTables

_ACCT_LAST = """acct AS (SELECT account_id, max(transaction_date) AS last_transaction FROM txns
           WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY account_id),
  d AS (SELECT a.*, acct.last_transaction,
          (acct.last_transaction IS NULL OR acct.last_transaction < TIMESTAMP '2024-01-01') AS dormant
        FROM accounts a LEFT JOIN acct USING (account_id))"""


def account_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.account_kpis(BankTables(spark, data_dir).accounts)


ACCOUNT_KPIS_SQL = """WITH m AS (SELECT customer_id, avg(balance::DOUBLE) AS m FROM accounts
  WHERE customer_id IS NOT NULL AND balance IS NOT NULL GROUP BY customer_id)
SELECT (SELECT count(DISTINCT account_id) FROM accounts)::BIGINT AS accounts,
       (SELECT coalesce(sum(balance), 0) FROM accounts)::DECIMAL(28,2) AS total_balance,
       (SELECT avg(m) FROM m) AS avg_customer_balance"""


def account_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.account_type_mix(BankTables(spark, data_dir).accounts)


ACCOUNT_TYPE_MIX_SQL = """WITH t AS (SELECT account_type, count(*) AS accounts, coalesce(sum(balance), 0) AS balance
  FROM accounts WHERE account_type IS NOT NULL GROUP BY account_type),
  s AS (SELECT sum(accounts) AS r, sum(balance) AS b,
    arg_min(account_type, (-accounts, account_type)) AS tc, arg_min(account_type, (-balance, account_type)) AS tb FROM t)
SELECT account_type, accounts::BIGINT, balance::DECIMAL(28,2), accounts::DOUBLE / r AS account_share,
       CASE WHEN b <> 0 THEN balance::DOUBLE / b::DOUBLE END AS balance_share,
       account_type = tc AS top_by_count, account_type = tb AS top_by_balance FROM t, s"""


def account_activity_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return acc.account_activity_segments(t.accounts, t.txns)


ACCOUNT_ACTIVITY_SEGMENTS_SQL = """WITH n AS (SELECT account_id, count(*) AS n FROM txns WHERE account_id IS NOT NULL GROUP BY 1),
  a AS (SELECT coalesce(n.n, 0) AS n FROM accounts LEFT JOIN n USING (account_id)),
  s AS (SELECT CASE WHEN n = 0 THEN 0 WHEN n <= 5 THEN 1 WHEN n <= 10 THEN 2 ELSE 3 END AS ordinal, count(*) AS c
        FROM a GROUP BY 1),
  dom(ordinal, segment) AS (VALUES (0, 'Inactive'), (1, 'Low Activity'), (2, 'Medium Activity'), (3, 'High Activity'))
SELECT dom.ordinal::INTEGER AS ordinal, dom.segment, coalesce(s.c, 0)::BIGINT AS accounts,
       CASE WHEN (SELECT count(*) FROM accounts) = 0 THEN NULL
            ELSE coalesce(s.c, 0)::DOUBLE / (SELECT count(*) FROM accounts) END AS share
FROM dom LEFT JOIN s USING (ordinal)"""


def most_active_accounts(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    t = BankTables(spark, data_dir)
    return acc.most_active_accounts(t.accounts, t.txns, k)


MOST_ACTIVE_ACCOUNTS_SQL = """WITH n AS (SELECT account_id, count(*) AS n FROM txns WHERE account_id IS NOT NULL GROUP BY 1)
SELECT a.account_id, a.account_type, a.balance, coalesce(n.n, 0)::BIGINT AS transactions
FROM accounts a LEFT JOIN n USING (account_id) ORDER BY transactions DESC, account_id LIMIT 5"""


def dormancy_summary(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return acc.dormancy_summary(t.accounts, t.txns, as_of)


DORMANCY_SUMMARY_SQL = f"""WITH {_ACCT_LAST}
SELECT count(DISTINCT CASE WHEN dormant THEN account_id END)::BIGINT AS dormant_accounts,
       coalesce(sum(CASE WHEN dormant THEN balance END), 0)::DECIMAL(28,2) AS dormant_balance,
       CASE WHEN count(DISTINCT account_id) = 0 THEN NULL ELSE
         count(DISTINCT CASE WHEN dormant THEN account_id END)::DOUBLE / count(DISTINCT account_id) END AS dormant_share,
       CASE WHEN sum(balance) <> 0 THEN coalesce(sum(CASE WHEN dormant THEN balance END), 0)::DOUBLE
            / sum(balance)::DOUBLE END AS balance_share
FROM d"""


def dormancy_by_type(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    t = BankTables(spark, data_dir)
    return acc.dormancy_by_type(t.accounts, t.txns, as_of)


DORMANCY_BY_TYPE_SQL = f"""WITH {_ACCT_LAST}
SELECT account_type, count(*) FILTER (WHERE dormant)::BIGINT AS dormant_accounts, count(*)::BIGINT AS total_accounts,
       count(*) FILTER (WHERE dormant)::DOUBLE / count(*) AS dormancy_rate
FROM d WHERE account_type IS NOT NULL GROUP BY account_type HAVING count(*) FILTER (WHERE dormant) > 0"""


def top_dormant_accounts(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, k: int = 10) -> DataFrame:
    t = BankTables(spark, data_dir)
    return acc.top_dormant_accounts(t.accounts, t.txns, as_of, k)


TOP_DORMANT_ACCOUNTS_SQL = f"""WITH {_ACCT_LAST}
SELECT account_id, customer_id, account_type, balance, last_transaction FROM d
WHERE dormant AND balance IS NOT NULL ORDER BY balance DESC, account_id LIMIT 10"""


def balance_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return acc.balance_histogram(BankTables(spark, data_dir).accounts, bins)


BALANCE_HISTOGRAM_SQL = histogram_sql("SELECT balance::DOUBLE AS v FROM accounts WHERE balance IS NOT NULL", 20, "accounts")
