"""Support-call jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import support as ops
from ledgerlens.plans.fraud import histogram_sql
from ledgerlens.sources import BankTables

_SEL = "(SELECT * FROM support_calls WHERE call_date IS NOT NULL)"


def call_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.call_calendar(BankTables(spark, data_dir).calls)


CALL_CALENDAR_SQL = """SELECT call_id, customer_id, call_date, issue_type, year(call_date)::INTEGER AS year,
  month(call_date)::INTEGER AS month, dayname(call_date) AS day_name, hour(call_date)::INTEGER AS hour,
  quarter(call_date)::INTEGER AS quarter, 'Q' || quarter(call_date) AS quarter_label,
  call_duration / 60.0 AS duration_minutes FROM support_calls"""


def call_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.call_kpis(BankTables(spark, data_dir).calls)


CALL_KPIS_SQL = """SELECT count(DISTINCT call_id)::BIGINT AS total_calls, count(*) FILTER (WHERE lower(resolved) = 'yes')::BIGINT AS resolved_calls,
  (count(DISTINCT call_id) - count(*) FILTER (WHERE lower(resolved) = 'yes'))::BIGINT AS unresolved_calls,
  CASE WHEN count(DISTINCT call_id) = 0 THEN 0.0
       ELSE count(*) FILTER (WHERE lower(resolved) = 'yes') * 100.0 / count(DISTINCT call_id) END AS resolution_rate
FROM support_calls"""


def call_resolution_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.call_resolution_split(BankTables(spark, data_dir).calls)


CALL_RESOLUTION_SPLIT_SQL = f"""SELECT 'Resolved' AS resolution, count(*) FILTER (WHERE lower(resolved) = 'yes')::BIGINT AS calls FROM {_SEL}
UNION ALL SELECT 'Unresolved', (count(*) - count(*) FILTER (WHERE lower(resolved) = 'yes'))::BIGINT FROM {_SEL}"""


def resolution_by_issue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.resolution_by_issue(BankTables(spark, data_dir).calls)


RESOLUTION_BY_ISSUE_SQL = f"""WITH g AS (SELECT issue_type, resolved, count(*) AS calls FROM {_SEL}
  WHERE issue_type IS NOT NULL AND resolved IS NOT NULL GROUP BY 1, 2)
SELECT issue_type, resolved, calls::BIGINT FROM g
WHERE issue_type IN (SELECT issue_type FROM g GROUP BY 1 HAVING count(*) >= 2)"""


def calls_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.calls_by_weekday(BankTables(spark, data_dir).calls)


CALLS_BY_WEEKDAY_SQL = f"""WITH c AS (SELECT isodow(call_date) - 1 AS weekday, count(*) AS n FROM {_SEL} GROUP BY 1),
  dom(weekday, day_name) AS (VALUES (0, 'Monday'), (1, 'Tuesday'), (2, 'Wednesday'), (3, 'Thursday'), (4, 'Friday'),
                                    (5, 'Saturday'), (6, 'Sunday')),
  top AS (SELECT arg_min(weekday, (-n, weekday)) AS t FROM c)
SELECT dom.weekday::INTEGER AS weekday, dom.day_name, coalesce(c.n, 0)::BIGINT AS calls,
  coalesce(dom.weekday = top.t, false) AS is_busiest
FROM dom LEFT JOIN c ON c.weekday = dom.weekday CROSS JOIN top"""


def daily_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.daily_call_volume(BankTables(spark, data_dir).calls)


DAILY_CALL_VOLUME_SQL = f"SELECT call_date::DATE AS day, count(*)::BIGINT AS calls FROM {_SEL} GROUP BY 1"


def top_issues(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.top_issues(BankTables(spark, data_dir).calls, k)


TOP_ISSUES_SQL = f"""SELECT issue_type, count(*)::BIGINT AS calls, count(*) * 100.0 / (SELECT count(*) FROM {_SEL}) AS share_of_selected
FROM {_SEL} WHERE issue_type IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"""


def calls_per_customer_histogram(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    return ops.calls_per_customer_histogram(BankTables(spark, data_dir).calls, bins)


CALLS_PER_CUSTOMER_HISTOGRAM_SQL = histogram_sql(
    f"SELECT count(*)::DOUBLE AS v FROM {_SEL} WHERE customer_id IS NOT NULL GROUP BY customer_id", 5, "customers"
)


def top_callers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.top_callers(t.calls, t.customers, k)


TOP_CALLERS_SQL = f"""WITH t AS (SELECT customer_id, count(*) AS calls FROM {_SEL} WHERE customer_id IS NOT NULL
  GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10)
SELECT t.customer_id, t.calls::BIGINT, c.name, c.state FROM t LEFT JOIN bank_customers c USING (customer_id)"""


def call_duration_by_issue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return ops.call_duration_by_issue(BankTables(spark, data_dir).calls, k)


CALL_DURATION_BY_ISSUE_SQL = f"""SELECT NULL::VARCHAR AS issue_type, true AS is_overall, avg(call_duration / 60.0) AS avg_minutes
FROM {_SEL}
UNION ALL (SELECT issue_type, false, avg(call_duration / 60.0) AS m FROM {_SEL} WHERE issue_type IS NOT NULL
  GROUP BY 1 ORDER BY m DESC NULLS LAST, 1 LIMIT 10)"""


def first_call_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.first_call_resolution(BankTables(spark, data_dir).calls)


FIRST_CALL_RESOLUTION_SQL = f"""SELECT NULL::VARCHAR AS issue_type, true AS is_overall, count(*)::BIGINT AS calls,
  count(*) FILTER (WHERE first_call_resolution = 'Yes') * 100.0 / count(*) AS fcr_percent FROM {_SEL}
UNION ALL SELECT issue_type, false, count(*)::BIGINT, count(*) FILTER (WHERE first_call_resolution = 'Yes') * 100.0 / count(*)
FROM {_SEL} WHERE issue_type IS NOT NULL GROUP BY 1"""
