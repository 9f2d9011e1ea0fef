"""Ad-hoc chart and chat-log jobs with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import adhoc as ops
from ledgerlens.operators import messages as msg
from ledgerlens.session import dataset_output_dir
from ledgerlens.sources import BANK_TABLES, BankTables
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.uploads import open_table


def adhoc_frequency(spark: SparkSession, data_dir: str, table: str = "cards", x: str = "card_type") -> DataFrame:
    return ops.adhoc_frequency(open_table(spark, data_dir, table), x)


ADHOC_FREQUENCY_SQL = """SELECT card_type::VARCHAR AS value, count(*)::BIGINT AS rows FROM cards
WHERE card_type IS NOT NULL GROUP BY 1"""


def adhoc_measure(
    spark: SparkSession, data_dir: str, table: str = "loans", x: str = "loan_type", y: str = "loan_amount"
) -> DataFrame:
    return ops.adhoc_measure(open_table(spark, data_dir, table), x, y)


ADHOC_MEASURE_SQL = """SELECT loan_type::VARCHAR AS value, count(loan_amount)::BIGINT AS y_count,
  coalesce(sum(loan_amount), 0)::DECIMAL(28,2) AS y_sum FROM loans WHERE loan_type IS NOT NULL GROUP BY 1"""


def adhoc_series(
    spark: SparkSession, data_dir: str, table: str = "txns", x: str = "transaction_date", y: str | None = "amount"
) -> DataFrame:
    return ops.adhoc_series(open_table(spark, data_dir, table), x, y)


ADHOC_SERIES_SQL = """SELECT strftime(transaction_date::DATE, '%Y-%m-%d') AS x_value, count(*)::BIGINT AS rows,
  coalesce(sum(amount), 0)::DECIMAL(28,2) AS y_sum FROM txns WHERE transaction_date IS NOT NULL
GROUP BY transaction_date::DATE ORDER BY transaction_date::DATE"""


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = BankTables(spark, data_dir)
    return ops.portfolio_summary(t.customers, t.accounts, t.txns)


PORTFOLIO_SUMMARY_SQL = """SELECT (SELECT count(DISTINCT customer_id) FROM bank_customers)::BIGINT AS customers,
  (SELECT count(DISTINCT account_id) FROM accounts)::BIGINT AS accounts,
  (SELECT count(DISTINCT transaction_id) FROM txns)::BIGINT AS transactions,
  (SELECT sum(balance)::DOUBLE / count(balance) FROM accounts) AS avg_balance"""


def flag_chart_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.flag_chart_requests(BankTables(spark, data_dir).messages)


_FLAGGED = """u AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, text FROM chat_messages WHERE role = 'user'),
  f AS (SELECT conv_id, turn, coalesce(
    contains(lower(text), 'رسم') OR contains(lower(text), 'شارت') OR contains(lower(text), 'رسم بياني')
    OR contains(lower(text), 'plot') OR contains(lower(text), 'chart') OR contains(lower(text), 'visualize')
    OR contains(lower(text), 'graph') OR contains(lower(text), 'عرض'), false) AS is_chart_request FROM u)"""

FLAG_CHART_REQUESTS_SQL = f"WITH {_FLAGGED} SELECT conv_id, turn, is_chart_request FROM f"


def extract_chart_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.extract_chart_specs(BankTables(spark, data_dir).messages)


EXTRACT_CHART_SPECS_SQL = f"""WITH {_FLAGGED},
  r AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, text FROM chat_messages WHERE role = 'assistant'),
  rq AS (SELECT r.conv_id, r.turn, coalesce(nullif(regexp_extract(r.text, '(\\{{[\\s\\S]*\\}})', 1), ''), trim(r.text)) AS cand
         FROM r JOIN f ON f.conv_id = r.conv_id AND f.turn = r.turn - 1 AND f.is_chart_request),
  v AS (SELECT conv_id, turn, CASE WHEN json_valid(cand) THEN cand END AS j FROM rq),
  p AS (SELECT conv_id, turn, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS cand,
               coalesce(json_type(j) = 'OBJECT', false) AS parsed FROM v)
SELECT conv_id, turn, parsed,
  CASE WHEN parsed THEN coalesce(CASE WHEN json_type(cand, '$.type') = 'VARCHAR' THEN cand ->> '$.type' END, 'bar') ELSE 'bar' END,
  CASE WHEN parsed THEN coalesce(CASE WHEN json_type(cand, '$.dataframe') = 'VARCHAR' THEN cand ->> '$.dataframe' END, 'fraud_df')
       ELSE 'fraud_df' END,
  CASE WHEN parsed THEN CASE WHEN json_type(cand, '$.x') = 'VARCHAR' THEN cand ->> '$.x' END ELSE 'TransactionType' END,
  CASE WHEN parsed THEN CASE WHEN json_type(cand, '$.y') = 'VARCHAR' THEN cand ->> '$.y' END ELSE 'count' END
FROM p"""


def conversation_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.conversation_transcripts(BankTables(spark, data_dir).messages)


CONVERSATION_TRANSCRIPTS_SQL = """WITH m AS (SELECT DISTINCT ON (conv_id, turn) conv_id, turn, role, text FROM chat_messages)
SELECT conv_id, count(*)::BIGINT AS turns,
  string_agg(CASE WHEN role = 'user' THEN 'User: ' ELSE 'Assistant: ' END || coalesce(text, '') || chr(10) || chr(10), ''
             ORDER BY turn) AS transcript
FROM m GROUP BY conv_id"""


def chart_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every chart request; the chart groups are written once per distinct chart.

    The groups go to ``chart_answers/charts`` (replaced on each run); the result has one row per
    request with its chart's id, number of groups and total rows.
    """
    t = BankTables(spark, data_dir)
    tables = {name: t.table(name) for name in BANK_TABLES if name not in ("chat_messages", "geo_states")}
    requests, charts = msg.chart_request_answers(t.messages, tables)
    written = replace_table(charts, dataset_output_dir(spark, data_dir, "chart_answers", "charts"))
    summary = written.groupBy("chart_id").agg(F.count("*").alias("groups"), F.sum("rows").alias("grouped_rows"))
    return requests.join(summary, "chart_id", "left").select(
        "conv_id", "turn", "chart_type", "table", "x", "y", "chart_id",
        F.coalesce(F.col("groups"), F.lit(0)).alias("groups"), F.coalesce(F.col("grouped_rows"), F.lit(0)).alias("grouped_rows"), "problem",
    )
