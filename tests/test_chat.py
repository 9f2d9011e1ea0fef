"""Chat-log jobs: keyword detection laws, spec parsing cases, chart answers against ad-hoc jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerlens.operators import adhoc as ad
from ledgerlens.operators import messages as msg
from ledgerlens.plans import adhoc
from ledgerlens.session import dataset_output_dir
from ledgerlens.sources import SCHEMAS, read_table
from tests.conftest import data_dir


def test_keyword_match_ignores_case(spark):
    # Made-up chat turns for the test.
    texts = ["Show me a CHART of fraud", "ارسم شارت للعملاء", "graphs please", "how many customers?", None,
             "Plot: balances", "visualise"]
    df = spark.createDataFrame([(1, i, "user", t) for i, t in enumerate(texts)], "conv_id bigint, turn int, role string, text string")
    got = [r["is_chart_request"] for r in msg.flag_chart_requests(df).orderBy("turn").collect()]
    assert got == [True, True, True, False, False, True, False]
    upper = df.withColumn("text", F.upper("text"))
    assert [r["is_chart_request"] for r in msg.flag_chart_requests(upper).orderBy("turn").collect()] == got


def test_spec_parsing_cases(spark):
    # Made-up assistant replies for the test: bare, in prose, fenced, truncated, trailing text.
    replies = [
        '{"type": "pie", "dataframe": "loans", "x": "LoanType", "y": "LoanAmount"}',
        'Sure! Here it is: {"type": "bar", "dataframe": "cards", "x": "CardType"} enjoy',
        '```json\n{"type": "line", "dataframe": "transactions", "x": "TransactionDate", "y": 5}\n```',
        'Sure! {"type": "bar", "dataframe": "customers",',
        '{"type": "bar"} and {"type": "pie"}',
        "no chart here",
    ]
    rows = [(1, 2 * i, "user", "draw a chart") for i in range(len(replies))]
    rows += [(1, 2 * i + 1, "assistant", text) for i, text in enumerate(replies)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    got = [tuple(r)[2:] for r in msg.extract_chart_specs(df).orderBy("turn").collect()]
    assert got == [
        (True, "pie", "loans", "LoanType", "LoanAmount"),
        (True, "bar", "cards", "CardType", None),
        (True, "line", "transactions", "TransactionDate", None),
        (False, "bar", "fraud_df", "TransactionType", "count"),
        (False, "bar", "fraud_df", "TransactionType", "count"),
        (False, "bar", "fraud_df", "TransactionType", "count"),
    ]


def test_chart_answers_equal_the_ad_hoc_aggregates(spark):
    folder = data_dir()
    requests = adhoc.chart_request_answers(spark, folder)
    specs = msg.extract_chart_specs(read_table(spark, folder, "chat_messages"))
    assert requests.count() <= specs.count()
    assert requests.select("conv_id", "turn").distinct().count() == requests.count()
    charts = spark.read.parquet(dataset_output_dir(spark, folder, "chart_answers", "charts"))
    for cid in [r[0] for r in charts.select("chart_id").distinct().collect()]:
        table, x, mode, y = cid.split("|")
        got = {r["value"]: (r["rows"], r["y_count"], r["y_sum"]) for r in charts.where(F.col("chart_id") == cid).collect()}
        source = read_table(spark, folder, table)
        if mode == "day":
            numeric = [f.name for f in source.schema.fields if f.dataType.typeName() in ("long", "integer", "double", "decimal")]
            measure = y if y != "count" else numeric[0]
            want = {r["x_value"]: r["rows"] for r in ad.adhoc_series(source, x, measure).collect()}
            assert {k: v[0] for k, v in got.items()} == want
        elif y == "count":
            assert {k: v[0] for k, v in got.items()} == {r["value"]: r["rows"] for r in ad.adhoc_frequency(source, x).collect()}
        else:
            want = {r["value"]: (r["y_count"], float(r["y_sum"])) for r in ad.adhoc_measure(source, x, y).collect()}
            assert set(got) == set(want)
            for k, (_, c, s) in got.items():
                assert c == want[k][0] and abs(s - want[k][1]) <= 1e-6 * max(1.0, abs(s))


def test_every_spec_gets_a_table_and_columns(spark):
    # Made-up specs: right names in other spellings, unknown and missing ones.
    specs = [
        (1, 1, "bar", "loans", "LoanType", "loan_amount"), (2, 1, "pie", "nowhere", "Amount", None), (3, 1, "line", None, None, "COUNT"),
        (4, 1, "bar", "customers", "Qqq", "Qqq"), (5, 1, "bar", "calls", "", ""),
    ]
    table = spark.createDataFrame(specs, "conv_id bigint, turn int, chart_type string, dataframe string, x string, y string")
    found = {r["conv_id"]: tuple(r)[3:] for r in msg.resolve_chart_specs(table, {name: schema.names for name, schema in SCHEMAS.items()}).collect()}
    assert found == {
        1: ("loans", "loan_type", True, "loan_amount", True),
        2: ("fraud_txns", "amount", True, "count", True),
        3: ("fraud_txns", "transaction_id", False, "count", True),
        4: ("bank_customers", "customer_id", False, "count", False),
        5: ("support_calls", "call_id", False, "count", False),
    }
