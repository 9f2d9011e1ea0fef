"""Hand-computed cases at every threshold, with the odd rows real extracts contain."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_rate, mask_id, parse_join_date, shift_months
from ledgerlens.operators import accounts as acc
from ledgerlens.operators import cards as crd
from ledgerlens.operators import customers as cust
from ledgerlens.operators import fraud as frd
from ledgerlens.operators import models as ml
from ledgerlens.operators import reports as rep
from ledgerlens.operators import segments as seg
from ledgerlens.operators import support as sup
from ledgerlens.sources.tables import SCHEMAS

AS_OF = datetime(2024, 7, 1)


def frame(spark, table, rows):
    """Rows given as dicts for one bank table; missing columns are null."""
    names = [f.name for f in SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS[table])


def test_join_date_parsing(spark):
    raw = [" 2014-04-06", "2020-01-01 10:00:00", "", None, "unknown", "N/A", "0000-00-00", "31/02/2020", "2020-02-30"]
    df = spark.createDataFrame([(v,) for v in raw], "join_date string")
    got = [r[0] for r in df.select(parse_join_date("join_date")).collect()]
    assert got == [datetime(2014, 4, 6), datetime(2020, 1, 1, 10), None, None, None, None, None, None, None]


def test_rate_cleaning(spark):
    raw = ["5.5", "5,5", "5٫5", "1,234.5", "5%", "nan", "", None, " 6.75 ", "unknown", "6.75%"]
    df = spark.createDataFrame([(v,) for v in raw], "r string")
    got = [r[0] for r in df.select(clean_rate("r")).collect()]
    five = Decimal("5.5000")
    assert got == [five, five, five, None, None, None, None, None, Decimal("6.7500"), None, None]


def test_mask(spark):
    df = spark.createDataFrame([(1234567,), (7,), (None,)], "c bigint")
    assert [r[0] for r in df.select(mask_id("c")).collect()] == ["123***67", "7***7", None]


def test_month_shift_clamps():
    assert shift_months(datetime(2024, 8, 31), -6) == datetime(2024, 2, 29)
    assert shift_months(datetime(2024, 7, 1), -6) == datetime(2024, 1, 1)
    assert shift_months(datetime(2024, 3, 31), -1) == datetime(2024, 2, 29)


def test_churn_band_edges(spark):
    three, six = shift_months(AS_OF, -3), shift_months(AS_OF, -6)
    micro = timedelta(microseconds=1)
    df = spark.createDataFrame(
        [(three,), (three - micro,), (six,), (six - micro,), (None,), (AS_OF + timedelta(days=90),)],
        "t timestamp_ntz",
    )
    got = [r[0] for r in df.select(cust.churn_band(F.col("t"), AS_OF)).collect()]
    assert got == ["Low Risk", "Medium Risk", "Medium Risk", "High Risk", "Very High Risk", "Low Risk"]


def test_last_activity_ignores_null_keys_and_counts_future(spark):
    customers = frame(spark, "bank_customers", [{"customer_id": 1}, {"customer_id": 2}, {"customer_id": 3}])
    accounts = frame(spark, "accounts", [
        {"account_id": 10, "customer_id": 1}, {"account_id": 11, "customer_id": 1},
        {"account_id": 12, "customer_id": None}, {"account_id": 13, "customer_id": 2},
    ])
    txns = frame(spark, "txns", [
        {"transaction_id": 1, "account_id": 10, "transaction_date": datetime(2024, 1, 5), "ingested_at": AS_OF},
        {"transaction_id": 2, "account_id": 11, "transaction_date": datetime(2024, 12, 1), "ingested_at": AS_OF},
        {"transaction_id": 3, "account_id": 12, "transaction_date": datetime(2024, 6, 1), "ingested_at": AS_OF},
        {"transaction_id": 4, "account_id": None, "transaction_date": datetime(2024, 6, 1), "ingested_at": AS_OF},
        {"transaction_id": 5, "account_id": 13, "transaction_date": None, "ingested_at": AS_OF},
    ])
    got = dict(cust.customer_last_activity(customers, accounts, txns).collect())
    assert got == {1: datetime(2024, 12, 1), 2: None, 3: None}


def test_activity_segments_edges(spark):
    counts = [0, 1, 5, 6, 10, 11]
    accounts = frame(spark, "accounts", [{"account_id": i} for i in range(len(counts))])
    txns = frame(spark, "txns", [
        {"transaction_id": 100 * i + j, "account_id": i, "ingested_at": AS_OF}
        for i, n in enumerate(counts) for j in range(n)
    ] + [{"transaction_id": 9999, "account_id": None, "ingested_at": AS_OF}])
    got = {r["segment"]: r["accounts"] for r in acc.account_activity_segments(accounts, txns).collect()}
    assert got == {"Inactive": 1, "Low Activity": 2, "Medium Activity": 2, "High Activity": 1}


def test_mean_of_customer_means(spark):
    accounts = frame(spark, "accounts", [
        {"account_id": 1, "customer_id": 1, "balance": Decimal("100")},
        {"account_id": 2, "customer_id": 1, "balance": Decimal("300")},
        {"account_id": 3, "customer_id": 2, "balance": Decimal("600")},
        {"account_id": 4, "customer_id": 3, "balance": None},
        {"account_id": 5, "customer_id": None, "balance": Decimal("5000")},
    ])
    row = acc.account_kpis(accounts).first()
    assert row["avg_customer_balance"] == 400.0
    assert row["total_balance"] == Decimal("6000.00") and row["accounts"] == 5


def test_monthly_join_mean(spark):
    customers = frame(spark, "bank_customers", [
        {"customer_id": 1, "join_date": "2024-01-02"}, {"customer_id": 2, "join_date": "2024-01-20"},
        {"customer_id": 3, "join_date": " 2024-01-31 08:00:00"}, {"customer_id": 4, "join_date": "2024-03-05"},
        {"customer_id": 5, "join_date": "junk"}, {"customer_id": 6, "join_date": None},
    ])
    row = cust.avg_monthly_new_customers(customers).first()
    assert (row["months"], row["avg_new_per_month"]) == (2, 2.0)


def test_fraud_flag_values(spark):
    fraud = frame(spark, "fraud_txns", [
        {"transaction_id": i, "fraud": f, "amount": Decimal("10")} for i, f in enumerate([-1, 1, 0, None])
    ])
    row = frd.fraud_kpis(fraud).first()
    assert (row["fraud_rows"], row["legitimate_rows"], row["total_rows"]) == (1, 3, 4)
    assert row["fraud_amount"] == Decimal("10.00")


def test_card_expiry_edges(spark):
    today = AS_OF
    cards = frame(spark, "cards", [
        {"card_id": 1, "expiration_date": None},
        {"card_id": 2, "expiration_date": today},
        {"card_id": 3, "expiration_date": today + timedelta(hours=18)},
        {"card_id": 4, "expiration_date": today + timedelta(days=30)},
        {"card_id": 5, "expiration_date": today + timedelta(days=31)},
    ])
    status = dict(cards.select("card_id", crd.card_status_col(AS_OF)).collect())
    assert status == {1: "Expired", 2: "Expired", 3: "Active", 4: "Active", 5: "Active"}
    buckets = {r["bucket"]: r["cards"] for r in crd.card_expiry_buckets(cards, AS_OF).collect()}
    assert buckets == {"< 30 days": 1, "30-90 days": 1, "90-180 days": 0, "180-365 days": 0, "> 365 days": 0}


def test_call_flags(spark):
    calls = frame(spark, "support_calls", [
        {"call_id": i, "call_date": AS_OF, "issue_type": "Billing", "resolved": r, "first_call_resolution": f}
        for i, (r, f) in enumerate([("Yes", "Yes"), ("yes", "yes"), ("No", "No"), (None, None)])
    ])
    assert sup.call_kpis(calls).first()["resolution_rate"] == 50.0
    overall = [r for r in sup.first_call_resolution(calls).collect() if r["is_overall"]][0]
    assert overall["fcr_percent"] == 25.0


def test_tiers_and_high_value(spark):
    accounts = frame(spark, "accounts", [
        {"account_id": i, "customer_id": i, "balance": Decimal(i)} for i in range(1, 6)
    ])
    customers = frame(spark, "bank_customers", [{"customer_id": i} for i in range(1, 6)])
    tiers = dict((r["customer_id"], r["tier"]) for r in seg.value_tiers(accounts, customers).collect())
    assert tiers == {1: "Silver", 2: "Silver", 3: "Gold", 4: "Platinum", 5: "Platinum"}
    high = [r["customer_id"] for r in seg.high_value_customers(accounts, customers).collect()]
    assert high == [5]


def test_product_codes(spark):
    customers = frame(spark, "bank_customers", [{"customer_id": 1}, {"customer_id": 2}])
    accounts = frame(spark, "accounts", [{"account_id": 1, "customer_id": 2}, {"account_id": 2, "customer_id": None}])
    empty_cards = frame(spark, "cards", [])
    empty_loans = frame(spark, "loans", [])
    calls = frame(spark, "support_calls", [{"call_id": 1, "customer_id": 2}, {"call_id": 2, "customer_id": 99}])
    flags = seg.product_flags(customers, accounts, empty_cards, empty_loans, calls)
    combos = {r["code"]: r["label"] for r in seg.product_combinations(flags).collect()}
    assert combos == {0: "No Products", 1001: "Account + Support"}
    assert seg.multi_product_share(flags).first()["multi_product"] == 0


@pytest.mark.parametrize("p,band", [(0.29, "Low Risk"), (0.3, "Medium Risk"), (0.69, "Medium Risk"), (0.7, "High Risk")])
def test_churn_score_band(spark, p, band):
    df = spark.createDataFrame([(1, p)], "customer_id bigint, probability double")
    assert ml.churn_score_bands(df).first()["risk_level"] == band


@pytest.mark.parametrize(
    "p,action,alert", [(0.29, "process", False), (0.3, "verify", False), (0.49, "verify", False), (0.5, "hold", True)]
)
def test_fraud_decision(spark, p, action, alert):
    df = spark.createDataFrame([(1, p)], "transaction_id bigint, probability double")
    row = ml.fraud_decisions(df).first()
    assert (row["action"], row["alert"]) == (action, alert)
    assert row["risk_level"] == ("High Risk" if alert else "Low Risk")


def test_daily_report_recent_window(spark):
    yesterday = AS_OF - timedelta(days=1)
    customers = frame(spark, "bank_customers", [{"customer_id": 1, "join_date": "2024-07-01"}])
    accounts = frame(spark, "accounts", [{"account_id": 1, "customer_id": 1, "balance": Decimal("10")}])
    txns = frame(spark, "txns", [
        {"transaction_id": 1, "account_id": 1, "transaction_date": yesterday, "ingested_at": AS_OF},
        {"transaction_id": 2, "account_id": 1, "transaction_date": yesterday - timedelta(seconds=1), "ingested_at": AS_OF},
        {"transaction_id": 3, "account_id": 1, "transaction_date": AS_OF + timedelta(days=1), "ingested_at": AS_OF},
    ])
    row = rep.daily_report(customers, accounts, txns, AS_OF).first()
    assert (row["recent_transactions"], row["new_today"], row["at_risk"]) == (2, 1, 0)
    assert row["report_date"] == date(2024, 7, 1) and "As of 2024-07-01" in row["message"]


def test_top_k_ties_break_by_key(spark):
    fraud = frame(spark, "fraud_txns", [
        {"transaction_id": i, "fraud": -1, "transaction_type": t}
        for i, t in enumerate(["b", "a", "c", "d", "e", "f", "b", "a", None])
    ])
    got = [r["transaction_type"] for r in frd.fraud_by_type(fraud, k=3).collect()]
    assert got == ["a", "b", "c"]


def test_top_callers_with_optional_columns_absent_or_respelled(spark):
    calls = frame(spark, "support_calls", [
        {"call_id": i, "customer_id": c, "call_date": AS_OF} for i, c in enumerate([1, 1, 2, None])
    ])
    bare = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    assert [tuple(r) for r in sup.top_callers(calls, bare).orderBy("customer_id").collect()] == [
        (1, 2, None, None), (2, 1, None, None)
    ]
    # A made-up customer for the test.
    respelled = spark.createDataFrame([(1, "Ana", "Qadira")], "customer_id bigint, full_name string, state string")
    row = sup.top_callers(calls, respelled).where("customer_id = 1").first()
    assert (row["name"], row["state"]) == ("Ana", "Qadira")


def test_resolution_split_date_range_is_inclusive(spark):
    calls = frame(spark, "support_calls", [
        {"call_id": 1, "call_date": datetime(2024, 1, 1, 0, 0), "resolved": "Yes"},
        {"call_id": 2, "call_date": datetime(2024, 1, 31, 23, 59), "resolved": "no"},
        {"call_id": 3, "call_date": datetime(2024, 2, 1, 0, 0), "resolved": "YES"},
        {"call_id": 4, "call_date": None, "resolved": "Yes"},
    ])
    got = dict(sup.call_resolution_split(calls, date(2024, 1, 1), date(2024, 1, 31)).collect())
    assert got == {"Resolved": 1, "Unresolved": 1}
    assert dict(sup.call_resolution_split(calls).collect()) == {"Resolved": 2, "Unresolved": 1}


def test_fraud_search_empty_type_list_means_all(spark):
    fraud = frame(spark, "fraud_txns", [
        {"transaction_id": 1, "fraud": -1, "amount": Decimal("5000.00"), "transaction_type": "Deposit"},
        {"transaction_id": 2, "fraud": -1, "amount": Decimal("50000.00"), "transaction_type": "Payment"},
        {"transaction_id": 3, "fraud": -1, "amount": Decimal("50000.01"), "transaction_type": "Payment"},
        {"transaction_id": 4, "fraud": 1, "amount": Decimal("6000.00"), "transaction_type": "Payment"},
        {"transaction_id": 5, "fraud": -1, "amount": None, "transaction_type": "Payment"},
    ])
    assert sorted(r[0] for r in frd.fraud_search(fraud).collect()) == [2]
    assert sorted(r[0] for r in frd.fraud_search(fraud, types=()).collect()) == [1, 2]


def test_line_series_keeps_non_date_columns_as_values(spark):
    from ledgerlens.operators import adhoc

    loans = frame(spark, "loans", [
        {"loan_id": 1, "loan_type": "Auto", "loan_amount": Decimal("10")},
        {"loan_id": 2, "loan_type": "Auto", "loan_amount": None},
        {"loan_id": 3, "loan_type": "Home", "loan_amount": Decimal("5")},
        {"loan_id": 4, "loan_type": None, "loan_amount": Decimal("7")},
    ])
    got = [tuple(r) for r in adhoc.adhoc_series(loans, "loan_type", "loan_amount").collect()]
    assert got == [("Auto", 2, Decimal("10.00")), ("Home", 1, Decimal("5.00"))]


def test_clean_table_on_odd_upload(spark):
    from ledgerlens.operators import profiling

    # A made-up upload for the test: padded headers, an empty column, blank rows, mixed text.
    from pyspark.sql import types as T

    headers = T.StructType([T.StructField(n, T.StringType()) for n in (" amount ", " label ", " notes ", "mixed")])
    upload = spark.createDataFrame(
        [(" 12 ", "a", None, "1.5"), (None, None, None, None), ("7", "b", None, "x"), ("-3.25", None, None, None)],
        headers,
    )
    cleaned = profiling.clean_table(upload)
    assert cleaned.columns == ["amount", "label", "mixed"]
    assert dict(cleaned.dtypes) == {"amount": "double", "label": "string", "mixed": "string"}
    assert [tuple(r) for r in cleaned.collect()] == [(12.0, "a", "1.5"), (7.0, "b", "x"), (-3.25, None, None)]
