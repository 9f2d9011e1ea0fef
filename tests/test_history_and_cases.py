"""Kept transactions, fraud cases, the table audit, past report days, and what the models are worth."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import consolidation
from ledgerlens.operators import models as ml
from ledgerlens.operators.audit import audit
from ledgerlens.operators.cases import fraud_case_files
from ledgerlens.operators.consolidation import consolidated, take_in
from ledgerlens.operators.features import customer_features, merged_transactions
from ledgerlens.operators.history import daily_history
from ledgerlens.plans import dashboard, loading, models, reports
from ledgerlens.session import dataset_output_dir
from ledgerlens.sources import BANK_TABLES, BankTables
from ledgerlens.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir, spark_rows

NOON = datetime(2024, 3, 10, 12)


def _tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["txns"])


def test_a_field_keeps_its_latest_value_whatever_the_order(spark):
    later = NOON + timedelta(hours=1)
    rows = [
        (1, 7, NOON, Decimal("5.00"), "Payment", None, NOON),
        (1, None, NOON, Decimal("6.00"), None, "Spring", later),
        (1, None, NOON, Decimal("6.00"), None, "Spring", later),
        (2, None, None, None, None, None, NOON),
    ]
    expected = [
        (1, 7, NOON, Decimal("6.00"), "Payment", "Spring", 2, NOON, later),
        (2, None, None, None, None, None, 1, NOON, NOON),
    ]
    assert_same_rows(spark_rows(consolidated(_tx(spark, rows))), expected)
    assert_same_rows(spark_rows(consolidated(_tx(spark, rows[::-1]))), expected)


def test_portions_in_any_order_and_twice_give_the_same_table(spark, scratch):
    feed = BankTables(spark, data_dir("odd")).txns
    whole = spark_rows(consolidated(feed))
    portions = [feed.where(F.pmod(F.hash("ingested_at", "amount"), F.lit(3)) == i) for i in range(3)]
    for order in ((2, 0, 1), (1, 2, 0, 2)):
        path = os.path.join(tempfile.mkdtemp(dir=scratch), "kept")
        for i in order:
            table = take_in(portions[i], path)
        assert_same_rows(spark_rows(table), whole)


def test_an_interrupted_merge_is_mended_by_the_next_run(spark, scratch):
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "kept")
    rows = _tx(spark, [(1, 7, NOON, Decimal("5.00"), "Payment", None, NOON)])
    take_in(rows, path)
    # As if the run had stopped after storing the delivery and before the consolidated table.
    newer = _tx(spark, [(1, 8, NOON, None, None, None, NOON + timedelta(days=1))])
    part = spark.read.parquet(os.path.join(path, "deliveries")).first()["part"]
    newer.withColumn("part", F.lit(part)).write.mode("append").partitionBy("part").parquet(os.path.join(path, "deliveries"))
    assert take_in(newer, path).first()["account_id"] == 8


def test_case_files_count_both_ends_of_the_window_and_not_the_fraud_itself(spark):
    week, second = timedelta(days=7), timedelta(microseconds=1)
    times = {
        1: NOON, 2: NOON, 3: NOON - week, 4: NOON - week - second, 5: NOON + week, 6: NOON + week + second,
        7: NOON + second, 8: NOON - timedelta(days=3),
    }
    rows = [(i, 7, at, Decimal(i), "Payment", None, NOON) for i, at in times.items()]
    rows += [(9, None, NOON, Decimal(9), None, None, NOON), (10, 7, None, Decimal(9), None, None, NOON), (11, 8, NOON, None, None, None, NOON)]
    reviewed = [(i, None, None, None, None, None, -1) for i in (1, 1, 7, 9, 10, 99)] + [(2, None, None, None, None, None, 1)]
    found = {
        r[0]: tuple(r)[4:]
        for r in fraud_case_files(spark.createDataFrame(reviewed, SCHEMAS["fraud_txns"]), _tx(spark, rows)).collect()
    }
    nothing = (0, Decimal("0.00"), 0) * 2
    assert found == {
        1: (3, Decimal("13.00"), 0, 2, Decimal("12.00"), 1),
        7: (3, Decimal("11.00"), 1, 2, Decimal("11.00"), 0),
        9: nothing, 10: nothing, 99: nothing,
    }


def test_history_at_the_ends_of_months_and_at_midnight(spark):
    people = spark.createDataFrame([(1, "a", "2023-01-05", None, None), (2, "b", "junk", None, None)], SCHEMAS["bank_customers"])
    accounts = spark.createDataFrame([(7, 1, None, None)], SCHEMAS["accounts"])
    txns = _tx(spark, [(1, 7, datetime(2023, 2, 28), None, None, None, NOON), (2, 7, datetime(2023, 2, 28, 9), None, None, None, NOON)])
    days = {r["report_date"]: r for r in daily_history(people, accounts, txns, date(2023, 1, 1), date(2023, 9, 2)).collect()}
    assert len(days) == 245
    assert (days[date(2023, 1, 4)]["total_customers"], days[date(2023, 1, 5)]["total_customers"]) == (1, 2)
    assert days[date(2023, 1, 5)]["new_today"] == 1
    # Six months before the last days of August is the last day of February.
    assert [days[date(2023, *d)]["at_risk"] for d in ((2, 27), (2, 28), (8, 31), (9, 1))] == [2, 1, 1, 2]
    assert [days[date(2023, *d)]["recent_transactions"] for d in ((2, 27), (2, 28), (3, 1), (3, 2))] == [0, 1, 2, 0]


def test_history_keeps_one_row_per_day_and_days_stand_alone(spark):
    few = spark_rows(reports.daily_report_backfill(spark, data_dir("odd"), date(2023, 5, 1), date(2023, 5, 9)))
    every = spark_rows(reports.daily_report_backfill(spark, data_dir("odd"), date(2023, 4, 28), date(2023, 6, 1)))
    reports.daily_report_backfill(spark, data_dir("odd"), date(2023, 5, 1), date(2023, 5, 2))
    assert set(few) <= set(every)
    kept = spark.read.parquet(dataset_output_dir(spark, data_dir("odd"), "report_history"))
    assert kept.count() == kept.select("report_date").distinct().count() >= len(every)


def test_audit_sets_every_failing_row_aside(spark):
    checks = loading.audit_bank_tables(spark, data_dir("odd")).collect()
    aside = spark.read.parquet(dataset_output_dir(spark, data_dir("odd"), "audit_quarantine"))
    counts = {(r["table"], r["column"]): r["count"] for r in aside.groupBy("table", "column").count().collect()}
    assert len(checks) == 11
    for check in checks:
        assert check["null_rows"] + check["failed_rows"] <= check["rows"]
        assert counts.get((check["table"], check["column"]), 0) == check["failed_rows"]


def test_audit_of_empty_tables(spark):
    checks, aside = audit({name: spark.createDataFrame([], SCHEMAS[name]) for name in BANK_TABLES})
    assert [tuple(r)[3:] for r in checks.collect()] == [(0, 0, 0, 0)] * 11
    assert aside.count() == 0


@pytest.mark.parametrize("job", [dashboard.HEADLINES[0], dashboard.HEADLINES[4], dashboard.HEADLINES[13]], ids=lambda j: j.__name__)
def test_headline_figures_are_those_of_the_job_alone(spark, job):
    row = job(spark, data_dir("odd")).first().asDict()
    figures = {r["metric"]: r["value"] for r in dashboard.figures(job.__name__, job(spark, data_dir("odd"))).collect()}
    assert figures == pytest.approx({name: None if value is None else float(value) for name, value in row.items()})


def test_refresh_writes_a_table_for_every_chart(spark):
    figures = dashboard.dashboard_refresh(spark, data_dir("sf0.001"))
    assert {r["query"] for r in figures.select("query").distinct().collect()} == {job.__name__ for job in dashboard.HEADLINES}
    for job in dashboard.CHARTS:
        spark.read.parquet(dataset_output_dir(spark, data_dir("sf0.001"), "dashboard", "charts", job.__name__))


def test_backtest_warns_better_than_chance(spark):
    cutoffs = (datetime(2023, 7, 1), datetime(2024, 1, 1))
    rows = models.churn_model_backtest(spark, data_dir(), cutoffs).collect()
    assert [r["cutoff"] for r in sorted(rows)] == [c.date() for c in cutoffs]
    for r in rows:
        assert r["auc"] > 0.5 and r["high_risk_churned"] <= min(r["high_risk"], r["churned"]) <= r["customers"]


def test_one_outcome_only_is_predicted_as_it_is(spark):
    rows = spark.createDataFrame([(1, 0), (2, 0)], "customer_id long, label int")
    predicted = ml.fit_and_predict(rows, rows, ["customer_id"])
    assert {r["probability"] for r in predicted.collect()} == {0.0}
    assert ml.ranking_quality(predicted) is None


def test_amount_is_the_strongest_fraud_factor(spark):
    rows = models.fraud_factors(spark, data_dir()).collect()
    assert {r["factor"] for r in rows} == set(ml.FACTORS) and sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
    assert all(-1 <= r["importance"] <= 1 for r in rows)
    assert next(r["factor"] for r in rows if r["rank"] == 1) == "Transaction Amount"


def test_shuffling_uses_every_row_once(spark):
    rows = spark.range(500).select(F.col("id").alias("transaction_id"), *[F.col("id").alias(c) for c in ml.FACTORS.values()])
    shuffled = ml.shuffled_factors(rows).select("transaction_id", "other.amount").collect()
    assert sorted(r["amount"] for r in shuffled) == list(range(500))
    assert all(r["amount"] != r["transaction_id"] for r in shuffled)


def test_consolidating_moves_the_deliveries_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(consolidation, "SLICE_ROWS", 10)
    feed = _tx(spark, [(i % 500, i % 7, NOON, Decimal(i), "Payment", None, NOON + timedelta(minutes=i)) for i in range(1000)])
    table = consolidated(consolidation.placed(feed, feed.count()), together=("slice",))
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1, plan
    # Parts that are cut into slices hold the same rows.
    assert_same_rows(spark_rows(take_in(feed, str(tmp_path / "kept"))), spark_rows(consolidated(feed)))


def test_merged_transactions_serve_the_features_without_merging_again(spark):
    make = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    customers = make("bank_customers", [(1, "A", "2020-01-01", None, None), (2, "B", None, None, None)])
    accounts = make("accounts", [(7, 1, "Savings", Decimal("10.00"))])
    # Two copies of one transaction, each lacking what the other has.
    txns = _tx(spark, [(1, 7, None, Decimal("5.00"), None, None, NOON), (1, None, NOON, None, None, None, NOON), (2, 7, NOON, Decimal("7.00"), None, None, NOON)])
    others = [make(name, []) for name in ("cards", "loans", "support_calls")]
    later = NOON + timedelta(days=9)
    plain = customer_features(customers, accounts, txns, *others, later)
    stored = spark.createDataFrame(merged_transactions(txns).collect(), merged_transactions(txns).schema)
    merged = customer_features(customers, accounts, stored, *others, later, merged=True)
    assert_same_rows(spark_rows(merged), spark_rows(plain))
    by_transaction = "Aggregate [transaction_id"
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in (plain, merged)]
    assert by_transaction in plans[0] and by_transaction not in plans[1]
