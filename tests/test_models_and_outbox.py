"""Model training, reloading and scoring laws; outbox idempotence; the typed loader."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import numpy as np
import pyarrow.csv as pacsv
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from ledgerlens.operators import models as ml
from ledgerlens.plans import models, reports, segments
from ledgerlens.session import dataset_output_dir, durable
from ledgerlens.operators.features import FEATURES
from ledgerlens.sources import BANK_TABLES, BankTables, read_table
from ledgerlens.sources import loader
from ledgerlens.sources.outbox import _same_parts, append_new
from tests.conftest import data_dir

AS_OF = datetime(2024, 7, 1)


def test_churn_model_trains_saves_and_reloads(spark):
    report = models.train_churn_model(spark, data_dir()).first()
    assert 0.5 < report["test_auc"] <= 1.0
    assert 0.0 <= report["positive_rate"] <= 1.0
    first = {r["customer_id"]: r["probability"] for r in models.churn_scores(spark, data_dir()).collect()}
    again = {r["customer_id"]: r["probability"] for r in models.churn_scores(spark, data_dir()).collect()}
    customers = BankTables(spark, data_dir()).customers.count()
    assert first == again and len(first) == customers
    assert all(0.0 <= p <= 1.0 for p in first.values())


def test_churn_run_bands_agree_with_probability(spark):
    run = models.churn_prediction_run(spark, data_dir()).collect()
    for r in run:
        p = r["probability"]
        assert r["risk_level"] == ("Low Risk" if p < 0.3 else "Medium Risk" if p < 0.7 else "High Risk")


def test_identical_features_score_identically(spark):
    features = models.customer_features(spark, data_dir())
    scored = models.churn_scores(spark, data_dir()).join(features, "customer_id")
    spread = scored.groupBy(*ml.FEATURES).agg(F.countDistinct("probability").alias("n"))
    assert spread.where("n > 1").count() == 0


def test_fraud_model_and_alerts_once(spark):
    report = models.train_fraud_model(spark, data_dir()).first()
    assert report["test_auc"] > 0.5
    first = models.fraud_alert_run(spark, data_dir())
    decided = first.collect()
    for r in decided:
        p = r["probability"]
        assert r["alert"] == (r["action"] == "hold") == (p >= 0.5)
        assert r["action"] == ("hold" if p >= 0.5 else "process" if p < 0.3 else "verify")
    ids = [r["transaction_id"] for r in decided]
    assert len(ids) == len(set(ids))
    models.fraud_alert_run(spark, data_dir()).collect()
    outbox = spark.read.parquet(dataset_output_dir(spark, data_dir(), "outbox", "held_transactions"))
    held = outbox.select("transaction_id").collect()
    assert len(held) == len({r[0] for r in held}) == sum(r["alert"] for r in decided)


def test_scored_alerts_are_written_once(spark):
    scale = data_dir("sf0.001")
    txns = BankTables(spark, scale).txns
    scores = txns.select("transaction_id").distinct().select(
        "transaction_id", (F.pmod("transaction_id", F.lit(101)) / 100.0).alias("probability")
    )
    first = models.fraud_alerts_for_scores(spark, scale, scores).collect()
    models.fraud_alerts_for_scores(spark, scale, scores).collect()
    outbox = spark.read.parquet(dataset_output_dir(spark, scale, "outbox", "fraud_alerts"))
    assert outbox.count() == outbox.select("transaction_id").distinct().count() == len(first)
    assert all(r["probability"] >= 0.5 and str(r["transaction_id"]) in r["message"] for r in first)


def test_daily_report_keeps_one_row_per_day(spark):
    reports.daily_report(spark, data_dir())
    reports.daily_report(spark, data_dir())
    outbox = spark.read.parquet(dataset_output_dir(spark, data_dir(), "outbox", "daily_report"))
    assert outbox.where(F.col("report_date") == F.lit("2024-07-01").cast("date")).count() == 1


def test_daily_report_figures(spark, duck):
    row = reports.daily_report(spark, data_dir()).first()
    want = duck.execute(reports.DAILY_REPORT_FIGURES_SQL).fetchall()[0]
    got = tuple(row[c] for c in ("report_date", "total_customers", "new_today", "at_risk", "at_risk_share",
                                 "total_balance", "recent_transactions"))
    assert got[:4] == tuple(want[:4]) and got[5] == want[5] and got[6] == want[7]
    assert got[4] == pytest.approx(want[4])


def test_customer_360_is_replaced_on_rerun(spark):
    first = segments.customer_360(spark, data_dir()).count()
    second = segments.customer_360(spark, data_dir()).count()
    assert first == second == BankTables(spark, data_dir()).customers.count()


def test_loader_converts_quarantines_and_counts(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    counts = {r["table"]: r for r in loader.load_bank_tables(spark, data_dir("odd"), out).collect()}
    assert set(counts) == set(BANK_TABLES)
    for name, r in counts.items():
        assert r["rows_written"] == r["rows_read"] - r["rows_rejected"]
        assert r["source"] == "files"
        written = spark.read.parquet(os.path.join(out, "typed", name))
        assert written.count() == r["rows_written"]
        quarantined = spark.read.parquet(os.path.join(out, "quarantine", name))
        assert quarantined.count() == r["rows_rejected"]
        assert quarantined.where(F.col("reason").isNull()).count() == 0
    customers = spark.read.parquet(os.path.join(out, "typed", "bank_customers"))
    loans = spark.read.parquet(os.path.join(out, "typed", "loans"))
    assert dict(customers.dtypes)["join_date"] == "timestamp_ntz"
    assert dict(loans.dtypes)["interest_rate"] == "decimal(9,4)"
    assert counts["loans"]["unparsed_values"] > 0 and counts["bank_customers"]["unparsed_values"] > 0


def test_database_tables_never_mix_sources(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    scale = data_dir("sf0.001")

    def failing_on_calls(name):
        if name == "support_calls":
            raise ConnectionError("database unreachable")
        return read_table(spark, scale, name)

    counts = loader.load_bank_tables(spark, scale, out, database=failing_on_calls).collect()
    assert {r["source"] for r in counts} == {"files"}

    counts = loader.load_bank_tables(spark, scale, out, database=lambda name: read_table(spark, scale, name)).collect()
    by_source = {r["table"]: r["source"] for r in counts}
    assert {by_source[t] for t in loader.DATABASE_TABLES} == {"database"}

    def no_driver(name):
        # A made-up database address for the test; no driver exists for it.
        return loader.read_jdbc(spark, "jdbc:no-such-driver://nowhere/bank", name)

    counts = loader.load_bank_tables(spark, scale, out, database=no_driver).collect()
    assert {r["source"] for r in counts} == {"files"}


def test_csv_copies_load_like_parquet(spark):
    scale = data_dir("sf0.001")
    csv_dir = tempfile.mkdtemp(prefix="run-csv-", dir="/tmp")
    for name in BANK_TABLES:
        table = pq.read_table(os.path.join(scale, f"{name}.parquet"))
        # An exporter's blank-named row index comes first, as spreadsheet tools write it.
        table = table.add_column(0, "", [np.arange(table.num_rows)])
        pacsv.write_csv(table, os.path.join(csv_dir, f"{name}.csv"))
    out_csv, out_pq = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    from_csv = {r["table"]: tuple(r)[1:5] for r in loader.load_bank_tables(spark, csv_dir, out_csv, file_format="csv").collect()}
    from_pq = {r["table"]: tuple(r)[1:5] for r in loader.load_bank_tables(spark, scale, out_pq).collect()}
    assert {t: v[:3] for t, v in from_csv.items()} == {t: v[:3] for t, v in from_pq.items()}
    # CSV cannot carry an empty string apart from a missing value, so empty raw text that the
    # Parquet copy reports as unparsed arrives as null instead.
    empties = {
        "bank_customers": read_table(spark, scale, "bank_customers").where(F.col("join_date") == "").count(),
        "loans": read_table(spark, scale, "loans").where(F.col("interest_rate") == "").count(),
    }
    for table, (_, _, _, unparsed) in from_pq.items():
        assert from_csv[table][3] == unparsed - empties.get(table, 0)
    a = spark.read.parquet(os.path.join(out_csv, "typed", "accounts")).orderBy("account_id").collect()
    b = spark.read.parquet(os.path.join(out_pq, "typed", "accounts")).orderBy("account_id").collect()
    assert a == b


def test_fraud_scores_one_row_per_transaction(spark):
    scores = models.fraud_scores(spark, data_dir())
    distinct = BankTables(spark, data_dir()).txns.select("transaction_id").distinct().count()
    assert scores.count() == scores.select("transaction_id").distinct().count() == distinct
    assert scores.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_churn_training_covers_the_eligible_customers(spark, duck):
    report = models.train_churn_model(spark, data_dir()).first()
    eligible = duck.execute(
        """SELECT count(*) FROM bank_customers WHERE coalesce(try_strptime(trim(join_date), '%Y-%m-%d %H:%M:%S'),
           try_strptime(trim(join_date), '%Y-%m-%d')) <= TIMESTAMP '2024-01-01'"""
    ).fetchone()[0]
    assert report["train_rows"] + report["test_rows"] == eligible
    assert 0.1 < report["test_rows"] / eligible < 0.3


def _area_under_curve(rows: list) -> float:
    """Chance that a fraudulent row has a higher probability than another one."""
    ranks = rankdata([r["probability"] for r in rows])
    frauds = [rank for rank, r in zip(ranks, rows) if r["label"] == 1]
    others = len(rows) - len(frauds)
    return (sum(frauds) - len(frauds) * (len(frauds) + 1) / 2) / (len(frauds) * others)


def rankdata(values: list[float]) -> list[float]:
    """Ranks from 1, the mean rank for ties."""
    places: dict[float, list[int]] = {}
    for rank, value in enumerate(sorted(values), 1):
        places.setdefault(value, []).append(rank)
    return [sum(places[v]) / len(places[v]) for v in values]


def test_fraud_model_uses_type_and_hour(spark):
    scale = data_dir("sf0.01")
    rows = models.fraud_model_with_transaction_context(spark, scale).collect()
    reviewed = BankTables(spark, scale).fraud.where("fraud is not null").select("transaction_id").distinct().count()
    assert len(rows) == len({r["transaction_id"] for r in rows}) == reviewed
    held = [r for r in rows if r["held_out"]]
    assert 0.15 < len(held) / len(rows) < 0.25 and _area_under_curve(held) > 0.6
    assert all(0 <= r["probability"] <= 1 for r in rows)
    assert all(r["transaction_type"] in (None, "payment", "deposit", "withdrawal", "transfer") for r in rows)
    mean = lambda chosen: sum(chosen) / len(chosen)
    known = [r for r in rows if r["hour"] is not None]
    assert mean([r["probability"] for r in known if r["hour"] < 5]) > mean([r["probability"] for r in known if r["hour"] >= 5])
    # The saved model scores a type that it never saw.
    saved = PipelineModel.load(models.model_path(spark, scale, "fraud_context"))
    new = {"transaction_type": "barter", "hour": None} | {f: 1.0 for f in FEATURES}
    schema = "transaction_type string, hour int, " + ", ".join(f"{f} double" for f in FEATURES)
    assert saved.transform(spark.createDataFrame([tuple(new.values())], schema)).count() == 1


def test_detection_rate_counts_every_reviewed_transaction(spark):
    scale = data_dir("sf0.01")
    found = {r["action"]: r for r in models.fraud_detection_rate(spark, scale).collect()}
    assert found.keys() == {"hold", "verify", "process"}
    reviewed = BankTables(spark, scale).fraud.where("fraud is not null").dropDuplicates(["transaction_id"])
    total, frauds, amount = reviewed.selectExpr("count(*)", "count_if(fraud = -1)", "sum(if(fraud = -1, amount, 0))").first()
    assert (sum(r["transactions"] for r in found.values()), sum(r["frauds"] for r in found.values())) == (total, frauds)
    assert sum(r["fraud_amount"] for r in found.values()) == amount
    assert abs(sum(r["detection_rate"] for r in found.values()) - 1) < 1e-9
    for r in found.values():
        assert r["precision"] == (r["frauds"] / r["transactions"] if r["transactions"] else None)


def test_database_tables_are_read_in_even_slices(spark):
    asked = []

    def load(options):
        """Stands for a database, which can't run here: answers the range query and keeps what was asked."""
        asked.append(options)
        return spark.range(1).selectExpr("decimal(11) low", "decimal(4000010) high", "4000000L row_count")

    loader.read_jdbc(spark, "jdbc:made-up://bank", "accounts", {"user": "someone"}, load=load)
    assert "min(account_id)" in asked[0]["dbtable"] and asked[1]["dbtable"] == "accounts"
    options = asked[1]
    low, high, slices = (int(options[k]) for k in ("lowerBound", "upperBound", "numPartitions"))
    assert (options["partitionColumn"], options["user"], slices, (high - low) / slices) == ("account_id", "someone", 4, 1_000_000)
    assert loader.key_slices(1, 3, 10**9)["numPartitions"] == "3"


def test_small_appends_read_few_parts_of_the_outbox(spark, tmp_path):
    path = str(tmp_path / "outbox")
    rows = lambda ids: spark.createDataFrame([(i, "2024-07-01") for i in ids], "id bigint, day string")
    assert append_new(rows(range(500)), path, "id", "day") == 500
    assert append_new(rows([3, 3, 499, 500]), path, "id", "day") == 1
    parted = spark.createDataFrame([(5,)], "key_part int")
    compared = _same_parts(spark.read.parquet(path), parted)
    assert 0 < compared.count() < 30
    plan = compared._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "key_part" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r["id"] for r in spark.read.parquet(path).collect()) == list(range(501))


def test_fitting_never_gives_one_task_a_share_that_grows_with_the_table(spark, monkeypatch):
    monkeypatch.setattr(ml, "FIT_ROWS", 100, raising=False)
    cores = spark.sparkContext.defaultParallelism
    for rows, at_least in ((50, cores), (10_000, 100)):
        parts = ml.spread(durable(spark.range(rows).coalesce(1))).rdd.glom().map(len).collect()
        assert sum(parts) == rows and len(parts) == at_least
        assert max(parts) <= 120
