"""Streaming jobs equal their batch results whatever the micro-batches, and survive restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlens.operators.models import account_context
from ledgerlens.operators.relational import hot_keys
from ledgerlens.plans import streams
from ledgerlens.plans.models import fraud_scores, model_path, write_features
from ledgerlens.sources import BankTables
from ledgerlens.streaming import jobs
from tests.conftest import assert_same_rows, data_dir, duck_views

AS_OF = datetime(2024, 7, 1)


def _split_feed(source: str, parts: int) -> list[str]:
    """Write the rows of a txns file as ``parts`` files in arrival order; return their paths."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix="run-feed-", dir="/tmp")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def _staging(paths: list[str]) -> tuple[str, str]:
    """An empty landing folder and the folder holding the prepared files."""
    return tempfile.mkdtemp(prefix="run-landing-", dir="/tmp"), os.path.dirname(paths[0])


def _land(paths: list[str], landing: str) -> None:
    for p in paths:
        os.link(p, os.path.join(landing, os.path.basename(p)))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_activity_equals_batch_across_batches_and_restart(spark, scale):
    paths = _split_feed(os.path.join(data_dir(scale), "txns.parquet"), 6)
    landing, _ = _staging(paths)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")

    _land(paths[:3], landing)
    jobs.start_daily_activity(jobs.transaction_stream(spark, landing, 1), result, checkpoint).awaitTermination()
    _land(paths[3:], landing)
    jobs.start_daily_activity(jobs.transaction_stream(spark, landing, 2), result, checkpoint).awaitTermination()

    expected = duck_views(data_dir(scale)).execute(streams.STREAM_DAILY_ACTIVITY_SQL).fetchall()
    assert_same_rows([tuple(r) for r in spark.read.parquet(result).collect()], expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_last_activity_equals_batch_across_batches_and_restart(spark, scale):
    paths = _split_feed(os.path.join(data_dir(scale), "txns.parquet"), 5)
    landing, _ = _staging(paths)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")
    accounts = BankTables(spark, data_dir(scale)).accounts

    def run():
        jobs.start_last_activity(
            jobs.transaction_stream(spark, landing, 1), accounts, result, checkpoint, buckets=4
        ).awaitTermination()

    _land(paths[:2], landing)
    run()
    _land(paths[2:], landing)
    run()

    got = spark.read.parquet(result).select("customer_id", "last_transaction", "transactions").collect()
    expected = duck_views(data_dir(scale)).execute(streams.STREAM_LAST_ACTIVITY_SQL).fetchall()
    assert_same_rows([tuple(r) for r in got], expected)


def _copies_lacking_fields(source: str) -> pa.Table:
    """A made-up feed from ``source`` where every fifth transaction comes in two copies that lack different fields."""
    table = pq.read_table(source)
    ids = table.column("transaction_id").to_numpy()
    order = np.random.default_rng(9).permutation(len(ids))
    chosen = pa.array(ids % 5 == 0)
    lacking = lambda name: table.set_column(table.schema.get_field_index(name), name, pc.if_else(chosen, pa.scalar(None, table.schema.field(name).type), table.column(name)))
    return pa.concat_tables([lacking("amount"), lacking("account_id")]).take(pa.array(np.concatenate([order, order[::-1] + len(ids)])))


def test_fraud_alerts_equal_batch_whatever_copy_arrives_first(spark):
    scale = data_dir("sf0.001")
    expected = {r["transaction_id"] for r in fraud_scores(spark, scale, AS_OF).where("probability >= 0.5").collect()}
    prepared = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pq.write_table(_copies_lacking_fields(os.path.join(scale, "txns.parquet")), os.path.join(prepared, "txns.parquet"))
    paths = _split_feed(os.path.join(prepared, "txns.parquet"), 4)
    landing, _ = _staging(paths)
    folder, checkpoint = os.path.join(prepared, "alerts"), os.path.join(prepared, "checkpoint")
    t = BankTables(spark, scale)
    context = account_context(t.accounts, write_features(spark, t, AS_OF), hot_keys(t.accounts, "customer_id", min_rows=2))
    path = jobs.AlertPath(folder, context, model_path(spark, scale, "fraud"), AS_OF.date())

    def run():
        jobs.start_fraud_alerts(jobs.transaction_stream(spark, landing, 1), path, checkpoint).awaitTermination()

    _land(paths[:2], landing)
    run()
    _land(paths[2:], landing)
    run()
    # A re-delivered copy of an already landed file must not alert again.
    os.link(paths[0], os.path.join(landing, "redelivered-" + os.path.basename(paths[0])))
    run()
    path.settle(spark)

    alerts = spark.read.parquet(f"{folder}/outbox").collect()
    assert len(alerts) == len(expected) and {r["transaction_id"] for r in alerts} == expected
    assert all(r["probability"] >= 0.5 for r in alerts)

    latency = sorted(spark.read.parquet(f"{folder}/latency").collect(), key=lambda r: r["batch_id"])
    assert len(latency) > 1 and sum(r["alerts"] for r in latency) == len(alerts)
    assert [r["alerted_at"] for r in latency] == sorted(r["alerted_at"] for r in latency)
    for r in latency:
        arrived = [a["ingested_at"] for a in alerts if a["batch_id"] == r["batch_id"]]
        assert r["min_delay"] <= r["mean_delay"] <= r["max_delay"]
        assert abs((r["alerted_at"] - min(arrived)).total_seconds() - r["max_delay"]) < 1e-3
        assert abs((r["alerted_at"] - max(arrived)).total_seconds() - r["min_delay"]) < 1e-3
    # A repeated micro-batch keeps its row and its count.
    again = latency[0]
    path.alert(spark.createDataFrame([], "transaction_id bigint, account_id bigint, amount decimal(18,2), transaction_date timestamp_ntz, ingested_at timestamp_ntz"), again["batch_id"])
    assert {r["batch_id"]: r["alerts"] for r in spark.read.parquet(f"{folder}/latency").collect()} == {r["batch_id"]: r["alerts"] for r in latency}


def test_bounded_dedupe_state_equals_batch_on_an_ordered_feed(spark):
    """With re-deliveries arriving within the horizon, bounding the state changes nothing."""
    from datetime import timedelta

    paths = _split_feed(os.path.join(data_dir(), "txns.parquet"), 4)
    landing, _ = _staging(paths)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")
    _land(paths, landing)
    jobs.start_daily_activity(
        jobs.transaction_stream(spark, landing, 1), result, checkpoint, dedupe_horizon=timedelta(days=30)
    ).awaitTermination()
    expected = duck_views(data_dir()).execute(streams.STREAM_DAILY_ACTIVITY_SQL).fetchall()
    assert_same_rows([tuple(r) for r in spark.read.parquet(result).collect()], expected)


def test_bounded_dedupe_state_for_last_activity(spark):
    from datetime import timedelta

    paths = _split_feed(os.path.join(data_dir(), "txns.parquet"), 3)
    landing, _ = _staging(paths)
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    result, checkpoint = os.path.join(scratch, "result"), os.path.join(scratch, "checkpoint")
    _land(paths, landing)
    accounts = BankTables(spark, data_dir()).accounts
    jobs.start_last_activity(
        jobs.transaction_stream(spark, landing, 1), accounts, result, checkpoint, buckets=4,
        dedupe_horizon=timedelta(days=30),
    ).awaitTermination()
    got = spark.read.parquet(result).select("customer_id", "last_transaction", "transactions").collect()
    expected = duck_views(data_dir()).execute(streams.STREAM_LAST_ACTIVITY_SQL).fetchall()
    assert_same_rows([tuple(r) for r in got], expected)
