"""The distributed helpers against brute-force answers, and plan properties of the jobs."""

from __future__ import annotations

import random

import numpy as np
import pytest
from ledgerlens.operators.relational import hot_keys, salted_join
from ledgerlens.plans import accounts as account_jobs
from ledgerlens.plans import customers as customer_jobs
from ledgerlens.plans import fraud as fraud_jobs
from ledgerlens.plans import segments as segment_jobs
from ledgerlens.plans import transactions as transaction_jobs
from tests.conftest import data_dir


def _interpolated(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo, hi = int(np.floor(pos)), int(np.ceil(pos))
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(9)
    big = spark.createDataFrame(
        [(i, rng.choice([1, 1, 1, 1, 2, 3, 4, None, 99])) for i in range(3000)], "id bigint, key bigint"
    )
    small = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (4, "four")], "key bigint, name string")
    hot = hot_keys(big, "key", share=0.2, sample_rows=1500, min_rows=10)
    assert hot == [1]
    salted = salted_join(big, small, "key", spread_by=("id",), hot=hot, buckets=8)
    plain = big.join(small, "key", "left")
    assert sorted(map(tuple, salted.select("id", "key", "name").collect()), key=str) == sorted(
        map(tuple, plain.select("id", "key", "name").collect()), key=str
    )


def test_results_do_not_depend_on_partitioning(spark):
    before = sorted(map(tuple, customer_jobs.churn_risk_distribution(spark, data_dir()).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, customer_jobs.churn_risk_distribution(spark, data_dir()).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        customer_jobs.churn_risk_distribution,
        customer_jobs.payments_by_state,
        account_jobs.dormancy_summary,
        transaction_jobs.enrich_transactions,
        fraud_jobs.fraud_kpis,
        segment_jobs.product_flags,
    ],
)
def test_no_python_in_the_plan(spark, job):
    plan = _plan(job(spark, data_dir()))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_period_filter_reaches_the_scan(spark):
    plan = _plan(transaction_jobs.transactions_by_month(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
    assert "ReadSchema: struct<transaction_date:timestamp_ntz>" in plan


def test_last_activity_aggregates_before_the_join(spark):
    plan = customer_jobs.customer_last_activity(spark, data_dir())._jdf.queryExecution().optimizedPlan().toString()
    # The transaction scan feeds an aggregate by account_id before any join with accounts.
    txns_part = plan[plan.rfind("Aggregate [account_id") :]
    assert "transaction_id" not in txns_part.split("Relation")[0]
    assert "Aggregate [account_id" in plan


def test_value_tier_sketch_stays_within_its_rank_error(spark):
    exact = segment_jobs.value_tiers(spark, data_dir())
    approx = segment_jobs.value_tiers_approx(spark, data_dir())
    n = exact.count()
    e = dict(exact.groupBy("tier").count().collect())
    a = dict(approx.groupBy("tier").count().collect())
    for tier in ("Platinum", "Gold", "Silver"):
        assert abs(e.get(tier, 0) - a.get(tier, 0)) <= 2 * (0.001 * n + 1)


def test_behaviour_segment_laws(spark):
    flags = segment_jobs.product_flags(spark, data_dir()).toPandas()
    z = segment_jobs.standardize_product_flags(spark, data_dir()).toPandas()
    segs = segment_jobs.behavior_segments(spark, data_dir()).toPandas()
    joined = flags.merge(z, on="customer_id").merge(segs, on="customer_id")
    assert len(joined) == len(flags) and joined["segment"].nunique() <= 3
    flag_cols = ["has_account", "has_card", "has_loan", "has_support"]
    assert (joined.groupby(flag_cols)["segment"].nunique() == 1).all()
    zc = ["z_account", "z_card", "z_loan", "z_support"]
    centres = joined.groupby("segment")[zc].mean()
    pts = joined[zc].to_numpy()
    dist = ((pts[:, None, :] - centres.to_numpy()[None, :, :]) ** 2).sum(axis=2)
    own = dist[np.arange(len(pts)), [list(centres.index).index(s) for s in joined["segment"]]]
    assert (own <= dist.min(axis=1) + 1e-9).all()
    mean_products = joined.assign(n=joined[flag_cols].sum(axis=1)).groupby("segment")["n"].mean()
    order = list(mean_products.sort_values().index)
    names = ["Low Engagement", "Moderate Engagement", "High Engagement"]
    assert order == [s for s in names if s in order]


def _lloyd(points, weights, centres, iterations=100):
    for _ in range(iterations):
        d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        label = d.argmin(axis=1)
        new = np.array([
            np.average(points[label == j], axis=0, weights=weights[label == j]) if (label == j).any() else centres[j]
            for j in range(len(centres))
        ])
        if np.allclose(new, centres):
            break
        centres = new
    d = ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return float((d.min(axis=1) * weights).sum())


def test_behaviour_segments_cost_is_near_best_of_random_starts(spark):
    z = segment_jobs.standardize_product_flags(spark, data_dir()).toPandas()
    segs = segment_jobs.behavior_segments(spark, data_dir()).toPandas()
    zc = ["z_account", "z_card", "z_loan", "z_support"]
    joined = z.merge(segs, on="customer_id")
    centres = joined.groupby("segment")[zc].transform("mean").to_numpy()
    ours = float(((joined[zc].to_numpy() - centres) ** 2).sum())
    distinct = joined.groupby(zc).size().reset_index(name="w")
    points, weights = distinct[zc].to_numpy(), distinct["w"].to_numpy().astype(float)
    rng = np.random.default_rng(0)
    best = min(
        _lloyd(points, weights, points[rng.choice(len(points), size=min(3, len(points)), replace=False)])
        for _ in range(10)
    )
    assert ours <= best * (1 + 1e-6) + 1e-9


def _all_jobs():
    import importlib
    import inspect
    import pkgutil

    import ledgerlens.plans as plans_pkg

    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"ledgerlens.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            if [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            ):
                yield pytest.param(fn, id=f"{info.name}.{name}")


@pytest.mark.parametrize("job", list(_all_jobs()))
def test_every_job_stays_on_the_jvm(spark, job):
    """No job runs Python per row: its physical plan has no Python evaluation node."""
    plan = _plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan
