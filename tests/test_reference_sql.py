"""Every job that has a ``<JOB>_SQL`` statement beside it must return the same rows as DuckDB
running that statement over the same Parquet tables."""

from __future__ import annotations

import importlib
import pkgutil

import pytest

import ledgerlens.plans as plans_pkg
from tests.conftest import assert_same_rows, data_dir, spark_rows


def _pairs():
    for info in pkgutil.iter_modules(plans_pkg.__path__):
        module = importlib.import_module(f"ledgerlens.plans.{info.name}")
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                job = getattr(module, attr[:-4].lower(), None)
                if callable(job):
                    yield pytest.param(job, getattr(module, attr), id=attr[:-4].lower())


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_reference_sql(spark, duck, job, sql):
    result = job(spark, data_dir())
    expected = duck.execute(sql).fetchall()
    assert_same_rows(spark_rows(result), expected)


@pytest.mark.parametrize("job,sql", list(_pairs()))
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, job, sql):
    """The same comparison over the copy with nulls, repeated rows and repeated keys."""
    result = job(spark, data_dir("odd"))
    expected = duck_odd.execute(sql).fetchall()
    assert_same_rows(spark_rows(result), expected)
