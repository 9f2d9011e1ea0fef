"""Profiles of arbitrary tables: odd headers, odd numbers, heavy ties, many columns."""

from __future__ import annotations

import math

import numpy as np
import pytest
from ledgerlens.operators.profiling import profile_columns, profile_correlations, profile_histograms, profile_values, upload_profile
from ledgerlens.plans import profiling
from ledgerlens.sources.uploads import open_table
from tests.conftest import data_dir

INF, NAN = float("inf"), float("nan")
ODD = [(1, 1.5, "a"), (2, None, "a"), (2, None, "a"), (None, -0.0, "`q`"), (5, 0.0, None), (7, INF, ""), (8, NAN, "b")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "`Avg. Amount` int, `a ``b``` double, `c,d` string")


def test_columns_with_odd_headers(odd):
    found = {r["column"]: r for r in profile_columns(odd).collect()}
    amount, number, text = found["Avg. Amount"], found["a `b`"], found["c,d"]
    assert (amount["missing"], amount["distinct"], amount["zeros"], amount["p50"], amount["max_value"]) == (1, 5, 0, 3.5, "8")
    assert (number["missing"], number["distinct"], number["zeros"]) == (2, 4, 2)
    assert (text["distinct"], text["min_length"], text["max_length"], text["p50"], text["zeros"]) == (4, 0, 3, None, None)
    assert {r["rows"] for r in profile_values(odd).where("column = 'Avg. Amount' and rank = 1").collect()} == {2}
    assert {r["duplicate_rows"] for r in profile_values(odd).collect()} == {1}
    assert profile_columns(odd.limit(0)).count() == 3


def test_profile_of_an_upload_has_its_values(spark):
    # A made-up upload: all text, padded headers, an empty column.
    upload = spark.createDataFrame([("1", "x", None), ("3.5", "y", None), (" 4 ", "y", None), (None, None, None)], "` Avg. Amount ` string, ` kind ` string, gone string")
    found = {r["column"]: r for r in upload_profile(upload).collect()}
    assert found.keys() == {"Avg. Amount", "kind"}
    amount = found["Avg. Amount"]
    assert (amount["data_type"], amount["missing"], amount["p25"], amount["p50"], amount["row_count"], amount["column_count"]) == ("double", 0, 2.25, 3.5, 3, 2)
    assert math.isclose(amount["mean"], 8.5 / 3) and found["kind"]["distinct"] == 2


def check_histogram(values: list[float], rows: list, bins: int) -> None:
    rows = sorted(rows, key=lambda r: r["bin"])
    assert [r["bin"] for r in rows] == list(range(1, bins + 1))
    for r in rows:
        last = r["bin"] == bins or r["lower"] == r["upper"]
        inside = [v for v in values if r["lower"] <= v and (v <= r["upper"] if last else v < r["upper"])]
        assert r["rows"] == (len(inside) if r["lower"] < r["upper"] or r["bin"] == 1 else 0)
    assert sum(r["rows"] for r in rows) == len(values)


def test_histograms_cover_every_numeric_column(spark, odd):
    orders = open_table(spark, data_dir("sf0.001"), "orders")
    found = profiling.profile_histograms(spark, data_dir("sf0.001")).collect()
    numeric = [f.name for f in orders.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "decimal", "float", "short", "byte")]
    assert {r["column"] for r in found} == set(numeric)
    for name in numeric:
        check_histogram([float(r[0]) for r in orders.select(name).dropna().collect()], [r for r in found if r["column"] == name], 20)
    small = profile_histograms(odd, 7).collect()
    check_histogram([1, 2, 2, 5, 7, 8], [r for r in small if r["column"] == "Avg. Amount"], 7)
    check_histogram([1.5, 0.0, 0.0], [r for r in small if r["column"] == "a `b`"], 7)
    tenths = spark.createDataFrame([(i / 10, 3, None) for i in range(31)], "x double, same int, none int")
    rows = profile_histograms(tenths, 30).collect()
    check_histogram([i / 10 for i in range(31)], [r for r in rows if r["column"] == "x"], 30)
    assert [r["rows"] for r in sorted(rows, key=lambda r: r["bin"]) if r["column"] == "same"] == [31] + [0] * 29
    assert {r["column"] for r in rows} == {"x", "same"} and profile_histograms(tenths.limit(0)).count() == 0


def test_correlations_of_a_wide_table(spark):
    random = np.random.default_rng(4)
    data = random.normal(size=(60, 200)) * 5 + 1e6
    data[:, 3] = 0.1
    gone = random.random(data.shape) < 0.1
    rows = [[None if g else float(v) for v, g in zip(*r)] for r in zip(data, gone)]
    table = spark.createDataFrame(rows, ", ".join(f"`v.{i}` double" for i in range(200)))
    found = {(r["kind"], r["col_a"], r["col_b"]): r["corr"] for r in profile_correlations(table).collect()}
    assert len(found) == 2 * 199 * 100
    for a, b in [(0, 1), (2, 3), (3, 199), (17, 150)]:
        both = ~gone[:, a] & ~gone[:, b]
        expected = None if 3 in (a, b) else np.corrcoef(data[both, a], data[both, b])[0, 1]
        assert found["value", f"v.{a}", f"v.{b}"] == (expected if expected is None else pytest.approx(expected, abs=1e-6))
        assert found["missing", f"v.{a}", f"v.{b}"] == pytest.approx(np.corrcoef(gone[:, a], gone[:, b])[0, 1])
