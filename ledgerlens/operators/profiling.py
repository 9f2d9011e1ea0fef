"""Cleaning and profiling of arbitrary flat tables (uploads, extracts, any bank table).

Sums and ranges of every column come from one wide aggregate, reshaped to one row per column.
Everything that depends on single values comes from one table of (column, value, rows): distinct
values, zeros, quartiles and frequent values, whose top-k per column Spark limits on the map side,
so a column with many distinct values is never ranked in one task. Columns have plain names while
working, since headers may hold dots, quotes and spaces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.stats import exact_quantiles, top_k_per_group
from ledgerlens.session import durable
from ledgerlens.sources.uploads import distinct_headers

#: A text value counts as numeric when, trimmed, it is a plain decimal number.
NUMERIC_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def clean_table(df: DataFrame) -> DataFrame:
    """Trim header names and number equal ones apart, drop all-null rows and columns, and make numeric-text columns double.

    A text column becomes double only if every non-null value, trimmed, is a plain decimal
    number; otherwise it stays as given. Repeated rows are kept. One row of per-column counts
    is gathered to choose the output schema.
    """
    names = distinct_headers(df.columns)
    # Plain names while working, since a header may hold dots or quotes.
    headers = {f"_c{i}": name for i, name in enumerate(names)}
    rows = df.toDF(*headers)
    rows = rows.where(F.coalesce(*[F.when(F.col(c).isNotNull(), True) for c in headers], F.lit(False)))
    text_cols = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.StringType)]
    counts = rows.agg(
        *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(rows.columns)],
        *[
            F.count_if(F.trim(F.col(c)).rlike(NUMERIC_TEXT)).alias(f"d{i}")
            for i, c in enumerate(rows.columns)
            if c in text_cols
        ],
    ).first()
    out = []
    for i, c in enumerate(rows.columns):
        filled = counts[f"n{i}"]
        if filled == 0:
            continue
        if c in text_cols and counts[f"d{i}"] == filled:
            out.append(F.trim(F.col(c)).cast("double").alias(headers[c]))
        else:
            out.append(F.col(c).alias(headers[c]))
    return rows.select(*out)


def table_overview(df: DataFrame) -> DataFrame:
    """Row count, column count and column names (a preview is ``df.limit(5)``)."""
    return df.agg(F.count("*").alias("row_count")).select(
        "row_count",
        F.lit(len(df.columns)).cast("int").alias("column_count"),
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, NUMERIC_TYPES)


def _plain(df: DataFrame) -> tuple[DataFrame, list[T.StructField]]:
    """``df`` with columns named ``_c0``, ``_c1``, ..., and its fields with their real names."""
    return df.toDF(*[f"_c{i}" for i in range(len(df.columns))]), df.schema.fields


def _named(fields: list[T.StructField], place: F.Column) -> F.Column:
    """The real name of the column at ``place``."""
    return F.element_at(F.array(*[F.lit(f.name) for f in fields]), place + 1)


def value_counts(df: DataFrame) -> DataFrame:
    """Rows per non-null value of every column: ``place`` of the column, ``value`` as text, ``number`` (null for other types), ``rows``."""
    plain, fields = _plain(df)
    entries = []
    for i, f in enumerate(fields):
        c = F.col(f"_c{i}")
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            c = F.when(c == 0, F.lit(0.0).cast(f.dataType)).otherwise(c)  # one zero, not two
        number = c.cast("double") if _is_numeric(f.dataType) else F.lit(None).cast("double")
        entries.append(F.struct(F.lit(i).alias("place"), c.cast("string").alias("value"), number.alias("number")))
    long = plain.select(F.explode(F.array(*entries)).alias("x")).select("x.*").where(F.col("value").isNotNull())
    return long.groupBy("place", "value", "number").agg(F.count("*").alias("rows"))


def profile_columns(df: DataFrame) -> DataFrame:
    """One row per column: missing, distinct, zeros, moments, quartiles, range and lengths."""
    plain, fields = _plain(df)
    aggs = [F.count("*").alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"_c{i}")
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).cast("string").alias(f"min{i}"), F.max(c).cast("string").alias(f"max{i}")]
        if _is_numeric(f.dataType):
            aggs += [F.avg(c.cast("double")).alias(f"mean{i}"), F.stddev_samp(c.cast("double")).alias(f"sd{i}")]
        if isinstance(f.dataType, T.StringType):
            aggs += [F.min(F.char_length(c)).alias(f"minl{i}"), F.max(F.char_length(c)).alias(f"maxl{i}")]

    def entry(i: int, f: T.StructField) -> F.Column:
        numeric, text = _is_numeric(f.dataType), isinstance(f.dataType, T.StringType)
        missing = F.col("_rows") - F.col(f"n{i}")
        return F.struct(
            F.lit(i).alias("place"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            missing.alias("missing"),
            F.try_divide(missing.cast("double"), F.col("_rows").cast("double")).alias("missing_share"),
            F.lit(numeric).alias("numeric"),
            (F.col(f"mean{i}") if numeric else F.lit(None).cast("double")).alias("mean"),
            (F.col(f"sd{i}") if numeric else F.lit(None).cast("double")).alias("stddev"),
            F.col(f"min{i}").alias("min_value"),
            F.col(f"max{i}").alias("max_value"),
            (F.col(f"minl{i}") if text else F.lit(None)).cast("int").alias("min_length"),
            (F.col(f"maxl{i}") if text else F.lit(None)).cast("int").alias("max_length"),
        )

    base = plain.agg(*aggs).select(F.explode(F.array(*[entry(i, f) for i, f in enumerate(fields)])).alias("p")).select("p.*")
    counts = durable(value_counts(df))
    values = counts.groupBy("place").agg(F.count("*").alias("distinct"), F.sum(F.when(F.col("number") == 0, F.col("rows"))).alias("zeros"))
    quartiles = exact_quantiles(counts, "number", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by=["place"], weight="rows")
    return base.join(values, "place", "left").join(quartiles, "place", "left").select(
        "column", "data_type", "missing", "missing_share", F.coalesce("distinct", F.lit(0)).alias("distinct"),
        F.when(F.col("numeric"), F.coalesce("zeros", F.lit(0))).alias("zeros"), "mean", "stddev",
        "p25", "p50", "p75", "min_value", "max_value", "min_length", "max_length",
    )


def profile_values(df: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` values of every column by rows (ties by value text) and the duplicate-row count."""
    plain, fields = _plain(df)
    top = top_k_per_group(value_counts(df), ["place"], [F.desc("rows"), F.asc("value")], k)
    dup = plain.groupBy(*plain.columns).agg(F.count("*").alias("_n")).agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("duplicate_rows"))
    return top.crossJoin(F.broadcast(dup)).select(
        _named(fields, F.col("place")).alias("column"), F.col("rank").cast("int").alias("rank"), "value", "rows", "duplicate_rows"
    )


def profile_histograms(df: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of every numeric column: ``column``, ``bin`` from 1, ``lower``, ``upper``, ``rows``.

    The first scan finds all ranges, the second counts all bins together. Bins include their lower
    bound, the last one also the maximum; if all values are equal they lie in bin 1. Nulls, NaN and
    infinities are left out, and columns without other values have no rows.
    """
    plain, fields = _plain(df)
    numeric = [i for i, f in enumerate(fields) if _is_numeric(f.dataType)]

    def finite(i: int) -> F.Column:
        v = F.col(f"_c{i}").cast("double")
        return F.when(F.abs(v) < float("inf"), v)  # NaN counts as larger than infinity

    ranges = plain.agg(F.count("*"), *[f(finite(i)).alias(f"{name}{i}") for i in numeric for name, f in (("lo", F.min), ("hi", F.max))]).first()
    entries, domain = [], []
    for i in numeric:
        lo, hi = ranges[f"lo{i}"], ranges[f"hi{i}"]
        if lo is None:
            continue
        width = hi / bins - lo / bins
        edges = [lo + b * width for b in range(bins)] + [hi]
        # Division may round a value across an edge, so the edges as reported decide.
        near = F.floor((finite(i) - lo) / width).cast("int") if width else F.lit(0)
        at = lambda b: F.element_at(F.array(*map(F.lit, edges)), F.greatest(F.lit(1), F.least(b + 1, F.lit(bins + 1))))
        number = near + (finite(i) >= at(near + 1)).cast("int") - (finite(i) < at(near)).cast("int") + 1
        number = F.greatest(F.lit(1), F.least(number, F.lit(bins))) if hi > lo else F.lit(1)
        entries.append(F.struct(F.lit(i).alias("place"), F.when(finite(i).isNotNull(), number).cast("int").alias("bin")))
        bounds = F.array(*[F.struct(F.lit(b + 1).alias("bin"), F.lit(edges[b]).alias("lower"), F.lit(edges[b + 1]).alias("upper")) for b in range(bins)])
        domain.append(F.struct(F.lit(i).alias("place"), bounds.alias("bins")))
    if not entries:
        return df.sparkSession.createDataFrame([], "column string, bin int, lower double, upper double, rows bigint")
    counts = plain.select(F.explode(F.array(*entries)).alias("x")).select("x.*").where(F.col("bin").isNotNull()).groupBy("place", "bin").agg(F.count("*").alias("rows"))
    every = df.sparkSession.range(1).select(F.explode(F.array(*domain)).alias("d")).select("d.place", F.explode("d.bins").alias("b")).select("place", "b.*")
    return every.join(counts, ["place", "bin"], "left").select(
        _named(fields, F.col("place")).alias("column"), "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def _correlation(n: F.Column, x: F.Column, y: F.Column, xx: F.Column, yy: F.Column, xy: F.Column) -> F.Column:
    """Pearson correlation from sums, null if a side doesn't vary beyond the rounding of its sums."""
    spread = lambda total, squares: F.when(squares - total * total / n > squares * 1e-13, squares - total * total / n)
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (xy - x * y / n) / F.sqrt(spread(x, xx) * spread(y, yy))))
    return F.when((n > 1) & spread(x, xx).isNotNull() & spread(y, yy).isNotNull(), bounded)


def profile_correlations(df: DataFrame) -> DataFrame:
    """Pearson correlation of each numeric column pair, and of each pair's null indicators.

    Every task multiplies its rows' matrix with itself, which gives the sums for all pairs in one
    pass, and the cluster adds them up: a table of 200 columns has 20,000 pairs but one scan.
    Columns are shifted by their mean first, so that large values lose no digits.
    """
    plain, fields = _plain(df)
    numeric = [i for i, f in enumerate(fields) if _is_numeric(f.dataType)]
    if len(fields) < 2:
        return df.sparkSession.createDataFrame([], "kind string, col_a string, col_b string, corr double")
    means = plain.agg(F.count("*"), *[F.avg(F.col(f"_c{i}").cast("double")).alias(f"_c{i}") for i in numeric]).first()
    shift = np.array([means[f"_c{i}"] or 0.0 for i in numeric])
    names = ("a", "b", "n", "x", "y", "xx", "yy", "xy")
    rows = plain.select(*[F.col(f"_c{i}").cast("double").alias(f"x{i}") for i in numeric], *[F.col(f"_c{i}").isNull().alias(f"m{i}") for i in range(len(fields))])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            missing = np.column_stack(columns[len(numeric) :]).astype(float)
            seen = 1 - missing[:, numeric]
            x = np.column_stack([*columns[: len(numeric)], np.zeros((len(missing), 0))])
            x = np.where(seen > 0, x - shift, 0.0)
            one = np.ones_like(missing)
            part = [m.T @ n for v, w in ((missing, one), (x, seen)) for m, n in ((w, w), (v, w), (w, v), (v * v, w), (w, v * v), (v, v))]
            total = part if total is None else [a + b for a, b in zip(total, part)]
        for kind, found in ((0, total[:6]), (1, total[6:])) if total else ():
            a, b = np.triu_indices(len(found[0]), 1)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(a), kind, np.int32)), pa.array(a.astype(np.int32)), pa.array(b.astype(np.int32)), *[pa.array(m[a, b]) for m in found]], names=["kind", *names])

    schema = "kind int, a int, b int, " + ", ".join(f"{n} double" for n in names[2:])
    added = rows.mapInArrow(sums, schema).groupBy("kind", "a", "b").agg(*[F.sum(n).alias(n) for n in names[2:]])
    value = F.col("kind") == 1
    numbers = [fields[i] for i in numeric] or fields
    name = lambda side: F.when(value, _named(numbers, F.least(F.col(side), F.lit(len(numbers) - 1)))).otherwise(_named(fields, F.col(side)))
    return added.select(
        F.when(value, "value").otherwise("missing").alias("kind"), name("a").alias("col_a"), name("b").alias("col_b"), _correlation(*map(F.col, names[2:])).alias("corr")
    )


def upload_profile(df: DataFrame) -> DataFrame:
    """Clean an uploaded table, then profile it: one row per kept column with the table's size."""
    cleaned = durable(clean_table(df))
    overview = table_overview(cleaned).select("row_count", "column_count")
    return profile_columns(cleaned).crossJoin(F.broadcast(overview))
