"""Gapless ranks within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.storage import written

#: Rows that one bucket of a group holds at most, about; a bucket is ranked within one task.
ROWS_PER_BUCKET = 100_000


def gapless_rank(
    df: DataFrame, group: str, spread: list[Column], order: list[str], rows: int, rank: str = "rank", priority: Column | None = None
) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in column ``rank``.

    ``spread`` is hashed into as many buckets as ``rows`` (the row count of ``df``) calls for, so
    a group that holds a third of all rows is ranked by many tasks. Rows are ordered by
    ``priority`` (a small non-negative integer), then by bucket, then by ``order`` in the bucket.
    Rows equal in ``order`` may trade places, so ``order`` should identify a row up to copies.
    """
    buckets = max(8, -(-rows // ROWS_PER_BUCKET) * 4)
    part = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    if priority is not None:
        part = priority.cast("long") * F.lit(buckets) + part
    dealt = df.withColumn("_bucket", part)
    sizes = dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return (
        dealt.join(offsets, [group, "_bucket"])
        .withColumn(rank, (F.col("_before") + inside - 1).cast("long"))
        .drop("_bucket", "_before")
    )


def ordered_positions(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``df`` with ``position``, from 0 within each ``group`` by ``order`` (nulls first), and ``total``, the rows of the group.

    Rows are dealt out by ranges of ``order``, so a group of any size is sorted by many tasks. The
    sorted rows are stored; what each task holds of a group then gives the positions. ``group`` is never null.
    """
    laid = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    laid = written(laid.withColumns({"_task": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "ordered")
    runs = laid.groupBy(group, "_task").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    earlier = F.sum("_rows").over(whole.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))
    shifts = runs.select(group, "_task", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(whole).alias("total"))
    return laid.join(shifts, [group, "_task"]).withColumn("position", F.col("_row") + F.col("_shift")).drop("_task", "_row", "_shift")
