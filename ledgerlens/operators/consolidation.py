"""One complete, current row per transaction from a feed that repeats, re-delivers and corrects.

A delivery is what arrived for one transaction at one time (``ingested_at``). It may lack a field
or correct it, so every field keeps the latest value that any delivery gave it.

Two tables are kept under one folder, both split by a hash of the transaction id:

* ``deliveries``: every different row that ever arrived. Rows are only ever added.
* ``current``: one row per transaction, worked out from its deliveries.

A portion of the feed adds the rows that aren't there yet, then works out the parts it touches
again. The order of portions therefore doesn't matter, and a run that was cut short is mended by
taking in the same portion again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import durable, path_exists
from ledgerlens.sources.sinks import replace_partitions

FIELDS = ("account_id", "transaction_date", "amount", "transaction_type", "season")

#: Parts of the kept tables by the hash of the transaction id.
PARTS = 64
#: Most deliveries that one task works on, about; larger parts are cut into slices by the same hash.
SLICE_ROWS = 2_000_000


def consolidated(txns: DataFrame, fields: tuple[str, ...] = FIELDS, together: tuple[str, ...] = ()) -> DataFrame:
    """One row per transaction: each of ``fields`` as last delivered, and how often and when it was delivered.

    Copies of one delivery that disagree on a field give its largest value, so row order never matters.
    ``together`` names columns that follow from the transaction id and are kept; rows that are already
    placed by one of them aren't moved again.
    """
    latest = [
        F.max(F.when(F.col(c).isNotNull(), F.struct("ingested_at", c)))[c].alias(c) for c in fields
    ]
    return txns.groupBy("transaction_id", *together).agg(
        *latest,
        F.count_distinct("ingested_at").alias("deliveries"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def placed(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` (``count``, about) with their ``slice``, each slice in one task.

    A slice holds whole transactions of one part, so a task writes one file and can sum up its transactions alone.
    """
    slices = PARTS * max(1, -(-count // (PARTS * SLICE_ROWS)))
    return rows.withColumn("slice", F.pmod(F.xxhash64("transaction_id"), F.lit(slices)).cast("int")).repartitionById(slices, "slice")


def _by_part(rows: DataFrame) -> DataFrame:
    return rows.withColumn("part", F.col("slice") % PARTS).drop("slice")


def take_in(portion: DataFrame, path: str) -> DataFrame:
    """Merge a ``portion`` of the feed into the tables kept at ``path``; return the consolidated table."""
    spark = portion.sparkSession
    deliveries, current = os.path.join(path, "deliveries"), os.path.join(path, "current")
    part = F.pmod(F.xxhash64("transaction_id"), F.lit(PARTS)).cast("int")
    touched = [r["part"] for r in portion.select(part.alias("part")).distinct().collect()]
    fresh = portion.select("transaction_id", *FIELDS, "ingested_at").distinct()
    if path_exists(spark, deliveries):
        known = spark.read.parquet(deliveries).where(F.col("part").isin(touched))
        fresh = durable(fresh.subtract(known.select(fresh.columns)))
    _by_part(placed(fresh, portion.count())).write.mode("append").partitionBy("part").parquet(deliveries)
    # Parts that the portion touches are worked out anew even if nothing in it was new: an earlier
    # run may have stopped between the two tables.
    again = spark.read.parquet(deliveries).where(F.col("part").isin(touched)).drop("part")
    table = _by_part(consolidated(placed(again, again.count()), together=("slice",)))
    return replace_partitions(table, current, "part").drop("part")
