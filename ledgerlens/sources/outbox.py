"""The outbox: a date-partitioned table of reports and alerts waiting for delivery.

Writers never send messages. ``append_new`` adds only rows whose key is not in the outbox yet,
so reruns and re-deliveries alert each transaction at most once; ``replace_day`` rewrites the
partitions present in the new rows, so a rerun of a day's report replaces it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import durable
from ledgerlens.sources.sinks import replace_partitions


def read_outbox(spark: SparkSession, path: str) -> DataFrame | None:
    """The outbox table at ``path``, or None if nothing has been written there yet.

    Any other failure to read it is raised: taking it for an empty outbox would send all alerts again.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


#: Parts of an outbox by the hash of its key.
PARTS = 64


def append_new(rows: DataFrame, path: str, key: str, partition_by: str) -> int:
    """Append the rows whose ``key`` is not yet in the outbox; return how many were added.

    The outbox is split by the key's hash (``key_part``), and only the parts that ``rows`` belong to
    are compared, so a small append doesn't read an outbox that has grown large.
    """
    fresh = durable(rows.dropDuplicates([key]).withColumn("key_part", F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")))
    existing = read_outbox(rows.sparkSession, path)
    if existing is not None:
        fresh = durable(fresh.join(_same_parts(existing, fresh).select(key), key, "left_anti"))
    added = fresh.count()
    if added:
        fresh.write.mode("append").partitionBy(partition_by, "key_part").parquet(path)
    return added


def _same_parts(existing: DataFrame, rows: DataFrame) -> DataFrame:
    """The parts of an outbox that ``rows`` fall into; at most ``PARTS`` numbers are gathered."""
    return existing.where(F.col("key_part").isin([r[0] for r in rows.select("key_part").distinct().collect()]))


def replace_day(rows: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Write ``rows`` replacing only their ``partition_by`` days; return the whole outbox."""
    return replace_partitions(rows, path, partition_by)
