"""Table writers for job outputs.

``replace_table`` rewrites a whole table; ``replace_partitions`` rewrites only the partitions
present in the new rows (dynamic partition overwrite), so a rerun for the same day replaces
that day and leaves other days alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole Parquet table at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the ``partition_by`` values present in ``df``; return the whole table."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_by)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)
