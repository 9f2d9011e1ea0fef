"""Tables written between the steps of a job, on storage that every executor can read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from ledgerlens.session import checkpoint_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, stored as Parquet in the shared checkpoint folder and read back.

    It cuts the lineage, so a lost executor costs the tasks it ran and not the steps before,
    and it keeps iterations from recomputing their input. ``name`` only labels the folder.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_fields(schema: StructType, **types: DataType) -> StructType:
    """``schema`` with further nullable fields."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in types.items())])
