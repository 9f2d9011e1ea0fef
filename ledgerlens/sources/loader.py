"""Typed loading of the raw bank tables.

Each raw table is read with its fixed schema; ``join_date`` and ``interest_rate`` are
converted from text; rows without a key (null first column) go to a quarantine table with the
reason; everything else is written as the typed table. Reruns overwrite the outputs.

Accounts, cards, loans and support calls may come from an operational database over JDBC.
All four relations are resolved before anything is read; if any of them fails (no driver,
no connection, missing table), all four are read from the file copies instead, so the four
never mix sources. A failure after resolution (a task error while reading) is not hidden.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.columns import clean_rate, parse_join_date
from ledgerlens.sources.files import read_csv_table
from ledgerlens.sources.tables import BANK_TABLES, SCHEMAS, read_table

#: Tables that may come from the operational database, always together.
DATABASE_TABLES = ("accounts", "cards", "loans", "support_calls")

#: Text columns converted on load: table -> (column, conversion).
CONVERSIONS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "bank_customers": ("join_date", parse_join_date),
    "loans": ("interest_rate", clean_rate),
}


#: Rows that one task reads from a database, about.
ROWS_PER_SLICE = 1_000_000


def key_slices(low: int, high: int, rows: int) -> dict[str, str]:
    """Reader options that cut the key range ``low`` to ``high`` into even slices of some ``ROWS_PER_SLICE`` rows."""
    slices = min(-(-rows // ROWS_PER_SLICE), high - low + 1)
    # The upper bound is exclusive: with the highest key itself the last slice would be larger.
    return {"lowerBound": str(low), "upperBound": str(high + 1), "numPartitions": str(slices)}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    key: str | None = None,
    load: Callable[[dict[str, str]], DataFrame] | None = None,
) -> DataFrame:
    """A table from a database, a large one by many tasks in slices of its integer ``key``.

    The key of a bank table is its first column. One query asks for the key's range and the number
    of rows; rows without a key come with the first slice. ``load`` reads a relation by its options.
    """
    load = load or (lambda options: spark.read.format("jdbc").options(**options).load())
    options = {**(properties or {}), "url": url, "dbtable": table}
    key = key or (SCHEMAS[table].fields[0].name if table in SCHEMAS else None)
    if key:
        asked = f"(SELECT min({key}) AS low, max({key}) AS high, count(*) AS row_count FROM {table}) key_range"
        low, high, rows = load({**options, "dbtable": asked}).first()
        if rows > ROWS_PER_SLICE and low is not None:
            options |= {"partitionColumn": key, **key_slices(int(low), int(high), int(rows))}
    return load(options)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of a raw relation to the table's fixed schema."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields])


def read_files(spark: SparkSession, files_dir: str, name: str, file_format: str = "parquet") -> DataFrame:
    """One table's file copy: ``<name>.parquet`` or headered ``<name>.csv`` in ``files_dir``."""
    if file_format == "csv":
        return read_csv_table(spark, os.path.join(files_dir, f"{name}.csv"), name)
    return read_table(spark, files_dir, name)


def resolve_sources(
    spark: SparkSession,
    files_dir: str,
    database: Callable[[str], DataFrame] | None = None,
    file_format: str = "parquet",
) -> tuple[dict[str, DataFrame], str]:
    """Raw relations for every table and the name of the source used for the database tables."""
    tables = {name: read_files(spark, files_dir, name, file_format) for name in BANK_TABLES}
    if database is None:
        return tables, "files"
    try:
        # Resolving the schema makes each relation contact its source without reading rows.
        from_db = {name: conform(database(name), name) for name in DATABASE_TABLES}
        for df in from_db.values():
            df.schema
    except Exception:
        return tables, "files"
    tables.update(from_db)
    return tables, "database"


def typed(name: str, raw: DataFrame) -> tuple[DataFrame, Column]:
    """The typed relation and a flag for rows whose raw text did not convert."""
    if name not in CONVERSIONS:
        return raw, F.lit(False)
    column, convert = CONVERSIONS[name]
    converted = convert(F.col(column))
    failed = F.col(column).isNotNull() & converted.isNull()
    return raw.withColumn("_unparsed", failed).withColumn(column, converted), F.col("_unparsed")


def load_bank_tables(
    spark: SparkSession,
    files_dir: str,
    out_dir: str,
    database: Callable[[str], DataFrame] | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Load every bank table; write typed and quarantine tables; return counts per table.

    File copies are Parquet or headered CSV (``file_format``). Columns of the result: table,
    rows_read, rows_rejected, rows_written, unparsed_values, source.
    """
    raw_tables, source = resolve_sources(spark, files_dir, database, file_format)
    counts = []
    for name in BANK_TABLES:
        converted, unparsed = typed(name, raw_tables[name])
        key = SCHEMAS[name].fields[0].name
        keyless = F.col(key).isNull()
        columns = [f.name for f in SCHEMAS[name].fields]
        converted.where(~keyless).select(*columns).write.mode("overwrite").parquet(os.path.join(out_dir, "typed", name))
        (
            raw_tables[name].where(F.col(key).isNull())
            .withColumn("reason", F.lit(f"null {key}"))
            .write.mode("overwrite")
            .parquet(os.path.join(out_dir, "quarantine", name))
        )
        table_source = source if name in DATABASE_TABLES else "files"
        counts.append(
            converted.agg(
                F.count("*").alias("rows_read"),
                F.count_if(keyless).alias("rows_rejected"),
                F.count_if(unparsed).alias("unparsed_values"),
            ).select(
                F.lit(name).alias("table"),
                "rows_read",
                "rows_rejected",
                (F.col("rows_read") - F.col("rows_rejected")).alias("rows_written"),
                "unparsed_values",
                F.lit(table_source).alias("source"),
            )
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
