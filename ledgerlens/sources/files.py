"""File copies of the bank tables in CSV, as exported by operational systems.

A CSV export has a header row; some exporters add a leading, blank-named index column, which
Spark names ``_c0``. Columns are matched by name and cast to the fixed schema, so column order
in the file does not matter and missing optional columns come back as null. Quoted fields may
span lines (chat messages do) and quotes inside them are doubled; multi-line parsing reads
each file in one task, so large exports should land as many files. CSV cannot tell an empty
string from a missing value, so both are read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.tables import SCHEMAS

#: Header names that mark an exporter's row-index column rather than data.
INDEX_COLUMNS = ("_c0", "Unnamed: 0", "")


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one bank table from headered CSV and conform it to the table's fixed schema."""
    raw = (
        spark.read.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    raw = raw.drop(*[c for c in raw.columns if c.strip() in INDEX_COLUMNS])
    present = {c.strip(): c for c in raw.columns}
    return raw.select(
        *[
            (F.col(f"`{present[f.name]}`").try_cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(
                f.name
            )
            for f in SCHEMAS[name].fields
        ]
    )
