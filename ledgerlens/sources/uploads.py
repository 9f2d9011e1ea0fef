"""Import of CSV files with unknown columns, stored as named tables that every ad-hoc job accepts.

A quoted field may hold line breaks, so a line can't be parsed without knowing whether it starts inside
quotes. Large files are still read by many tasks: each line is reduced to what it does to that state (if it
begins outside quotes, and if it begins inside), and running these over the blocks of a file tells every
line its own state. Only records of several lines are then put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.session import dataset_output_dir, durable, path_exists
from ledgerlens.sources.sinks import replace_table
from ledgerlens.sources.tables import SCHEMAS, read_table, table_path

#: What spreadsheet and database exports write for a missing value.
MISSING = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")
WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A field is quoted if it starts with a quote; inside, two quotes stand for one.
_QUOTED = r'"(?:[^"]++|"")*+'
_FIELDS = rf'(?:(?:{_QUOTED}"(?!"))?+[^,"][^,]*+,|(?:{_QUOTED}"(?!"))?+,)*+'
_ENDS_INSIDE = rf"^{_FIELDS}{_QUOTED}$"
_STAYS_INSIDE = r'^(?:[^"]++|"")*+$'
_CLOSED = r'^(?:[^"]++|"")*+"'


def distinct_headers(headers: list[str]) -> list[str]:
    """Header names trimmed; empty ones are named by their place, and equal ones (in any case) numbered apart."""
    names: list[str] = []
    for place, header in enumerate(headers, 1):
        plain = (header or "").strip("﻿ \t\r\n") or f"column_{place}"
        name, number = plain, 2
        while name.lower() in {n.lower() for n in names}:
            name, number = f"{plain}_{number}", number + 1
        names.append(name)
    return names


def _running(lines: DataFrame, group: list[str], order: str) -> DataFrame:
    """``lines`` with ``inside``: whether each begins inside quotes, null where that depends on what comes before the group.

    ``opens`` and ``stays`` say whether a line ends inside quotes if it begins outside or inside. Where both
    agree they fix the state; where they differ the line keeps it (``stays``) or turns it round.
    """
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.coalesce(F.sum(F.when(F.col("opens") & ~F.col("stays"), 1).otherwise(0)).over(before), F.lit(0))
    lines = lines.withColumn("turns", turns % 2)
    fixed = F.when(F.col("opens") == F.col("stays"), (F.col("opens").cast("int") + F.col("turns")) % 2)
    last = F.last(fixed, ignorenulls=True).over(before)
    return lines.withColumn("inside", (last + F.col("turns")) % 2)


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at ``path`` as text (``file``, ``number`` from 1, ``record``); record 1 is the header."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), F.col("value").alias("text")
    )
    body = F.regexp_replace("text", "\r$", "")
    quoted = F.instr("text", '"') > 0
    after_quote = F.regexp_replace(body, _CLOSED, "x")  # what follows a closing quote goes on as a plain field
    lines = lines.withColumns({
        "opens": F.when(quoted, body.rlike(_ENDS_INSIDE)).otherwise(False),
        "stays": F.when(quoted, body.rlike(_STAYS_INSIDE) | after_quote.rlike(_ENDS_INSIDE)).otherwise(True),
    })
    lines = durable(_running(lines, ["file", "block"], "line"))

    # What each block does to the state, as if it were one line; then the state at the start of every block.
    ends = lambda start: F.max_by(F.when(F.coalesce(F.col("inside"), (F.lit(start) + F.col("turns")) % 2) == 1, F.col("stays")).otherwise(F.col("opens")), "line")
    blocks = _running(lines.groupBy("file", "block").agg(ends(0).alias("opens"), ends(1).alias("stays")), ["file"], "block")
    at_start = F.coalesce((F.col("inside")), F.col("turns"))  # a file begins outside quotes
    lines = lines.join(blocks.select("file", "block", at_start.alias("start")), ["file", "block"])
    inside = F.coalesce(F.col("inside"), (F.col("start") + F.col("turns")) % 2) == 1
    lines = lines.select("file", "block", "line", "text", (~inside).alias("first"), F.when(inside, F.col("stays")).otherwise(F.col("opens")).alias("goes_on"))

    starts = lines.groupBy("file", "block").agg(F.count_if("first").alias("records"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select("file", "block", F.coalesce(F.sum("records").over(earlier), F.lit(0)).alias("offset"))
    so_far = F.count_if("first").over(Window.partitionBy("file", "block").orderBy("line"))
    numbered = lines.withColumn("count", so_far).join(offsets, ["file", "block"]).withColumn("number", F.col("offset") + F.col("count"))
    whole = F.col("first") & ~F.col("goes_on")
    parts = F.sort_array(F.collect_list(F.struct("block", "line", "text")))
    several = numbered.where(~whole).groupBy("file", "number").agg(F.array_join(F.transform(parts, lambda p: p["text"]), "\n").alias("record"))
    records = numbered.where(whole).select("file", "number", F.col("text").alias("record")).unionByName(several)
    return records.withColumn("record", F.regexp_replace("record", "\r$", ""))


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """The fields of headered CSV files as text, in columns named by the header; missing values are null.

    All files of a folder have the header of the first. Surplus fields are dropped and missing ones null.
    """
    header = spark.read.option("multiLine", True).option("escape", '"').csv(path).first()
    names = distinct_headers(list(header) if header else [])
    if not names:
        return spark.createDataFrame([], "column_1 string")
    fields = ", ".join(f"_{i} string" for i in range(len(names)))
    options = {"escape": '"', "multiLine": "true", "nullValue": "", "emptyValue": "", "maxCharsPerColumn": "-1"}
    rows = csv_records(spark, path).where("number > 1 and record != ''").select(F.from_csv("record", fields, options).alias("r")).select("r.*")
    present = lambda c: F.when(~F.col(c).isin(*MISSING), F.col(c))
    return rows.select(*[present(f"_{i}").alias(name) for i, name in enumerate(names)])


def typed_columns(text: DataFrame) -> DataFrame:
    """``text`` without empty rows and columns, numbers as bigint or double where a whole column allows it.

    A column becomes bigint if all its values are whole 64-bit numbers, else double if all are decimal
    numbers; blanks around a number don't matter. One row of counts decides for all columns.
    """
    plain = text.toDF(*[f"_{i}" for i in range(len(text.columns))])

    def number(c: str, kind: str, pattern: str) -> Column:
        return F.when(F.trim(c).rlike(pattern), F.trim(c).try_cast(kind))

    kinds = {"bigint": WHOLE, "double": DECIMAL}
    found = plain.agg(*[F.count(c).alias(f"{c}_text") for c in plain.columns], *[F.count(number(c, k, p)).alias(f"{c}_{k}") for c in plain.columns for k, p in kinds.items()]).first()
    columns = []
    for c, name in zip(plain.columns, text.columns):
        if found[f"{c}_text"]:
            kind = next((k for k in kinds if found[f"{c}_{k}"] == found[f"{c}_text"]), None)
            columns.append((number(c, kind, kinds[kind]) if kind else F.col(c)).alias(name))
    filled = F.coalesce(*[F.when(F.col(c).isNotNull(), True) for c in plain.columns], F.lit(False))
    return plain.where(filled).select(*columns)


def imported_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the imported table ``name`` is kept, beside other results of ``data_dir``."""
    return dataset_output_dir(spark, data_dir, "imported", name)


def import_csv_table(spark: SparkSession, data_dir: str, path: str, name: str) -> DataFrame:
    """Import the headered CSV file or folder ``path`` as table ``name``; an earlier import of that name is replaced.

    A bank table can't be replaced this way. The stored table is returned, and ``open_table`` finds it by name.
    """
    if name in SCHEMAS:
        raise ValueError(f"{name} is a bank table; import the file under another name")
    return replace_table(typed_columns(durable(read_csv(spark, path))), imported_path(spark, data_dir, name))


def open_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Any table by name: a bank table, an imported one, or another Parquet table of ``data_dir``."""
    if name in SCHEMAS:
        return read_table(spark, data_dir, name)
    imported = imported_path(spark, data_dir, name)
    return spark.read.parquet(imported if path_exists(spark, imported) else table_path(data_dir, name))
