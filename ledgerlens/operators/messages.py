"""Assistant chat logs: chart-request detection, spec extraction, transcripts and answers.

Messages are keyed by (conv_id, turn); repeated rows are one message. Users write in English
or Arabic; assistant replies to chart requests carry a JSON spec ``{type, dataframe, x, y}``
that may be bare, wrapped in prose or a code fence, truncated, or missing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.columns import literal_table
from ledgerlens.operators.adhoc import measure_sum
from ledgerlens.session import durable

#: Words that mark a chart request, matched as lower-cased substrings (Arabic and English).
CHART_KEYWORDS = ("رسم", "شارت", "رسم بياني", "plot", "chart", "visualize", "graph", "عرض")

#: The spec used when a reply holds no parsable JSON object.
DEFAULT_SPEC = {"chart_type": "bar", "dataframe": "fraud_df", "x": "TransactionType", "y": "count"}

#: Table names a spec may use, and the bank table each one means.
SPEC_TABLES = {
    "customers": "bank_customers",
    "accounts": "accounts",
    "transactions": "txns",
    "loans": "loans",
    "cards": "cards",
    "calls": "support_calls",
    "fraud": "fraud_txns",
    "fraud_df": "fraud_txns",
}


def messages_once(messages: DataFrame) -> DataFrame:
    """One row per (conv_id, turn); repeated rows are copies."""
    return messages.dropDuplicates(["conv_id", "turn"])


def is_chart_request(text: Column) -> Column:
    lowered = F.lower(text)
    hit = F.lit(False)
    for word in CHART_KEYWORDS:
        hit = hit | lowered.contains(F.lit(word))
    return F.coalesce(hit, F.lit(False))


def flag_chart_requests(messages: DataFrame) -> DataFrame:
    """Each user message with whether it asks for a chart."""
    return (
        messages_once(messages.where(F.col("role") == "user"))
        .select("conv_id", "turn", is_chart_request(F.col("text")).alias("is_chart_request"))
    )


def _string_field(obj: Column, name: str) -> Column:
    value = F.try_variant_get(obj, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(obj, f"$.{name}", "string"))


def parse_spec(text: Column) -> list[Column]:
    """Columns parsed, chart_type, dataframe, x, y from a reply's text.

    The candidate runs from the first ``{`` to the last ``}``, or is the whole trimmed text if
    there is none. It must be exactly one JSON object: it is parsed inside ``[...]`` so trailing
    text makes it invalid. Fields that are missing or not strings are null; ``type`` and
    ``dataframe`` then default to ``bar`` and ``fraud_df``.
    """
    braced = F.regexp_extract(text, r"(?s)(\{.*\})", 1)
    candidate = F.when(braced != "", braced).otherwise(F.trim(text))
    wrapped = F.try_parse_json(F.concat(F.lit("["), candidate, F.lit("]")))
    obj = F.try_variant_get(wrapped, "$[0]", "variant")
    parsed = F.coalesce(
        F.schema_of_variant(obj).startswith("OBJECT") & F.try_variant_get(wrapped, "$[1]", "variant").isNull(),
        F.lit(False),
    )
    d = DEFAULT_SPEC
    return [
        parsed.alias("parsed"),
        F.when(parsed, F.coalesce(_string_field(obj, "type"), F.lit("bar"))).otherwise(F.lit(d["chart_type"])).alias("chart_type"),
        F.when(parsed, F.coalesce(_string_field(obj, "dataframe"), F.lit("fraud_df"))).otherwise(F.lit(d["dataframe"])).alias(
            "dataframe"
        ),
        F.when(parsed, _string_field(obj, "x")).otherwise(F.lit(d["x"])).alias("x"),
        F.when(parsed, _string_field(obj, "y")).otherwise(F.lit(d["y"])).alias("y"),
    ]


def extract_chart_specs(messages: DataFrame) -> DataFrame:
    """The spec of each assistant reply that directly follows a flagged chart request."""
    requests = flag_chart_requests(messages).where("is_chart_request").select(
        "conv_id", (F.col("turn") + 1).alias("turn")
    )
    replies = messages_once(messages.where(F.col("role") == "assistant")).join(requests, ["conv_id", "turn"], "left_semi")
    return replies.select("conv_id", "turn", *parse_spec(F.col("text")))


def conversation_transcripts(messages: DataFrame) -> DataFrame:
    """One transcript per conversation: ``User: ``/``Assistant: `` + text + blank line, by turn.

    A conversation is one output value, so its messages are gathered in one group; each line
    is built before the gather so only the finished lines are held.
    """
    once = messages_once(messages)
    line = F.concat(
        F.when(F.col("role") == "user", F.lit("User: ")).otherwise(F.lit("Assistant: ")),
        F.coalesce(F.col("text"), F.lit("")),
        F.lit("\n\n"),
    )
    return once.groupBy("conv_id").agg(
        F.count("*").alias("turns"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col("turn").alias("t"), line.alias("l")))), lambda s: s["l"]),
            "",
        ).alias("transcript"),
    )


def _normal(name: str) -> str:
    return re.sub(r"[^0-9a-z]", "", name.lower())


def _normal_col(col: Column) -> Column:
    """The same normalisation as ``_normal``, as a column expression."""
    return F.regexp_replace(F.lower(col), "[^0-9a-z]", "")


DATE_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)


def column_catalog(tables: dict[str, DataFrame]) -> DataFrame:
    """(spec_table, table, column, key, is_date, is_number) for every column of the tables a spec may name.

    ``key`` is the column name lower-cased with non-alphanumerics removed, so a spec saying
    ``TransactionType`` finds ``transaction_type``. The catalog is as small as the schemas.
    """
    spark = next(iter(tables.values())).sparkSession
    rows = []
    for alias, table in SPEC_TABLES.items():
        if table in tables:
            rows += [
                (alias, table, f.name, _normal(f.name), isinstance(f.dataType, DATE_TYPES), isinstance(f.dataType, T.NumericType))
                for f in tables[table].schema.fields
            ]
    return literal_table(spark, ("spec_table", "table", "column", "key", "is_date", "is_number"), rows)


def resolve_chart_specs(specs: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """The table and columns that answer each of ``specs``, with a fallback for every name that means nothing.

    ``columns`` has the column names of each table. An unknown table becomes the fraud export, an
    unknown x the table's first column, an unknown or missing y a plain count. ``x_found`` and
    ``y_found`` tell where a name was understood; counting needs no column, so it always is. Every spec
    gives one row. The names are as few as the schemas have, so they are part of the plan.
    """
    tables = {alias: table for alias, table in SPEC_TABLES.items() if table in columns}
    lookup = lambda pairs: F.create_map(*[F.lit(v) for pair in pairs for v in pair])
    named = lookup((f"{table}.{_normal(c)}", c) for table, names in columns.items() for c in names)
    table = F.coalesce(F.try_element_at(lookup(tables.items()), F.col("dataframe")), F.lit(SPEC_TABLES["fraud_df"]))
    meant = lambda name: F.try_element_at(named, F.concat("table_name", F.lit("."), _normal_col(F.col(name))))
    first = F.try_element_at(lookup((t, names[0]) for t, names in columns.items()), F.col("table_name"))
    counted = F.col("y").isNull() | (F.lower("y") == "count")
    return specs.withColumn("table_name", table).select(
        "conv_id", "turn", "chart_type", "table_name",
        F.coalesce(meant("x"), first).alias("x_column"), meant("x").isNotNull().alias("x_found"),
        F.coalesce(meant("y"), F.lit("count")).alias("y_column"), (counted | meant("y").isNotNull()).alias("y_found"),
    )


def chart_id() -> Column:
    """Identifier of a distinct chart: table, x column, per-day flag and measure column."""
    named = F.concat_ws(
        "|", F.col("table"), F.col("x_col"), F.when(F.col("by_day"), "day").otherwise("value"),
        F.coalesce(F.col("y_col"), F.lit("count")),
    )
    return F.when(F.col("x_col").isNotNull(), named)


def chart_request_answers(messages: DataFrame, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Answer every chart request with grouped counts, or sums of the measure, of its table.

    Returns ``(requests, charts)``. ``requests`` has one row per chart request: conv_id, turn,
    chart_type, table, x, y, the ``chart_id`` of its answer and ``problem``. ``charts`` holds each distinct
    chart's groups once: chart_id, value, rows, y_count, y_sum. Keeping the groups apart from
    the requests keeps the output proportional to the distinct charts, not to requests times
    groups.

    Specs are resolved against the column catalog in Spark. The distinct resolved charts are
    bounded by the schemas (tables x columns x measures), so they are gathered, and each
    table is aggregated once for all of its requested groupings. Unknown tables fall back to
    the fraud export. A request whose x column is unknown stays, without a chart id and with
    ``problem`` saying so. Measures that aren't numbers are counted, not summed. Line charts over a date or timestamp
    column are answered per calendar day.
    """
    specs = extract_chart_specs(messages)
    catalog = column_catalog(tables)
    known = F.broadcast(catalog.select("spec_table", "table").distinct())
    with_table = specs.join(known, specs["dataframe"] == known["spec_table"], "left").select(
        "conv_id", "turn", "chart_type", F.coalesce("table", F.lit(SPEC_TABLES["fraud_df"])).alias("table"), "x", "y"
    )
    cols = F.broadcast(catalog.select("table", "column", "key", "is_date", "is_number").distinct())
    xr = cols.select(
        F.col("table").alias("xt"), F.col("column").alias("x_col"), F.col("key").alias("xk"), F.col("is_date").alias("x_date")
    )
    yr = cols.where("is_number").select(F.col("table").alias("yt"), F.col("column").alias("y_col"), F.col("key").alias("yk"))
    resolved = (
        with_table.join(xr, (with_table["table"] == xr["xt"]) & (_normal_col(with_table["x"]) == xr["xk"]), "left")
        .join(yr, (F.col("table") == yr["yt"]) & (_normal_col(F.col("y")) == yr["yk"]), "left")
        .select(
            "conv_id", "turn", "chart_type", "table", "x_col", "y_col",
            F.coalesce((F.col("chart_type") == F.lit("line")) & F.col("x_date"), F.lit(False)).alias("by_day"),
            F.when(F.col("x_col").isNull(), F.concat(F.lit("no column "), F.coalesce("x", F.lit("named")))).alias("problem"),
        )
        .withColumn("chart_id", chart_id())
    )
    # One row per request; fixed once so the replies are parsed a single time for both the
    # list of distinct charts and the request rows.
    resolved = durable(resolved)
    # Bounded by the schemas: one row per distinct (table, x column, by day, measure column).
    wanted = resolved.where("x_col is not null").select("table", "x_col", "by_day", "y_col").distinct().collect()
    per_table: dict[str, dict] = {}
    for r in wanted:
        plan = per_table.setdefault(r["table"], {"keys": set(), "ys": set()})
        plan["keys"].add((r["x_col"], r["by_day"]))
        if r["y_col"] is not None:
            plan["ys"].add(r["y_col"])
    schema = "chart_id string, value string, rows bigint, y_count bigint, y_sum double"
    charts = messages.sparkSession.createDataFrame([], schema)
    for t, p in sorted(per_table.items()):
        charts = charts.unionByName(answers_for_table(tables[t], t, sorted(p["keys"]), sorted(p["ys"])))
    requests = resolved.select(
        "conv_id", "turn", "chart_type", "table", F.col("x_col").alias("x"), F.col("y_col").alias("y"), "chart_id", "problem"
    )
    return requests, charts


def answers_for_table(df: DataFrame, table: str, keys: list[tuple[str, bool]], ys: list[str]) -> DataFrame:
    """Chart groups (chart_id, value, rows, y_count, y_sum) for every requested grouping of one
    table, in one pass.

    Each (x column, by day) pair is a grouping set of a single ``groupingSets`` aggregate, so
    the table is scanned and shuffled once however many groupings are asked of it. Rows whose
    grouping value is null are left out, as a chart drops them.
    """
    names = [f"k{i}" for i in range(len(keys))]
    exprs = [
        (F.date_format(F.to_date(F.col(x)), "yyyy-MM-dd") if by_day else F.col(x).cast("string")).alias(n)
        for n, (x, by_day) in zip(names, keys)
    ]
    slim = df.select(*exprs, *ys)
    aggs = [F.count("*").alias("rows"), *[F.grouping(n).alias(f"g_{n}") for n in names]]
    for y in ys:
        aggs += [F.count(y).alias(f"c__{y}"), measure_sum(df, y).cast("double").alias(f"s__{y}")]
    grouped = slim.groupingSets([[n] for n in names], *names).agg(*aggs)
    which = None
    for i, n in enumerate(names):
        cond = F.col(f"g_{n}") == 0
        which = F.when(cond, F.lit(i)) if which is None else which.when(cond, F.lit(i))
    value = F.coalesce(*[F.when(F.col(f"g_{n}") == 0, F.col(n)) for n in names])
    keyed = grouped.select(
        which.alias("_set"), value.alias("value"), "rows", *[c for y in ys for c in (f"c__{y}", f"s__{y}")]
    ).where(F.col("value").isNotNull())
    measures = [F.struct(F.lit(None).cast("string").alias("y"), F.lit(None).cast("bigint").alias("c"),
                         F.lit(None).cast("double").alias("s"))]
    measures += [F.struct(F.lit(y).alias("y"), F.col(f"c__{y}").alias("c"), F.col(f"s__{y}").alias("s")) for y in ys]
    x_names = F.array(*[F.lit(x) for x, _ in keys])
    by_days = F.array(*[F.lit(b) for _, b in keys])
    return keyed.select(
        F.lit(table).alias("table"),
        F.element_at(x_names, F.col("_set") + 1).alias("x_col"),
        F.element_at(by_days, F.col("_set") + 1).alias("by_day"),
        "value",
        "rows",
        F.explode(F.array(*measures)).alias("m"),
    ).select(
        "table", "x_col", "by_day", F.col("m.y").alias("y_col"), "value", "rows",
        F.col("m.c").alias("y_count"), F.col("m.s").alias("y_sum"),
    ).select(chart_id().alias("chart_id"), "value", "rows", "y_count", "y_sum")
