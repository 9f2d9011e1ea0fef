"""Support-call performance: volume, resolution, duration and heavy callers.

Most reports look at the selected calls: rows with a call date (by default the whole observed
date range). The resolved flag is compared lower-cased but untrimmed; first-call resolution
counts only an exact ``Yes``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import day_name, is_yes, literal_table, ratio, ts_lit, weekday_monday0
from ledgerlens.functions.stats import equal_width_histogram
from ledgerlens.operators.relational import first_available

WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def selected_calls(calls: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Calls whose date lies in ``[start, end]`` (inclusive); open ends keep every dated call."""
    rows = calls.where(F.col("call_date").isNotNull())
    if start is not None:
        rows = rows.where(F.col("call_date") >= ts_lit(start))
    if end is not None:
        upper = datetime(end.year, end.month, end.day) + timedelta(days=1)
        rows = rows.where(F.col("call_date") < ts_lit(upper))
    return rows


def call_calendar(calls: DataFrame) -> DataFrame:
    """Every call row with year, month, day name, hour, quarter and minutes added."""
    d = F.col("call_date")
    return calls.select(
        "call_id",
        "customer_id",
        "call_date",
        "issue_type",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        day_name(d).alias("day_name"),
        F.hour(d).alias("hour"),
        F.quarter(d).alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_label"),
        (F.col("call_duration") / 60.0).alias("duration_minutes"),
    )


def call_kpis(calls: DataFrame) -> DataFrame:
    """Distinct calls, resolved rows, their difference and the resolution rate in percent."""
    agg = calls.agg(F.count_distinct("call_id").alias("total_calls"), F.count_if(is_yes("resolved")).alias("resolved_calls"))
    return agg.select(
        "total_calls",
        "resolved_calls",
        (F.col("total_calls") - F.col("resolved_calls")).alias("unresolved_calls"),
        F.coalesce(ratio(F.col("resolved_calls") * 100, F.col("total_calls")), F.lit(0.0)).alias("resolution_rate"),
    )


def call_resolution_split(calls: DataFrame, start: date | None = None, end: date | None = None) -> DataFrame:
    """Resolved against all other selected calls; always two rows."""
    agg = selected_calls(calls, start, end).agg(
        F.count_if(is_yes("resolved")).alias("r"), F.count("*").alias("n")
    )
    return agg.select(F.explode(F.array(
        F.struct(F.lit("Resolved").alias("resolution"), F.col("r").alias("calls")),
        F.struct(F.lit("Unresolved").alias("resolution"), (F.col("n") - F.col("r")).alias("calls")),
    )).alias("x")).select("x.resolution", "x.calls")


def resolution_by_issue(calls: DataFrame) -> DataFrame:
    """Calls per issue and raw flag, for issues showing two or more raw flag values."""
    groups = (
        selected_calls(calls)
        .where(F.col("issue_type").isNotNull() & F.col("resolved").isNotNull())
        .groupBy("issue_type", "resolved")
        .agg(F.count("*").alias("calls"))
    )
    varied = groups.groupBy("issue_type").agg(F.count("*").alias("_flags")).where(F.col("_flags") >= 2)
    return groups.join(varied.select("issue_type"), "issue_type", "left_semi")


def calls_by_weekday(calls: DataFrame) -> DataFrame:
    """Seven rows, Monday (0) to Sunday (6), with the busiest day (ties to the earliest)."""
    counts = (
        selected_calls(calls)
        .groupBy(weekday_monday0("call_date").alias("weekday"))
        .agg(F.count("*").alias("n"))
    )
    domain = literal_table(calls.sparkSession, ("weekday", "day_name"), list(enumerate(WEEKDAYS)))
    full = domain.join(counts, "weekday", "left").select(
        "weekday", "day_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("calls")
    )
    busiest = counts.agg(F.min_by("weekday", F.struct((-F.col("n")).alias("n"), F.col("weekday"))).alias("_top"))
    return full.crossJoin(F.broadcast(busiest)).select(
        "weekday", "day_name", "calls", F.coalesce(F.col("weekday") == F.col("_top"), F.lit(False)).alias("is_busiest")
    )


def daily_call_volume(calls: DataFrame) -> DataFrame:
    return selected_calls(calls).groupBy(F.to_date("call_date").alias("day")).agg(F.count("*").alias("calls"))


def top_issues(calls: DataFrame, k: int = 10) -> DataFrame:
    """Most frequent issues; each row carries its calls as a percent of all selected calls."""
    rows = selected_calls(calls)
    counts = rows.where(F.col("issue_type").isNotNull()).groupBy("issue_type").agg(F.count("*").alias("calls"))
    total = rows.agg(F.count("*").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("issue_type", "calls", ratio(F.col("calls") * 100, F.col("_total")).alias("share_of_selected"))
        .orderBy(F.desc("calls"), "issue_type")
        .limit(k)
    )


def _calls_per_customer(calls: DataFrame) -> DataFrame:
    return (
        selected_calls(calls)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("calls"))
    )


def calls_per_customer_histogram(calls: DataFrame, bins: int = 5) -> DataFrame:
    return equal_width_histogram(_calls_per_customer(calls), "calls", bins, "customers")


#: Spellings of the optional customer-name column, in order of preference.
NAME_COLUMNS = ("name", "customer_name", "full_name")


def top_callers(calls: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """Heaviest callers with name and state; the top ``k`` are cut before the customer join.

    Name and state are optional in a customer extract; when absent they come back null.
    """
    top = _calls_per_customer(calls).orderBy(F.desc("calls"), "customer_id").limit(k)
    details = customers.select(
        "customer_id", first_available(customers, NAME_COLUMNS, "name"), first_available(customers, ("state",), "state")
    )
    return top.join(details, "customer_id", "left").select("customer_id", "calls", "name", "state")


def call_duration_by_issue(calls: DataFrame, k: int = 10) -> DataFrame:
    """Mean minutes over all selected calls, plus the ``k`` issues with the longest calls."""
    rows = selected_calls(calls).withColumn("minutes", F.col("call_duration") / 60.0)
    overall = rows.agg(F.avg("minutes").alias("avg_minutes")).select(
        F.lit(None).cast("string").alias("issue_type"), F.lit(True).alias("is_overall"), "avg_minutes"
    )
    per_issue = (
        rows.where(F.col("issue_type").isNotNull())
        .groupBy("issue_type")
        .agg(F.avg("minutes").alias("avg_minutes"))
        .orderBy(F.desc_nulls_last("avg_minutes"), "issue_type")
        .limit(k)
        .select("issue_type", F.lit(False).alias("is_overall"), "avg_minutes")
    )
    return overall.unionByName(per_issue)


def first_call_resolution(calls: DataFrame) -> DataFrame:
    """Percent of selected calls with an exact ``Yes``, overall and per issue type."""
    fcr = F.coalesce(F.col("first_call_resolution") == F.lit("Yes"), F.lit(False))
    grouped = selected_calls(calls).rollup("issue_type").agg(
        F.grouping("issue_type").alias("_g"), F.count("*").alias("calls"), F.count_if(fcr).alias("_fcr")
    )
    return grouped.where((F.col("_g") == 1) | F.col("issue_type").isNotNull()).select(
        "issue_type",
        (F.col("_g") == 1).alias("is_overall"),
        "calls",
        ratio(F.col("_fcr") * 100, F.col("calls")).alias("fcr_percent"),
    )
