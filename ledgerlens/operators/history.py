"""The daily report's customer and transaction figures for every past day, in one run.

Each day could be computed like the daily report, but that would read the feed once per day.
Instead every table is read once and turned into changes: on this day so many customers became
known, on that day so many became active or fell silent. Running totals of the changes give the
figures of all days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import date_lit, parse_join_date, ratio

#: A customer is at risk without a transaction in so many months.
SILENT_MONTHS = 6


def _first_midnight(time: Column) -> Column:
    """The first day whose midnight is at or after ``time``."""
    day = time.cast("date")
    return F.when(day.cast("timestamp_ntz") == time, day).otherwise(F.date_add(day, 1))


def _last_covered(day: Column) -> Column:
    """The last day from which going back six calendar months doesn't pass ``day``.

    Several days at the end of a long month lead back to the last day of a short one.
    """
    later = F.add_months(day, SILENT_MONTHS)
    return F.when(day == F.last_day(day), F.last_day(later)).otherwise(later)


def daily_history(customers: DataFrame, accounts: DataFrame, txns: DataFrame, first: date, last: date) -> DataFrame:
    """One row per day from ``first`` to ``last``: customers, joins, customers at risk, recent transactions."""
    joins = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", parse_join_date("join_date").cast("date").alias("joined")
    )
    # Who has no readable join date has been a customer all along.
    always = F.coalesce("joined", date_lit(first))
    members = joins.groupBy("customer_id").agg(F.min(always).alias("since"))
    changes = [
        _change(members.groupBy(F.col("since").alias("day")).agg(F.count("*").alias("n")), "members"),
        _change(joins.distinct().groupBy(F.col("joined").alias("day")).agg(F.count("*").alias("n")), "new_today"),
        _change(_activity_changes(members, accounts, txns), "active"),
        _change(_recent(txns), "recent_transactions"),
    ]
    names = ("members", "new_today", "active", "recent_transactions")
    every = changes[0]
    for change in changes[1:]:
        every = every.unionByName(change)
    # Earlier changes count towards the first day's running totals, but not as its own events.
    running, own = F.col("kind").isin("members", "active"), F.col("day") >= date_lit(first)
    by_day = (
        every.where((F.col("day") <= date_lit(last)) & (running | own))
        .groupBy(F.greatest("day", date_lit(first)).alias("report_date"))
        .agg(*[F.sum(F.when(F.col("kind") == name, F.col("n"))).alias(name) for name in names])
    )
    days = txns.sparkSession.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("report_date"))
    so_far = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint")
    rows = days.join(by_day, "report_date", "left").select(
        "report_date",
        total("members").alias("total_customers"),
        F.coalesce("new_today", F.lit(0)).cast("bigint").alias("new_today"),
        (total("members") - total("active")).alias("at_risk"),
        F.coalesce("recent_transactions", F.lit(0)).cast("bigint").alias("recent_transactions"),
    )
    return rows.select(
        "report_date", "total_customers", "new_today", "at_risk",
        ratio(F.col("at_risk"), F.col("total_customers")).alias("at_risk_share"), "recent_transactions",
    )


def _change(counts: DataFrame, kind: str) -> DataFrame:
    return counts.where(F.col("day").isNotNull()).select("day", F.lit(kind).alias("kind"), "n")


def _activity_changes(members: DataFrame, accounts: DataFrame, txns: DataFrame) -> DataFrame:
    """On each day: customers who become active, less those who fall silent.

    A transaction keeps its customer active from the next midnight until six months later, or until
    their next transaction takes over. These spells don't overlap, so each counts once.
    """
    dated = txns.where(F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull())
    by_account = dated.groupBy("account_id", _first_midnight(F.col("transaction_date")).alias("from")).agg(
        F.max(F.col("transaction_date").cast("date")).alias("day")
    )
    owners = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
    by_customer = by_account.join(owners, "account_id").groupBy("customer_id", "from").agg(F.max("day").alias("day"))
    # A customer has at most one row per calendar day here.
    next_from = F.lead("from").over(Window.partitionBy("customer_id").orderBy("from"))
    spells = by_customer.select(
        "customer_id", "from", F.least(F.date_add(_last_covered(F.col("day")), 1), next_from).alias("until")
    )
    known = spells.join(members, "customer_id").select(F.greatest("from", "since").alias("from"), "until")
    steps = known.where(F.col("from") < F.col("until")).select(
        F.inline(F.array(
            F.struct(F.col("from").alias("day"), F.lit(1).alias("step")),
            F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")),
        ))
    )
    return steps.groupBy("day").agg(F.sum("step").alias("n"))


def _recent(txns: DataFrame) -> DataFrame:
    """Rows dated within the day before each midnight; one dated exactly at midnight counts on both days."""
    time = F.col("transaction_date")
    day = _first_midnight(time)
    by_day = txns.where(time.isNotNull()).groupBy(day.alias("day"), (day.cast("timestamp_ntz") == time).alias("at_midnight")).agg(
        F.count("*").alias("n")
    )
    days = F.when(F.col("at_midnight"), F.array("day", F.date_add("day", 1))).otherwise(F.array("day"))
    return by_day.select(F.explode(days).alias("day"), "n")
