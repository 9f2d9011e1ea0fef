"""Case files: what else happened on the account of a fraudulent transaction.

Pairing every fraud with its neighbours would grow with the square of an account's activity, and
one account can hold a large share of the feed. Counts and sums over a time window are instead
differences of running totals: what lies up to its end, less what lies before its start.

The running totals are made in two steps, so that no task gets all rows of an account: within one
hour of an account row by row, and over its hours from one total per hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.consolidation import consolidated
from ledgerlens.session import durable

#: What is counted and summed: the transactions, their amounts, and the frauds among them.
TOTALS = ("transactions", "amount", "frauds")

#: Order of rows with the same time: a window starts before its transactions and ends after them.
STARTS, HAPPENS, ENDS = 0, 1, 2


def fraud_case_files(fraud: DataFrame, txns: DataFrame, days: int = 7) -> DataFrame:
    """One row per fraudulent transaction with its account's other activity ``days`` before and after.

    Both ends of the window count, and so do transactions at the very time of the fraud (as before).
    A fraud without a known account or date has zeros.
    """
    found = fraud.where(F.col("fraud") == -1).select("transaction_id").distinct().withColumn("is_fraud", F.lit(True))
    tx = consolidated(txns, ("account_id", "transaction_date", "amount"))
    tx = durable(
        tx.join(found, "transaction_id", "full").select(
            "transaction_id", "account_id", "transaction_date", "amount", F.coalesce("is_fraud", F.lit(False)).alias("is_fraud")
        )
    )
    cases = tx.where("is_fraud").drop("is_fraud")
    placed = F.col("account_id").isNotNull() & F.col("transaction_date").isNotNull()
    totals = _totals_at(tx.where(placed), _window_edges(cases.where(placed), days))
    # The fraud itself lies in its own window before it and is taken off there.
    own = {"transactions": F.lit(1), "amount": F.coalesce("amount", F.lit(0)), "frauds": F.lit(1)}
    columns = []
    for when, end, start in (("before", "at", "from"), ("after", "to", "at")):
        for total in TOTALS:
            value = F.col(f"{end}_{total}") - F.col(f"{start}_{total}") - (own[total] if when == "before" else F.lit(0))
            kind = "decimal(28,2)" if total == "amount" else "bigint"
            columns.append(F.coalesce(value, F.lit(0)).cast(kind).alias(f"{total}_{when}"))
    return cases.join(totals, "transaction_id", "left").select(
        "transaction_id", "account_id", "transaction_date", "amount", *columns
    )


def _hour(time: str) -> Column:
    return F.date_trunc("hour", time).cast("timestamp_ntz")


def _window_edges(cases: DataFrame, days: int) -> DataFrame:
    """Three times per case: the start of its window, its own time, and the window's end."""
    span = F.make_interval(days=F.lit(days))
    edge = lambda name, time, order: F.struct(F.lit(name).alias("edge"), time.cast("timestamp_ntz").alias("time"), F.lit(order).alias("order"))
    time = F.col("transaction_date")
    return cases.select(
        "transaction_id", "account_id",
        F.inline(F.array(edge("from", time - span, STARTS), edge("at", time, ENDS), edge("to", time + span, ENDS))),
    )


def _totals_at(tx: DataFrame, edges: DataFrame) -> DataFrame:
    """The account's running totals at each edge, one row per case with columns such as ``from_amount``."""
    happened = tx.select(
        F.lit(None).cast("bigint").alias("transaction_id"), "account_id", F.lit(None).cast("string").alias("edge"),
        F.col("transaction_date").alias("time"), F.lit(HAPPENS).alias("order"),
        F.lit(1).alias("transactions"), F.coalesce("amount", F.lit(0)).cast("decimal(18,2)").alias("amount"),
        F.col("is_fraud").cast("int").alias("frauds"),
    )
    nothing = {"transactions": F.lit(0), "amount": F.lit(0).cast("decimal(18,2)"), "frauds": F.lit(0)}
    line = happened.unionByName(edges.withColumns(nothing)).withColumn("hour", _hour("time"))
    so_far = Window.partitionBy("account_id", "hour").orderBy("time", "order").rowsBetween(Window.unboundedPreceding, 0)
    within = line.select(
        "transaction_id", "account_id", "hour", "edge", *[F.sum(t).over(so_far).alias(t) for t in TOTALS]
    ).where(F.col("edge").isNotNull())
    # An account has as many rows here as hours in which something happened, however busy it is.
    earlier = Window.partitionBy("account_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = line.groupBy("account_id", "hour").agg(*[F.sum(t).alias(t) for t in TOTALS])
    before = hours.select("account_id", "hour", *[F.coalesce(F.sum(t).over(earlier), F.lit(0)).alias(f"earlier_{t}") for t in TOTALS])
    at = within.join(before, ["account_id", "hour"])
    return at.groupBy("transaction_id").agg(*[
        F.max(F.when(F.col("edge") == edge, F.col(t) + F.col(f"earlier_{t}"))).alias(f"{edge}_{t}")
        for edge in ("from", "at", "to") for t in TOTALS
    ])
