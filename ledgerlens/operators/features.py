"""The ten per-customer model inputs at an instant.

Every source is reduced to one row per customer before the joins: transactions are
de-duplicated by id, aggregated per account (a partial aggregate, so a heavy account costs
one row per task), joined to their owners and summed per customer; cards, loans and calls
are aggregated by customer directly. Only rows dated at or before the instant count.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import is_yes, parse_join_date, shift_months, ts_lit
from ledgerlens.operators.transactions import one_row_per_transaction

FEATURES = (
    "tenure",
    "total_balance",
    "number_of_accounts",
    "recency",
    "frequency",
    "monetary",
    "has_active_loan",
    "number_of_cards",
    "support_call_frequency",
    "resolution_rate",
)

#: Values for a customer with no rows in a source (resolution rate defaults to fully resolved).
NO_ROW_DEFAULTS = {
    "tenure": 0.0,
    "total_balance": 0.0,
    "number_of_accounts": 0,
    "recency": 0,
    "frequency": 0.0,
    "monetary": 0.0,
    "has_active_loan": 0,
    "number_of_cards": 0,
    "support_call_frequency": 0,
    "resolution_rate": 1.0,
}


def whole_days(earlier: Column, later: Column) -> Column:
    """Whole elapsed days from ``earlier`` to ``later`` (naive timestamps, no time zone involved).

    Only instants at or before the feature date are compared, so the difference is never
    negative and truncation is rounding down.
    """
    return F.timestamp_diff("DAY", earlier, later).cast("bigint")


def years(earlier: Column, later: Column) -> Column:
    """Elapsed time from ``earlier`` to ``later`` in years of 365.25 days, with fractions of a day."""
    return F.timestamp_diff("MICROSECOND", earlier, later) / F.lit(86_400_000_000.0) / 365.25


def merged_transactions(txns: DataFrame) -> DataFrame:
    """What the features need of each transaction, one row each.

    Copies are merged first: one without an account or date may be the only one with the amount.
    """
    return one_row_per_transaction(txns, ("account_id", "transaction_date", "amount"))


def customer_features(
    customers: DataFrame,
    accounts: DataFrame,
    txns: DataFrame,
    cards: DataFrame,
    loans: DataFrame,
    calls: DataFrame,
    as_of: datetime,
    merged: bool = False,
) -> DataFrame:
    """One row per customer with the ten features at ``as_of`` (see ``FEATURES``).

    ``merged`` says that ``txns`` are ``merged_transactions`` already, which serve any number of instants.
    """
    t = ts_lit(as_of)
    year_ago = ts_lit(shift_months(as_of, -12))

    joined = customers.select("customer_id", parse_join_date("join_date").alias("joined_at")).withColumn(
        "joined_at", F.when(F.col("joined_at") <= t, F.col("joined_at"))
    )

    balances = (
        accounts.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum("balance"), F.lit(0)).cast("double").alias("total_balance"),
            F.count_distinct("account_id").alias("number_of_accounts"),
        )
    )

    dated = (txns if merged else merged_transactions(txns)).where(F.col("account_id").isNotNull() & (F.col("transaction_date") <= t))
    per_account = dated.groupBy("account_id").agg(
        F.max("transaction_date").alias("last_tx"),
        F.count_if(F.col("transaction_date") >= year_ago).alias("tx_12m"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
    )
    activity = (
        per_account.join(accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(
            F.max("last_tx").alias("last_tx"),
            F.sum("tx_12m").alias("tx_12m"),
            F.sum("amount_sum").alias("amount_sum"),
            F.sum("amount_n").alias("amount_n"),
        )
    )

    card_counts = (
        cards.where(F.col("customer_id").isNotNull() & (F.col("issued_date") <= t))
        .groupBy("customer_id")
        .agg(F.count_distinct("card_id").alias("number_of_cards"))
    )
    loan_flags = (
        loans.where(F.col("customer_id").isNotNull() & (F.col("loan_start_date") <= t) & (F.col("loan_end_date") > t))
        .groupBy("customer_id")
        .agg(F.lit(1).alias("has_active_loan"))
    )
    call_stats = (
        calls.where(F.col("customer_id").isNotNull() & (F.col("call_date") <= t))
        .dropDuplicates(["call_id"])
        .groupBy("customer_id")
        .agg(F.count("*").alias("support_call_frequency"), F.count_if(is_yes("resolved")).alias("resolved_calls"))
    )

    base = (
        joined.join(balances, "customer_id", "left")
        .join(activity, "customer_id", "left")
        .join(card_counts, "customer_id", "left")
        .join(loan_flags, "customer_id", "left")
        .join(call_stats, "customer_id", "left")
    )
    d = NO_ROW_DEFAULTS
    return base.select(
        "customer_id",
        F.coalesce(years(F.col("joined_at"), t), F.lit(d["tenure"])).alias("tenure"),
        F.coalesce(F.col("total_balance"), F.lit(d["total_balance"])).alias("total_balance"),
        F.coalesce(F.col("number_of_accounts"), F.lit(d["number_of_accounts"])).cast("bigint").alias("number_of_accounts"),
        F.coalesce(whole_days(F.col("last_tx"), t), whole_days(F.col("joined_at"), t), F.lit(d["recency"]))
        .cast("bigint")
        .alias("recency"),
        (F.coalesce(F.col("tx_12m"), F.lit(0)) / 12.0).alias("frequency"),
        F.coalesce(F.try_divide(F.col("amount_sum").cast("double"), F.col("amount_n").cast("double")), F.lit(d["monetary"])).alias(
            "monetary"
        ),
        F.coalesce(F.col("has_active_loan"), F.lit(d["has_active_loan"])).cast("bigint").alias("has_active_loan"),
        F.coalesce(F.col("number_of_cards"), F.lit(d["number_of_cards"])).cast("bigint").alias("number_of_cards"),
        F.coalesce(F.col("support_call_frequency"), F.lit(d["support_call_frequency"])).cast("bigint").alias(
            "support_call_frequency"
        ),
        F.coalesce(
            F.try_divide(F.col("resolved_calls").cast("double"), F.col("support_call_frequency").cast("double")),
            F.lit(d["resolution_rate"]),
        ).alias("resolution_rate"),
    )
