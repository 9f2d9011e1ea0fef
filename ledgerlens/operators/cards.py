"""Card portfolio: status, expiry, issuance and holdings.

Card status is judged at midnight of the report day: a card is active when it expires strictly
after that midnight, so one expiring later the same day is still active.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import date_lit, literal_table, midnight, ratio, ts_lit
from ledgerlens.operators.accounts import leader

#: Expiry buckets for active cards by whole days left, right-closed: (ordinal, label, above, up to).
EXPIRY_BUCKETS = (
    (1, "< 30 days", 0, 30),
    (2, "30-90 days", 30, 90),
    (3, "90-180 days", 90, 180),
    (4, "180-365 days", 180, 365),
    (5, "> 365 days", 365, None),
)


def _active(today: datetime) -> Column:
    return F.coalesce(F.col("expiration_date") > ts_lit(today), F.lit(False))


def card_status_col(as_of: datetime) -> Column:
    return F.when(_active(midnight(as_of)), F.lit("Active")).otherwise(F.lit("Expired"))


def card_kpis(cards: DataFrame, as_of: datetime) -> DataFrame:
    today = midnight(as_of)
    expiring = (F.col("expiration_date") > ts_lit(today)) & (
        F.col("expiration_date") <= ts_lit(today + timedelta(days=90))
    )
    agg = cards.agg(
        F.count_distinct("card_id").alias("cards"),
        F.count_distinct("customer_id").alias("holders"),
        F.count_if(F.coalesce(expiring, F.lit(False))).alias("expiring_90d"),
        F.count_if(_active(today)).alias("_active"),
    )
    return agg.select(
        "cards",
        "holders",
        ratio(F.col("cards"), F.col("holders")).alias("cards_per_holder"),
        "expiring_90d",
        F.coalesce(ratio(F.col("_active") * 100, F.col("cards")), F.lit(0.0)).alias("active_percent"),
    )


def cards_by_type(cards: DataFrame) -> DataFrame:
    """Rows per card type, share of all distinct cards, and the leading type."""
    by_type = cards.where(F.col("card_type").isNotNull()).groupBy("card_type").agg(F.count("*").alias("cards"))
    top = by_type.agg(leader("card_type", "cards").alias("_top"))
    total = cards.agg(F.count_distinct("card_id").alias("_total"))
    return by_type.crossJoin(F.broadcast(top)).crossJoin(F.broadcast(total)).select(
        "card_type",
        "cards",
        ratio(F.col("cards"), F.col("_total")).alias("share"),
        (F.col("card_type") == F.col("_top")).alias("is_top"),
    )


def card_issuance_trend(cards: DataFrame, start: date, end: date) -> DataFrame:
    """Cards issued per month and type between two dates, both inclusive."""
    upper = datetime(end.year, end.month, end.day) + timedelta(days=1)
    rows = cards.where(
        (F.col("issued_date") >= ts_lit(start)) & (F.col("issued_date") < ts_lit(upper)) & F.col("card_type").isNotNull()
    )
    return rows.groupBy(
        F.trunc(F.col("issued_date").cast("date"), "month").alias("month"), "card_type"
    ).agg(F.count("*").alias("cards"))


def card_status(cards: DataFrame, as_of: datetime) -> DataFrame:
    counts = cards.groupBy(card_status_col(as_of).alias("status")).agg(F.count("*").alias("cards"))
    total = cards.agg(F.count("*").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        "status", "cards", F.bround(F.col("cards") * 100.0 / F.col("_total"), 1).alias("percent")
    )


def card_status_by_type(cards: DataFrame, as_of: datetime) -> DataFrame:
    return (
        cards.where(F.col("card_type").isNotNull())
        .groupBy("card_type", card_status_col(as_of).alias("status"))
        .agg(F.count("*").alias("cards"))
    )


def card_holdings_by_type(cards: DataFrame) -> DataFrame:
    """Mean cards of a type per customer holding that type, to two places."""
    per_holder = (
        cards.where(F.col("customer_id").isNotNull() & F.col("card_type").isNotNull())
        .groupBy("customer_id", "card_type")
        .agg(F.count("*").alias("n"))
    )
    return per_holder.groupBy("card_type").agg(
        F.count("*").alias("holders"), F.bround(F.avg(F.col("n").cast("double")), 2).alias("avg_cards")
    )


def card_expiry_buckets(cards: DataFrame, as_of: datetime) -> DataFrame:
    """Active cards by whole days left; all five buckets, empty ones with 0."""
    today = midnight(as_of)
    days_left = F.datediff(F.col("expiration_date").cast("date"), date_lit(today))
    ordinal = None
    for o, _, above, upto in EXPIRY_BUCKETS:
        cond = (days_left > above) if upto is None else ((days_left > above) & (days_left <= upto))
        ordinal = F.when(cond, F.lit(o)) if ordinal is None else ordinal.when(cond, F.lit(o))
    counts = (
        cards.where(_active(today))
        .select(ordinal.alias("ordinal"))
        .where(F.col("ordinal").isNotNull())
        .groupBy("ordinal")
        .agg(F.count("*").alias("cards"))
    )
    domain = literal_table(cards.sparkSession, ("ordinal", "bucket"), [(o, label) for o, label, _, _ in EXPIRY_BUCKETS])
    return domain.join(counts, "ordinal", "left").select(
        "ordinal", "bucket", F.coalesce(F.col("cards"), F.lit(0)).cast("bigint").alias("cards")
    )


def cards_per_customer_distribution(cards: DataFrame) -> DataFrame:
    per_customer = cards.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count("*").alias("n"))
    return per_customer.groupBy(F.col("n").alias("cards_held")).agg(F.count("*").alias("customers"))


def recently_expired_cards(cards: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Cards expiring in ``[today - days, today]``, per type, with the overall total."""
    today = midnight(as_of)
    expired = cards.where(
        F.col("expiration_date").between(ts_lit(today - timedelta(days=days)), ts_lit(today))
    )
    total = expired.agg(F.count("*").alias("total_expired"))
    by_type = expired.where(F.col("card_type").isNotNull()).groupBy("card_type").agg(F.count("*").alias("cards"))
    return by_type.crossJoin(F.broadcast(total)).select("card_type", "cards", "total_expired")
