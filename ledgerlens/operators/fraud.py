"""Analyses of the reviewed fraud export.

A row is fraudulent exactly when ``fraud = -1``; every other value, 0 and null included, is
legitimate. Counting ``-1`` rows is a filter plus a partial aggregate, so the export is read
once per report with no joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import day_name, exact_mean, mask_id, ratio, weekday_monday0
from ledgerlens.functions.stats import equal_width_histogram


def is_fraud() -> Column:
    """True exactly for ``fraud = -1``; other values and null are legitimate."""
    return F.coalesce(F.col("fraud") == F.lit(-1), F.lit(False))


def fraudulent(fraud: DataFrame) -> DataFrame:
    return fraud.where(F.col("fraud") == F.lit(-1))


def fraud_kpis(fraud: DataFrame) -> DataFrame:
    agg = fraud.agg(
        F.count_if(is_fraud()).alias("fraud_rows"),
        F.count("*").alias("total_rows"),
        F.coalesce(F.sum(F.when(is_fraud(), F.col("amount"))), F.lit(0)).cast("decimal(28,2)").alias("fraud_amount"),
    )
    return agg.select(
        "fraud_rows",
        (F.col("total_rows") - F.col("fraud_rows")).alias("legitimate_rows"),
        "total_rows",
        ratio(F.col("fraud_rows"), F.col("total_rows")).alias("fraud_share"),
        "fraud_amount",
    )


def fraud_by_type(fraud: DataFrame, k: int = 5) -> DataFrame:
    """Types ranked by fraudulent row count (not rate); ties by type."""
    return (
        fraudulent(fraud)
        .where(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type")
        .agg(F.count("*").alias("fraud_rows"))
        .orderBy(F.desc("fraud_rows"), F.asc("transaction_type"))
        .limit(k)
    )


def fraud_by_hour(fraud: DataFrame) -> DataFrame:
    return (
        fraudulent(fraud)
        .where(F.col("transaction_date").isNotNull())
        .groupBy(F.hour("transaction_date").cast("int").alias("hour"))
        .agg(F.count("*").alias("fraud_rows"))
    )


def fraud_by_weekday(fraud: DataFrame) -> DataFrame:
    return (
        fraudulent(fraud)
        .where(F.col("transaction_date").isNotNull())
        .groupBy(
            weekday_monday0("transaction_date").cast("int").alias("weekday"),
            day_name("transaction_date").alias("day_name"),
        )
        .agg(F.count("*").alias("fraud_rows"))
    )


def fraud_amount_histogram(fraud: DataFrame, bins: int = 20) -> DataFrame:
    return equal_width_histogram(fraudulent(fraud), "amount", bins, "rows")


def fraud_amount_comparison(fraud: DataFrame) -> DataFrame:
    """Mean amount of fraudulent and of legitimate rows; always two rows."""
    agg = fraud.agg(
        exact_mean(F.when(is_fraud(), F.col("amount"))).alias("f"),
        exact_mean(F.when(~is_fraud(), F.col("amount"))).alias("l"),
    )
    return agg.select(F.explode(F.array(
        F.struct(F.lit("Fraudulent").alias("label"), F.col("f").alias("avg_amount")),
        F.struct(F.lit("Legitimate").alias("label"), F.col("l").alias("avg_amount")),
    )).alias("r")).select("r.label", "r.avg_amount")


def fraud_by_state(fraud: DataFrame) -> DataFrame:
    return (
        fraudulent(fraud)
        .where(F.col("state").isNotNull())
        .groupBy("state")
        .agg(F.count("*").alias("fraud_rows"))
    )


def fraud_masked_sample(fraud: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` fraudulent rows with the smallest transaction_id, customer id masked."""
    return (
        fraudulent(fraud)
        .orderBy("transaction_id")
        .limit(n)
        .select(
            "transaction_id",
            mask_id("customer_id").alias("masked_customer"),
            "transaction_date",
            "transaction_type",
            "amount",
            "state",
        )
    )


def fraud_search(
    fraud: DataFrame,
    lo: Decimal | float = Decimal("5000.00"),
    hi: Decimal | float = Decimal("50000.00"),
    types: Sequence[str] = ("Transfer", "Payment"),
) -> DataFrame:
    """Fraudulent rows with amount in ``[lo, hi]`` and a listed type (empty list: all types)."""
    rows = fraudulent(fraud).where(
        F.col("amount").between(F.lit(lo).cast("decimal(18,2)"), F.lit(hi).cast("decimal(18,2)"))
    )
    if types:
        rows = rows.where(F.col("transaction_type").isin(list(types)))
    return rows.select("transaction_id", "customer_id", "transaction_date", "transaction_type", "amount", "state")


def fraud_rate_by_type(fraud: DataFrame) -> DataFrame:
    """Reviewed rows, fraudulent rows and the fraud rate per stored transaction type.

    The count ranking shows where most fraud is; the rate shows which types are riskiest,
    so a rare type with a high rate is not hidden behind common ones.
    """
    return (
        fraud.where(F.col("transaction_type").isNotNull())
        .groupBy("transaction_type")
        .agg(F.count("*").alias("reviewed_rows"), F.count_if(is_fraud()).alias("fraud_rows"))
        .select("transaction_type", "reviewed_rows", "fraud_rows", ratio(F.col("fraud_rows"), F.col("reviewed_rows")).alias("fraud_rate"))
    )
