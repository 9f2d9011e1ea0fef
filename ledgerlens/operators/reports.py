"""The daily bank report and fraud alert messages.

Both become rows of an outbox table that a delivery service reads; the jobs never send
anything themselves. The report is a cross join of one-row aggregates, each computed with a
single pass (and a partial aggregate) over its table.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import date_lit, exact_mean, midnight, parse_join_date, ratio, shift_months, ts_lit
from ledgerlens.operators.customers import holder_last_activity


def daily_report(customers: DataFrame, accounts: DataFrame, txns: DataFrame, as_of: datetime) -> DataFrame:
    """One report row for ``as_of``: customers, joins today, churn risk, balances, recent activity.

    Recent transactions are rows dated at or after yesterday's midnight, with no upper bound.
    """
    today = midnight(as_of)
    six_months = ts_lit(shift_months(as_of, -6))
    # One pass over the customers gives the total, today's joins and the churn risk.
    activity = customers.select("customer_id", "join_date").join(
        holder_last_activity(accounts, txns), "customer_id", "left"
    )
    people = activity.agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_if(F.coalesce(parse_join_date("join_date").cast("date") == date_lit(today), F.lit(False))).alias(
            "new_today"
        ),
        F.count_distinct(
            F.when(F.col("last_transaction").isNull() | (F.col("last_transaction") < six_months), F.col("customer_id"))
        ).alias("at_risk"),
    )
    money = accounts.agg(
        F.coalesce(F.sum("balance"), F.lit(0)).cast("decimal(28,2)").alias("total_balance"),
        exact_mean("balance").alias("avg_balance"),
    )
    recent = txns.where(F.col("transaction_date") >= ts_lit(today - timedelta(days=1))).agg(
        F.count("*").alias("recent_transactions")
    )
    row = people.crossJoin(money).crossJoin(recent).select(
        date_lit(today).alias("report_date"),
        "total_customers",
        "new_today",
        "at_risk",
        ratio(F.col("at_risk"), F.col("total_customers")).alias("at_risk_share"),
        "total_balance",
        "avg_balance",
        "recent_transactions",
    )
    message = F.format_string(
        "As of %s the bank serves %s people, %d of whom joined today. "
        "%s of them (%s%%) made no transaction in six months. "
        "Accounts hold %s altogether, %s on average. "
        "Since yesterday %s transactions came in.",
        F.col("report_date").cast("string"),
        F.format_number("total_customers", 0),
        F.col("new_today"),
        F.format_number("at_risk", 0),
        F.coalesce(F.format_number(F.col("at_risk_share") * 100, 1), F.lit("n/a")),
        F.format_number(F.col("total_balance").cast("double"), 2),
        F.coalesce(F.format_number("avg_balance", 2), F.lit("n/a")),
        F.format_number("recent_transactions", 0),
    )
    return row.withColumn("message", message)


def fraud_alert_rows(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """One alert per transaction at or above ``threshold``, with the owner's context and text.

    ``scored`` holds transaction_id, customer_id, amount, transaction_date and probability, and the
    owner's tenure, total_balance and recency, null for unknown owners.
    """
    alerts = scored.where(F.col("probability") >= threshold)
    message = F.format_string(
        "Fraud alert: transaction %s of customer %s for $%s on %s scored %.2f. "
        "Customer tenure %s years, total balance $%s, last activity %s days ago.",
        F.col("transaction_id").cast("string"),
        F.coalesce(F.col("customer_id").cast("string"), F.lit("unknown")),
        F.format_number(F.col("amount").cast("double"), 2),
        F.coalesce(F.col("transaction_date").cast("string"), F.lit("unknown date")),
        F.col("probability"),
        F.coalesce(F.format_number("tenure", 1), F.lit("n/a")),
        F.coalesce(F.format_number("total_balance", 2), F.lit("n/a")),
        F.coalesce(F.col("recency").cast("string"), F.lit("n/a")),
    )
    return alerts.select(
        "transaction_id", "customer_id", "amount", "transaction_date", "probability",
        "tenure", "total_balance", "recency", message.alias("message"),
    )
