"""One run that refreshes the whole dashboard: headline figures and the tables behind its charts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.plans import accounts, cards, customers, fraud, loans, segments, support, transactions
from ledgerlens.session import dataset_output_dir
from ledgerlens.sources.sinks import replace_table

#: Jobs of one row whose columns are the figures at the top of the tabs.
HEADLINES = (
    customers.customer_activity_kpis, customers.accounts_per_customer, customers.avg_monthly_new_customers,
    customers.churn_risk_summary, accounts.account_kpis, accounts.dormancy_summary, transactions.transaction_kpis,
    fraud.fraud_kpis, loans.loan_kpis, loans.weighted_interest_rate, loans.loans_maturing, cards.card_kpis,
    support.call_kpis, segments.high_value_kpis, segments.multi_product_share,
)

#: Jobs whose rows a chart or a list of the tabs shows.
CHARTS = (
    customers.customers_by_state, customers.payments_by_state, customers.customer_growth, customers.new_customers_by_day,
    customers.churn_risk_distribution, customers.top_churn_states,
    accounts.account_type_mix, accounts.account_activity_segments, accounts.most_active_accounts,
    accounts.dormancy_by_type, accounts.top_dormant_accounts,
    transactions.transactions_by_type, transactions.transactions_by_season, transactions.transactions_by_month,
    transactions.transactions_by_day, transactions.transaction_heatmap,
    fraud.fraud_by_type, fraud.fraud_by_hour, fraud.fraud_by_weekday, fraud.fraud_amount_histogram,
    fraud.fraud_amount_comparison, fraud.fraud_by_state,
    loans.loans_by_type, loans.interest_rate_by_type, loans.interest_rate_histogram, loans.loan_maturities_by_month,
    cards.cards_by_type, cards.card_issuance_trend, cards.card_status, cards.card_status_by_type,
    cards.card_holdings_by_type, cards.card_expiry_buckets, cards.cards_per_customer_distribution,
    support.call_resolution_split, support.resolution_by_issue, support.calls_by_weekday, support.daily_call_volume,
    support.top_issues, support.calls_per_customer_histogram, support.call_duration_by_issue, support.first_call_resolution,
    segments.product_adoption, segments.product_combinations, segments.value_tier_summary, segments.behavior_segment_profile,
)

#: Jobs that are handed to Spark at the same time; most are small and would leave a cluster idle alone.
AT_ONCE = 8


def figures(job: str, row: DataFrame) -> DataFrame:
    """The columns of a one-row table as rows (query, metric, value)."""
    pairs = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in row.columns]
    return row.select(F.lit(job).alias("query"), F.inline(F.array(*pairs)))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every chart's table and the headline figures, replacing those of the last run; return the figures."""
    path = dataset_output_dir(spark, data_dir, "dashboard")

    def write(job) -> DataFrame:
        return replace_table(job(spark, data_dir), f"{path}/charts/{job.__name__}")

    def headline(job) -> DataFrame:
        return replace_table(figures(job.__name__, job(spark, data_dir)), f"{path}/parts/{job.__name__}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        charts = [pool.submit(write, job) for job in CHARTS]
        rows = list(pool.map(headline, HEADLINES))
        for chart in charts:
            chart.result()
    return replace_table(reduce(DataFrame.unionByName, rows).coalesce(1), f"{path}/headlines")
