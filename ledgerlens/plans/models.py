"""Feature, model-training, scoring and outlier jobs.

Trained pipelines are saved under ``<output dir>/models/<name>``; scoring jobs load them
from there and train first only when nothing has been saved yet.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import REPORT_AS_OF
from ledgerlens.functions.columns import date_lit, shift_months
from ledgerlens.functions.stats import exact_quantiles
from ledgerlens.operators import models as ml
from ledgerlens.operators.features import customer_features as build_features
from ledgerlens.operators.features import merged_transactions
from ledgerlens.operators.relational import hot_keys, salted_join
from ledgerlens.operators.transactions import one_row_per_transaction
from ledgerlens.session import dataset_output_dir, durable, path_exists
from ledgerlens.sources import BankTables
from ledgerlens.sources.outbox import append_new
from ledgerlens.sources.sinks import replace_partitions, replace_table


def _run_name() -> str:
    return f"run-{datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _features(t: BankTables, as_of: datetime, merged: DataFrame | None = None) -> DataFrame:
    txns = t.txns if merged is None else merged
    return build_features(t.customers, t.accounts, txns, t.cards, t.loans, t.calls, as_of, merged=merged is not None)


def write_features(spark: SparkSession, t: BankTables, as_of: datetime, merged: DataFrame | None = None) -> DataFrame:
    """Compute the feature table for ``as_of`` from the tables as they are now, store it and return the stored table.

    Each run has a folder of its own under the date, so results of earlier runs stay readable.
    ``merged`` are the stored ``merged_transactions``, if there are any.
    """
    path = dataset_output_dir(spark, t.data_dir, "customer_features", f"as_of={as_of:%Y-%m-%d}", _run_name())
    return replace_table(_features(t, as_of, merged), path)


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the pipeline ``name`` trained on the tables of ``data_dir`` is saved."""
    return dataset_output_dir(spark, data_dir, "models", name)


def model_saved(spark: SparkSession, path: str) -> bool:
    """Whether a pipeline has been saved at ``path``, on whatever file system that names."""
    return path_exists(spark, f"{path}/metadata")


def customer_features(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return write_features(spark, BankTables(spark, data_dir), as_of)


def train_churn_model(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Fit the churn forest on features at as_of minus 6 months and the next 6 months' outcome."""
    t = BankTables(spark, data_dir)
    at_cutoff = write_features(spark, t, shift_months(as_of, -6))
    rows = ml.churn_training_rows(t.customers, t.accounts, t.txns, at_cutoff, as_of)
    return ml.fit_and_evaluate(rows, model_path(spark, data_dir, "churn"))


def churn_scores(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Churn probability for every customer from the saved model and features at ``as_of``."""
    path = model_path(spark, data_dir, "churn")
    if not model_saved(spark, path):
        train_churn_model(spark, data_dir, as_of).collect()
    now = write_features(spark, BankTables(spark, data_dir), as_of)
    return ml.score(path, now, ["customer_id"])


def churn_prediction_run(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Features at the cutoff and now, train and save the model, score everyone, band the scores."""
    train_churn_model(spark, data_dir, as_of).collect()
    now = write_features(spark, BankTables(spark, data_dir), as_of)
    scored = ml.churn_score_bands(ml.score(model_path(spark, data_dir, "churn"), now, ["customer_id"]))
    return replace_table(scored, dataset_output_dir(spark, data_dir, "churn_scores", f"as_of={as_of:%Y-%m-%d}"))


def train_fraud_model(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, features: DataFrame | None = None
) -> DataFrame:
    """Fit the fraud forest on reviewed transactions with their owners' features (computed unless given)."""
    t = BankTables(spark, data_dir)
    features = write_features(spark, t, as_of) if features is None else features
    return ml.fit_and_evaluate(ml.fraud_training_rows(t.fraud, features), model_path(spark, data_dir, "fraud"))


def _fraud_scored(spark: SparkSession, data_dir: str, as_of: datetime, train: bool = False) -> DataFrame:
    t = BankTables(spark, data_dir)
    path = model_path(spark, data_dir, "fraud")
    features = write_features(spark, t, as_of)
    if train or not model_saved(spark, path):
        train_fraud_model(spark, data_dir, as_of, features).collect()
    rows = ml.transactions_to_score(t.txns, t.accounts, features)
    return ml.score(path, rows, ["transaction_id", "customer_id", "amount", "transaction_date"])


def fraud_scores(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    return _fraud_scored(spark, data_dir, as_of).select("transaction_id", "customer_id", "amount", "probability")


def fraud_alert_run(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Train, score every transaction, decide, and add each held transaction to the outbox once."""
    scored = _fraud_scored(spark, data_dir, as_of, train=True)
    decided = durable(ml.fraud_decisions(scored))
    alerts = decided.where("alert").select(
        "transaction_id", "customer_id", "amount", "probability", F.lit(as_of.date()).alias("alert_date")
    )
    append_new(alerts, dataset_output_dir(spark, data_dir, "outbox", "held_transactions"), "transaction_id", "alert_date")
    return decided.select("transaction_id", "customer_id", "amount", "probability", "risk_level", "action", "alert")


def fraud_model_with_transaction_context(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """Fit the fraud forest also on the transaction's type and hour, save it and score every reviewed transaction."""
    t = BankTables(spark, data_dir)
    rows = ml.fraud_context_rows(t.fraud, write_features(spark, t, as_of))
    return ml.fit_with_context(rows, model_path(spark, data_dir, "fraud_context"))


def fraud_detection_rate(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """How much reviewed fraud each action catches, every transaction judged by a forest that never saw it."""
    t = BankTables(spark, data_dir)
    return ml.detection_rates(ml.cross_fitted(ml.fraud_training_rows(t.fraud, write_features(spark, t, as_of))))


#: Past instants at which the churn model is put to the test.
BACKTEST_CUTOFFS = tuple(datetime(year, month, 1) for year, month in ((2022, 1), (2022, 7), (2023, 1), (2023, 7), (2024, 1)))


def churn_model_backtest(spark: SparkSession, data_dir: str, cutoffs: tuple[datetime, ...] = BACKTEST_CUTOFFS) -> DataFrame:
    """How the churn model would have done at each of ``cutoffs``, knowing only what was known then.

    Each model learns from the half-year before its cutoff and predicts the half-year after it.
    The predictions are kept with their outcome, by cutoff.
    """
    t = BankTables(spark, data_dir)
    # The feed is the largest table: its copies are merged once for all instants.
    merged = replace_table(merged_transactions(t.txns), dataset_output_dir(spark, data_dir, "merged_transactions", _run_name()))
    known = {
        at: durable(ml.churn_training_rows(t.customers, t.accounts, t.txns, write_features(spark, t, at, merged), shift_months(at, 6)))
        for at in sorted({shift_months(c, -6) for c in cutoffs} | set(cutoffs))
    }
    predicted = [
        ml.fit_and_predict(known[shift_months(c, -6)], known[c], ["customer_id"]).withColumn("cutoff", date_lit(c)) for c in cutoffs
    ]
    path = dataset_output_dir(spark, data_dir, "churn_backtest")
    stored = replace_partitions(reduce(DataFrame.unionByName, predicted), path, "cutoff")
    return ml.backtest_report(stored, [c.date() for c in cutoffs])


def fraud_factors(spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF) -> DataFrame:
    """How much time, amount, location, frequency and type each help to tell fraud from legitimate transactions."""
    t = BankTables(spark, data_dir)
    return ml.factor_importance(ml.fraud_factor_rows(t.fraud, write_features(spark, t, as_of)))


def flag_outliers(spark: SparkSession, data_dir: str, k: float = 1.5) -> DataFrame:
    """The -1/1 fraud flag: amounts outside interquartile fences of their transaction type."""
    txns = BankTables(spark, data_dir).txns
    return outlier_flags(one_row_per_transaction(txns, ("transaction_type", "amount")), k)


def outlier_flags(tx: DataFrame, k: float = 1.5) -> DataFrame:
    """-1 when amount lies outside [q1 - k*iqr, q3 + k*iqr] of its type's amounts, else 1.

    Quartiles are exact per type (a null type is one group) from one distributed sort; the
    fences are one row per type.
    """
    fences = exact_quantiles(tx, "amount", {"q1": 0.25, "q3": 0.75}, by=["transaction_type"]).select(
        F.col("transaction_type").alias("_t"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("_lo"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("_hi"),
    )
    joined = tx.join(fences, tx["transaction_type"].eqNullSafe(fences["_t"]), "left")
    amount = F.col("amount").cast("double")
    outside = (amount < F.col("_lo")) | (amount > F.col("_hi"))
    return joined.select(
        "transaction_id", "transaction_type", "amount",
        F.when(F.coalesce(outside, F.lit(False)), F.lit(-1)).otherwise(F.lit(1)).alias("fraud"),
    )


FLAG_OUTLIERS_SQL = """WITH t AS (SELECT transaction_id, max(transaction_type) AS transaction_type, max(amount) AS amount FROM txns
        GROUP BY transaction_id),
  q AS (SELECT transaction_type, quantile_cont(amount::DOUBLE, 0.25) AS q1, quantile_cont(amount::DOUBLE, 0.75) AS q3
        FROM t WHERE amount IS NOT NULL GROUP BY 1)
SELECT t.transaction_id, t.transaction_type, t.amount,
  CASE WHEN t.amount::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1) OR t.amount::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)
       THEN -1 ELSE 1 END AS fraud
FROM t LEFT JOIN q ON t.transaction_type IS NOT DISTINCT FROM q.transaction_type"""


def fraud_alerts_for_scores(
    spark: SparkSession, data_dir: str, scores: DataFrame, as_of: datetime = REPORT_AS_OF
) -> DataFrame:
    """Alert rows for scored transactions at or above 0.5, added to the outbox at most once.

    ``scores`` holds transaction_id and probability from any scorer. The job attaches each
    transaction's amount, date and owner (through accounts), the owner's tenure, balance and
    recency at ``as_of``, and the alert text; every returned alert is in the outbox exactly
    once, however often the job runs.
    """
    from ledgerlens.operators.reports import fraud_alert_rows

    t = BankTables(spark, data_dir)
    tx = one_row_per_transaction(t.txns, ("account_id", "amount", "transaction_date"))
    # Owners' features meet the accounts first, so transactions need no join by customer.
    context = ml.account_context(t.accounts, write_features(spark, t, as_of), hot_keys(t.accounts, "customer_id"))
    owners = context.select("account_id", "customer_id", "tenure", "total_balance", "recency")
    scored = scores.select("transaction_id", "probability").join(tx, "transaction_id")
    hot = hot_keys(t.txns, "account_id")
    scored = salted_join(scored, owners, "account_id", spread_by=("transaction_id",), hot=hot)
    alerts = durable(fraud_alert_rows(scored))
    append_new(
        alerts.withColumn("alert_date", F.lit(as_of.date())),
        dataset_output_dir(spark, data_dir, "outbox", "fraud_alerts"),
        "transaction_id",
        "alert_date",
    )
    return alerts


CUSTOMER_FEATURES_SQL = """WITH
  j0 AS (SELECT customer_id, coalesce(try_strptime(trim(join_date), '%Y-%m-%d %H:%M:%S'),
                                      try_strptime(trim(join_date), '%Y-%m-%d')) AS jd FROM bank_customers),
  j AS (SELECT customer_id, CASE WHEN jd <= TIMESTAMP '2024-07-01' THEN jd END AS jd FROM j0),
  b AS (SELECT customer_id, coalesce(sum(balance), 0)::DOUBLE AS total_balance, count(DISTINCT account_id) AS n_acc
        FROM accounts WHERE customer_id IS NOT NULL GROUP BY 1),
  tx AS (SELECT transaction_id, max(account_id) AS account_id, max(transaction_date) AS td, max(amount) AS amount
         FROM txns GROUP BY 1 HAVING max(account_id) IS NOT NULL AND max(transaction_date) <= TIMESTAMP '2024-07-01'),
  act AS (SELECT a.customer_id, max(td) AS last_tx, count(*) FILTER (WHERE td >= TIMESTAMP '2023-07-01') AS tx_12m,
                 sum(tx.amount) AS s, count(tx.amount) AS n
          FROM tx JOIN accounts a ON tx.account_id = a.account_id WHERE a.customer_id IS NOT NULL GROUP BY 1),
  cd AS (SELECT customer_id, count(DISTINCT card_id) AS n_cards FROM cards
         WHERE customer_id IS NOT NULL AND issued_date <= TIMESTAMP '2024-07-01' GROUP BY 1),
  ln AS (SELECT DISTINCT customer_id FROM loans WHERE customer_id IS NOT NULL
         AND loan_start_date <= TIMESTAMP '2024-07-01' AND loan_end_date > TIMESTAMP '2024-07-01'),
  cl AS (SELECT customer_id, count(*) AS n_calls, count(*) FILTER (WHERE lower(resolved) = 'yes') AS n_res FROM
           (SELECT DISTINCT ON (call_id) * FROM support_calls
            WHERE customer_id IS NOT NULL AND call_date <= TIMESTAMP '2024-07-01') GROUP BY 1)
SELECT j.customer_id,
  coalesce((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(j.jd)) / 86400000000.0 / 365.25, 0.0) AS tenure,
  coalesce(b.total_balance, 0.0) AS total_balance, coalesce(b.n_acc, 0)::BIGINT AS number_of_accounts,
  coalesce(floor((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(act.last_tx)) / 86400000000.0),
           floor((epoch_us(TIMESTAMP '2024-07-01') - epoch_us(j.jd)) / 86400000000.0), 0)::BIGINT AS recency,
  coalesce(act.tx_12m, 0) / 12.0 AS frequency,
  coalesce(CASE WHEN act.n > 0 THEN act.s::DOUBLE / act.n END, 0.0) AS monetary,
  (ln.customer_id IS NOT NULL)::BIGINT AS has_active_loan, coalesce(cd.n_cards, 0)::BIGINT AS number_of_cards,
  coalesce(cl.n_calls, 0)::BIGINT AS support_call_frequency,
  coalesce(CASE WHEN cl.n_calls > 0 THEN cl.n_res::DOUBLE / cl.n_calls END, 1.0) AS resolution_rate
FROM j LEFT JOIN b USING (customer_id) LEFT JOIN act USING (customer_id) LEFT JOIN cd USING (customer_id)
LEFT JOIN ln USING (customer_id) LEFT JOIN cl USING (customer_id)"""
