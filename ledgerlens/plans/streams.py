"""Streaming jobs run to completion over the transaction feed of a folder.

Each job reads ``<data_dir>/txns.parquet`` as a stream with an available-now trigger, so it
processes what has arrived and stops; run again, it resumes from its checkpoint and only
reads new files. State lives under ``spark.checkpoint.dir`` in a folder keyed by both the
feed and the result location, so different feeds, or a fresh result folder, never resume
another run's progress. The ``*_SQL`` statements give the batch result each stream must
equal.
"""

from __future__ import annotations

import hashlib
import os
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import REPORT_AS_OF
from ledgerlens.operators.models import account_context
from ledgerlens.operators.relational import hot_keys
from ledgerlens.plans.models import model_path, model_saved, train_fraud_model, write_features
from ledgerlens.session import dataset_output_dir, stream_checkpoint
from ledgerlens.sources import BankTables, table_path
from ledgerlens.sources.outbox import read_outbox
from ledgerlens.sources.sinks import replace_table
from ledgerlens.streaming import jobs


def _feed_key(path: str) -> str:
    return hashlib.sha1(path.encode()).hexdigest()[:12]


def _feed(spark: SparkSession, data_dir: str, files_per_trigger: int | None) -> tuple[DataFrame, str]:
    """The txns feed of ``data_dir`` as a stream, and a key naming its state and results.

    ``txns.parquet`` may be a folder of part files (read as it is) or a single file (read by
    streaming its folder filtered to that file name).
    """
    source = table_path(data_dir, "txns")
    if os.path.isfile(source):
        stream = jobs.transaction_stream(spark, data_dir, files_per_trigger, file_glob=os.path.basename(source))
    else:
        stream = jobs.transaction_stream(spark, source, files_per_trigger)
    return stream, _feed_key(source)


def stream_daily_activity(
    spark: SparkSession, data_dir: str, delay: timedelta = timedelta(days=3), files_per_trigger: int | None = None
) -> DataFrame:
    stream, key = _feed(spark, data_dir, files_per_trigger)
    result = dataset_output_dir(spark, data_dir, "streams", "daily_activity")
    query = jobs.start_daily_activity(
        stream,
        result,
        stream_checkpoint(spark, "daily_activity", key, _feed_key(result)),
        delay,
    )
    query.awaitTermination()
    return spark.read.parquet(result)


STREAM_DAILY_ACTIVITY_SQL = """WITH o AS (SELECT transaction_id, max(transaction_date::DATE) AS day, max(amount) AS amount FROM txns
  WHERE transaction_date IS NOT NULL AND ingested_at <= transaction_date + INTERVAL 3 DAY GROUP BY transaction_id)
SELECT day, count(*)::BIGINT AS transactions, coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount FROM o GROUP BY day"""


def stream_last_activity(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    stream, key = _feed(spark, data_dir, files_per_trigger)
    t = BankTables(spark, data_dir)
    result = dataset_output_dir(spark, data_dir, "streams", "last_activity")
    query = jobs.start_last_activity(stream, t.accounts, result, stream_checkpoint(spark, "last_activity", key, _feed_key(result)))
    query.awaitTermination()
    return spark.read.parquet(result).select("customer_id", "last_transaction", "transactions")


STREAM_LAST_ACTIVITY_SQL = """SELECT a.customer_id, max(x.transaction_date) AS last_transaction,
  count(DISTINCT x.transaction_id)::BIGINT AS transactions
FROM txns x JOIN accounts a ON x.account_id = a.account_id
WHERE x.transaction_date IS NOT NULL AND a.customer_id IS NOT NULL GROUP BY 1"""


def _run_fraud_alerts(spark: SparkSession, data_dir: str, as_of: datetime, files_per_trigger: int | None) -> str:
    """Score what has arrived with the saved fraud model; returns the folder of the alert path."""
    t = BankTables(spark, data_dir)
    model = model_path(spark, data_dir, "fraud")
    if not model_saved(spark, model):
        train_fraud_model(spark, data_dir, as_of).collect()
    features = write_features(spark, t, as_of)
    stream, key = _feed(spark, data_dir, files_per_trigger)
    # The static side (owner and owner features per account) is joined once and stored.
    context = replace_table(
        account_context(t.accounts, features, hot_keys(t.accounts, "customer_id")),
        dataset_output_dir(spark, data_dir, "streams", "fraud_context"),
    )
    folder = dataset_output_dir(spark, data_dir, "streams", "fraud_alerts")
    path = jobs.AlertPath(folder, context, model, as_of.date())
    jobs.start_fraud_alerts(stream, path, stream_checkpoint(spark, "fraud_alerts", key, _feed_key(folder))).awaitTermination()
    path.settle(spark)
    return folder


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, files_per_trigger: int | None = None
) -> DataFrame:
    """Alerts for arriving transactions scored by the saved fraud model, each at most once."""
    written = read_outbox(spark, f"{_run_fraud_alerts(spark, data_dir, as_of, files_per_trigger)}/outbox")
    if written is None:
        return spark.createDataFrame([], "transaction_id bigint, customer_id bigint, amount decimal(18,2), probability double")
    return written.select("transaction_id", "customer_id", "amount", "probability")


def stream_fraud_alerts_latency(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_AS_OF, files_per_trigger: int | None = None
) -> DataFrame:
    """How long after their arrival the transactions of each micro-batch were alerted, in seconds."""
    written = read_outbox(spark, f"{_run_fraud_alerts(spark, data_dir, as_of, files_per_trigger)}/latency")
    if written is None:
        return spark.createDataFrame([], "batch_id bigint, alerts bigint, alerted_at timestamp_ntz, min_delay double, mean_delay double, max_delay double")
    return written.select(F.col("batch_id").cast("bigint").alias("batch_id"), "alerts", "alerted_at", "min_delay", "mean_delay", "max_delay")
