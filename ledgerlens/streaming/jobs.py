"""Structured Streaming jobs over the transaction feed.

The feed is read incrementally from Parquet files. Each job keeps its state in Spark's state
store under a stable checkpoint folder, so a stopped job resumes without losing or recounting
rows, and writes its result table from ``foreachBatch`` in a way that a retried micro-batch
rewrites rather than duplicates.

A transaction is delivered once or more, and copies may lack different fields, so state is kept
per transaction_id. It grows with the feed and therefore lies on the executors' disks (RocksDB),
not in their memory. Where re-deliveries are known to arrive within a bounded time,
``dedupe_horizon`` bounds the state of the activity jobs with a watermark on ``ingested_at``; rows whose arrival
time is further behind the newest arrival than the horizon are then ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ledgerlens.operators.features import FEATURES, NO_ROW_DEFAULTS
from ledgerlens.operators.relational import hot_keys, salted_join
from ledgerlens.session import durable
from ledgerlens.sources.outbox import append_new, read_outbox
from ledgerlens.sources.sinks import replace_partitions
from ledgerlens.sources.tables import SCHEMAS


def transaction_stream(
    spark: SparkSession, folder: str, files_per_trigger: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """The transaction feed landing in ``folder`` read as a stream with the fixed schema.

    ``file_glob`` limits the stream to matching file names, for a folder that holds other
    tables too; ``files_per_trigger`` caps the files taken into one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS["txns"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def _interval(delta: timedelta) -> str:
    return f"{int(delta.total_seconds())} seconds"


#: Keeps state on local disk, with changes saved to the checkpoint after every micro-batch.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(writer: DataStreamWriter, spark: SparkSession, available_now: bool) -> StreamingQuery:
    """Start a query with its state on disk. A query copies the session's settings when it starts."""
    before = {key: spark.conf.get(key, None) for key in STATE_STORE}
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    try:
        return (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _dedupe(stream: DataFrame, horizon: timedelta | None, *keys: str) -> DataFrame:
    """One row per transaction_id and ``keys``: exact by default, or with state bounded by ``horizon``.

    Watermarks need a zoned timestamp, so the naive arrival time is read in the session zone
    for the watermark only; any fixed zone keeps the arrival order.
    """
    if horizon is None:
        return stream.dropDuplicates(["transaction_id", *keys])
    return (
        stream.withColumn("_arrived", F.col("ingested_at").cast("timestamp"))
        .withWatermark("_arrived", _interval(horizon))
        .dropDuplicatesWithinWatermark(["transaction_id", *keys])
    )


def on_time(stream: DataFrame, delay: timedelta) -> DataFrame:
    """Rows with a transaction date that landed at most ``delay`` after it."""
    return stream.where(
        F.col("transaction_date").isNotNull()
        & (F.col("ingested_at") <= F.col("transaction_date") + F.expr(f"INTERVAL {_interval(delay)}"))
    )


def daily_activity(stream: DataFrame, delay: timedelta = timedelta(days=3), dedupe_horizon: timedelta | None = None) -> DataFrame:
    """Streaming per-day counts and amounts of distinct on-time transactions.

    A transaction counts once, on its transaction date, if any of its rows is on time; the
    state per day is one row, so the aggregate is emitted in complete mode.
    """
    # Copies of a transaction agree on their non-null values but may lack different ones. So each
    # row tells two things, that the transaction exists and what its amount is, and each of them
    # counts once, whichever copy brings it.
    told = on_time(stream, delay).select(
        "transaction_id", "ingested_at", F.to_date("transaction_date").alias("day"),
        F.explode(F.array(
            F.struct(F.lit(1).alias("n"), F.lit(None).cast("decimal(18,2)").alias("a")),
            F.struct(F.lit(0).alias("n"), F.col("amount").alias("a")),
        )).alias("fact"),
    ).select("transaction_id", "ingested_at", "day", "fact.*").where("n = 1 or a is not null")
    return _dedupe(told, dedupe_horizon, "n").groupBy("day").agg(
        F.sum("n").cast("bigint").alias("transactions"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("decimal(28,2)").alias("amount"),
    )


def start_daily_activity(
    stream: DataFrame,
    result_path: str,
    checkpoint: str,
    delay: timedelta = timedelta(days=3),
    dedupe_horizon: timedelta | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the table at ``result_path`` equal to the daily totals after every micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_path)

    writer = (
        daily_activity(stream, delay, dedupe_horizon)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _start(writer, stream.sparkSession, available_now)


def account_activity(stream: DataFrame, dedupe_horizon: timedelta | None = None) -> DataFrame:
    """Streaming latest transaction time and distinct transactions per account.

    Rows of an account are summed up before they are shuffled, so a heavy account is no heavier
    than others. No row is dropped for lateness unless a de-duplication horizon is set.
    """
    dated = stream.where(F.col("transaction_date").isNotNull() & F.col("account_id").isNotNull())
    return _dedupe(dated, dedupe_horizon).groupBy("account_id").agg(
        F.max("transaction_date").alias("last_transaction"), F.count("*").alias("transactions")
    )


def upsert_buckets(updates: DataFrame, path: str, key: str, buckets: int, by: str | None = None) -> None:
    """Replace the rows of ``updates``' keys in the table at ``path`` (bucketed by the hash of ``by``, else of the key).

    Only the buckets touched by the update are rewritten (dynamic partition overwrite). The new
    bucket contents are materialised in the checkpoint folder first, since they are read from
    the same table they replace. A retried batch writes the same contents again.
    """
    spark = updates.sparkSession
    rows = updates.withColumn("bucket", F.pmod(F.xxhash64(by or key), F.lit(buckets)).cast("int"))
    existing = read_outbox(spark, path)
    if existing is not None:
        touched = rows.select("bucket").distinct()
        kept = existing.join(touched, "bucket", "left_semi").join(rows.select(key), key, "left_anti")
        rows = durable(kept.unionByName(rows))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def start_last_activity(
    stream: DataFrame,
    accounts: DataFrame,
    result_path: str,
    checkpoint: str,
    buckets: int = 64,
    dedupe_horizon: timedelta | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Upsert one row per customer into ``result_path`` after every micro-batch.

    A micro-batch brings the accounts that changed, one row each. Their owners are looked up in
    ``accounts`` (read anew each time), the figures per account are kept in a table beside the
    result, and the customers of the changed accounts are summed up from there.
    """
    spark, detail = stream.sparkSession, f"{result_path}_accounts"

    def write(batch: DataFrame, batch_id: int) -> None:
        owners = accounts.where(F.col("customer_id").isNotNull()).select("account_id", "customer_id")
        changed = durable(batch.join(owners, "account_id"))
        if changed.isEmpty():
            return
        upsert_buckets(changed, detail, "account_id", buckets, by="customer_id")
        touched = changed.select(F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int").alias("bucket"), "customer_id").distinct()
        customers = spark.read.parquet(detail).join(touched, ["bucket", "customer_id"], "left_semi").groupBy("customer_id").agg(
            F.max("last_transaction").alias("last_transaction"), F.sum("transactions").alias("transactions")
        )
        upsert_buckets(customers, result_path, "customer_id", buckets)

    writer = (
        account_activity(stream, dedupe_horizon)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
    )
    return _start(writer, spark, available_now)


def merged_transactions(stream: DataFrame) -> DataFrame:
    """Every transaction that arrives, with the fields that any of its copies has brought so far.

    In update mode a micro-batch holds one row for each transaction it touched. ``deliveries``
    counts its rows, and ``ingested_at`` is the first arrival.
    """
    fields = [F.max(c).alias(c) for c in ("account_id", "amount", "transaction_date")]
    return stream.groupBy("transaction_id").agg(*fields, F.min("ingested_at").alias("ingested_at"), F.count("*").alias("deliveries"))


def score_transactions(tx: DataFrame, context: DataFrame, model) -> DataFrame:
    """Adds owner and fraud ``probability`` to transactions, by the loaded pipeline ``model``.

    ``context`` is ``account_context`` (owner and owner features per account). Transactions of
    unknown accounts or owners get the no-row defaults, and ``monetary`` is the transaction's
    amount. Accounts that are heavy within ``tx`` itself are spread over several tasks.
    """
    from pyspark.ml.functions import vector_to_array

    joined = salted_join(tx, context, "account_id", spread_by=("transaction_id",), hot=hot_keys(tx, "account_id"))
    rows = joined.select(
        "transaction_id", "customer_id", "amount", "ingested_at",
        *[F.coalesce(F.col(f), F.lit(NO_ROW_DEFAULTS[f])).alias(f) for f in FEATURES if f != "monetary"],
        F.coalesce(F.col("amount").cast("double"), F.lit(0.0)).alias("monetary"),
    )
    return model.transform(rows).select(
        "transaction_id", "customer_id", "amount", "ingested_at", vector_to_array("probability")[1].alias("probability")
    )


@dataclass(frozen=True)
class AlertPath:
    """Scores transactions and puts alerts into an outbox, each transaction at most once.

    ``folder`` holds the ``outbox``, the ``latency`` of each micro-batch and the ``waiting``
    transactions: those that still lack their account or amount, which another copy may bring.
    """

    folder: str
    context: DataFrame
    model_path: str
    alert_date: date
    threshold: float = 0.5

    @cached_property
    def model(self):
        from pyspark.ml import PipelineModel

        return PipelineModel.load(self.model_path)

    def alert(self, tx: DataFrame, batch_id: int) -> None:
        """Append the alerts of ``tx``, then note how late those of this micro-batch were.

        The figures are taken from the outbox, so a repeated micro-batch counts what it added the
        first time, and rewrites its row.
        """
        scored = score_transactions(tx, self.context, self.model).where(F.col("probability") >= self.threshold)
        append_new(scored.withColumns({"alert_date": F.lit(self.alert_date), "batch_id": F.lit(batch_id).cast("bigint")}), f"{self.folder}/outbox", "transaction_id", "alert_date")
        outbox = read_outbox(tx.sparkSession, f"{self.folder}/outbox")
        if outbox is None:
            return
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        delay = F.expr(f"timestampdiff(MICROSECOND, ingested_at, timestamp_ntz'{now}')") / 1e6
        latency = outbox.where(F.col("batch_id") == batch_id).groupBy("batch_id").agg(
            F.count("*").alias("alerts"), F.lit(now).cast("timestamp_ntz").alias("alerted_at"),
            F.min(delay).alias("min_delay"), F.avg(delay).alias("mean_delay"), F.max(delay).alias("max_delay"),
        )
        replace_partitions(latency, f"{self.folder}/latency", "batch_id")

    def receive(self, batch: DataFrame, batch_id: int) -> None:
        """One micro-batch of ``merged_transactions``: complete ones are scored, others wait."""
        tx = durable(batch)
        complete = F.col("account_id").isNotNull() & F.col("amount").isNotNull()
        # Those delivered again are noted too, since an earlier copy may be waiting.
        noted = tx.where(~complete | (F.col("deliveries") > 1)).withColumns({"complete": complete, "batch_id": F.lit(batch_id).cast("bigint")})
        replace_partitions(noted, f"{self.folder}/waiting", "batch_id")
        self.alert(tx.where(complete), batch_id)

    def settle(self, spark: SparkSession) -> None:
        """Score the transactions that never became complete as they are; they join the last micro-batch."""
        waiting = read_outbox(spark, f"{self.folder}/waiting")
        if waiting is None:
            return
        latest = waiting.groupBy("transaction_id").agg(
            *[F.max(c).alias(c) for c in ("account_id", "amount", "transaction_date", "complete")], F.min("ingested_at").alias("ingested_at"), F.max("batch_id").alias("batch_id")
        )
        last = latest.agg(F.max("batch_id")).first()[0]
        if last is not None:
            self.alert(durable(latest.where(~F.col("complete")).drop("batch_id", "complete")), last)


def start_fraud_alerts(stream: DataFrame, path: AlertPath, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append an alert for each arriving transaction at or above the threshold, at most once.

    Call ``path.settle`` when the feed is complete, at the end of a day for instance.
    """
    writer = (
        merged_transactions(stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(path.receive)
    )
    return _start(writer, stream.sparkSession, available_now)
