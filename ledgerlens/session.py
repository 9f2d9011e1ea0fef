"""Spark session settings and shared locations used by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

#: Session option naming the folder where jobs write their tables (outbox, features, models).
OUTPUT_DIR_CONF = "spark.ledgerlens.output.dir"


def build_session(master: str | None = None, app_name: str = "ledgerlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive query execution re-plans joins and coalesces small shuffle partitions at run time,
    and its skew-join rule splits oversized partitions. Times are read in UTC so that naive
    timestamps keep their wall-clock value. Extra ``conf`` entries override the defaults.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or, only where it is unset, a folder under the output location.

    The output location (``spark.ledgerlens.output.dir`` or the SQL warehouse) is where the
    jobs already write their tables, so it is shared storage on a cluster.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    return configured or output_dir(spark, "_checkpoints")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering it with the context if needed.

    The folder comes from the ``spark.checkpoint.dir`` setting of the session; on a cluster it
    must be a shared file system that survives the loss of any executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = _configured_checkpoint(spark)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession, *parts: str) -> str:
    """Folder for a job's written tables: ``spark.ledgerlens.output.dir`` or the SQL warehouse folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return os.path.join(root, *parts)


def stream_checkpoint(spark: SparkSession, *parts: str) -> str:
    """A stable checkpoint location for a streaming query under ``spark.checkpoint.dir``.

    Unlike ``SparkContext.setCheckpointDir`` (which adds a fresh folder per application), this
    path is the same on every run, so a restarted query resumes where it stopped.
    """
    base = _configured_checkpoint(spark)
    return os.path.join(base, "streams", *parts)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system it names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def dataset_output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Output folder for tables derived from the bank tables in ``data_dir``.

    Each input folder gets its own subfolder (its name plus a short hash of its path), so
    features, models and outboxes built from different datasets never overwrite each other.
    """
    import hashlib

    clean = data_dir.rstrip("/")
    key = hashlib.sha1(clean.encode()).hexdigest()[:10]
    return output_dir(spark, "datasets", f"{os.path.basename(clean)}-{key}", *parts)


def durable(df):
    """``df`` computed once and written to the shared checkpoint folder, lineage cut.

    Later reads, including re-execution after a lost executor, start from the written copy.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
