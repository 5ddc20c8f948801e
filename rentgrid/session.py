"""Spark session settings and the shared storage folder for persisted state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and skew-join
# splitting), UTC session time so dates and timestamps never shift, and ANSI casts so bad
# text fails a job instead of silently becoming NULL.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Files written by checkpoint() (used to cut lineage between stream batches) are removed
    # once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (rows seen, running aggregates) lives in RocksDB, which spills to local
    # disk and checkpoints incrementally instead of holding everything on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "rentgrid",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Persisted tables (history, stream state, published copies) live under it, so that a lost
    executor or a restarted job finds them again. The folder must be set by whoever runs the
    job; it is never guessed, since a machine-local default would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def job_folder(spark: SparkSession, *parts: str) -> str:
    """A folder under the storage root for one job's persisted state."""
    return "/".join([storage_root(spark), "rentgrid", *parts])


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the storage root (one per run)."""
    return job_folder(spark, *parts, uuid.uuid4().hex)
