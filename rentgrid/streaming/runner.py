"""Shared pieces of the streaming jobs: table sources, bounded runs and idempotent sinks.

Every stream checkpoints its progress under the storage root. Sinks written with
``foreachBatch`` record the last batch id they committed, so a batch that Spark replays after a
failure is recognised and skipped; partitioned outputs are rewritten one touched partition at
a time (dynamic partition overwrite), which makes a replay rewrite the same files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.sources.tables import table_path

def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath) if fs.exists(hpath) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    return _status(spark, path) is not None


def _is_directory(spark: SparkSession, path: str) -> bool:
    status = _status(spark, path)
    return status is not None and status.isDirectory()


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a Parquet table: its folder, or its single file within the base folder."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(base_dir)


def run_available(stream: DataFrame, checkpoint: str, handle: Callable[[DataFrame, int], None],
                  output_mode: str = "append") -> None:
    """Process everything available now through ``handle(batch, batch_id)``, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def read_or_empty(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The columns of ``like`` in the Parquet table at ``path``, without rows before the first write."""
    if not path_exists(spark, path):
        return like.limit(0)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def bucket_of(cols: list[str], buckets: int) -> F.Column:
    """A stable hash bucket, used to rewrite only the slices of a table a batch touches."""
    return F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")
