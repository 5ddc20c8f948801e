"""Streams over raw listing scrapes: deduplication, host history and the area-month summary.

Results do not depend on arrival order: late rows of an earlier month update that month, and
repeated rows count exactly as they do in the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators import scd2
from rentgrid.plans import gold, history, silver
from rentgrid.session import job_folder
from rentgrid.sources.tables import LISTING_COLUMNS, load_raw_inputs
from rentgrid.streaming.runner import (
    bucket_of,
    overwrite_partitions,
    read_or_empty,
    run_available,
    table_stream,
)

HOST_BUCKETS = 64

# Reference SQL (DuckDB) for the deduplicated stream: each distinct raw row once.
DISTINCT_SCRAPES_SQL = "SELECT DISTINCT * FROM listings_raw"


def _folder(spark: SparkSession, job: str, base_dir: str, folder: str | None) -> str:
    return folder or job_folder(spark, "streams", job, history.source_id(base_dir))


def row_key(cols: list[str]) -> F.Column:
    """A 256-bit digest of the row's text, NULL and '' kept apart; the dedup state holds only this."""
    return F.sha2(F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("\u0000")) for c in cols]), 256)


def stream_dedup_scrapes(spark: SparkSession, base_dir: str, folder: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct raw listing row on once, at its first arrival, however late copies come.

    The set of rows seen lives in the stream's state store (digests only) and is checkpointed
    with the stream; the output is a file sink, which commits each batch exactly once.
    """
    folder = _folder(spark, "dedup_scrapes", base_dir, folder)
    rows = table_stream(spark, base_dir, "listings_raw", max_files_per_trigger)
    distinct = rows.withColumn("_row_key", row_key(LISTING_COLUMNS)).dropDuplicates(["_row_key"])
    query = (distinct.drop("_row_key").writeStream.format("parquet")
             .option("path", f"{folder}/rows").option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return spark.read.parquet(f"{folder}/rows").select(*LISTING_COLUMNS)


def _host_reps_stream(rows: DataFrame) -> DataFrame:
    hosts = history.host_rows(silver.clean_listings(rows))
    return scd2.representatives(hosts, history.HOST, ["batch"])


def stream_host_history(spark: SparkSession, base_dir: str, folder: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Host type-2 history kept up to date as scrapes stream in.

    The stream keeps each host's representative row per month in its state store and emits the
    ones a batch changed. Those are merged into a representatives table and the history of the
    touched hosts is recomputed; both tables are split into hash buckets of hosts, and only the
    touched buckets are rewritten.
    """
    folder = _folder(spark, "host_history", base_dir, folder)
    reps_path, hist_path = f"{folder}/representatives", f"{folder}/history"
    stream = _host_reps_stream(table_stream(spark, base_dir, "listings_raw", max_files_per_trigger))
    bucket = bucket_of(list(history.HOST.key), HOST_BUCKETS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        updated = batch.withColumn("_bucket", bucket)
        touched = [r[0] for r in updated.select("_bucket").distinct().collect()]
        if not touched:
            return
        old = read_or_empty(spark, reps_path, updated).where(F.col("_bucket").isin(touched))
        kept = old.join(updated.select("host_id", "batch"), ["host_id", "batch"], "left_anti")
        merged = kept.unionByName(updated).checkpoint()
        overwrite_partitions(merged, reps_path, ["_bucket"])
        versions = scd2.history_from_batches(merged, history.HOST, "batch").withColumn("_bucket", bucket)
        overwrite_partitions(versions, hist_path, ["_bucket"])

    run_available(stream, f"{folder}/checkpoint", handle, output_mode="update")
    hosts = history.host_rows(silver.clean_listings(load_raw_inputs(spark, base_dir).listings.limit(0)))
    return read_or_empty(spark, hist_path, history.one_shot(hosts, history.HOST))


_PART_KEYS = [*gold.SUMMARY_KEYS, "price"]


def stream_lga_month_summary(spark: SparkSession, base_dir: str, folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The area-by-month summary kept up to date as raw scrapes stream in.

    Rows are cleaned and enriched against the fixed lookups (broadcast stream-static joins).
    The stream's state holds the per (area, month, price) partial sums that the batch summary
    is built from; each batch merges the changed parts into a parts table partitioned by month
    and recomputes the summary of the touched months, exact median included.
    """
    folder = _folder(spark, "lga_month_summary", base_dir, folder)
    parts_path, summary_path = f"{folder}/parts", f"{folder}/summary"
    raw = load_raw_inputs(spark, base_dir)
    rows = table_stream(spark, base_dir, "listings_raw", max_files_per_trigger)
    enriched = gold.enrich_listings(silver.clean_listings(rows),
                                    silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes),
                                    silver.merge_census(raw.census_g01, raw.census_g02))
    parts_stream = gold.summary_parts(enriched)

    def handle(batch: DataFrame, batch_id: int) -> None:
        months = [r[0] for r in batch.select("month").distinct().collect()]
        if not months:
            return
        touched = F.col("month").isin([m for m in months if m is not None])
        if None in months:
            touched = touched | F.col("month").isNull()
        old = read_or_empty(spark, parts_path, batch).where(touched)
        same_key = [old[k].eqNullSafe(batch[k]) for k in _PART_KEYS]
        kept = old.join(batch, same_key, "left_anti")
        merged = kept.unionByName(batch).checkpoint()
        overwrite_partitions(merged, parts_path, ["month"])
        overwrite_partitions(gold.summary_from_parts(merged), summary_path, ["month"])

    run_available(parts_stream, f"{folder}/checkpoint", handle, output_mode="update")
    return gold.publish_summary(read_or_empty(spark, summary_path, gold.lga_month_summary_exact(gold.enriched_from_raw(raw))))
