"""Streams over the landing area: incremental ingest, late-file flags and running quality counts.

Each upload is processed once: the sinks record the last batch id they committed and skip a
batch that Spark replays after a failure. The state kept whole is small: one row per object name
or file month; records are stored partitioned by object name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.operators.joins import checked_broadcast
from rentgrid.plans import history, ingest
from rentgrid.session import job_folder
from rentgrid.sources import landing as L
from rentgrid.sources.store import TableStore
from rentgrid.sources.tables import LISTING_COLUMNS, read_table
from rentgrid.streaming.runner import overwrite_partitions, read_or_empty, run_available, table_stream

GRACE_DAYS = 14


def _folder(spark: SparkSession, job: str, base_dir: str, folder: str | None) -> str:
    return folder or job_folder(spark, "streams", job, history.source_id(base_dir))


class _BatchLog:
    """The last committed batch id of a sink, kept with the sink's small state table."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name = store, name

    def done(self, batch_id: int) -> bool:
        tag = self.store.tag(self.name)
        return tag is not None and int(tag) >= batch_id

    def state(self) -> DataFrame | None:
        return self.store.read(self.name) if self.store.exists(self.name) else None

    def commit(self, df: DataFrame, batch_id: int) -> None:
        self.store.replace(self.name, df, tag=str(batch_id))


def _listing_uploads(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    stream = table_stream(spark, base_dir, "landing_files", max_files_per_trigger)
    return stream.where(L.is_listing_upload(F.col("object_name")))


def incremental_landing_ingest(spark: SparkSession, base_dir: str, folder: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Listing uploads ingested once each; a later upload of a name replaces its records.

    Records are stored partitioned by object name, so a new upload rewrites only its own
    partition; the catalog of current uploads (one row per name) decides which partition
    content is current, so an upload ending inside a quoted field keeps the previous version.
    """
    folder = _folder(spark, "landing_ingest", base_dir, folder)
    records_path = f"{folder}/records"
    log = _BatchLog(TableStore(spark, f"{folder}/state"), "catalog")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        newest = L.latest_uploads(L.parsed(batch).where(~F.col("unterminated")))
        known = log.state()
        if known is not None:
            k = known.select("object_name", F.col("uploaded_at").alias("_known_at"))
            newest = (newest.join(checked_broadcast(k), "object_name", "left")
                      .where(F.col("_known_at").isNull() | (F.col("uploaded_at") > F.col("_known_at")))
                      .drop("_known_at"))
        newest = newest.checkpoint()
        overwrite_partitions(L.records_by_name(newest), records_path, ["object_name"])
        fresh = newest.select("object_name", "uploaded_at")
        catalog = fresh if known is None else known.join(fresh.select("object_name"), "object_name", "left_anti").unionByName(fresh)
        log.commit(catalog, batch_id)

    run_available(_listing_uploads(spark, base_dir, max_files_per_trigger), f"{folder}/checkpoint", handle)
    catalog = log.state()
    columns = ["object_name", "uploaded_at", "record_no", *LISTING_COLUMNS]
    none = L.records_by_name(L.parsed(read_table(spark, base_dir, "landing_files").limit(0)))
    if catalog is None:
        return none
    records = read_or_empty(spark, records_path, none)
    return records.join(checked_broadcast(catalog), ["object_name", "uploaded_at"]).select(*columns)


def first_uploads(uploads: DataFrame) -> DataFrame:
    """The earliest upload (name, time) of each file month."""
    month = L.file_month(F.col("object_name"))
    return (uploads.where(month.isNotNull() & F.col("uploaded_at").isNotNull()).groupBy(month.alias("file_month"))
            .agg(F.min(F.struct("uploaded_at", "object_name")).alias("first")).select("first.object_name", "first.uploaded_at"))


def late_flags(uploads: DataFrame, firsts: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per upload: file month, days after its month's end, late and out-of-order flags.

    ``uploads`` holds one metadata row per upload (name, time), ``firsts`` the earliest upload of
    each file month; an upload is out of order when an upload with a strictly earlier time names
    a later month.
    """
    months = firsts.select(L.file_month(F.col("object_name")).alias("_later_month"), F.col("uploaded_at").alias("_first_at"))
    rows = uploads.select("object_name", "uploaded_at", L.file_month(F.col("object_name")).alias("file_month"))
    own = firsts.select(L.file_month(F.col("object_name")).alias("file_month"))
    overtaken = (own.join(F.broadcast(months), F.col("_later_month") > F.col("file_month"))
                 .groupBy("file_month").agg(F.min("_first_at").alias("_overtaken_at")))
    days = F.datediff(F.to_date("uploaded_at"), F.last_day("file_month"))
    return rows.join(F.broadcast(overtaken), "file_month", "left").select(
        "object_name", "uploaded_at", "file_month", days.cast("int").alias("days_after_month_end"),
        (days > grace_days).alias("is_late"),
        F.coalesce(F.col("_overtaken_at") < F.col("uploaded_at"), F.lit(False)).alias("out_of_order"))


def stream_late_file_report(spark: SparkSession, base_dir: str, grace_days: int = GRACE_DAYS,
                            folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """As listing uploads arrive, flag files that come late or out of month order (one row each)."""
    folder = _folder(spark, "late_files", base_dir, folder)
    out_path = f"{folder}/report"
    log = _BatchLog(TableStore(spark, f"{folder}/state"), "seen")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        new = batch.select("object_name", "uploaded_at").checkpoint()
        seen = log.state()
        firsts = first_uploads(new if seen is None else seen.unionByName(new)).checkpoint()
        overwrite_partitions(late_flags(new, firsts, grace_days).withColumn("batch_id", F.lit(batch_id)), out_path, ["batch_id"])
        log.commit(firsts, batch_id)

    stream = _listing_uploads(spark, base_dir, max_files_per_trigger).select("object_name", "uploaded_at")
    run_available(stream, f"{folder}/checkpoint", handle)
    uploads = read_table(spark, base_dir, "landing_files").select("object_name", "uploaded_at").limit(0)
    return read_or_empty(spark, out_path, late_flags(uploads, uploads))


def upload_quality(uploads: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per upload: file month, data records (0 if it ends inside quotes), failing cells, late."""
    parsed = L.parsed(uploads)
    usable = parsed.where(~F.col("unterminated"))
    upload = ("object_name", "uploaded_at")
    failing = (ingest.record_failures(L.records_by_name(usable), (*upload, "record_no"))
               .groupBy(*upload).agg(F.count(F.lit(1)).alias("_fail")))
    month = L.file_month(F.col("object_name"))
    late = F.datediff(F.to_date("uploaded_at"), F.last_day(month)) > grace_days
    per_upload = parsed.select("object_name", "uploaded_at", month.alias("file_month"),
                               F.when(F.col("unterminated"), 0).otherwise(F.col("records")).cast("bigint").alias("records"),
                               F.coalesce(late, F.lit(False)).alias("_late"))
    return per_upload.join(failing, list(upload), "left").select(
        "file_month", "records", F.coalesce("_fail", F.lit(0)).cast("bigint").alias("failing_cells"), "_late")


def stream_landing_quality_counts(spark: SparkSession, base_dir: str, grace_days: int = GRACE_DAYS,
                                  folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-month counts of listing uploads, records, failing cells and late uploads."""
    folder = _folder(spark, "landing_quality", base_dir, folder)
    log = _BatchLog(TableStore(spark, f"{folder}/state"), "totals")
    zero = F.lit(0).cast("bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        counts = upload_quality(batch, grace_days).groupBy("file_month").agg(
            F.count(F.lit(1)).alias("uploads"), F.sum("records").alias("records"),
            F.sum("failing_cells").alias("failing_cells"), F.count_if("_late").alias("late_uploads"))
        old = log.state()
        if old is not None:
            counts = (old.unionByName(counts).groupBy("file_month")
                      .agg(*[F.sum(c).alias(c) for c in ["uploads", "records", "failing_cells", "late_uploads"]]))
        log.commit(counts.select("file_month", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                                                 for c in ["uploads", "records", "failing_cells", "late_uploads"]]),
                   batch_id)

    run_available(_listing_uploads(spark, base_dir, max_files_per_trigger), f"{folder}/checkpoint", handle)
    state = log.state()
    if state is None:
        return spark.createDataFrame([], "file_month date, uploads bigint, records bigint, failing_cells bigint, "
                                         "late_uploads bigint")
    return state
