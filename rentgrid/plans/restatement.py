"""How published monthly figures move afterwards, because files arrive late or are uploaded again.

Two time axes meet here: the month that a file reports on, and the moment at which an upload was known.
Each upload is read once and reduced to its own figures; what was known at a moment is then a choice
between the few uploads of each file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.operators.aggregates import decimal_mean
from rentgrid.plans.repair import typed_records
from rentgrid.sources import landing as L

GRACE_DAYS = 14
_UPLOAD = ["object_name", "uploaded_at"]


def upload_figures(uploads: DataFrame) -> DataFrame:
    """Number and price total of the readable records with a price above 0, for each upload that ends outside quotes."""
    records = L.records_by_name(L.parsed(uploads).where(~F.col("unterminated")), keep_empty=True)
    counted = (F.size("problems") == 0) & (F.col("price") > 0)
    return typed_records(records, _UPLOAD).groupBy(*_UPLOAD).agg(
        F.count_if(counted).alias("rows"), F.coalesce(F.sum(F.when(counted, F.col("price"))), F.lit(0)).alias("total"))


def late_data_restatement(landing: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """Per file month: rows and mean price as known at publication and now, and the uploads that came after publication.

    A month is published at the end of the day that lies ``grace_days`` after its last day. Each file name counts
    with its latest upload known by then. The mean over no rows is NULL.
    """
    month = L.file_month(F.col("object_name"))
    uploads = landing.where(L.is_listing_upload(F.col("object_name")) & month.isNotNull())
    in_time = F.col("uploaded_at") < F.date_add(F.last_day(month), grace_days + 1).cast("timestamp_ntz")

    def latest(condition: Column) -> Column:
        return F.max(F.when(condition, F.struct("uploaded_at", "rows", "total")))

    files = upload_figures(uploads).groupBy("object_name").agg(latest(in_time).alias("published"), latest(F.lit(True)).alias("current"))
    figures = files.groupBy(month.alias("file_month")).agg(*[
        found for name in ("published", "current") for found in (
            F.sum(f"{name}.rows").alias(f"{name}_rows"), decimal_mean(F.sum(f"{name}.total"), F.sum(f"{name}.rows")).alias(f"{name}_avg_price"))])
    months = uploads.groupBy(month.alias("file_month")).agg(F.count_if(~in_time).alias("late_uploads"))
    return months.join(figures, "file_month", "left").select(
        "file_month", F.coalesce("published_rows", F.lit(0)).alias("published_rows"), F.col("published_avg_price").cast("double"),
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"), F.col("current_avg_price").cast("double"), "late_uploads")
