"""Incremental maintenance of the gold listing table and the area-by-month summary.

Both tables are stored by scrape month. A batch's merge key (listing, scrape date) never crosses months, so
merging rewrites only the months that it touches: stored rows whose key occurs in the batch are replaced and
other keys are inserted. In the summary, only groups that gained or lost rows are computed again.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.functions import month_start
from rentgrid.plans import gold
from rentgrid.sources.store import TableStore

MERGE_KEY = ["listing_id", "scraped_date"]


def _within(months: Sequence[dt.date | None]) -> Column:
    found = F.col("month").isin([m for m in months if m is not None])
    return found | F.col("month").isNull() if None in months else found


def _same(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> list[Column]:
    return [left[c].eqNullSafe(right[c]) for c in columns]


class MonthlyGold:
    """Stored gold listing rows and summary under ``folder``, both by month."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder)

    def merged(self) -> dict[str, str]:
        """The mark of each batch merged so far, by its name."""
        return json.loads(self.store.tag("summary") or "{}")

    def merge(self, batch: DataFrame, marks: Mapping[str, str] | None = None) -> None:
        """Merge enriched rows by (listing, scrape date), NULL-safe; ``marks`` are recorded once all is stored.

        A stop at any point leaves whole tables in force, and merging the batch again completes the work.
        """
        rows = batch.withColumn("month", month_start("scraped_date")).checkpoint()
        months = [r[0] for r in rows.select("month").distinct().collect()]
        stored = self.store.read("enriched").where(_within(months)) if self.store.exists("enriched") else rows.limit(0)
        keys = rows.select(*MERGE_KEY).distinct()
        kept = stored.join(keys, _same(stored, keys, MERGE_KEY), "left_anti")
        replaced = stored.join(keys, _same(stored, keys, MERGE_KEY), "left_semi")
        touched = rows.select(*gold.SUMMARY_KEYS).unionByName(replaced.select(*gold.SUMMARY_KEYS)).distinct().checkpoint()

        enriched = self.store.replace_partitions("enriched", kept.unionByName(rows), "month", months).where(_within(months))
        fresh = enriched.join(touched, _same(enriched, touched, gold.SUMMARY_KEYS), "left_semi")
        summary = gold.lga_month_summary_exact(fresh.drop("month"))
        if self.store.exists("summary"):
            old = self.store.read("summary").where(_within(months))
            summary = old.join(touched, _same(old, touched, gold.SUMMARY_KEYS), "left_anti").unionByName(summary)
        self.store.replace_partitions("summary", summary, "month", months, json.dumps(self.merged() | dict(marks or {})))

    def enriched(self) -> DataFrame:
        return self.store.read("enriched").select(*gold.ENRICHED_COLUMNS)

    def summary(self) -> DataFrame:
        return gold.publish_summary(self.store.read("summary").select(*gold.SUMMARY_COLUMNS))
