"""Erasing hosts from stored tables, earlier versions included, with a count of what went."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.plans import gold
from rentgrid.sources.store import TableStore

HOST_TABLES = ["listings_raw", "clean_listings", "enrich_listings", "host_history"]
SUMMARY = "lga_month_summary"


class RowsRemain(RuntimeError):
    """A stored table still holds rows of an erased host."""


def of_hosts(host_ids: Sequence[int]) -> Column:
    """Whether a row belongs to one of the hosts; ids compare as numbers, and text that is none matches nothing."""
    return F.coalesce(F.col("host_id").cast("string").try_cast("decimal(38,0)").isin(list(host_ids)), F.lit(False))


def largest_host(listings: DataFrame) -> list[int]:
    """The host with the most raw rows (ties: the smallest id), or none without rows."""
    hosts = listings.select(F.col("host_id").try_cast("decimal(38,0)").alias("host")).where("host IS NOT NULL")
    return [int(r["host"]) for r in hosts.groupBy("host").count().orderBy(F.desc("count"), "host").limit(1).collect()]


def erase_hosts(store: TableStore, host_ids: Sequence[int]) -> DataFrame:
    """Remove all rows of the hosts from the stored tables, recompute the summary, and report rows before and after.

    Tables without such rows are not written again. Earlier versions that ``store`` wrote are removed with their
    files, so it must be the object that built the tables. Fails if any row of the hosts is left.
    """
    before = {name: store.read(name).count() for name in [*HOST_TABLES, SUMMARY]}
    found = {name: not store.read(name).where(of_hosts(host_ids)).isEmpty() for name in HOST_TABLES}
    for name in [name for name in HOST_TABLES if found[name]]:
        store.replace(name, store.read(name).where(~of_hosts(host_ids)))
    if found["enrich_listings"]:
        store.replace(SUMMARY, gold.lga_month_summary(store.read("enrich_listings")))
    for name in before:
        store.forget_earlier(name)
    left = [name for name in HOST_TABLES if not store.read(name).where(of_hosts(host_ids)).isEmpty()]
    if left:
        raise RowsRemain(f"rows of erased hosts remain in {left}")
    after = {name: store.read(name).count() for name in before}
    return store.spark.createDataFrame([(name, before[name], before[name] - after[name], after[name]) for name in before],
                                       "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")
