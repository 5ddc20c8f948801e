"""Building every layer from the CSV files that lie in a folder or under an object-store prefix.

Listing files differ in header case, column order and extra columns; each distinct header is scanned once and
columns are bound by name. Every table is stored before the next step reads it, and the first step that fails
ends the run and is named.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.plans import gold, repair, silver
from rentgrid.plans.ingest import FIXED_FILES
from rentgrid.plans.pipeline import StepFailed
from rentgrid.sources.csv_files import normalize_headers, read_csv_verbatim, scan_csv_prefix
from rentgrid.sources.landing import LISTING_PREFIX
from rentgrid.sources.store import TableStore
from rentgrid.sources.tables import LISTING_COLUMNS


def listing_records(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 raw listing columns of every listing file as text, with the file that each record comes from."""
    rows = scan_csv_prefix(spark, f"{folder.rstrip('/')}/{LISTING_PREFIX}")
    return rows.select("source_file", *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in LISTING_COLUMNS])


def named_file(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One lookup file, its cells as written and its columns in lower case."""
    return normalize_headers(read_csv_verbatim(spark, f"{folder.rstrip('/')}/{name}"))


def build_layers(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Load all files under ``folder``, store bronze, silver and gold tables, and return the area-month summary.

    Also stored: ``load_report`` (records loaded and held back per listing file) and ``quarantine_listings`` (the
    cells that could not be typed, with the whole record). A missing lookup file fails the run.
    """
    def step(name: str, build: Callable[[], DataFrame]) -> DataFrame:
        try:
            return store.replace(name, build())
        except Exception as exc:
            raise StepFailed(name, exc) from exc

    lookups = {name: step(f"bronze_{name}", lambda path=path: named_file(spark, folder, path)) for name, path in FIXED_FILES.items()}
    listings = step("bronze_listings", lambda: listing_records(spark, folder))
    typed = repair.typed_records(listings, ["source_file", F.to_json(F.struct(*LISTING_COLUMNS)).alias("record")])
    held_back = F.count_if(F.size("problems") > 0)
    step("quarantine_listings", lambda: repair.unreadable_cells(typed, ["source_file", "record"]))
    step("load_report", lambda: typed.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"), held_back.alias("held_back")))
    clean = step("clean_listings", lambda: repair.readable(typed).where("price > 0").select(*silver.CLEAN_LISTING_COLUMNS))
    mapping = step("build_suburb_lga_mapping", lambda: silver.build_suburb_lga_mapping(lookups["mapping_suburb"], lookups["mapping_lga"]))
    census = step("merge_census", lambda: silver.merge_census(lookups["census_g01"], lookups["census_g02"]))
    enriched = step("enrich_listings", lambda: gold.enrich_listings(clean, mapping, census))
    return step("lga_month_summary", lambda: gold.lga_month_summary(enriched))
