"""Bronze ingest from the landing area: object inventory, header checks, type inference, the two
bronze loaders and record quarantine.

Object-level decisions (which upload is current, load order, where the table was last
rebuilt) are window functions over one metadata row per object; record-level work is spread
over the records of all objects at once.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentgrid.plans.silver import type_listings
from rentgrid.sources import landing as L
from rentgrid.sources.tables import LISTING_COLUMNS

# Cells the inferring loader reads as missing.
MISSING_TOKENS = ["", "NA", "N/A", "NaN", "null"]
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Default objects of the fixed-file loader: bronze table name and object name.
FIXED_FILES = {
    "census_g01": "landing/census/2016Census_G01_NSW_LGA.csv",
    "census_g02": "landing/census/2016Census_G02_NSW_LGA.csv",
    "mapping_lga": "landing/mapping/NSW_LGA_CODE.csv",
    "mapping_suburb": "landing/mapping/NSW_LGA_SUBURB.csv",
}


def landing_object_inventory(landing: DataFrame) -> DataFrame:
    """Every upload: whether loaders take it, whether a later upload supersedes it, and for
    loadable ones the header width, record count and whether every record fits the header."""
    # Only the shapes meet in the window over each name, not the contents.
    rows = L.with_superseded(L.shapes(landing))
    loadable = L.is_loadable(F.col("object_name"))
    width = F.size("header")
    well_formed = (width > 0) & ~F.col("unterminated") & F.col("fits")
    return rows.select(
        "object_name", "uploaded_at", loadable.alias("loadable"), "superseded",
        F.when(loadable, width).cast("int").alias("header_fields"),
        F.when(loadable, F.col("records")).alias("records"),
        F.when(loadable, well_formed).alias("well_formed"),
    )


def csv_header_catalog(landing: DataFrame) -> DataFrame:
    """Every header field of every loadable upload, with its normalised name, whether it is
    kept, and whether another kept field of the upload normalises to the same name."""
    rows = L.shapes(landing.where(L.is_loadable(F.col("object_name"))))
    fields = rows.select("object_name", "uploaded_at", F.posexplode("header").alias("_pos", "raw_name"))
    named = fields.select("object_name", "uploaded_at", (F.col("_pos") + 1).cast("int").alias("position"),
                          "raw_name", L.normalise_name(F.col("raw_name")).alias("normalised"),
                          L.is_kept_name(F.col("raw_name")).alias("kept"))
    # One partition per upload and name: at most the fields of one header.
    same = F.count_if(F.col("kept")).over(Window.partitionBy("object_name", "uploaded_at", "normalised"))
    return named.withColumn("collision", F.col("kept") & (same > 1))


def listing_objects(landing: DataFrame, prefix: str = L.LISTING_PREFIX) -> DataFrame:
    """Latest upload of each listing CSV under ``prefix``, parsed, with its 1-based load order
    (ascending byte order of name) and its normalised kept column names."""
    current = L.latest_uploads(landing, F.col("object_name").startswith(prefix) & L.is_loadable(F.col("object_name")))
    # Only the names reach this window; the contents join back to their number.
    order = F.row_number().over(Window.orderBy("object_name")).cast("int")
    numbers = current.select("object_name").distinct().select("object_name", order.alias("load_order"))
    return (L.parsed(current).join(numbers, "object_name")
            .withColumn("columns", F.filter(L.kept_header(F.col("header")), lambda c: c.isNotNull())))


def listing_header_drift(landing: DataFrame) -> DataFrame:
    """Per listing object in load order, normalised columns added and missing versus the
    previous object; drift marks the first object and every change of the column set."""
    objects = listing_objects(landing).select("object_name", "load_order",
                                              F.array_distinct("columns").alias("_set"))
    prev = F.lag("_set").over(Window.orderBy("load_order"))
    with_prev = objects.withColumn("_prev", prev)
    added = F.array_sort(F.array_except("_set", F.coalesce("_prev", F.array().cast("array<string>"))))
    missing = F.array_sort(F.array_except(F.coalesce("_prev", F.array().cast("array<string>")), "_set"))
    return with_prev.select("object_name", "load_order", added.alias("added"), missing.alias("missing"),
                            (F.col("_prev").isNull() | (F.size(added) > 0) | (F.size(missing) > 0)).alias("drift"))


@F.pandas_udf(StringType())
def printed_as_double(cells: pd.Series) -> pd.Series:
    """Text of a number as a double prints back: shortest form, ``.0`` on whole numbers."""
    def show(text):
        try:
            value = float(text)
        except (TypeError, ValueError):
            return None
        return repr(value) if math.isfinite(value) else None
    return cells.map(show)


def infer_csv_column_types(landing: DataFrame) -> DataFrame:
    """Per listing object and kept column: the type an inferring loader gives it, its missing
    cells, and the cells whose text the inferred type would print differently."""
    objects = listing_objects(landing).withColumn("_names", L.kept_header(F.col("header")))
    cells = (L.raw_records(objects, ["object_name", "_names"], L.every_position(F.col("header")))
             .select("object_name", F.explode(F.arrays_zip("_names", "cells")).alias("_z"))
             .where(F.col("_z._names").isNotNull())
             .select("object_name", F.col("_z._names").alias("column_name"), F.col("_z.cells").alias("cell"))
             .withColumn("_double", printed_as_double(F.col("cell"))))
    # Columns of the header with no data records still get a row.
    header_cols = (objects.select("object_name", F.explode("columns").alias("column_name")).distinct())
    missing = F.col("cell").isNull() | F.col("cell").isin(*MISSING_TOKENS)
    as_int = F.col("cell").try_cast("decimal(38,0)").cast("string")
    counts = {"missing_cells": missing, "_not_int": ~missing & ~F.col("cell").rlike(INTEGER_TEXT),
              "_not_num": ~missing & ~F.col("cell").rlike(DECIMAL_TEXT),
              # What either type would alter is counted at once, before the column's type is known.
              "_int_alters": ~missing & (F.col("cell") != as_int), "_double_alters": ~missing & (F.col("cell") != F.col("_double"))}
    stats = cells.groupBy("object_name", "column_name").agg(*[F.count_if(found).alias(name) for name, found in counts.items()])
    typed = header_cols.join(stats, ["object_name", "column_name"], "left").fillna(0, [*counts])
    inferred = (F.when((F.col("missing_cells") == 0) & (F.col("_not_int") == 0), "bigint")
                .when(F.col("_not_num") == 0, "double").otherwise("string"))
    altered = (F.when(F.col("inferred") == "bigint", F.col("_int_alters"))
               .when(F.col("inferred") == "double", F.col("_double_alters")).otherwise(0))
    return (typed.withColumn("inferred", inferred)
            .select("object_name", "column_name", "inferred", "missing_cells", altered.cast("bigint").alias("altered_cells")))


def _missing_to_null(c: Column) -> Column:
    return F.when(c.isin("", "NA"), F.lit(None).cast("string")).otherwise(c)


def bronze_load_prefix(landing: DataFrame, prefix: str = L.LISTING_PREFIX,
                       existing_columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Append every listing CSV under ``prefix`` in name order, rebuilding the table whenever the
    column set changes; returns (per-object report, final bronze table).

    ``existing_columns`` is the column set of the table already stored, if any; an object whose
    set equals it is appended, as a rerun of the loader does. Objects ending inside a quoted
    field are rejected and change nothing. The final table holds the rows of the objects from
    the last rebuild on, bound by name, with blank and ``NA`` cells stored as NULL.
    """
    objects = listing_objects(landing, prefix).withColumn("_set", F.array_sort(F.array_distinct("columns")))
    # Names and column sets alone meet these windows, not the contents.
    accepted = objects.where(~F.col("unterminated")).select("object_name", "load_order", "_set")
    w = Window.orderBy("load_order")
    start = (F.array_sort(F.array(*[F.lit(c) for c in sorted(set(existing_columns))])) if existing_columns
             else F.lit(None).cast("array<string>"))
    prev_set = F.coalesce(F.lag("_set").over(w), start)
    status = F.when(prev_set.isNull() | (prev_set != F.col("_set")), "rebuilt").otherwise("appended")
    decided = accepted.withColumn("status", status)
    last_rebuild = F.max(F.when(F.col("status") == "rebuilt", F.col("load_order"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    decided = decided.withColumn("_kept", F.coalesce(F.col("load_order") >= last_rebuild, F.lit(True)))
    report_rows = objects.join(decided.select("object_name", "status", "_kept"), "object_name", "left")
    report = report_rows.select(
        "object_name", "load_order", F.coalesce("status", F.lit("rejected")).alias("status"),
        F.when(F.col("status").isNotNull(), F.col("records")).alias("rows_loaded"),
        F.when(F.col("_kept"), F.col("records")).otherwise(0).cast("bigint").alias("rows_kept"))
    kept = objects.join(decided.where(F.col("_kept")).select("object_name"), "object_name", "left_semi")
    final_cols = [r["c"] for r in kept.orderBy(F.col("load_order").desc()).limit(1)
                  .select(F.explode(F.array_distinct("columns")).alias("c")).collect()]
    table = L.records_by_name(kept, final_cols).select(*[_missing_to_null(F.col(c)).alias(c) for c in final_cols])
    return report.orderBy("load_order"), table


def bronze_load_fixed_files(landing: DataFrame, listing_object: str | None = None,
                            files: dict[str, str] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Load five named objects verbatim into all-text bronze tables.

    Each object is its latest upload; a missing name fails. Returns the report (table, object,
    data records, header fields) and one DataFrame per bronze table with every cell as written
    and columns named exactly as the header (a blank header field becomes ``_c<position>``).
    """
    files = dict(files or FIXED_FILES)
    if listing_object is None:
        first = (landing.where(L.is_listing_upload(F.col("object_name")))
                 .select(F.min("object_name").alias("n")).first())
        listing_object = first["n"] if first else None
    if not listing_object:
        raise LookupError("no listing object under the landing prefix")
    files = {"listings": listing_object, **files}
    chosen = L.latest_uploads(landing, F.col("object_name").isin(*files.values()))
    objects = L.parsed(chosen)
    # Only each object's header and record count reach the driver.
    found = {r["object_name"]: r for r in objects.select(
        "object_name", "header", F.col("records").alias("n")).collect()}
    missing = [name for name in files.values() if name not in found]
    if missing:
        raise LookupError(f"landing objects not found: {missing}")
    tables, report = {}, []
    for table, name in files.items():
        header = list(found[name]["header"])
        names = [h if h.strip() else f"_c{i}" for i, h in enumerate(header)]
        rows = L.raw_records(objects.where(F.col("object_name") == name), [], L.every_position(F.col("header")))
        tables[table] = rows.select(*[F.coalesce(F.get("cells", F.lit(i)), F.lit(""))
                                      .alias(n) for i, n in enumerate(names)])
        report.append((table, name, int(found[name]["n"]), len(header)))
    spark = landing.sparkSession
    return (spark.createDataFrame(report, "bronze_table string, object_name string, row_count bigint, "
                                          "column_count int"), tables)


def listing_upload_records(landing: DataFrame) -> DataFrame:
    """Records of the latest well-terminated upload of each listing name, bound by name.

    An upload ending inside a quoted field is skipped, so the name keeps its previous upload.
    """
    uploads = landing.where(L.is_listing_upload(F.col("object_name")))
    usable = L.parsed(uploads).where(~F.col("unterminated"))
    return L.records_by_name(L.latest_uploads(usable))


# Typing rules of landing records: (column, reason, test that the cell passes).
def _digits(c: str) -> Column:
    return F.col(c).rlike(r"^[0-9]+$")


def _decimal(c: str) -> Column:
    return (F.col(c) == "") | F.col(c).rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def _date(c: str) -> Column:
    return (F.col(c) == "") | (F.col(c).rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
                               & F.try_to_date(F.col(c), "yyyy-M-d").isNotNull())


DECIMAL_FIELDS = ["price", "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
                  "review_scores_checkin", "review_scores_communication", "review_scores_value"]


def failing_cells() -> Column:
    """The cells of a record that fail a rule, as structs of column name, cell text and reason."""
    checks = []
    for c in ["listing_id", "host_id"]:
        checks.append((c, F.when(F.col(c) == "", "missing_required").when(~_digits(c), "not_integer")))
    for c in ["accommodates", "availability_30", "number_of_reviews"]:
        checks.append((c, F.when((F.col(c) != "") & ~_digits(c), "not_integer")))
    for c in DECIMAL_FIELDS:
        checks.append((c, F.when(~_decimal(c), "not_decimal")))
    checks.append(("scraped_date", F.when(~_date("scraped_date"), "not_date")))
    return F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull() & reason.isNotNull(),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), reason.alias("reason")))
        for c, reason in checks]))


def record_failures(records: DataFrame, keys: tuple[str, ...] = ("object_name", "record_no")) -> DataFrame:
    """One row per record (identified by ``keys``) and failing column: the cell text and reason."""
    return (records.select(*keys, F.explode(failing_cells()).alias("_f"))
            .select(*keys, "_f.column_name", "_f.value", "_f.reason"))


def passing_records(records: DataFrame) -> DataFrame:
    """Records that fail no rule, typed as the silver listings are.

    Absent columns are NULL, and so are numbers too large for their column.
    """
    return type_listings(records.where(F.size(failing_cells()) == 0), keep=["object_name", "record_no"], lenient=True)
