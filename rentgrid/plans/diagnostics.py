"""Data-quality and lookup diagnostics over the raw tables and the silver mapping.

These jobs explain why enriched rows lack an area or census figures, why rows multiply, and
which raw cells break the typing rules, so the lookups and sources can be corrected.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.functions import fold_key, parse_ymd, strip_code_prefix, title_case
from rentgrid.operators.joins import checked_broadcast
from rentgrid.plans.silver import SUBURB_LGA_MAPPING_SQL, title_case_sql
from rentgrid.sources.tables import LISTING_COLUMNS, RAW_TABLES, table_path

# A decimal number as the listing export writes it: optional minus, digits, optional fraction.
NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"
# A year-month-day date with 1- or 2-digit month and day.
YMD_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# Room types the listing export defines.
ROOM_TYPES = ["Entire home/apt", "Private room", "Shared room", "Hotel room"]
NUMERIC_COLUMNS = [
    "accommodates", "availability_30", "number_of_reviews", "price", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_value",
]


def known_suburb_keys(suburb_lgas: DataFrame) -> DataFrame:
    """Distinct folded suburb names of the lookup (one row each, bounded by geography)."""
    return (suburb_lgas.where(F.col("suburb_name").isNotNull())
            .select(fold_key("suburb_name").alias("_known")).distinct())


def suburb_spelling_variants(listings: DataFrame) -> DataFrame:
    """Suburbs written several ways (case or outer spaces) in the raw listings."""
    rows = listings.select(fold_key("listing_neighbourhood").alias("folded_suburb"),
                           "listing_neighbourhood", "listing_id").where(F.col("folded_suburb") != "")
    grouped = rows.groupBy("folded_suburb").agg(
        F.sort_array(F.collect_set("listing_neighbourhood")).alias("spellings"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("listing_id").alias("listings"),
    )
    return (grouped.select("folded_suburb", "spellings", F.size("spellings").alias("spelling_count"),
                           "row_count", "listings")
            .where(F.col("spelling_count") >= 2))


def unmapped_suburbs(listings: DataFrame, suburb_lgas: DataFrame) -> DataFrame:
    """Raw suburb values that no lookup row matches, with volume and first and last scrape."""
    keyed = listings.withColumn("_key", fold_key("listing_neighbourhood"))
    missing = keyed.join(checked_broadcast(known_suburb_keys(suburb_lgas)),
                         F.col("_key") == F.col("_known"), "left_anti")
    dates = parse_ymd("scraped_date")
    return missing.groupBy("listing_neighbourhood").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("listing_id").alias("listings"),
        F.min(dates).alias("first_seen"),
        F.max(dates).alias("last_seen"),
    )


def ambiguous_suburb_mappings(mapping: DataFrame) -> DataFrame:
    """Suburb keys matched by several mapping rows, which multiply enriched listing rows."""
    grouped = mapping.groupBy(fold_key("suburb").alias("suburb_key")).agg(
        F.count(F.lit(1)).alias("mapping_rows"),
        F.count_distinct(fold_key("lga_name")).alias("distinct_lgas"),
        F.sort_array(F.collect_set("lga_code")).alias("lga_codes"),
    ).where(F.col("mapping_rows") > 1)
    repeated = (F.col("distinct_lgas") <= 1) & (F.size("lga_codes") <= 1)
    return grouped.select("suburb_key", "mapping_rows", "distinct_lgas", "lga_codes",
                          F.when(repeated, "repeated").otherwise("ambiguous").alias("kind"))


def census_coverage_gaps(g01: DataFrame, g02: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Area codes missing from either census table or from the code list."""
    def tagged(df, code, source, name=None):
        return df.select(code.alias("code"), F.lit(source).alias("_src"),
                         (name if name is not None else F.lit(None).cast("string")).alias("_name"))

    codes = (tagged(g01, strip_code_prefix("lga_code_2016"), "g01")
             .unionByName(tagged(g02, strip_code_prefix("lga_code_2016"), "g02"))
             .unionByName(tagged(lga_codes, F.lower(F.trim("lga_code")), "codes", title_case(F.trim("lga_name")))))
    flags = codes.groupBy("code").agg(
        F.max(F.col("_src") == "g01").alias("in_g01"),
        F.max(F.col("_src") == "g02").alias("in_g02"),
        F.max(F.col("_src") == "codes").alias("in_codes"),
        F.min("_name").alias("lga_name"),
    )
    return flags.where(~(F.col("in_g01") & F.col("in_g02") & F.col("in_codes")))


def duplicate_scrape_rows(listings: DataFrame) -> DataFrame:
    """Raw listing rows loaded more than once, with the number of copies.

    Copies share a hash, so rows whose hash occurs once are left out before whole rows are compared.
    """
    hashed = listings.select(*LISTING_COLUMNS, F.xxhash64(*LISTING_COLUMNS).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows >= 2").select("_hash")
    return (hashed.join(repeated, "_hash", "left_semi").groupBy(*LISTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def _is_number(c):
    return F.col(c).rlike(NUMBER_PATTERN)


def _is_real_date(c):
    return F.col(c).rlike(YMD_PATTERN) & F.try_to_date(F.col(c), "yyyy-M-d").isNotNull()


def quality_rule_checks(listings: DataFrame) -> list[tuple[str, str, object]]:
    """(rule, column, violation condition) for the row-level rules over raw listings."""
    checks: list[tuple[str, str, object]] = []
    for c in ["listing_id", "host_id", "price", "scraped_date"]:
        checks.append(("not_blank", c, F.col(c) == ""))
    for c in NUMERIC_COLUMNS:
        checks.append(("numeric", c, (F.col(c) != "") & ~_is_number(c)))
    checks.append(("date", "scraped_date", (F.col("scraped_date") != "") & ~_is_real_date("scraped_date")))
    for c in ["host_is_superhost", "has_availability"]:
        checks.append(("accepted", c, ~F.col(c).isin("t", "f")))
    checks.append(("accepted", "room_type", ~F.col("room_type").isin(*ROOM_TYPES)))
    checks.append(("positive", "price",
                   _is_number("price") & (F.col("price").try_cast("decimal(38,10)") <= 0)))
    return checks


UNIQUE_RULE = ("unique", "listing_id,scraped_date")
REFERENCE_RULE = ("reference", "listing_neighbourhood")


def listing_quality_violations(listings: DataFrame, suburb_lgas: DataFrame) -> DataFrame:
    """Every violating raw row with the rule and column it breaks (the quarantine table)."""
    keyed = (listings.withColumn("_key", fold_key("listing_neighbourhood"))
             .join(checked_broadcast(known_suburb_keys(suburb_lgas)), F.col("_key") == F.col("_known"), "left")
             .withColumn("_unknown_suburb", (F.col("listing_neighbourhood") != "") & F.col("_known").isNull()))
    checks = quality_rule_checks(listings) + [(*REFERENCE_RULE, F.col("_unknown_suburb"))]
    tags = F.array(*[F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
                     for rule, col, cond in checks])
    row_level = (keyed.select(*LISTING_COLUMNS, F.explode(F.array_compact(tags)).alias("_v"))
                 .select(*LISTING_COLUMNS, "_v.rule", "_v.column_name"))
    # Repeats of (listing, date) beyond the first; the copy kept is arbitrary since copies of a
    # key are interchangeable for this rule.
    key = ["listing_id", "scraped_date"]
    repeats = (listings.where(F.col("scraped_date") != "")
               .groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
               .where(F.col("_n") > 1))
    extra = (listings.join(repeats, key, "left_semi")
             .withColumn("_rank", F.row_number().over(Window.partitionBy(*key).orderBy(*LISTING_COLUMNS)))
             .where(F.col("_rank") > 1)
             .select(*LISTING_COLUMNS, F.lit(UNIQUE_RULE[0]).alias("rule"), F.lit(UNIQUE_RULE[1]).alias("column_name")))
    return row_level.unionByName(extra)


def listing_quality_checks(listings: DataFrame, suburb_lgas: DataFrame) -> DataFrame:
    """Violation counts per rule and column over the raw listings (one row each, zeros included).

    All row-level rules are counted in one scan; the uniqueness rule needs one aggregation on
    (listing, date) with map-side combining, so a hot key never lands whole on one task.
    """
    keyed = (listings.withColumn("_key", fold_key("listing_neighbourhood"))
             .join(checked_broadcast(known_suburb_keys(suburb_lgas)), F.col("_key") == F.col("_known"), "left"))
    checks = quality_rule_checks(listings) + [
        (*REFERENCE_RULE, (F.col("listing_neighbourhood") != "") & F.col("_known").isNull())]
    counts = keyed.agg(F.count(F.lit(1)).alias("rows_checked"),
                       *[F.count_if(cond).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    stacked = counts.select("rows_checked", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(f"_c{i}").alias("violations"))
        for i, (rule, col, _) in enumerate(checks)])).alias("_r"))
    row_level = stacked.select("_r.rule", "_r.column_name", "_r.violations", "rows_checked")
    # One aggregation on (listing, date) over all rows yields both the row total and the
    # repeats beyond the first of each key with a non-blank date.
    per_key = listings.groupBy("listing_id", "scraped_date").agg(F.count(F.lit(1)).alias("_n"))
    unique_row = per_key.agg(
        F.lit(UNIQUE_RULE[0]).alias("rule"), F.lit(UNIQUE_RULE[1]).alias("column_name"),
        F.coalesce(F.sum(F.when(F.col("scraped_date") != "", F.col("_n") - 1)), F.lit(0)).cast("bigint")
        .alias("violations"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_checked"),
    )
    return row_level.unionByName(unique_row)


def bronze_row_count_audit(spark: SparkSession, base_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Row count and status ('ok', 'empty' or 'missing') of each bronze input table.

    Only the per-table counts reach the driver; a table that cannot be read gets a NULL count.
    """
    rows = []
    for name in tables:
        try:
            n = spark.read.parquet(table_path(base_dir, name)).count()
        except Exception:
            logging.getLogger(__name__).warning("table %s cannot be read", name, exc_info=True)
            n = None
        status = "missing" if n is None else ("ok" if n > 0 else "empty")
        rows.append((name, n, status))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, status string")


class AuditFailed(RuntimeError):
    """Raised when a bronze table is empty or missing."""


def require_all_ok(audit: DataFrame) -> DataFrame:
    """Fail the run when any audited table is not 'ok'; return the audit otherwise."""
    bad = [(r.table_name, r.status) for r in audit.where(F.col("status") != "ok").collect()]
    if bad:
        raise AuditFailed(f"bronze tables not ok: {bad}")
    return audit


# Reference SQL (DuckDB).

SUBURB_SPELLING_VARIANTS_SQL = """
SELECT lower(trim(listing_neighbourhood, ' ')) AS folded_suburb,
       list_sort(list(DISTINCT listing_neighbourhood)) AS spellings,
       CAST(COUNT(DISTINCT listing_neighbourhood) AS INTEGER) AS spelling_count,
       COUNT(*) AS row_count, COUNT(DISTINCT listing_id) AS listings
FROM listings_raw
WHERE lower(trim(listing_neighbourhood, ' ')) <> ''
GROUP BY 1
HAVING COUNT(DISTINCT listing_neighbourhood) >= 2
"""

UNMAPPED_SUBURBS_SQL = """
SELECT listing_neighbourhood, COUNT(*) AS row_count, COUNT(DISTINCT listing_id) AS listings,
       MIN(CAST(strptime(NULLIF(scraped_date, ''), '%Y-%m-%d') AS DATE)) AS first_seen,
       MAX(CAST(strptime(NULLIF(scraped_date, ''), '%Y-%m-%d') AS DATE)) AS last_seen
FROM listings_raw
WHERE lower(trim(listing_neighbourhood, ' ')) NOT IN (
  SELECT lower(trim(suburb_name, ' ')) FROM suburb_lgas WHERE suburb_name IS NOT NULL)
GROUP BY 1
"""

AMBIGUOUS_SUBURB_MAPPINGS_SQL = f"""
SELECT lower(trim(suburb, ' ')) AS suburb_key, COUNT(*) AS mapping_rows,
       COUNT(DISTINCT lower(trim(lga_name, ' '))) AS distinct_lgas,
       list_sort(list(DISTINCT lga_code) FILTER (WHERE lga_code IS NOT NULL)) AS lga_codes,
       CASE WHEN COUNT(DISTINCT lower(trim(lga_name, ' '))) <= 1
             AND COUNT(DISTINCT lga_code) <= 1 THEN 'repeated' ELSE 'ambiguous' END AS kind
FROM ({SUBURB_LGA_MAPPING_SQL})
GROUP BY 1
HAVING COUNT(*) > 1
"""

CENSUS_COVERAGE_GAPS_SQL = f"""
WITH codes AS (
  SELECT trim(replace(lower(lga_code_2016), 'lga', ''), ' ') AS code, 'g01' AS src, NULL AS name FROM census_g01
  UNION ALL
  SELECT trim(replace(lower(lga_code_2016), 'lga', ''), ' '), 'g02', NULL FROM census_g02
  UNION ALL
  SELECT lower(trim(lga_code, ' ')), 'codes', {title_case_sql("trim(lga_name, ' ')")} FROM lga_codes)
SELECT code, bool_or(src = 'g01') AS in_g01, bool_or(src = 'g02') AS in_g02,
       bool_or(src = 'codes') AS in_codes, MIN(name) AS lga_name
FROM codes GROUP BY code
HAVING NOT (bool_or(src = 'g01') AND bool_or(src = 'g02') AND bool_or(src = 'codes'))
"""

DUPLICATE_SCRAPE_ROWS_SQL = f"""
SELECT {", ".join(LISTING_COLUMNS)}, COUNT(*) AS copies
FROM listings_raw GROUP BY ALL HAVING COUNT(*) >= 2
"""

_NUM = "'^-?[0-9]+(\\.[0-9]+)?$'"


def _quality_sql() -> str:
    parts = []
    for c in ["listing_id", "host_id", "price", "scraped_date"]:
        parts.append(f"SELECT 'not_blank' AS rule, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} = '') AS v FROM listings_raw")
    for c in NUMERIC_COLUMNS:
        parts.append(f"SELECT 'numeric', '{c}', COUNT(*) FILTER (WHERE {c} <> '' AND NOT regexp_matches({c}, {_NUM})) FROM listings_raw")
    parts.append("SELECT 'date', 'scraped_date', COUNT(*) FILTER (WHERE scraped_date <> '' AND NOT ("
                 "regexp_matches(scraped_date, '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$') AND "
                 "try_strptime(scraped_date, '%Y-%m-%d') IS NOT NULL)) FROM listings_raw")
    for c in ["host_is_superhost", "has_availability"]:
        parts.append(f"SELECT 'accepted', '{c}', COUNT(*) FILTER (WHERE {c} NOT IN ('t', 'f')) FROM listings_raw")
    rooms = ", ".join(f"'{r}'" for r in ROOM_TYPES)
    parts.append(f"SELECT 'accepted', 'room_type', COUNT(*) FILTER (WHERE room_type NOT IN ({rooms})) FROM listings_raw")
    parts.append(f"SELECT 'positive', 'price', COUNT(*) FILTER (WHERE regexp_matches(price, {_NUM}) "
                 "AND TRY_CAST(price AS DECIMAL(38,10)) <= 0) FROM listings_raw")
    parts.append("SELECT 'unique', 'listing_id,scraped_date', COALESCE(SUM(n - 1), 0) FROM "
                 "(SELECT COUNT(*) AS n FROM listings_raw WHERE scraped_date <> '' GROUP BY listing_id, scraped_date)")
    parts.append("SELECT 'reference', 'listing_neighbourhood', COUNT(*) FILTER (WHERE listing_neighbourhood <> '' AND "
                 "lower(trim(listing_neighbourhood, ' ')) NOT IN (SELECT lower(trim(suburb_name, ' ')) FROM suburb_lgas "
                 "WHERE suburb_name IS NOT NULL)) FROM listings_raw")
    union = "\nUNION ALL\n".join(parts)
    return (f"SELECT rule, column_name, CAST(v AS BIGINT) AS violations, "
            f"(SELECT COUNT(*) FROM listings_raw) AS rows_checked FROM ({union})")


LISTING_QUALITY_CHECKS_SQL = _quality_sql()

BRONZE_ROW_COUNT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*) AS row_count, CASE WHEN COUNT(*) > 0 THEN 'ok' ELSE 'empty' END AS status "
    f"FROM {t}" for t in RAW_TABLES)
