"""Gold layer: listing facts enriched with area and census data, and the area-by-month summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import fold_key, month_start, strip_code_prefix, to_decimal
from rentgrid.operators.aggregates import decimal_mean, quantile_columns
from rentgrid.operators.joins import checked_broadcast
from rentgrid.plans.silver import (
    CLEAN_LISTINGS_SQL,
    MERGE_CENSUS_SQL,
    SUBURB_LGA_MAPPING_SQL,
    build_suburb_lga_mapping,
    clean_listings,
    merge_census,
)
from rentgrid.sources.tables import RawInputs

ENRICHED_COLUMNS = [
    "listing_id", "host_id", "host_name", "suburb", "lga_code", "lga_name", "property_type",
    "room_type", "price", "has_availability", "availability_30", "num_reviews", "review_rating",
    "review_cleanliness", "review_checkin", "review_communication", "review_value",
    "host_is_superhost", "scraped_date", "total_population", "median_age", "median_rent",
    "avg_household_size",
]

SUMMARY_KEYS = ["lga_code", "lga_name", "month"]
SUMMARY_COLUMNS = [
    "lga_code", "lga_name", "month", "total_listings", "avg_price", "min_price", "max_price",
    "median_price", "avg_review_rating", "superhost_rate", "total_reviews", "avg_population",
    "avg_median_age", "avg_median_rent", "avg_household_size",
]
# Summary measures that are means, kept as exact decimals until published.
SUMMARY_MEANS = [
    "avg_price", "avg_review_rating", "superhost_rate", "avg_population", "avg_median_age",
    "avg_median_rent", "avg_household_size",
]


def census_lookup(census: DataFrame) -> DataFrame:
    """Census rows keyed by the lookup form of their code, with four numeric measures."""
    return census.where(F.col("lga_code_2016").isNotNull()).select(
        strip_code_prefix("lga_code_2016").alias("_census_code"),
        to_decimal("tot_p_p").alias("total_population"),
        to_decimal("median_age_persons").alias("median_age"),
        to_decimal("median_rent_weekly").alias("median_rent"),
        to_decimal("average_household_size").alias("avg_household_size"),
    )


def enrich_listings(listings: DataFrame, mapping: DataFrame, census: DataFrame) -> DataFrame:
    """Attach each cleaned listing row to its area and census measures.

    ``listings`` are silver listings, ``mapping`` the suburb mapping and ``census`` the merged
    census. The listing keeps its raw suburb spelling; the area name is lower case. Unmatched
    rows keep NULLs and several matches multiply the row. Both lookups are bounded by
    geography, so they are broadcast (after a size check) and the listing facts never shuffle.
    """
    suburbs = mapping.select(fold_key("suburb").alias("_map_suburb"),
                             fold_key("lga_code").alias("lga_code"),
                             fold_key("lga_name").alias("lga_name"))
    facts = listings.where(F.col("price") > 0).withColumn("_suburb_key", fold_key("suburb"))
    joined = (facts
              .join(checked_broadcast(suburbs), F.col("_suburb_key") == F.col("_map_suburb"), "left")
              .join(checked_broadcast(census_lookup(census)), F.col("lga_code") == F.col("_census_code"), "left"))
    return joined.select(*ENRICHED_COLUMNS)


def enriched_from_raw(raw: RawInputs) -> DataFrame:
    """The gold listing facts computed from the five raw inputs."""
    return enrich_listings(clean_listings(raw.listings),
                           build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes),
                           merge_census(raw.census_g01, raw.census_g02))


def summary_parts(enriched: DataFrame) -> DataFrame:
    """Partial sums per (area code, area name, month, price), from which the summary is built."""
    rows = enriched.where(F.col("price") > 0).withColumn("month", month_start("scraped_date"))
    return rows.groupBy(*SUMMARY_KEYS, "price").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("review_rating").alias("_rating_sum"), F.count("review_rating").alias("_rating_n"),
        F.sum(F.when(F.col("host_is_superhost") == "t", 1).otherwise(0)).alias("_super_n"),
        F.sum("num_reviews").alias("_reviews_sum"),
        F.sum("total_population").alias("_pop_sum"), F.count("total_population").alias("_pop_n"),
        F.sum("median_age").alias("_age_sum"), F.count("median_age").alias("_age_n"),
        F.sum("median_rent").alias("_rent_sum"), F.count("median_rent").alias("_rent_n"),
        F.sum("avg_household_size").alias("_hh_sum"), F.count("avg_household_size").alias("_hh_n"),
    )


def summary_from_parts(parts: DataFrame) -> DataFrame:
    """The exact summary of the groups present in ``parts`` (see ``summary_parts``)."""
    ranked, (median,) = quantile_columns(parts, SUMMARY_KEYS, "price", "_rows", {"median_price": 0.5})
    total = F.sum("_rows")
    summary = ranked.groupBy(*SUMMARY_KEYS).agg(
        total.alias("total_listings"),
        decimal_mean(F.sum(F.col("price") * F.col("_rows")), total).alias("avg_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        median,
        decimal_mean(F.sum("_rating_sum"), F.sum("_rating_n")).alias("avg_review_rating"),
        decimal_mean(F.sum("_super_n") * 100, total, 0).alias("superhost_rate"),
        F.sum("_reviews_sum").cast("bigint").alias("total_reviews"),
        decimal_mean(F.sum("_pop_sum"), F.sum("_pop_n")).alias("avg_population"),
        decimal_mean(F.sum("_age_sum"), F.sum("_age_n")).alias("avg_median_age"),
        decimal_mean(F.sum("_rent_sum"), F.sum("_rent_n")).alias("avg_median_rent"),
        decimal_mean(F.sum("_hh_sum"), F.sum("_hh_n")).alias("avg_household_size"),
    )
    return summary.select(*SUMMARY_COLUMNS)


def lga_month_summary_exact(enriched: DataFrame) -> DataFrame:
    """Area-by-month summary with its means as exact decimals (see ``lga_month_summary``).

    One pass over the facts: rows are first combined per (area, month, price), which keeps
    every later step proportional to distinct prices rather than rows even when one group
    holds a large share of the data. A running count over each group's ordered prices then
    gives the exact interpolated median, and the final aggregation reuses that partitioning.
    """
    return summary_from_parts(summary_parts(enriched))


def publish_summary(exact: DataFrame) -> DataFrame:
    """Cast the exact summary's means to doubles, the published form."""
    return exact.select(*[F.col(c).cast("double").alias(c) if c in SUMMARY_MEANS else F.col(c)
                          for c in SUMMARY_COLUMNS])


def lga_month_summary(enriched: DataFrame) -> DataFrame:
    """Per area code, area name and month: row count, price mean, range and exact median, mean
    rating, superhost share (exactly ``'t'``), total reviews and four census means.

    NULL codes, names and months form groups of their own; nothing is rounded.
    """
    return publish_summary(lga_month_summary_exact(enriched))


# Reference SQL (DuckDB) for the gold models.

ENRICH_LISTINGS_SQL = f"""
WITH clean AS ({CLEAN_LISTINGS_SQL}),
mapping AS (
  SELECT lower(trim(suburb, ' ')) AS map_suburb, lower(trim(lga_code, ' ')) AS lga_code,
         lower(trim(lga_name, ' ')) AS lga_name
  FROM ({SUBURB_LGA_MAPPING_SQL})),
census AS (
  SELECT trim(replace(lower(lga_code_2016), 'lga', ''), ' ') AS census_code,
         CAST(NULLIF(tot_p_p, '') AS DECIMAL(18,4)) AS total_population,
         CAST(NULLIF(median_age_persons, '') AS DECIMAL(18,4)) AS median_age,
         CAST(NULLIF(median_rent_weekly, '') AS DECIMAL(18,4)) AS median_rent,
         CAST(NULLIF(average_household_size, '') AS DECIMAL(18,4)) AS avg_household_size
  FROM ({MERGE_CENSUS_SQL}) WHERE lga_code_2016 IS NOT NULL)
SELECT l.listing_id, l.host_id, l.host_name, l.suburb, m.lga_code, m.lga_name, l.property_type,
       l.room_type, l.price, l.has_availability, l.availability_30, l.num_reviews, l.review_rating,
       l.review_cleanliness, l.review_checkin, l.review_communication, l.review_value,
       l.host_is_superhost, l.scraped_date, c.total_population, c.median_age, c.median_rent,
       c.avg_household_size
FROM clean l
LEFT JOIN mapping m ON lower(trim(l.suburb, ' ')) = m.map_suburb
LEFT JOIN census c ON m.lga_code = c.census_code
WHERE l.price > 0
"""

LGA_MONTH_SUMMARY_SQL = f"""
SELECT lga_code, lga_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
       COUNT(*) AS total_listings,
       AVG(CAST(price AS DOUBLE)) AS avg_price,
       MIN(price) AS min_price, MAX(price) AS max_price,
       quantile_cont(CAST(price AS DOUBLE), 0.5) AS median_price,
       AVG(CAST(review_rating AS DOUBLE)) AS avg_review_rating,
       100.0 * COUNT(*) FILTER (WHERE host_is_superhost = 't') / COUNT(*) AS superhost_rate,
       CAST(SUM(num_reviews) AS BIGINT) AS total_reviews,
       AVG(CAST(total_population AS DOUBLE)) AS avg_population,
       AVG(CAST(median_age AS DOUBLE)) AS avg_median_age,
       AVG(CAST(median_rent AS DOUBLE)) AS avg_median_rent,
       AVG(CAST(avg_household_size AS DOUBLE)) AS avg_household_size
FROM ({ENRICH_LISTINGS_SQL})
WHERE price > 0
GROUP BY 1, 2, 3
"""
