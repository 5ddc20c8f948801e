"""The five standing reports over the gold facts and the area-by-month summary.

Every report aggregates before it joins or sorts, so only group-level rows ever meet a sort,
a limit or a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import fold_key, round_decimal, round_half_up
from rentgrid.operators.aggregates import decimal_mean, exact_mean, pearson
from rentgrid.operators.joins import checked_broadcast
from rentgrid.operators.relational import top_k
from rentgrid.plans.gold import ENRICH_LISTINGS_SQL, LGA_MONTH_SUMMARY_SQL

# Summary means carry 12 fraction digits (see ``decimal_mean``).
_SUMMARY_SCALE = 12
# Nights in a fully booked year and weeks in a year, as the revenue and rent estimates use them.
NIGHTS_PER_YEAR = 360
WEEKS_PER_YEAR = 52


def top_bottom_lgas(summary_exact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest- and ``k`` lowest-priced areas with mean age, household size and rent.

    Each area's figures are unweighted means of its monthly means. Ranking uses the unrounded
    mean price (highest first with NULLs first, lowest first with NULLs last, ties by name);
    the NULL-named group can take a place but is never output, so up to ``2k`` rows remain.
    """
    per_area = summary_exact.groupBy("lga_name").agg(
        exact_mean("avg_price", _SUMMARY_SCALE).alias("m_price"),
        exact_mean("avg_median_age", _SUMMARY_SCALE).alias("m_age"),
        exact_mean("avg_household_size", _SUMMARY_SCALE).alias("m_household"),
        exact_mean("avg_median_rent", _SUMMARY_SCALE).alias("m_rent"),
    )
    # One row per area name reaches these windows (bounded by geography), so ranking both ways
    # over the single aggregate is cheaper than two sorted scans of the summary.
    name = F.col("lga_name").asc_nulls_last()
    top_rank = F.row_number().over(Window.orderBy(F.col("m_price").desc_nulls_first(), name))
    bottom_rank = F.row_number().over(Window.orderBy(F.col("m_price").asc_nulls_last(), name))
    ranked = per_area.select("*", top_rank.alias("_top"), bottom_rank.alias("_bottom"))
    chosen = ranked.where(((F.col("_top") <= k) | (F.col("_bottom") <= k)) & F.col("lga_name").isNotNull())
    return chosen.select(
        "lga_name",
        round_half_up("m_price", 2).alias("avg_revenue"),
        round_half_up("m_age", 2).alias("median_age"),
        round_half_up("m_household", 2).alias("household_size"),
        round_half_up("m_rent", 2).alias("median_rent"),
    ).orderBy(F.col("avg_revenue").desc_nulls_first(), "lga_name")


def price_age_correlation(summary_exact: DataFrame) -> DataFrame:
    """Pearson correlation of area-month mean price and median age, to 3 places (one row)."""
    complete = summary_exact.where(F.col("avg_price").isNotNull() & F.col("avg_median_age").isNotNull())
    corr = pearson(F.col("avg_price").cast("double"), F.col("avg_median_age").cast("double"))
    return complete.agg(round_half_up(corr, 3).alias("corr_medianage_revenue"))


def best_property_mix(enriched: DataFrame, k: int = 5, n: int = 10) -> DataFrame:
    """In the ``k`` suburbs (exact raw text) with the highest mean price, the ``n`` best
    property and room type combinations by rounded mean price, then mean reviews."""
    rows = enriched.where(F.col("price") > 0)
    means = rows.groupBy("suburb").agg(exact_mean("price").alias("_mean"))
    top_suburbs = top_k(means, [F.col("_mean").desc_nulls_first(), F.col("suburb").asc_nulls_last()], k).select("suburb")
    # The semi-join side is exactly ``k`` rows, so broadcasting it is always safe.
    in_top = rows.join(F.broadcast(top_suburbs), "suburb", "left_semi")
    mix = in_top.groupBy("suburb", "property_type", "room_type").agg(
        F.count("listing_id").alias("total_listings"),
        round_half_up(exact_mean("price"), 2).alias("avg_revenue"),
        round_half_up(exact_mean("num_reviews", 0), 2).alias("avg_reviews"),
    )
    order = [F.col("avg_revenue").desc_nulls_first(), F.col("avg_reviews").desc_nulls_first(),
             F.col("suburb").asc_nulls_last(), F.col("property_type").asc_nulls_last(), F.col("room_type").asc_nulls_last()]
    return (top_k(mix, order, n)
            .select(F.col("suburb").alias("listing_neighbourhood"), "property_type", "room_type",
                    "total_listings", "avg_revenue", "avg_reviews"))


CONCENTRATED = "Concentrated in Single LGA"
SPREAD = "Spread Across Multiple LGAs"


def host_concentration(enriched: DataFrame) -> DataFrame:
    """Multi-listing hosts labelled as concentrated in one area or spread across several.

    Hosts whose listings are all unmapped count as spread. Distinct counts are exact and are
    planned by Spark as a pre-aggregation on (host, listing), so a host holding a large share of
    rows is absorbed by map-side combining rather than landing whole on one task.
    """
    hosts = enriched.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_distinct("lga_name").alias("n_lgas"),
    ).where(F.col("n_listings") > 1)
    labelled = hosts.select(F.when(F.col("n_lgas") == 1, F.lit(CONCENTRATED)).otherwise(F.lit(SPREAD))
                            .alias("host_distribution_type"))
    counts = labelled.groupBy("host_distribution_type").agg(F.count(F.lit(1)).alias("num_hosts"))
    # At most two rows reach this window.
    everyone = F.sum("num_hosts").over(Window.partitionBy())
    return (counts.select("host_distribution_type", "num_hosts",
                          round_half_up(decimal_mean(F.col("num_hosts") * 100, everyone, 0), 2).alias("percentage"))
            .orderBy(F.col("num_hosts").desc(), "host_distribution_type"))


def rent_coverage(enriched: DataFrame, summary_exact: DataFrame,
                  nights: int = NIGHTS_PER_YEAR, weeks: int = WEEKS_PER_YEAR) -> DataFrame:
    """Per area, single-listing hosts' yearly revenue against a yearly rent proxy.

    A (host, area) pair with exactly one distinct listing earns ``round(mean price × nights, 2)``;
    an area's proxy is ``round(mean monthly median rent × weeks, 2)``. Rounding happens before the
    comparison; a host with one listing in each of two areas counts in both; a NULL proxy gives 0%.
    """
    pairs = (enriched.groupBy("host_id", "lga_name")
             .agg(F.count_distinct("listing_id").alias("_listings"),
                  round_decimal(decimal_mean(F.sum("price") * nights, F.count("price")), 2).alias("est"))
             .where(F.col("_listings") == 1)
             .select(F.col("lga_name"), fold_key("lga_name").alias("_name_key"), "est"))
    proxies = (summary_exact.groupBy("lga_name")
               .agg(round_decimal(decimal_mean(F.sum("avg_median_rent") * weeks, F.count("avg_median_rent"),
                                               _SUMMARY_SCALE), 2).alias("proxy"))
               .select(fold_key("lga_name").alias("_proxy_key"), "proxy")
               .checkpoint())  # stored, so that the size check does not aggregate the facts again
    joined = pairs.join(checked_broadcast(proxies), F.col("_name_key") == F.col("_proxy_key"), "inner")
    covered = F.sum(F.when(F.col("est") >= F.col("proxy"), 1).otherwise(0))
    report = joined.groupBy("lga_name", "proxy").agg(
        round_half_up(exact_mean("est", 12), 2).alias("est_annual_revenue"),
        F.col("proxy").cast("double").alias("annual_rent_proxy"),
        round_half_up(decimal_mean(covered * 100, F.count(F.lit(1)), 0), 2).alias("pct_hosts_cover_mortgage"),
    )
    return (report.select("lga_name", "est_annual_revenue", "annual_rent_proxy", "pct_hosts_cover_mortgage")
            .orderBy(F.col("pct_hosts_cover_mortgage").desc_nulls_first(), "lga_name"))


# Reference SQL (DuckDB) for the reports.

TOP_BOTTOM_LGAS_SQL = f"""
WITH s AS ({LGA_MONTH_SUMMARY_SQL}),
per_area AS (
  SELECT lga_name, AVG(avg_price) AS m_price, AVG(avg_median_age) AS m_age,
         AVG(avg_household_size) AS m_household, AVG(avg_median_rent) AS m_rent
  FROM s GROUP BY lga_name),
top AS (SELECT lga_name FROM per_area ORDER BY m_price DESC NULLS FIRST, lga_name ASC NULLS LAST LIMIT 3),
bottom AS (SELECT lga_name FROM per_area ORDER BY m_price ASC NULLS LAST, lga_name ASC NULLS LAST LIMIT 3)
SELECT lga_name,
       CAST(round(CAST(m_price AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_revenue,
       CAST(round(CAST(m_age AS DECIMAL(38,10)), 2) AS DOUBLE) AS median_age,
       CAST(round(CAST(m_household AS DECIMAL(38,10)), 2) AS DOUBLE) AS household_size,
       CAST(round(CAST(m_rent AS DECIMAL(38,10)), 2) AS DOUBLE) AS median_rent
FROM per_area
WHERE lga_name IN (SELECT lga_name FROM top) OR lga_name IN (SELECT lga_name FROM bottom)
"""

PRICE_AGE_CORRELATION_SQL = f"""
WITH s AS ({LGA_MONTH_SUMMARY_SQL})
SELECT CAST(round(CAST(CASE WHEN isnan(c) THEN NULL ELSE c END AS DECIMAL(38,10)), 3) AS DOUBLE)
       AS corr_medianage_revenue
FROM (SELECT corr(avg_price, avg_median_age) AS c FROM s
      WHERE avg_price IS NOT NULL AND avg_median_age IS NOT NULL)
"""

BEST_PROPERTY_MIX_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_LISTINGS_SQL}) WHERE price > 0),
top AS (SELECT suburb FROM e GROUP BY suburb
        ORDER BY AVG(price) DESC NULLS FIRST, suburb ASC NULLS LAST LIMIT 5),
mix AS (
  SELECT suburb AS listing_neighbourhood, property_type, room_type,
         COUNT(listing_id) AS total_listings,
         CAST(round(CAST(SUM(price) AS DECIMAL(38,10)) / COUNT(price), 2) AS DOUBLE) AS avg_revenue,
         CAST(round(CAST(SUM(num_reviews) AS DECIMAL(38,10)) / NULLIF(COUNT(num_reviews), 0), 2) AS DOUBLE)
           AS avg_reviews
  FROM e WHERE suburb IN (SELECT suburb FROM top)
  GROUP BY 1, 2, 3)
SELECT * FROM mix
ORDER BY avg_revenue DESC NULLS FIRST, avg_reviews DESC NULLS FIRST, listing_neighbourhood,
         property_type, room_type
LIMIT 10
"""

HOST_CONCENTRATION_SQL = f"""
WITH h AS (
  SELECT host_id, COUNT(DISTINCT listing_id) AS n_listings, COUNT(DISTINCT lga_name) AS n_lgas
  FROM ({ENRICH_LISTINGS_SQL}) GROUP BY host_id HAVING COUNT(DISTINCT listing_id) > 1),
c AS (
  SELECT CASE WHEN n_lgas = 1 THEN '{CONCENTRATED}' ELSE '{SPREAD}' END AS host_distribution_type,
         COUNT(*) AS num_hosts
  FROM h GROUP BY 1)
SELECT host_distribution_type, num_hosts,
       CAST(round(CAST(100 * num_hosts AS DECIMAL(38,10)) / SUM(num_hosts) OVER (), 2) AS DOUBLE) AS percentage
FROM c
"""

RENT_COVERAGE_SQL = f"""
WITH e AS ({ENRICH_LISTINGS_SQL}),
s AS ({LGA_MONTH_SUMMARY_SQL}),
pairs AS (
  SELECT host_id, lga_name,
         round(CAST(SUM(price) AS DECIMAL(38,10)) * 360 / COUNT(price), 2) AS est
  FROM e GROUP BY host_id, lga_name HAVING COUNT(DISTINCT listing_id) = 1),
proxies AS (
  SELECT lga_name, round(CAST(AVG(avg_median_rent) AS DECIMAL(38,10)) * 52, 2) AS proxy
  FROM s GROUP BY lga_name)
SELECT p.lga_name,
       CAST((2 * CAST(SUM(p.est) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100
         AS est_annual_revenue,
       CAST(x.proxy AS DOUBLE) AS annual_rent_proxy,
       CAST(round(CAST(100.0 * COUNT(*) FILTER (WHERE p.est >= x.proxy) AS DECIMAL(38,10)) / COUNT(*), 2) AS DOUBLE)
         AS pct_hosts_cover_mortgage
FROM pairs p JOIN proxies x ON lower(trim(p.lga_name, ' ')) = lower(trim(x.lga_name, ' '))
GROUP BY p.lga_name, x.proxy
"""
