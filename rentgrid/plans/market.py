"""Area-level market analytics over the gold facts, the summary and the census."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import fold_key, month_start, strip_code_prefix, title_case, to_decimal
from rentgrid.operators.aggregates import decimal_mean, exact_mean, quantile_columns
from rentgrid.operators.joins import checked_broadcast
from rentgrid.operators.relational import share_of_total
from rentgrid.plans.gold import ENRICH_LISTINGS_SQL, LGA_MONTH_SUMMARY_SQL, SUMMARY_KEYS
from rentgrid.plans.silver import CLEAN_LISTINGS_SQL, MERGE_CENSUS_SQL, title_case_sql

_SUMMARY_SCALE = 12
DAYS_AHEAD = 30


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", month_start("scraped_date"))


def lga_price_trend(summary_exact: DataFrame) -> DataFrame:
    """Month-over-month change of each area's mean price (months may be skipped)."""
    rows = summary_exact.where(F.col("lga_code").isNotNull() & F.col("month").isNotNull())
    # One row per area and month reaches this window, so a partition holds at most the months.
    w = Window.partitionBy("lga_code", "lga_name").orderBy("month")
    prev_price = F.lag("avg_price").over(w)
    now, before = F.col("avg_price").cast("double"), F.col("_prev").cast("double")
    change = F.try_divide((now - before) * 100, before)
    return (rows.select("lga_code", "lga_name", "month", "avg_price",
                        F.lag("month").over(w).alias("prev_month"), prev_price.alias("_prev"))
            .select("lga_code", "lga_name", "month", F.col("avg_price").cast("double").alias("avg_price"),
                    "prev_month", F.col("_prev").cast("double").alias("prev_avg_price"),
                    change.cast("double").alias("pct_change")))


def region_names(regions: DataFrame) -> DataFrame:
    """The region of each area code: names without case and outer spaces, the smallest of several."""
    return (regions.select(fold_key("lga_code").alias("_code"), fold_key("region_name").alias("region"))
            .where("region <> ''").groupBy("_code").agg(F.min("region").alias("region")))


def census_weighted_area_rollup(summary: DataFrame, regions: DataFrame) -> DataFrame:
    """Area-month figures rolled up to regions, with means weighted by population.

    Region names are compared without case and outer spaces; of several names for one area the
    smallest counts. Areas without a region form the NULL group.
    """
    rows = summary.join(checked_broadcast(region_names(regions)), fold_key("lga_code") == F.col("_code"), "left")
    weight = F.col("avg_population")

    def weighted(measure: str) -> Column:
        known = F.when(F.col(measure).isNotNull(), weight)
        return F.try_divide(F.sum(weight * F.col(measure)), F.sum(known))

    return rows.groupBy("region", "month").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("total_listings").alias("total_listings"),
        F.sum(weight).alias("population"), weighted("avg_price").alias("avg_price"),
        weighted("avg_median_age").alias("median_age"), weighted("avg_median_rent").alias("median_rent"),
        weighted("avg_household_size").alias("household_size"))


def price_outliers_by_lga_month(enriched: DataFrame) -> DataFrame:
    """Rows priced outside 1.5 interquartile ranges of their area and month ('low' or 'high').

    Quartiles come from value counts (see ``quantile_columns``); the per-group fences are one
    row per group, stored so that the facts are aggregated once, and broadcast after a size check.
    """
    rows = _with_month(enriched).where(F.col("price").isNotNull())
    counts = rows.groupBy(*SUMMARY_KEYS, "price").agg(F.count(F.lit(1)).alias("_rows"))
    ranked, exprs = quantile_columns(counts, SUMMARY_KEYS, "price", "_rows", {"_q1": 0.25, "_q3": 0.75},
                                     as_double=False)
    fences = ranked.groupBy(*SUMMARY_KEYS).agg(*exprs).select(
        *[F.col(k).alias(f"_f_{k}") for k in SUMMARY_KEYS], "_q1", "_q3").checkpoint()
    cond = [F.col(k).eqNullSafe(F.col(f"_f_{k}")) for k in SUMMARY_KEYS]
    joined = rows.join(checked_broadcast(fences), cond, "inner")
    reach = (F.col("_q3") - F.col("_q1")) * F.lit(Decimal("1.5"))  # exact, as prices on the fence are no outliers
    direction = (F.when(F.col("price") < F.col("_q1") - reach, "low")
                 .when(F.col("price") > F.col("_q3") + reach, "high"))
    return (joined.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("listing_id", "scraped_date", "lga_code", "lga_name", "month", "price",
                    F.col("_q1").cast("double").alias("q1"), F.col("_q3").cast("double").alias("q3"),
                    "direction"))


def room_type_mix_by_lga(enriched: DataFrame) -> DataFrame:
    """Share of each room type among listing rows per area name (NULL name a group)."""
    counts = enriched.groupBy("lga_name", "room_type").agg(F.count(F.lit(1)).alias("row_count"))
    # A partition holds one row per room type of the area.
    return counts.select("lga_name", "room_type", "row_count", share_of_total("row_count", ["lga_name"]).alias("share"))


def review_score_profile_by_lga(enriched: DataFrame) -> DataFrame:
    """Mean review sub-scores and the share of unrated rows per area name."""
    rated = F.count("review_rating")
    total = F.count(F.lit(1))
    return enriched.groupBy("lga_name").agg(
        rated.alias("rated_rows"),
        decimal_mean((total - rated) * 100, total, 0).cast("double").alias("unrated_share"),
        *[exact_mean(c).cast("double").alias(a) for c, a in [
            ("review_rating", "avg_rating"), ("review_cleanliness", "avg_cleanliness"),
            ("review_checkin", "avg_checkin"), ("review_communication", "avg_communication"),
            ("review_value", "avg_value")]],
    )


def property_type_price_deciles(listings: DataFrame) -> DataFrame:
    """Row count and exact 10th, 50th and 90th price percentiles per property type."""
    counts = (listings.where(F.col("price") > 0)
              .groupBy("property_type", "price").agg(F.count(F.lit(1)).alias("_rows")))
    ranked, exprs = quantile_columns(counts, ["property_type"], "price", "_rows",
                                     {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return ranked.groupBy("property_type").agg(F.sum("_rows").alias("row_count"), *exprs)


def lga_demographic_profile(census: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Per census area: population, child and male shares, median age, rent, rent-to-income."""
    names = (lga_codes.select(F.trim("lga_code").alias("_code"), title_case(F.trim("lga_name")).alias("_name"))
             .groupBy("_code").agg(F.min("_name").alias("lga_name")))
    rows = census.select(strip_code_prefix("lga_code_2016").alias("code"), "*")
    joined = rows.join(checked_broadcast(names), F.col("code") == F.col("_code"), "left")
    d = to_decimal

    def pct(num, den):
        return F.try_divide(num * 100, F.nullif(den, F.lit(0))).cast("double")

    return joined.select(
        "code", "lga_name",
        F.nullif(F.col("tot_p_p"), F.lit("")).cast("bigint").alias("population"),
        pct(d("age_0_4_yr_p") + d("age_5_14_yr_p"), d("tot_p_p")).alias("child_share"),
        pct(d("tot_p_m"), d("tot_p_p")).alias("male_share"),
        d("median_age_persons").cast("double").alias("median_age"),
        d("median_rent_weekly").cast("double").alias("median_rent_weekly"),
        pct(d("median_rent_weekly"), d("median_tot_hhd_inc_weekly")).alias("rent_to_income"),
    )


def rent_break_even_nights(summary_exact: DataFrame, weeks: int = 52, year_days: int = 365) -> DataFrame:
    """Per area, the fully booked nights a year at the mean price that earn the yearly rent."""
    per_area = (summary_exact.where(F.col("lga_name").isNotNull()).groupBy("lga_name")
                .agg(exact_mean("avg_price", _SUMMARY_SCALE).alias("_price"),
                     exact_mean("avg_median_rent", _SUMMARY_SCALE).alias("_rent")))
    target = F.col("_rent") * weeks
    guess = F.ceil(F.try_divide(target, F.nullif(F.col("_price"), F.lit(0))))
    # The quotient is rounded to 12 places; step up once if that made it fall short.
    nights = F.when(guess * F.col("_price") >= target, guess).otherwise(guess + 1).cast("int")
    return per_area.select(
        "lga_name", F.col("_price").cast("double").alias("mean_price"),
        F.col("_rent").cast("double").alias("weekly_rent"),
        nights.alias("nights_to_cover_rent"),
        (nights <= year_days).alias("covered_within_year"),
    )


def occupancy_revenue_by_lga_month(enriched: DataFrame, days: int = DAYS_AHEAD) -> DataFrame:
    """Booked nights, occupancy and estimated monthly revenue per area and month.

    Booked nights are the ``days`` ahead minus the free nights, whatever the availability flag.
    """
    rows = _with_month(enriched).where(F.col("availability_30").isNotNull())
    booked = F.lit(days) - F.col("availability_30")
    n = F.count(F.lit(1))
    return rows.groupBy(*SUMMARY_KEYS).agg(
        n.alias("row_count"),
        decimal_mean(F.sum(booked), n, 0).cast("double").alias("avg_booked_nights"),
        decimal_mean(F.sum(booked) * 100, n * days, 0).cast("double").alias("occupancy_rate"),
        decimal_mean(F.sum(F.col("price") * booked), F.count(F.col("price") * booked)).cast("double")
        .alias("avg_est_revenue"),
    )


def lga_listing_density(enriched: DataFrame) -> DataFrame:
    """Active listings per thousand residents for each area and month."""
    rows = _with_month(enriched).where(F.col("lga_code").isNotNull())
    grouped = rows.groupBy(*SUMMARY_KEYS).agg(
        F.count_distinct("listing_id").alias("active_listings"),
        F.max("total_population").alias("population"),
    )
    per_1000 = F.try_divide(F.col("active_listings").cast("double") * 1000,
                            F.nullif(F.col("population"), F.lit(0)).cast("double"))
    return grouped.select(*SUMMARY_KEYS, "active_listings", "population",
                          per_1000.cast("double").alias("listings_per_1000"))


def review_velocity_by_lga_month(enriched: DataFrame) -> DataFrame:
    """Reviews gained per listing and month in each area, from cumulative review counts.

    A listing's count in a month is its largest count that month; reviews gained is the rise
    since its previous observed month in the same area (months may be skipped, falls count as
    0). Per area and month: listings with a count, listings with an earlier month, reviews
    gained in total and per such listing.
    """
    per_listing = (_with_month(enriched).where(F.col("month").isNotNull() & F.col("num_reviews").isNotNull())
                   .groupBy(*SUMMARY_KEYS, "listing_id").agg(F.max("num_reviews").alias("_reviews")))
    # One row per listing and month meets this window.
    w = Window.partitionBy("lga_code", "lga_name", "listing_id").orderBy("month")
    previous = F.lag("_reviews").over(w)
    gained = F.when(previous.isNotNull(), F.greatest(F.col("_reviews") - previous, F.lit(0)))
    marked = per_listing.withColumn("_gained", gained)
    return marked.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count("_gained").alias("listings_with_history"),
        F.coalesce(F.sum("_gained"), F.lit(0)).cast("bigint").alias("reviews_gained"),
        decimal_mean(F.sum("_gained"), F.count("_gained"), 0).cast("double").alias("avg_reviews_gained"))


# Reference SQL (DuckDB).

LGA_PRICE_TREND_SQL = f"""
SELECT lga_code, lga_name, month, avg_price,
       lag(month) OVER w AS prev_month, lag(avg_price) OVER w AS prev_avg_price,
       100 * (avg_price - lag(avg_price) OVER w) / lag(avg_price) OVER w AS pct_change
FROM ({LGA_MONTH_SUMMARY_SQL})
WHERE lga_code IS NOT NULL AND month IS NOT NULL
WINDOW w AS (PARTITION BY lga_code, lga_name ORDER BY month)
"""

PRICE_OUTLIERS_BY_LGA_MONTH_SQL = f"""
WITH e AS (SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM ({ENRICH_LISTINGS_SQL})),
q AS (SELECT lga_code, lga_name, month, quantile_cont(CAST(price AS DOUBLE), 0.25) AS q1,
             quantile_cont(CAST(price AS DOUBLE), 0.75) AS q3
      FROM e WHERE price IS NOT NULL GROUP BY 1, 2, 3)
SELECT e.listing_id, e.scraped_date, e.lga_code, e.lga_name, e.month, e.price, q.q1, q.q3,
       CASE WHEN e.price < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS direction
FROM e JOIN q ON e.lga_code IS NOT DISTINCT FROM q.lga_code AND e.lga_name IS NOT DISTINCT FROM q.lga_name
             AND e.month IS NOT DISTINCT FROM q.month
WHERE e.price < q.q1 - 1.5 * (q.q3 - q.q1) OR e.price > q.q3 + 1.5 * (q.q3 - q.q1)
"""

ROOM_TYPE_MIX_BY_LGA_SQL = f"""
SELECT lga_name, room_type, COUNT(*) AS row_count,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY lga_name) AS share
FROM ({ENRICH_LISTINGS_SQL}) GROUP BY 1, 2
"""

REVIEW_SCORE_PROFILE_BY_LGA_SQL = f"""
SELECT lga_name, COUNT(review_rating) AS rated_rows,
       100.0 * (COUNT(*) - COUNT(review_rating)) / COUNT(*) AS unrated_share,
       AVG(CAST(review_rating AS DOUBLE)) AS avg_rating, AVG(CAST(review_cleanliness AS DOUBLE)) AS avg_cleanliness,
       AVG(CAST(review_checkin AS DOUBLE)) AS avg_checkin,
       AVG(CAST(review_communication AS DOUBLE)) AS avg_communication,
       AVG(CAST(review_value AS DOUBLE)) AS avg_value
FROM ({ENRICH_LISTINGS_SQL}) GROUP BY 1
"""

PROPERTY_TYPE_PRICE_DECILES_SQL = f"""
SELECT property_type, COUNT(*) AS row_count,
       quantile_cont(CAST(price AS DOUBLE), 0.1) AS p10, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(price AS DOUBLE), 0.9) AS p90
FROM ({CLEAN_LISTINGS_SQL}) WHERE price > 0 GROUP BY 1
"""

LGA_DEMOGRAPHIC_PROFILE_SQL = f"""
WITH c AS ({MERGE_CENSUS_SQL}),
names AS (SELECT trim(lga_code, ' ') AS code, MIN({title_case_sql("trim(lga_name, ' ')")}) AS lga_name
          FROM lga_codes GROUP BY 1)
SELECT trim(replace(lower(c.lga_code_2016), 'lga', ''), ' ') AS code, n.lga_name,
       CAST(NULLIF(c.tot_p_p, '') AS BIGINT) AS population,
       100.0 * (CAST(NULLIF(c.age_0_4_yr_p, '') AS DOUBLE) + CAST(NULLIF(c.age_5_14_yr_p, '') AS DOUBLE))
         / NULLIF(CAST(NULLIF(c.tot_p_p, '') AS DOUBLE), 0) AS child_share,
       100.0 * CAST(NULLIF(c.tot_p_m, '') AS DOUBLE) / NULLIF(CAST(NULLIF(c.tot_p_p, '') AS DOUBLE), 0) AS male_share,
       CAST(NULLIF(c.median_age_persons, '') AS DOUBLE) AS median_age,
       CAST(NULLIF(c.median_rent_weekly, '') AS DOUBLE) AS median_rent_weekly,
       100.0 * CAST(NULLIF(c.median_rent_weekly, '') AS DOUBLE)
         / NULLIF(CAST(NULLIF(c.median_tot_hhd_inc_weekly, '') AS DOUBLE), 0) AS rent_to_income
FROM c LEFT JOIN names n ON trim(replace(lower(c.lga_code_2016), 'lga', ''), ' ') = n.code
"""

RENT_BREAK_EVEN_NIGHTS_SQL = f"""
WITH a AS (SELECT lga_name, AVG(avg_price) AS mean_price, AVG(avg_median_rent) AS weekly_rent
           FROM ({LGA_MONTH_SUMMARY_SQL}) WHERE lga_name IS NOT NULL GROUP BY 1)
SELECT lga_name, mean_price, weekly_rent,
       CAST(ceil(round(weekly_rent * 52 / mean_price, 9)) AS INTEGER) AS nights_to_cover_rent,
       ceil(round(weekly_rent * 52 / mean_price, 9)) <= 365 AS covered_within_year
FROM a
"""

OCCUPANCY_REVENUE_BY_LGA_MONTH_SQL = f"""
SELECT lga_code, lga_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
       COUNT(*) AS row_count, AVG(30 - availability_30) AS avg_booked_nights,
       100.0 * SUM(30 - availability_30) / (30 * COUNT(*)) AS occupancy_rate,
       AVG(CAST(price AS DOUBLE) * (30 - availability_30)) AS avg_est_revenue
FROM ({ENRICH_LISTINGS_SQL}) WHERE availability_30 IS NOT NULL GROUP BY 1, 2, 3
"""

LGA_LISTING_DENSITY_SQL = f"""
SELECT lga_code, lga_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
       COUNT(DISTINCT listing_id) AS active_listings, MAX(total_population) AS population,
       1000.0 * COUNT(DISTINCT listing_id) / NULLIF(CAST(MAX(total_population) AS DOUBLE), 0) AS listings_per_1000
FROM ({ENRICH_LISTINGS_SQL}) WHERE lga_code IS NOT NULL GROUP BY 1, 2, 3
"""

REVIEW_VELOCITY_BY_LGA_MONTH_SQL = f"""
WITH m AS (
  SELECT lga_code, lga_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month, listing_id,
         MAX(num_reviews) AS reviews
  FROM ({ENRICH_LISTINGS_SQL}) WHERE scraped_date IS NOT NULL AND num_reviews IS NOT NULL GROUP BY 1, 2, 3, 4),
g AS (SELECT *, CASE WHEN lag(reviews) OVER w IS NOT NULL THEN greatest(reviews - lag(reviews) OVER w, 0) END AS gained
      FROM m WINDOW w AS (PARTITION BY lga_code, lga_name, listing_id ORDER BY month))
SELECT lga_code, lga_name, month, COUNT(*) AS listings, COUNT(gained) AS listings_with_history,
       CAST(COALESCE(SUM(gained), 0) AS BIGINT) AS reviews_gained,
       CAST(SUM(gained) AS DOUBLE) / NULLIF(COUNT(gained), 0) AS avg_reviews_gained
FROM g GROUP BY 1, 2, 3
"""

CENSUS_WEIGHTED_AREA_ROLLUP_SQL = f"""
WITH r AS (SELECT lower(trim(lga_code, ' ')) AS code, MIN(lower(trim(region_name, ' '))) AS region
           FROM lga_regions WHERE trim(region_name, ' ') <> '' GROUP BY 1),
s AS (SELECT r.region, s.*, CAST(avg_population AS DOUBLE) AS w FROM ({LGA_MONTH_SUMMARY_SQL}) s
      LEFT JOIN r ON r.code = lower(trim(s.lga_code, ' ')))
SELECT region, month, COUNT(*) AS areas, CAST(SUM(total_listings) AS BIGINT) AS total_listings, SUM(w) AS population,
       SUM(w * avg_price) / NULLIF(SUM(w) FILTER (WHERE avg_price IS NOT NULL), 0) AS avg_price,
       SUM(w * avg_median_age) / NULLIF(SUM(w) FILTER (WHERE avg_median_age IS NOT NULL), 0) AS median_age,
       SUM(w * avg_median_rent) / NULLIF(SUM(w) FILTER (WHERE avg_median_rent IS NOT NULL), 0) AS median_rent,
       SUM(w * avg_household_size) / NULLIF(SUM(w) FILTER (WHERE avg_household_size IS NOT NULL), 0) AS household_size
FROM s GROUP BY region, month
"""
