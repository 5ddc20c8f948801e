"""Listing and host activity over time: monthly facts, latest state, lifespans, churn, growth
and host portfolios.

Choosing "the latest row" is done with ``max`` over a struct of the ordering columns. Listing rows are
first dealt out by listing, so that a task sorts its share of the listings and not a whole input file.
Windows only run over one row per key and month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import fold_key, month_start
from rentgrid.operators.aggregates import decimal_mean, exact_mean
from rentgrid.operators.relational import dedupe_latest
from rentgrid.plans.gold import ENRICH_LISTINGS_SQL
from rentgrid.plans.silver import CLEAN_LISTING_COLUMNS, CLEAN_LISTINGS_SQL

# Columns that decide which scrape of a listing is the latest, most significant first; the
# remaining silver columns follow in their own order so that the choice is total.
_LATEST_FIRST = ["scraped_date", "price", "num_reviews", "availability_30"]
LATEST_ORDER = _LATEST_FIRST + [c for c in CLEAN_LISTING_COLUMNS if c not in _LATEST_FIRST + ["listing_id"]]


def _dated(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("scraped_date").isNotNull()).withColumn("month", month_start("scraped_date"))


def _latest(cols: list[str]):
    """Greatest row by ``cols`` in order, each descending with NULLs last (NULL is smallest)."""
    return F.max(F.struct(*cols))


def listing_month_fact(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per listing and month from its latest scrape that month, with the price change
    since the listing's previous observed month.

    ``keep`` names further columns to take from that scrape; with any, ``prev_month`` (the
    previous observed month) comes along too.
    """
    # Columns after the last one taken can only decide between rows that give the same fact, so they stay out.
    taken = LATEST_ORDER[:max(LATEST_ORDER.index(c) for c in [*_LATEST_FIRST, *keep] if c in LATEST_ORDER) + 1]
    # Few scrapes share a listing and month, so combining them file by file would sort much and save little. Dealt out
    # by listing once, rows stay in place for the window too.
    rows = _dated(listings).select("listing_id", "month", *taken).repartition("listing_id")
    per_month = rows.groupBy("listing_id", "month").agg(_latest(taken).alias("_r"))
    w = Window.partitionBy("listing_id").orderBy("month")
    facts = (per_month.select("listing_id", "month", "_r.scraped_date", "_r.price", "_r.availability_30",
                              "_r.num_reviews", *[f"_r.{c}" for c in keep])
             .withColumn("prev_price", F.lag("price").over(w))
             .withColumn("price_change", (F.col("price") - F.col("prev_price")).cast("decimal(18,4)")))
    return facts.withColumn("prev_month", F.lag("month").over(w)) if keep else facts


def latest_listing_state(listings: DataFrame) -> DataFrame:
    """Each listing's latest cleaned scrape (all silver columns) and its number of scrapes."""
    return dedupe_latest(listings.select(*CLEAN_LISTING_COLUMNS).repartition("listing_id"), ["listing_id"], LATEST_ORDER,
                         extra=[F.count(F.lit(1)).alias("scrape_count")])


def listing_lifespan(listings: DataFrame) -> DataFrame:
    """First and last active month, active and gap months, and whether still active."""
    months = _dated(listings).select("listing_id", "month").distinct()
    last_month = months.select(F.max("month")).scalar()
    per_listing = months.groupBy("listing_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("active_months"))
    span = F.months_between("last_month", "first_month").cast("int") + 1
    return per_listing.select("listing_id", "first_month", "last_month", "active_months",
                              (span - F.col("active_months")).cast("int").alias("gap_months"),
                              (F.col("last_month") == last_month).alias("still_active"))


def listing_churn_by_month(listings: DataFrame) -> DataFrame:
    """Active, new, returning and departed listings per calendar month, gaps included."""
    months = _dated(listings).select("listing_id", "month").distinct()
    # One row per listing and active month, so a partition holds a listing's months only.
    w = Window.partitionBy("listing_id").orderBy("month")
    marked = months.select(
        "listing_id", "month",
        F.lag("month").over(w).alias("_prev"), F.lead("month").over(w).alias("_next"))
    arrivals = marked.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"),
        F.count_if(F.col("_prev").isNull()).alias("new"),
        F.count_if(F.col("_prev").isNotNull() & (F.col("_prev") != F.add_months("month", -1))).alias("returning"))
    departures = (marked.where(F.col("_next").isNull() | (F.col("_next") != F.add_months("month", 1)))
                  .groupBy(F.add_months("month", 1).alias("month")).agg(F.count(F.lit(1)).alias("departed")))
    calendar = (months.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
                .select(F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month")))
    return (calendar.join(arrivals, "month", "left").join(departures, "month", "left")
            .select("month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ["active", "new", "returning", "departed"]]))


def listing_cohort_retention(listings: DataFrame) -> DataFrame:
    """Of the listings that first appeared in a month, how many are active in each month since."""
    months = _dated(listings).select("listing_id", "month").distinct()
    last_month = months.select(F.max("month")).scalar()
    # One row per listing and active month meets this window; what follows is one row per month pair.
    first = F.min("month").over(Window.partitionBy("listing_id"))
    active = months.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"))
    cohorts = active.where(F.col("month") == F.col("cohort_month")).select(
        "cohort_month", F.col("active").alias("cohort_size"),
        F.explode(F.sequence("cohort_month", last_month, F.expr("interval 1 month"))).alias("month"))
    return (cohorts.join(active, ["cohort_month", "month"], "left").fillna(0, ["active"])
            .select("cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
                    "cohort_size", "active", (F.col("active") * F.lit(100.0) / F.col("cohort_size")).alias("retention")))


def host_growth_by_month(listings: DataFrame) -> DataFrame:
    """Active, newly appearing and multi-listing hosts per month, and the largest host's size."""
    per_host = (_dated(listings).groupBy("host_id", "month")
                .agg(F.count_distinct("listing_id").alias("_listings")))
    # One row per host and month reaches this window.
    first = F.min("month").over(Window.partitionBy("host_id"))
    return (per_host.withColumn("_first", first).groupBy("month").agg(
        F.count(F.lit(1)).alias("active_hosts"),
        F.count_if(F.col("_first") == F.col("month")).alias("new_hosts"),
        F.count_if(F.col("_listings") >= 2).alias("multi_listing_hosts"),
        F.max("_listings").alias("listings_of_top_host")))


def host_area_churn(enriched: DataFrame) -> DataFrame:
    """Hosts active, entering and leaving each area per calendar month.

    Months run from the area's first to its last month with activity, gaps included. A host
    enters when active in the area but not in the previous calendar month; it leaves in the
    month after its last consecutive month there.
    """
    active = (enriched.where(F.col("lga_name").isNotNull() & F.col("scraped_date").isNotNull())
              .select("lga_name", "host_id", month_start("scraped_date").alias("month")).distinct())
    # One row per area, host and active month meets this window.
    w = Window.partitionBy("lga_name", "host_id").orderBy("month")
    marked = active.select("lga_name", "host_id", "month",
                           F.lag("month").over(w).alias("_prev"), F.lead("month").over(w).alias("_next"))
    arrivals = marked.groupBy("lga_name", "month").agg(
        F.count(F.lit(1)).alias("active_hosts"),
        F.count_if(F.col("_prev").isNull() | (F.col("_prev") != F.add_months("month", -1))).alias("entering"))
    departures = (marked.where(F.col("_next").isNull() | (F.col("_next") != F.add_months("month", 1)))
                  .groupBy("lga_name", F.add_months("month", 1).alias("month"))
                  .agg(F.count(F.lit(1)).alias("leaving")))
    calendar = (active.groupBy("lga_name").agg(F.min("month").alias("_lo"), F.max("month").alias("_hi"))
                .select("lga_name", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month")))
    return (calendar.join(arrivals, ["lga_name", "month"], "left").join(departures, ["lga_name", "month"], "left")
            .select("lga_name", "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                           for c in ["active_hosts", "entering", "leaving"]]))


def host_portfolio_summary(enriched: DataFrame) -> DataFrame:
    """Per host: listings, areas, suburbs, rows, mean price, last scrape and latest name and flag."""
    return enriched.groupBy("host_id").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("lga_name").alias("lgas"),
        F.count_distinct(fold_key("suburb")).alias("suburbs"),
        F.count(F.lit(1)).alias("row_count"),
        exact_mean("price").cast("double").alias("avg_price"),
        F.max("scraped_date").alias("last_scraped"),
        _latest(["scraped_date", "host_name"])["host_name"].alias("host_name"),
        _latest(["scraped_date", "host_is_superhost"])["host_is_superhost"].alias("host_is_superhost"),
    )


def top_hosts_per_lga(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Within each area, the ``k`` hosts with most distinct listings and their share of listings.

    The rank filter becomes a per-partition group limit before the shuffle, so each area's
    window only sorts the leading candidates of every task.
    """
    rows = enriched.where(F.col("lga_name").isNotNull())
    per_host = rows.groupBy("lga_name", "host_id").agg(F.count_distinct("listing_id").alias("listings"))
    per_area = rows.groupBy("lga_name").agg(F.count_distinct("listing_id").alias("_area_listings"))
    w = Window.partitionBy("lga_name").orderBy(F.col("listings").desc(), F.col("host_id").asc())
    top = per_host.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return (top.join(per_area, "lga_name")
            .select("lga_name", F.col("position").cast("int").alias("position"), "host_id", "listings",
                    decimal_mean(F.col("listings") * 100, F.col("_area_listings"), 0).cast("double").alias("share")))


# Reference SQL (DuckDB).

_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in LATEST_ORDER)

FACT_ROWS_SQL = f"""
WITH c AS (SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month
           FROM ({CLEAN_LISTINGS_SQL}) WHERE scraped_date IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id, month ORDER BY {_ORDER_SQL}) AS rn FROM c)
SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY month) AS prev_price FROM r WHERE rn = 1
"""

LISTING_MONTH_FACT_SQL = f"""
SELECT listing_id, month, scraped_date, price, availability_30, num_reviews, prev_price,
       price - prev_price AS price_change
FROM ({FACT_ROWS_SQL})
"""

LISTING_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month
           FROM ({CLEAN_LISTINGS_SQL}) WHERE scraped_date IS NOT NULL),
c AS (SELECT listing_id, MIN(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
cal AS (SELECT *, CAST(unnest(generate_series(cohort_month, (SELECT MAX(month) FROM m), INTERVAL 1 MONTH)) AS DATE) AS month
        FROM s)
SELECT cal.cohort_month, cal.month, CAST(date_diff('month', cal.cohort_month, cal.month) AS INTEGER) AS months_since,
       cohort_size, COUNT(m.month) AS active, 100.0 * COUNT(m.month) / cohort_size AS retention
FROM cal LEFT JOIN (m JOIN c USING (listing_id)) ON c.cohort_month = cal.cohort_month AND m.month = cal.month
GROUP BY cal.cohort_month, cal.month, cohort_size
"""

LATEST_LISTING_STATE_SQL = f"""
SELECT {", ".join(CLEAN_LISTING_COLUMNS)}, scrape_count FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY {_ORDER_SQL}) AS rn,
         COUNT(*) OVER (PARTITION BY listing_id) AS scrape_count
  FROM ({CLEAN_LISTINGS_SQL}))
WHERE rn = 1
"""

LISTING_LIFESPAN_SQL = f"""
WITH m AS (SELECT DISTINCT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month
           FROM ({CLEAN_LISTINGS_SQL}) WHERE scraped_date IS NOT NULL)
SELECT listing_id, MIN(month) AS first_month, MAX(month) AS last_month,
       CAST(COUNT(*) AS INTEGER) AS active_months,
       CAST(date_diff('month', MIN(month), MAX(month)) + 1 - COUNT(*) AS INTEGER) AS gap_months,
       MAX(month) = (SELECT MAX(month) FROM m) AS still_active
FROM m GROUP BY listing_id
"""

LISTING_CHURN_BY_MONTH_SQL = f"""
WITH m AS (SELECT DISTINCT listing_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month
           FROM ({CLEAN_LISTINGS_SQL}) WHERE scraped_date IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT cal.month,
       (SELECT COUNT(*) FROM m WHERE m.month = cal.month) AS active,
       (SELECT COUNT(*) FROM m WHERE m.month = cal.month AND NOT EXISTS
          (SELECT 1 FROM m p WHERE p.listing_id = m.listing_id AND p.month < cal.month)) AS new,
       (SELECT COUNT(*) FROM m WHERE m.month = cal.month
          AND NOT EXISTS (SELECT 1 FROM m p WHERE p.listing_id = m.listing_id AND p.month = cal.month - INTERVAL 1 MONTH)
          AND EXISTS (SELECT 1 FROM m p WHERE p.listing_id = m.listing_id AND p.month < cal.month)) AS returning,
       (SELECT COUNT(*) FROM m WHERE m.month = cal.month - INTERVAL 1 MONTH AND NOT EXISTS
          (SELECT 1 FROM m p WHERE p.listing_id = m.listing_id AND p.month = cal.month)) AS departed
FROM cal
"""

HOST_GROWTH_BY_MONTH_SQL = f"""
WITH h AS (SELECT host_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
                  COUNT(DISTINCT listing_id) AS n
           FROM ({CLEAN_LISTINGS_SQL}) WHERE scraped_date IS NOT NULL GROUP BY 1, 2),
f AS (SELECT host_id, MIN(month) AS first_month FROM h GROUP BY 1)
SELECT h.month, COUNT(*) AS active_hosts, COUNT(*) FILTER (WHERE f.first_month = h.month) AS new_hosts,
       COUNT(*) FILTER (WHERE h.n >= 2) AS multi_listing_hosts, MAX(h.n) AS listings_of_top_host
FROM h JOIN f USING (host_id) GROUP BY h.month
"""

HOST_PORTFOLIO_SUMMARY_SQL = f"""
WITH e AS ({ENRICH_LISTINGS_SQL}),
last AS (SELECT host_id, MAX(scraped_date) AS last_scraped FROM e GROUP BY 1)
SELECT e.host_id, COUNT(DISTINCT listing_id) AS listings, COUNT(DISTINCT lga_name) AS lgas,
       COUNT(DISTINCT lower(trim(suburb, ' '))) AS suburbs, COUNT(*) AS row_count,
       AVG(CAST(price AS DOUBLE)) AS avg_price, MAX(l.last_scraped) AS last_scraped,
       MAX(host_name) FILTER (WHERE scraped_date IS NOT DISTINCT FROM l.last_scraped) AS host_name,
       MAX(host_is_superhost) FILTER (WHERE scraped_date IS NOT DISTINCT FROM l.last_scraped) AS host_is_superhost
FROM e JOIN last l USING (host_id) GROUP BY e.host_id
"""

TOP_HOSTS_PER_LGA_SQL = f"""
WITH e AS (SELECT * FROM ({ENRICH_LISTINGS_SQL}) WHERE lga_name IS NOT NULL),
h AS (SELECT lga_name, host_id, COUNT(DISTINCT listing_id) AS listings FROM e GROUP BY 1, 2),
a AS (SELECT lga_name, COUNT(DISTINCT listing_id) AS total FROM e GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY lga_name ORDER BY listings DESC, host_id) AS position FROM h)
SELECT r.lga_name, CAST(r.position AS INTEGER) AS position, r.host_id, r.listings,
       100.0 * r.listings / a.total AS share
FROM r JOIN a USING (lga_name) WHERE r.position <= 5
"""

HOST_AREA_CHURN_SQL = f"""
WITH a AS (SELECT DISTINCT lga_name, host_id, CAST(date_trunc('month', scraped_date) AS DATE) AS month
           FROM ({ENRICH_LISTINGS_SQL}) WHERE lga_name IS NOT NULL AND scraped_date IS NOT NULL),
span AS (SELECT lga_name, MIN(month) AS lo, MAX(month) AS hi FROM a GROUP BY 1),
cal AS (SELECT lga_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM span)
SELECT c.lga_name, c.month,
       (SELECT COUNT(*) FROM a WHERE a.lga_name = c.lga_name AND a.month = c.month) AS active_hosts,
       (SELECT COUNT(*) FROM a WHERE a.lga_name = c.lga_name AND a.month = c.month AND NOT EXISTS
          (SELECT 1 FROM a p WHERE p.lga_name = a.lga_name AND p.host_id = a.host_id
             AND p.month = c.month - INTERVAL 1 MONTH)) AS entering,
       (SELECT COUNT(*) FROM a WHERE a.lga_name = c.lga_name AND a.month = c.month - INTERVAL 1 MONTH AND NOT EXISTS
          (SELECT 1 FROM a p WHERE p.lga_name = a.lga_name AND p.host_id = a.host_id AND p.month = c.month)) AS leaving
FROM cal c
"""
