"""How listing prices move: against their own past, against similar listings, and as an area index.

All start from the monthly listing facts, one row per listing and month. Distributions are taken
from value counts, so a large area is reduced on every task before its values meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import fold_key
from rentgrid.operators.aggregates import quantile_columns
from rentgrid.operators.joins import checked_broadcast
from rentgrid.plans.activity import FACT_ROWS_SQL, listing_month_fact
from rentgrid.plans.gold import ENRICH_LISTINGS_SQL


def facts_by_area(listings: DataFrame, mapping: DataFrame) -> DataFrame:
    """Monthly listing facts, once per distinct area that the listing's suburb maps to (NULL if none)."""
    areas = mapping.select(fold_key("suburb").alias("_map_suburb"), fold_key("lga_name").alias("lga_name")).distinct()
    facts = listing_month_fact(listings, keep=["suburb"])
    return (facts.join(checked_broadcast(areas), fold_key("suburb") == F.col("_map_suburb"), "left")
            .drop("suburb", "_map_suburb"))


def _percent(part, whole):
    return F.sum(part) * F.lit(100.0) / F.sum(whole)


def price_change_distribution(facts: DataFrame) -> DataFrame:
    """Per area, how many price changes since the previous observed month went up or down, and
    the percentiles of the change in percent."""
    change = F.col("price_change").cast("double") * 100 / F.col("prev_price").cast("double")
    counts = (facts.where(F.col("prev_price") > 0)
              .groupBy("lga_name", change.alias("change")).agg(F.count(F.lit(1)).alias("n")))
    ranked, percentiles = quantile_columns(counts, ["lga_name"], "change", "n",
                                           {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})
    return ranked.groupBy("lga_name").agg(
        F.sum("n").alias("changes"),
        _percent(F.when(F.col("change") > 0, F.col("n")).otherwise(0), "n").alias("share_up"),
        _percent(F.when(F.col("change") < 0, F.col("n")).otherwise(0), "n").alias("share_down"), *percentiles)


def listing_price_volatility(facts: DataFrame) -> DataFrame:
    """Per area and month, the share of listings repriced since last observed and the median size
    of their change."""
    keys = ["lga_name", "month"]
    counts = (facts.where(F.col("prev_price").isNotNull())
              .groupBy(*keys, F.abs("price_change").alias("size")).agg(F.count(F.lit(1)).alias("n"))
              .withColumn("moved", F.when(F.col("size") > 0, F.col("n")).otherwise(0)))
    # Unchanged prices weigh nothing in the median.
    ranked, median = quantile_columns(counts, keys, "size", "moved", {"median_abs_change": 0.5})
    return ranked.groupBy(*keys).agg(F.sum("n").alias("compared"), F.sum("moved").alias("repriced"),
                                     _percent("moved", "n").alias("repriced_share"), *median)


def matched_price_index(facts: DataFrame) -> DataFrame:
    """Chained price index per area (first month 100) from listings priced in both of two
    neighbouring months, so a changing mix of listings does not move it."""
    matched = F.col("prev_month") == F.add_months("month", -1)
    step = F.when(matched, F.ln(F.col("price").cast("double") / F.col("prev_price").cast("double")))
    links = facts.groupBy("lga_name", "month").agg(
        F.count(F.lit(1)).alias("listings"), F.count(step).alias("matched"), F.avg(step).alias("_step"))
    # One row per area and month meets this window.
    by_month = Window.partitionBy("lga_name").orderBy("month")
    onward = F.when(F.row_number().over(by_month) > 1, F.col("_step"))
    return links.withColumn("_onward", F.coalesce(onward, F.lit(0.0))).select(
        "lga_name", "month", "listings", "matched", F.exp("_step").alias("link"),
        (F.exp(F.sum("_onward").over(by_month)) * 100).alias("price_index"))


def price_against_comparables(listings: DataFrame) -> DataFrame:
    """Each listing's monthly price against the median of all other listings of the same suburb,
    room type and capacity in that month.

    Prices are counted per group. With a listing's own price taken out, the median of the others
    lies among the group's three middle prices, so no listing is paired with another.
    """
    facts = (listing_month_fact(listings, keep=["suburb", "room_type", "accommodates"])
             .select("listing_id", "month", "price", F.nullif(fold_key("suburb"), F.lit("")).alias("suburb"),
                     "room_type", "accommodates"))
    group = ["month", "suburb", "room_type", "accommodates"]
    counts = facts.dropna(subset=group).groupBy(*group, "price").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    ranked = (counts.withColumn("size", F.sum("n").over(whole))
              .withColumn("end", F.sum("n").over(whole.orderBy("price")))
              .withColumn("start", F.col("end") - F.col("n"))
              .withColumn("low", F.expr("(size - 2) div 2")).withColumn("high", F.expr("(size - 1) div 2")))
    for i in range(3):
        at = F.col("low") + i
        ranked = ranked.withColumn(f"middle{i}", F.max(
            F.when((F.col("start") <= at) & (at < F.col("end")), F.col("price"))).over(whole))
    lower = F.when(F.col("low") < F.col("start"), F.col("middle0")).otherwise(F.col("middle1"))
    upper = (F.when(F.col("high") >= F.col("start"), F.when(F.col("high") == F.col("low"), F.col("middle1"))
                    .otherwise(F.col("middle2")))
             .when(F.col("high") == F.col("low"), F.col("middle0")).otherwise(F.col("middle1")))
    medians = ranked.select(*group, "price", (F.col("size") - 1).alias("_others"),
                            F.when(F.col("size") > 1, ((lower + upper) / 2).cast("double")).alias("comparable_median"))
    gap = F.try_divide((F.col("price").cast("double") - F.col("comparable_median")) * 100, F.col("comparable_median"))
    return facts.join(medians, [*group, "price"], "left").select(
        "listing_id", "month", "price", F.coalesce("_others", F.lit(0)).cast("bigint").alias("comparables"),
        "comparable_median", gap.alias("gap_pct"))


# Reference SQL (DuckDB).

_FACT_AREAS_SQL = f"""
SELECT f.*, a.lga_name FROM ({FACT_ROWS_SQL}) f
JOIN (SELECT DISTINCT suburb, lga_name FROM ({ENRICH_LISTINGS_SQL})) a ON f.suburb IS NOT DISTINCT FROM a.suburb
"""

PRICE_CHANGE_DISTRIBUTION_SQL = f"""
WITH c AS (SELECT lga_name, 100 * CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS change
           FROM ({_FACT_AREAS_SQL}) WHERE prev_price > 0)
SELECT lga_name, COUNT(*) AS changes, 100.0 * COUNT(*) FILTER (WHERE change > 0) / COUNT(*) AS share_up,
       100.0 * COUNT(*) FILTER (WHERE change < 0) / COUNT(*) AS share_down,
       quantile_cont(change, 0.1) AS p10, quantile_cont(change, 0.25) AS p25, quantile_cont(change, 0.5) AS p50,
       quantile_cont(change, 0.75) AS p75, quantile_cont(change, 0.9) AS p90
FROM c GROUP BY lga_name
"""

LISTING_PRICE_VOLATILITY_SQL = f"""
WITH c AS (SELECT lga_name, month, CAST(abs(price - prev_price) AS DOUBLE) AS size
           FROM ({_FACT_AREAS_SQL}) WHERE prev_price IS NOT NULL)
SELECT lga_name, month, COUNT(*) AS compared, COUNT(*) FILTER (WHERE size > 0) AS repriced,
       100.0 * COUNT(*) FILTER (WHERE size > 0) / COUNT(*) AS repriced_share,
       median(size) FILTER (WHERE size > 0) AS median_abs_change
FROM c GROUP BY lga_name, month
"""

MATCHED_PRICE_INDEX_SQL = f"""
WITH RECURSIVE f AS (SELECT * FROM ({_FACT_AREAS_SQL})),
before AS (SELECT listing_id, month + INTERVAL 1 MONTH AS month, price FROM ({FACT_ROWS_SQL})),
links AS (SELECT f.lga_name, f.month, COUNT(*) AS listings, COUNT(b.price) AS matched,
                 exp(avg(ln(CAST(f.price AS DOUBLE) / CAST(b.price AS DOUBLE)))) AS link,
                 row_number() OVER (PARTITION BY f.lga_name ORDER BY f.month) AS n
          FROM f LEFT JOIN before b ON b.listing_id = f.listing_id AND b.month = f.month GROUP BY f.lga_name, f.month),
chain AS (SELECT *, CAST(100 AS DOUBLE) AS price_index FROM links WHERE n = 1
          UNION ALL
          SELECT l.*, c.price_index * COALESCE(l.link, 1) FROM chain c
          JOIN links l ON l.lga_name IS NOT DISTINCT FROM c.lga_name AND l.n = c.n + 1)
SELECT lga_name, month, listings, matched, link, price_index FROM chain
"""

PRICE_AGAINST_COMPARABLES_SQL = f"""
WITH f AS (SELECT listing_id, month, price, NULLIF(lower(trim(suburb, ' ')), '') AS suburb, room_type, accommodates
           FROM ({FACT_ROWS_SQL})),
m AS (SELECT f.listing_id, f.month, f.price, COUNT(o.price) AS comparables,
             median(CAST(o.price AS DOUBLE)) AS comparable_median
      FROM f LEFT JOIN f o ON o.month = f.month AND o.suburb = f.suburb AND o.room_type = f.room_type
                           AND o.accommodates = f.accommodates AND o.listing_id IS DISTINCT FROM f.listing_id
      GROUP BY f.listing_id, f.month, f.price)
SELECT *, 100 * (CAST(price AS DOUBLE) - comparable_median) / comparable_median AS gap_pct FROM m
"""
