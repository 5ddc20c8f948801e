"""Subtotals of monthly listing facts for every place, month and room type, as a dashboard drills through them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import fold_key
from rentgrid.operators.aggregates import decimal_mean, percentiles_of_counts
from rentgrid.operators.joins import checked_broadcast
from rentgrid.plans.activity import FACT_ROWS_SQL, listing_month_fact
from rentgrid.plans.gold import ENRICH_LISTINGS_SQL
from rentgrid.plans.market import region_names

PLACE = ["place_level", "place"]
# Besides the values, whether month and room type stand for all: a missing room type is a value of its own.
GROUP = [*PLACE, "month", "room_type", "_every_month", "_every_room"]


def suburb_places(mapping: DataFrame, regions: DataFrame) -> DataFrame:
    """Per suburb key, the distinct areas and regions that it lies in."""
    areas = mapping.select(fold_key("suburb").alias("_suburb"), fold_key("lga_name").alias("area"),
                           fold_key("lga_code").alias("_lga_code"))
    named = areas.join(checked_broadcast(region_names(regions)), F.col("_lga_code") == F.col("_code"), "left")
    return named.groupBy("_suburb").agg(F.collect_set("area").alias("_areas"), F.collect_set("region").alias("_regions"))


def _in_every_place(facts: DataFrame, places: DataFrame) -> DataFrame:
    """Each fact once for the whole state and once per area and region (NULL if it has none)."""
    def level(name: str, found: str):
        known = F.when(F.size(found) > 0, F.col(found)).otherwise(F.array(F.lit(None).cast("string")))
        return F.transform(known, lambda place: F.struct(F.lit(name).alias("place_level"), place.alias("place")))

    state = F.array(F.struct(F.lit("all").alias("place_level"), F.lit(None).cast("string").alias("place")))
    joined = facts.join(checked_broadcast(places), fold_key("suburb") == F.col("_suburb"), "left")
    return joined.select("month", "room_type", "listing_id", "host_id", "price",
                         F.inline(F.concat(state, level("region", "_regions"), level("area", "_areas"))))


def _subtotals(rows: DataFrame, keep: list[str], *sums) -> DataFrame:
    """Group by place, ``keep`` and every choice of month or all months, and room type or all."""
    kept = [*PLACE, *keep]
    sets = [[*kept, *more] for more in (["month", "room_type"], ["month"], ["room_type"], [])]
    return rows.groupingSets(sets, *kept, "month", "room_type").agg(
        F.grouping("month").alias("_every_month"), F.grouping("room_type").alias("_every_room"), *sums)


def _distinct_ids(ids: DataFrame, column: str, name: str, by: list[str], wider: list[list[str]]) -> list[DataFrame]:
    """Number of distinct ids of every place, grouped by ``by`` and by each of the ``wider`` choices among these columns.

    ``ids`` are distinct for ``by`` and counted as they are; only the wider groups compare ids again.
    """
    flags = {"_every_month": "month", "_every_room": "room_type"}
    again = ids.groupingSets([[*PLACE, column, *more] for more in wider], *PLACE, column, *by).agg(
        *[(F.grouping(c) if c in by else F.lit(1).cast("tinyint")).alias(flag) for flag, c in flags.items()])
    once = ids.withColumns({flag: F.lit(int(c not in by)).cast("tinyint") for flag, c in flags.items()})
    return [rows.groupBy(*PLACE, *by, *flags).agg(F.count(F.lit(1)).alias(name)) for rows in (once, again)]


def market_cube(listings: DataFrame, mapping: DataFrame, regions: DataFrame) -> DataFrame:
    """Listings, hosts, mean and median price of every place, month and room type, and of all of them together.

    Distinct hosts and medians can't be added up from smaller groups. So each group gets its distinct hosts and its
    price counts, both reduced on every task before they meet, and no group has to fit into one task. A listing has one
    fact a month, so its ids are compared only where all months come together.
    """
    # Ids and prices both start from the facts, means and medians both from the price counts; each is computed once.
    monthly = listing_month_fact(listings, keep=["host_id", "room_type", "suburb"])
    facts = _in_every_place(monthly.select("month", "room_type", "suburb", "listing_id", "host_id", "price").checkpoint(),
                            suburb_places(mapping, regions))
    ids = facts.select(*PLACE, "month", "room_type", "host_id").where("host_id IS NOT NULL").distinct()
    hosts = _distinct_ids(ids, "host_id", "hosts", ["month", "room_type"], [["month"], ["room_type"], []])
    ever = facts.select(*PLACE, "room_type", "listing_id").where("listing_id IS NOT NULL").distinct()
    listings_ever = _distinct_ids(ever, "listing_id", "listings", ["room_type"], [[]])
    prices = facts.groupBy(*PLACE, "month", "room_type", "price").agg(
        F.count(F.lit(1)).alias("rows"), F.count("listing_id").alias("listings")).checkpoint()
    counts = _subtotals(prices, ["price"], F.sum("rows").alias("rows"), F.sum("listings").alias("listings"))
    means = counts.groupBy(*GROUP).agg(
        decimal_mean(F.sum(F.col("price") * F.col("rows")), F.sum("rows")).cast("double").alias("avg_price"),
        F.when(F.col("_every_month") == 0, F.sum("listings")).alias("listings"))
    medians = percentiles_of_counts(counts.drop("listings"), GROUP, "price", "rows", {"median_price": 0.5}).drop("n_values")
    # The parts hold one row per group each; grouping them, unlike a join, matches missing names too.
    parts = means
    for more in (medians, *hosts, *listings_ever):
        parts = parts.unionByName(more, allowMissingColumns=True)
    measures = ["listings", "hosts", "avg_price", "median_price"]
    return (parts.groupBy(*GROUP).agg(*[F.max(c).alias(c) for c in measures])
            .fillna(0, ["listings", "hosts"]).select(*PLACE, "month", "room_type", *measures))


# Reference SQL (DuckDB).

MARKET_CUBE_SQL = f"""
WITH f AS (SELECT *, row_number() OVER () AS fact FROM ({FACT_ROWS_SQL})),
r AS (SELECT lower(trim(lga_code, ' ')) AS code, MIN(lower(trim(region_name, ' '))) AS region
      FROM lga_regions WHERE trim(region_name, ' ') <> '' GROUP BY 1),
e AS (SELECT DISTINCT suburb, lga_name, region FROM ({ENRICH_LISTINGS_SQL}) LEFT JOIN r ON r.code = lga_code),
a AS (SELECT DISTINCT suburb, lga_name FROM e),
g AS (SELECT DISTINCT suburb, region FROM e x
      WHERE region IS NOT NULL OR NOT EXISTS (SELECT 1 FROM e y WHERE y.suburb IS NOT DISTINCT FROM x.suburb AND y.region IS NOT NULL)),
p AS (SELECT 'all' AS place_level, NULL AS place, f.* FROM f
      UNION ALL SELECT 'area', a.lga_name, f.* FROM f JOIN a ON a.suburb IS NOT DISTINCT FROM f.suburb
      UNION ALL SELECT 'region', g.region, f.* FROM f JOIN g ON g.suburb IS NOT DISTINCT FROM f.suburb)
SELECT place_level, place, month, room_type, COUNT(DISTINCT listing_id) AS listings, COUNT(DISTINCT host_id) AS hosts,
       AVG(CAST(price AS DOUBLE)) AS avg_price, median(CAST(price AS DOUBLE)) AS median_price
FROM p GROUP BY GROUPING SETS ((place_level, place, month, room_type), (place_level, place, month),
                               (place_level, place, room_type), (place_level, place))
"""
