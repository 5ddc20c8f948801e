"""Suggest the closest known suburb name for each unmapped raw suburb, by edit distance.

Comparing every unmapped value with every known name would emit all pairs. Instead each text
is expanded into its deletion variants (itself, and every text with one or two characters
deleted): two texts within edit distance 2 always share a variant (the symmetric-deletion
property), so an equi-join on variants yields every candidate pair exactly, and the candidate
distances are then confirmed with Spark's ``levenshtein``. A text of length L has at most
about L^2/2 variants, and only texts about as short as the known names are expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import fold_key
from rentgrid.plans.diagnostics import known_suburb_keys
from rentgrid.operators.joins import checked_broadcast

MAX_DISTANCE = 2


def _one_deletion(v: Column) -> Column:
    """``v`` and every text made by deleting one character of it (in code points)."""
    cut = F.transform(F.sequence(F.lit(1), F.length(v)),
                      lambda i: F.concat(F.substr(v, F.lit(1), i - 1), F.substr(v, i + 1)))
    return F.concat(F.array(v), F.when(F.length(v) > 0, cut).otherwise(F.array().cast("array<string>")))


def deletion_variants(c: Column) -> Column:
    """``c`` with up to two characters deleted, each variant once."""
    return F.array_distinct(F.flatten(F.transform(_one_deletion(c), _one_deletion)))


def suburb_name_reconciliation(listings: DataFrame, suburb_lgas: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Per folded unmapped suburb: the nearest known folded name within ``max_distance`` edits
    (ties broken by the smallest name) and its distance, or NULLs when none is that close."""
    if max_distance != 2:
        raise ValueError("the variant join is exact for edit distances up to 2")
    known = (suburb_lgas.where(F.col("suburb_name").isNotNull())
             .select(fold_key("suburb_name").alias("known")).where(F.col("known") != "").distinct())
    folded = listings.select(fold_key("listing_neighbourhood").alias("unmapped")).where(F.col("unmapped") != "")
    unmapped = (folded.join(checked_broadcast(known_suburb_keys(suburb_lgas)), F.col("unmapped") == F.col("_known"),
                            "left_anti").distinct())
    # Much longer texts are near no known name, and would have very many variants.
    longest = known.select(F.max(F.length("known"))).scalar()
    u = unmapped.where(F.length("unmapped") <= longest + max_distance).select("unmapped", F.explode(deletion_variants(F.col("unmapped"))).alias("_variant"))
    k = known.select("known", F.explode(deletion_variants(F.col("known"))).alias("_variant"))
    pairs = u.join(k, "_variant").select("unmapped", "known").distinct()
    close = (pairs.withColumn("distance", F.levenshtein("unmapped", "known"))
             .where(F.col("distance") <= max_distance))
    best = close.groupBy("unmapped").agg(F.min(F.struct("distance", "known")).alias("_best"))
    return (unmapped.join(best, "unmapped", "left")
            .select("unmapped", F.col("_best.known").alias("candidate"),
                    F.col("_best.distance").cast("int").alias("distance")))


# Reference SQL (DuckDB): the brute-force comparison of every pair, for checking only.
SUBURB_NAME_RECONCILIATION_SQL = """
WITH known AS (
  SELECT DISTINCT lower(trim(suburb_name, ' ')) AS known FROM suburb_lgas
  WHERE suburb_name IS NOT NULL AND lower(trim(suburb_name, ' ')) <> ''),
unmapped AS (
  SELECT DISTINCT lower(trim(listing_neighbourhood, ' ')) AS unmapped FROM listings_raw
  WHERE lower(trim(listing_neighbourhood, ' ')) <> ''
    AND lower(trim(listing_neighbourhood, ' ')) NOT IN (
      SELECT lower(trim(suburb_name, ' ')) FROM suburb_lgas WHERE suburb_name IS NOT NULL)),
ranked AS (
  SELECT unmapped, known, levenshtein(unmapped, known) AS distance,
         row_number() OVER (PARTITION BY unmapped ORDER BY levenshtein(unmapped, known), known) AS rn
  FROM unmapped, known)
SELECT unmapped, CASE WHEN distance <= 2 THEN known END AS candidate,
       CASE WHEN distance <= 2 THEN CAST(distance AS INTEGER) END AS distance
FROM ranked WHERE rn = 1
"""
