"""Cheap estimates with stated error: distinct hosts, price quantiles, heavy hitters, samples.

Quantiles use a relative-error log-bucket sketch (the idea of DDSketch, Masson et al., 2019):
every positive value ``v`` falls in bucket ``k = ceil(log_g(v))`` with ``g = (1+a)/(1-a)``,
whose representative ``2 g^k / (g+1)`` lies within relative error ``a`` of every value in the
bucket. Counting rows per (group, bucket) is a combinable aggregation whose size per group is
bounded by the number of buckets (about ``ln(max/min) / 2a``), whatever the rows or the number
of distinct values; interpolating between representatives keeps the error within ``a``
because interpolation is a convex combination of positive values.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import month_start
from rentgrid.operators.aggregates import quantile_columns
from rentgrid.plans.gold import ENRICH_LISTINGS_SQL, SUMMARY_KEYS

# Relative accuracy of the quantile sketch; the stated error bound of its users is 2%.
SKETCH_ACCURACY = 0.005
# log2 of the HyperLogLog register count: about 0.8% relative standard error for large groups,
# while small groups stay in the sketch's exact list mode. The stated bound is 5%.
HLL_LG_K = 14


def sketch_value(value: Column, accuracy: float = SKETCH_ACCURACY) -> Column:
    """The bucket representative of a positive value (within ``accuracy`` of it, relatively)."""
    gamma = (1 + accuracy) / (1 - accuracy)
    k = F.ceil(F.log(value.cast("double")) / F.lit(math.log(gamma)))
    return F.lit(2.0) * F.pow(F.lit(gamma), k) / F.lit(gamma + 1)


def sketch_percentiles(df: DataFrame, keys: Sequence[str], value: str, percentiles: Mapping[str, float],
                       accuracy: float = SKETCH_ACCURACY, extra: Sequence[Column] = ()) -> DataFrame:
    """Approximate interpolated percentiles of a positive ``value`` per group."""
    buckets = (df.where(F.col(value) > 0)
               .groupBy(*keys, sketch_value(F.col(value), accuracy).alias("_v"))
               .agg(F.count(F.lit(1)).alias("_n")))
    ranked, exprs = quantile_columns(buckets, keys, "_v", "_n", percentiles)
    return ranked.groupBy(*keys).agg(*exprs, *extra)


def _by_month(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("price") > 0).withColumn("month", month_start("scraped_date"))


def approx_distinct_hosts_by_lga_month(enriched: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct hosts per area and month.

    A mergeable HyperLogLog sketch per group (Apache DataSketches, built into Spark): groups
    with few hosts are counted exactly in the sketch's list mode, large groups within about
    0.8% standard error, and the per-group state never exceeds 2^lg_k small registers.
    """
    sketch = F.hll_sketch_agg("host_id", lg_k)
    return _by_month(enriched).groupBy(*SUMMARY_KEYS).agg(
        F.round(F.hll_sketch_estimate(sketch)).cast("double").alias("approx_hosts"))


def approx_median_price_by_lga_month(enriched: DataFrame, accuracy: float = SKETCH_ACCURACY) -> DataFrame:
    """Estimated interpolated median price per area and month, within ``accuracy`` relative."""
    return sketch_percentiles(_by_month(enriched), SUMMARY_KEYS, "price", {"approx_median_price": 0.5}, accuracy)


def approx_price_percentiles_by_room_type(enriched: DataFrame, accuracy: float = SKETCH_ACCURACY) -> DataFrame:
    """Exact row count and estimated price quartiles per area name and room type."""
    counted = sketch_percentiles(enriched, ["lga_name", "room_type"], "price",
                                 {"p25": 0.25, "p50": 0.5, "p75": 0.75}, accuracy,
                                 extra=[F.sum("_n").alias("row_count")])
    return counted.select("lga_name", "room_type", "row_count", "p25", "p50", "p75")


def heavy_hitter_hosts(listings: DataFrame, share: float = 0.01) -> DataFrame:
    """Hosts holding at least ``share`` of all raw listing rows, with their row counts.

    Counts are combined map-side per host, so the output is exact (well within the stated 1%);
    the total row count is a scalar subquery rather than a window over all hosts.
    """
    total = listings.select(F.count(F.lit(1))).scalar()
    per_host = listings.groupBy("host_id").agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    return (per_host.where(F.col("est_rows") >= total * share)
            .select("host_id", "est_rows", (F.col("est_rows") / total).alias("est_share")))


def sampled_listing_rows(listings: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A Bernoulli sample of a stored table: each row is kept with chance ``fraction``.

    The choice hashes the row's file name and place in the file with the seed, so it does not
    depend on how Spark splits the files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return listings.where(F.pmod(place, F.lit(1_000_000)) < round(fraction * 1_000_000))


# Reference SQL (DuckDB) for the exact part of the heavy-hitter report.
HEAVY_HITTER_HOSTS_SQL = """
SELECT host_id, CAST(COUNT(*) AS DOUBLE) AS est_rows,
       COUNT(*) / (SELECT CAST(COUNT(*) AS DOUBLE) FROM listings_raw) AS est_share
FROM listings_raw GROUP BY host_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM listings_raw)
"""

# Exact values the estimates are checked against (DuckDB).
EXACT_HOSTS_BY_LGA_MONTH_SQL = f"""
SELECT lga_code, lga_name, CAST(date_trunc('month', scraped_date) AS DATE) AS month,
       COUNT(DISTINCT host_id) AS hosts
FROM ({ENRICH_LISTINGS_SQL}) WHERE price > 0 GROUP BY 1, 2, 3
"""

EXACT_PRICE_QUARTILES_BY_ROOM_TYPE_SQL = f"""
SELECT lga_name, room_type, COUNT(*) AS row_count,
       quantile_cont(CAST(price AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(price AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(price AS DOUBLE), 0.75) AS p75
FROM ({ENRICH_LISTINGS_SQL}) WHERE price > 0 GROUP BY 1, 2
"""
