"""Star schema of monthly listing facts and the history versions in force in each month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.functions import month_start
from rentgrid.plans import activity, history

# What each dimension adds to a fact, besides the start of its version.
ATTRIBUTES = {"host": ["host_name", "host_is_superhost"], "property": [], "suburb": ["lga_code", "lga_name"]}
FACT_COLUMNS = [
    "listing_id", "month", "scraped_date", "price", "availability_30", "num_reviews", "prev_price", "price_change", "host_id",
    "host_valid_from", "host_name", "host_is_superhost", "property_type", "room_type", "accommodates", "property_valid_from",
    "suburb", "suburb_valid_from", "lga_code", "lga_name",
]


def versions_in_force(facts: DataFrame, versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """For each key and month that occurs in ``facts``: the key's ``version`` that started last, in that month or earlier.

    Facts and versions first shrink to one row per key and month, so that a key with very many facts is one
    short row of months here, and no fact meets more than one version. Keys compare null-safely.
    """
    values = [c for c in versions.columns if c not in (*key, "scd_id", "updated_at", "valid_to")]
    started = versions.select(*key, month_start(F.to_date("valid_from")).alias("month"),
                              F.struct("valid_from", *[c for c in values if c != "valid_from"]).alias("version"), F.lit(False).alias("wanted"))
    asked = facts.select(*key, "month", F.lit(None).cast(started.schema["version"].dataType).alias("version"), F.lit(True).alias("wanted"))
    months = started.unionByName(asked).groupBy(*key, "month").agg(F.max("version").alias("version"), F.max("wanted").alias("wanted"))
    by_month = Window.partitionBy(*key).orderBy("month")
    return months.withColumn("version", F.last("version", ignorenulls=True).over(by_month)).where("wanted").drop("wanted")


def listing_facts(listings: DataFrame) -> DataFrame:
    """Monthly listing facts with the keys of their dimensions."""
    return activity.listing_month_fact(listings, ["host_id", "property_type", "room_type", "accommodates", "suburb"])


def star_facts(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Each fact with the version of its host, property and suburb in force in its month.

    ``facts`` should be stored: they are read once for each dimension and once more for the result.
    """
    stored = facts
    for name, versions in dimensions.items():
        key = list(history.DIMENSIONS[name].key)
        # Asked of the stored facts: those joined so far would repeat every earlier join.
        held = versions_in_force(stored, versions, key).select(*[F.col(c).alias(f"_{c}") for c in (*key, "month")], "version")
        same = [facts[c].eqNullSafe(held[f"_{c}"]) for c in (*key, "month")]
        found = [F.col("version.valid_from").alias(f"{name}_valid_from"), *[F.col(f"version.{c}").alias(c) for c in ATTRIBUTES[name]]]
        facts = facts.join(held, same, "left").select(*[facts[c] for c in facts.columns], *found)
    return facts.select(*FACT_COLUMNS)


def _in_force_sql(name: str, versions: str, keys: Sequence[str], values: Sequence[str]) -> str:
    same = " AND ".join(f"f.{k} IS NOT DISTINCT FROM v.{k}" for k in keys)
    columns = "".join(f", v.{c}" for c in values)
    return f"""{name} AS (
  SELECT f.listing_id, f.month, v.valid_from AS {name}_valid_from{columns}
  FROM facts f JOIN ({versions}) v ON {same} AND v.valid_from < f.month + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY f.listing_id, f.month ORDER BY v.valid_from DESC) = 1)"""


# Reference SQL (DuckDB): pairs each fact with all earlier versions of its keys and keeps the latest.
LISTING_STAR_SCHEMA_SQL = f"""
WITH chosen AS (
  SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM ({history.CLEAN_LISTINGS_SQL})
  WHERE scraped_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listing_id, date_trunc('month', scraped_date)
                             ORDER BY {", ".join(f"{c} DESC NULLS LAST" for c in activity.LATEST_ORDER)}) = 1),
facts AS (
  SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY month) AS prev_price FROM chosen),
{_in_force_sql("host", history.HOST_HISTORY_SQL, ["host_id"], ATTRIBUTES["host"])},
{_in_force_sql("property", history.PROPERTY_HISTORY_SQL, ["property_type", "room_type", "accommodates"], [])},
{_in_force_sql("suburb", history.SUBURB_HISTORY_SQL, ["suburb"], ATTRIBUTES["suburb"])}
SELECT f.listing_id, f.month, f.scraped_date, f.price, f.availability_30, f.num_reviews, f.prev_price,
       CAST(f.price - f.prev_price AS DECIMAL(18,4)) AS price_change, f.host_id, h.host_valid_from, h.host_name, h.host_is_superhost,
       f.property_type, f.room_type, f.accommodates, p.property_valid_from, f.suburb, s.suburb_valid_from, s.lga_code, s.lga_name
FROM facts f LEFT JOIN host h USING (listing_id, month) LEFT JOIN property p USING (listing_id, month)
LEFT JOIN suburb s USING (listing_id, month)
"""
