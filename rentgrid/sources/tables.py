"""Reading the raw input tables.

The raw inputs are stored as Parquet, one folder or file per table under a base path. Every
column of the listing and census tables is text, exactly as the raw loaders keep it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# The 20 columns of a raw listing scrape, in export order.
LISTING_COLUMNS = [
    "listing_id", "host_id", "host_name", "host_is_superhost", "host_neighbourhood",
    "listing_neighbourhood", "property_type", "room_type", "accommodates", "price",
    "has_availability", "availability_30", "number_of_reviews", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_value", "scraped_date",
]

RAW_TABLES = ["listings_raw", "census_g01", "census_g02", "lga_codes", "suburb_lgas"]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class RawInputs:
    """The five raw inputs of the listing pipeline."""

    listings: DataFrame
    census_g01: DataFrame
    census_g02: DataFrame
    lga_codes: DataFrame
    suburb_lgas: DataFrame


def load_raw_inputs(spark: SparkSession, base_dir: str) -> RawInputs:
    return RawInputs(
        listings=read_table(spark, base_dir, "listings_raw"),
        census_g01=read_table(spark, base_dir, "census_g01"),
        census_g02=read_table(spark, base_dir, "census_g02"),
        lga_codes=read_table(spark, base_dir, "lga_codes"),
        suburb_lgas=read_table(spark, base_dir, "suburb_lgas"),
    )
