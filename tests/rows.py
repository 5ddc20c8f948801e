"""Builders for small raw tables used by hand-computed tests (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentgrid.sources.tables import LISTING_COLUMNS, RawInputs

_DEFAULT = {
    "listing_id": "1", "host_id": "10", "host_name": "Host", "host_is_superhost": "f",
    "host_neighbourhood": "", "listing_neighbourhood": "Alpha", "property_type": "House",
    "room_type": "Entire home/apt", "accommodates": "2", "price": "100", "has_availability": "t",
    "availability_30": "10", "number_of_reviews": "5", "review_scores_rating": "90",
    "review_scores_accuracy": "9", "review_scores_cleanliness": "9", "review_scores_checkin": "9",
    "review_scores_communication": "9", "review_scores_value": "9", "scraped_date": "2020-05-10",
}

G01 = ["lga_code_2016", "tot_p_m", "tot_p_f", "tot_p_p", "age_0_4_yr_m", "age_0_4_yr_f", "age_0_4_yr_p",
       "age_5_14_yr_m", "age_5_14_yr_f", "age_5_14_yr_p", "age_15_19_yr_p", "age_20_24_yr_p",
       "age_85ov_p", "indigenous_p"]
G02 = ["lga_code_2016", "median_age_persons", "median_mortgage_repay_monthly", "median_tot_prsnl_inc_weekly",
       "median_rent_weekly", "median_tot_fam_inc_weekly", "average_num_psns_per_bedroom",
       "median_tot_hhd_inc_weekly", "average_household_size"]


def listings(spark: SparkSession, *rows: dict) -> DataFrame:
    """Raw listing rows; each dict overrides the default cells."""
    data = [tuple({**_DEFAULT, **r}[c] for c in LISTING_COLUMNS) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in LISTING_COLUMNS))


def census_g01(spark: SparkSession, *rows: dict) -> DataFrame:
    data = [tuple(r.get(c, "100") for c in G01) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in G01))


def census_g02(spark: SparkSession, *rows: dict) -> DataFrame:
    data = [tuple(r.get(c, "40") for c in G02) for r in rows]
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in G02))


def lga_codes(spark: SparkSession, *pairs: tuple[str, str]) -> DataFrame:
    return spark.createDataFrame(list(pairs), "lga_code string, lga_name string")


def suburb_lgas(spark: SparkSession, *pairs: tuple[str | None, str]) -> DataFrame:
    return spark.createDataFrame(list(pairs), "suburb_name string, lga_name string")


def raw_inputs(spark: SparkSession, listing_rows: list[dict], suburbs=None, codes=None,
               g01=None, g02=None) -> RawInputs:
    """A small five-table input: by default suburb Alpha lies in area Northvale (code 10100)."""
    return RawInputs(
        listings=listings(spark, *listing_rows),
        census_g01=census_g01(spark, *(g01 or [{"lga_code_2016": "LGA10100", "tot_p_p": "5000"}])),
        census_g02=census_g02(spark, *(g02 or [{"lga_code_2016": "LGA10100", "median_age_persons": "40",
                                               "median_rent_weekly": "360"}])),
        lga_codes=lga_codes(spark, *(codes or [("10100", "NORTHVALE")])),
        suburb_lgas=suburb_lgas(spark, *(suburbs or [("ALPHA", "Northvale")])),
    )
