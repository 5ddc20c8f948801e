"""Silver layer: typed listings, merged census and the suburb-to-area mapping.

Each function is a pure DataFrame transformation; storing the result is left to the caller
(see ``rentgrid.sources.store``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.functions import blank_to_null, parse_ymd, title_case
from rentgrid.operators.joins import checked_broadcast
from rentgrid.sources.tables import LISTING_COLUMNS

# Silver listing columns, in the order of the raw ones.
CLEAN_LISTING_COLUMNS = [
    "listing_id", "host_id", "host_name", "host_is_superhost", "host_neighbourhood", "suburb",
    "property_type", "room_type", "accommodates", "price", "has_availability", "availability_30",
    "num_reviews", "review_rating", "review_accuracy", "review_cleanliness", "review_checkin",
    "review_communication", "review_value", "scraped_date",
]

# Types of the raw listing columns that do not stay text.
LISTING_TYPES = {
    "listing_id": "bigint", "host_id": "bigint", "accommodates": "int", "price": "decimal(18,4)", "availability_30": "int",
    "number_of_reviews": "int", "review_scores_rating": "decimal(18,4)", "review_scores_accuracy": "decimal(18,4)",
    "review_scores_cleanliness": "decimal(18,4)", "review_scores_checkin": "decimal(18,4)",
    "review_scores_communication": "decimal(18,4)", "review_scores_value": "decimal(18,4)", "scraped_date": "date",
}

G01_MEASURES = [
    "tot_p_m", "tot_p_f", "tot_p_p", "age_0_4_yr_m", "age_0_4_yr_f", "age_0_4_yr_p",
    "age_5_14_yr_m", "age_5_14_yr_f", "age_5_14_yr_p",
]
G02_MEASURES = [
    "median_age_persons", "median_mortgage_repay_monthly", "median_tot_prsnl_inc_weekly",
    "median_rent_weekly", "median_tot_fam_inc_weekly", "average_num_psns_per_bedroom",
    "median_tot_hhd_inc_weekly", "average_household_size",
]


def type_listings(raw: DataFrame, keep: Sequence[str] = (), lenient: bool = False) -> DataFrame:
    """Rename and type the 20 raw listing columns (no row filter), after the ``keep`` columns.

    Blank cells of typed columns become NULL; any other text that is not a number or a
    year-month-day date fails the job, because ANSI casts are on. With ``lenient``, numbers that
    do not fit their column become NULL instead.
    """
    def typed(raw_name: str) -> Column:
        kind = LISTING_TYPES.get(raw_name)
        if kind is None:
            return F.col(raw_name)
        if kind == "date":
            return parse_ymd(raw_name)
        cell = blank_to_null(raw_name)
        return cell.try_cast(kind) if lenient else cell.cast(kind)

    return raw.select(*keep, *[typed(raw_name).alias(name) for raw_name, name in zip(LISTING_COLUMNS, CLEAN_LISTING_COLUMNS)])


def clean_listings(raw: DataFrame) -> DataFrame:
    """Silver listings: typed rows whose price is above 0. Repeats stay; nothing is trimmed."""
    return type_listings(raw).where(F.col("price") > 0)


def merge_census(g01: DataFrame, g02: DataFrame) -> DataFrame:
    """One row per area code found in either census table, measures kept as text.

    A full outer join on the exact code; the side lacking a code contributes NULLs.
    """
    left = g01.select("lga_code_2016", *G01_MEASURES)
    right = g02.select("lga_code_2016", *G02_MEASURES)
    return left.join(right, "lga_code_2016", "full").select("lga_code_2016", *G01_MEASURES, *G02_MEASURES)


def build_suburb_lga_mapping(suburb_lgas: DataFrame, lga_codes: DataFrame) -> DataFrame:
    """Title-cased suburb and area name with the area's code (NULL when the name is unknown).

    Repeated rows and names listed under two codes multiply; nothing is deduplicated.
    """
    suburbs = (suburb_lgas.where(F.col("suburb_name").isNotNull())
               .select(title_case(F.trim("suburb_name")).alias("suburb"),
                       title_case(F.trim("lga_name")).alias("lga_name")))
    codes = lga_codes.select(F.trim("lga_code").alias("lga_code"),
                             title_case(F.trim("lga_name")).alias("_code_name"))
    joined = suburbs.join(checked_broadcast(codes), suburbs["lga_name"] == codes["_code_name"], "left")
    return joined.select("suburb", "lga_code", "lga_name")


# Reference SQL (DuckDB) for the silver models, over views named like the raw tables.

_TITLE_CASE_SQL = (
    "array_to_string(list_transform(regexp_extract_all(lower({x}), '[\\pL\\pN]+|[^\\pL\\pN]+'),"
    " lambda t: upper(t[1]) || t[2:]), '')"
)


def title_case_sql(expr: str) -> str:
    """DuckDB form of ``title_case`` (each run of letters and digits capitalised)."""
    return _TITLE_CASE_SQL.format(x=expr)


CLEAN_LISTINGS_SQL = """
SELECT CAST(NULLIF(listing_id, '') AS BIGINT) AS listing_id,
       CAST(NULLIF(host_id, '') AS BIGINT) AS host_id,
       host_name, host_is_superhost, host_neighbourhood,
       listing_neighbourhood AS suburb, property_type, room_type,
       CAST(NULLIF(accommodates, '') AS INTEGER) AS accommodates,
       CAST(NULLIF(price, '') AS DECIMAL(18,4)) AS price,
       has_availability,
       CAST(NULLIF(availability_30, '') AS INTEGER) AS availability_30,
       CAST(NULLIF(number_of_reviews, '') AS INTEGER) AS num_reviews,
       CAST(NULLIF(review_scores_rating, '') AS DECIMAL(18,4)) AS review_rating,
       CAST(NULLIF(review_scores_accuracy, '') AS DECIMAL(18,4)) AS review_accuracy,
       CAST(NULLIF(review_scores_cleanliness, '') AS DECIMAL(18,4)) AS review_cleanliness,
       CAST(NULLIF(review_scores_checkin, '') AS DECIMAL(18,4)) AS review_checkin,
       CAST(NULLIF(review_scores_communication, '') AS DECIMAL(18,4)) AS review_communication,
       CAST(NULLIF(review_scores_value, '') AS DECIMAL(18,4)) AS review_value,
       CAST(strptime(NULLIF(scraped_date, ''), '%Y-%m-%d') AS DATE) AS scraped_date
FROM listings_raw
WHERE CAST(NULLIF(price, '') AS DECIMAL(18,4)) > 0
"""

MERGE_CENSUS_SQL = """
SELECT COALESCE(a.lga_code_2016, b.lga_code_2016) AS lga_code_2016,
       a.tot_p_m, a.tot_p_f, a.tot_p_p, a.age_0_4_yr_m, a.age_0_4_yr_f, a.age_0_4_yr_p,
       a.age_5_14_yr_m, a.age_5_14_yr_f, a.age_5_14_yr_p,
       b.median_age_persons, b.median_mortgage_repay_monthly, b.median_tot_prsnl_inc_weekly,
       b.median_rent_weekly, b.median_tot_fam_inc_weekly, b.average_num_psns_per_bedroom,
       b.median_tot_hhd_inc_weekly, b.average_household_size
FROM census_g01 a FULL OUTER JOIN census_g02 b ON a.lga_code_2016 = b.lga_code_2016
"""

SUBURB_LGA_MAPPING_SQL = f"""
SELECT s.suburb, c.lga_code, s.lga_name
FROM (SELECT {title_case_sql("trim(suburb_name, ' ')")} AS suburb,
             {title_case_sql("trim(lga_name, ' ')")} AS lga_name
      FROM suburb_lgas WHERE suburb_name IS NOT NULL) s
LEFT JOIN (SELECT trim(lga_code, ' ') AS lga_code,
                  {title_case_sql("trim(lga_name, ' ')")} AS code_name
           FROM lga_codes) c
  ON s.lga_name = c.code_name
"""
