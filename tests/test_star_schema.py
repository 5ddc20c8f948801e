"""Star schema: reference SQL, and a hand-computed case of versions, ambiguous suburbs and null keys."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duck_over
from rows import listings, raw_inputs

from rentgrid import jobs
from rentgrid.plans import history, silver, star


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = jobs.listing_star_schema(spark, base)
    assert found.count() == jobs.listing_month_fact(spark, base).count()
    assert_same_rows(found, duck_over(base), star.LISTING_STAR_SCHEMA_SQL)


def test_each_fact_takes_the_version_of_its_month(spark):
    # Made up: Alpha lies in two areas; the host's name changes within May, again in July, and June is seen by listing 2 only.
    rows = [{"scraped_date": "2020-05-02", "host_name": "Ann"}, {"scraped_date": "2020-05-20", "host_name": "Anna"},
            {"scraped_date": "2020-06-01", "host_name": "Anna", "listing_id": "2", "accommodates": ""},
            {"scraped_date": "2020-07-09", "host_name": "Annie"}, {"scraped_date": "", "host_name": "Nobody", "listing_id": "3"}]
    raw = raw_inputs(spark, rows, suburbs=[("ALPHA", "Northvale"), ("alpha", "Southvale")], codes=[("10100", "NORTHVALE"), ("10200", "Southvale")])
    clean = silver.clean_listings(listings(spark, *rows))
    mapping = silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes)
    versions = {"host": history.one_shot(history.host_rows(clean), history.HOST),
                "property": history.one_shot(history.property_rows(clean), history.PROPERTY),
                "suburb": history.one_shot(history.suburb_rows(clean, mapping), history.SUBURB)}
    found = star.star_facts(star.listing_facts(clean), versions).orderBy("month").collect()

    def day(month, number):
        return dt.datetime(2020, month, number)

    assert [(r.listing_id, r.host_name, r.host_valid_from, r.accommodates, r.property_valid_from, r.lga_code) for r in found] == [
        (1, "Anna", day(5, 20), 2, day(5, 20), "10200"), (2, "Anna", day(5, 20), None, day(6, 1), "10200"),
        (1, "Annie", day(7, 9), 2, day(7, 9), "10200")]


def test_facts_are_read_once_for_each_dimension_and_once_for_the_result(spark, tmp_path):
    clean = silver.clean_listings(listings(spark, {}))
    raw = raw_inputs(spark, [{}])
    mapping = silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes)
    versions = {"host": history.one_shot(history.host_rows(clean), history.HOST),
                "property": history.one_shot(history.property_rows(clean), history.PROPERTY),
                "suburb": history.one_shot(history.suburb_rows(clean, mapping), history.SUBURB)}
    star.listing_facts(clean).write.parquet(str(tmp_path / "facts"))
    plan = star.star_facts(spark.read.parquet(str(tmp_path / "facts")), versions)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == len(versions) + 1
