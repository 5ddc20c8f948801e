"""Silver, gold and report jobs: DuckDB reference SQL on real tables, plus hand-computed cases."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_over
from pyspark.sql import functions as F
from rows import listings, raw_inputs

from rentgrid import jobs
from rentgrid.functions import title_case
from rentgrid.plans import gold, reports, silver

CASES = [
    ("clean_listings", jobs.clean_listings, silver.CLEAN_LISTINGS_SQL),
    ("merge_census", jobs.merge_census, silver.MERGE_CENSUS_SQL),
    ("build_suburb_lga_mapping", jobs.build_suburb_lga_mapping, silver.SUBURB_LGA_MAPPING_SQL),
    ("enrich_listings", jobs.enrich_listings, gold.ENRICH_LISTINGS_SQL),
    ("lga_month_summary", jobs.lga_month_summary, gold.LGA_MONTH_SUMMARY_SQL),
    ("top_bottom_lgas", jobs.top_bottom_lgas, reports.TOP_BOTTOM_LGAS_SQL),
    ("price_age_correlation", jobs.price_age_correlation, reports.PRICE_AGE_CORRELATION_SQL),
    ("best_property_mix", jobs.best_property_mix, reports.BEST_PROPERTY_MIX_SQL),
    ("host_concentration", jobs.host_concentration, reports.HOST_CONCENTRATION_SQL),
    ("rent_coverage", jobs.rent_coverage, reports.RENT_COVERAGE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_small(spark, small_dir, name, job, sql):
    assert_same_rows(job(spark, small_dir), duck_over(small_dir), sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd_rows(spark, odd_dir, name, job, sql):
    assert_same_rows(job(spark, odd_dir), duck_over(odd_dir), sql)


def test_title_case_starts_words_after_any_non_alphanumeric(spark):
    df = spark.createDataFrame([("KU-RING-GAI o'connell 3RD (nsw)",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Ku-Ring-Gai O'Connell 3rd (Nsw)", "", None]


def test_clean_listings_keeps_only_positive_prices(spark):
    raw = listings(spark, {"price": ""}, {"price": "0"}, {"price": "-5"}, {"price": "99.5"},
                   {"price": "1.23456", "scraped_date": "2020-9-4"})
    got = silver.clean_listings(raw).select("price", "scraped_date").collect()
    assert sorted(str(r.price) for r in got) == ["1.2346", "99.5000"]
    assert {str(r.scraped_date) for r in got} == {"2020-05-10", "2020-09-04"}


def test_clean_listings_fails_on_text_that_is_not_a_number(spark):
    raw = listings(spark, {"price": "$1,200"})
    with pytest.raises(Exception):
        silver.clean_listings(raw).collect()


def test_summary_mean_median_and_exact_superhost_flag(spark):
    rows = [{"price": p, "host_is_superhost": f} for p, f in [("100", "t"), ("101", "T"), ("200", ""), ("400", "f")]]
    summary = gold.lga_month_summary(gold.enriched_from_raw(raw_inputs(spark, rows))).collect()
    assert len(summary) == 1
    row = summary[0]
    assert (row.lga_code, row.lga_name, str(row.month)) == ("10100", "northvale", "2020-05-01")
    assert row.avg_price == 200.25 and row.median_price == 150.5 and row.superhost_rate == 25.0
    assert row.total_listings == 4 and row.avg_median_rent == 360.0


def test_unmapped_suburb_forms_null_group_and_two_lgas_multiply(spark):
    rows = [{"listing_neighbourhood": " alpha "}, {"listing_neighbourhood": "Nowhere"},
            {"listing_neighbourhood": "Beta"}]
    raw = raw_inputs(spark, rows, suburbs=[("ALPHA", "Northvale"), ("BETA", "Northvale"), ("BETA", "Southvale")],
                     codes=[("10100", "NORTHVALE"), ("10200", "southvale")])
    enriched = gold.enriched_from_raw(raw).select("suburb", "lga_name").collect()
    got = sorted((r.suburb, r.lga_name) for r in enriched)
    assert got == [(" alpha ", "northvale"), ("Beta", "northvale"), ("Beta", "southvale"), ("Nowhere", None)]


def test_top_bottom_averages_monthly_means(spark):
    rows = [{"price": "100"}, {"price": "100"}, {"price": "100"},
            {"price": "200", "scraped_date": "2020-06-10"}]
    enriched = gold.enriched_from_raw(raw_inputs(spark, rows))
    got = reports.top_bottom_lgas(gold.lga_month_summary_exact(enriched)).collect()
    assert [(r.lga_name, r.avg_revenue) for r in got] == [("northvale", 150.0)]


def test_correlation_is_null_for_constant_age(spark):
    rows = [{"price": "100"}, {"price": "300", "scraped_date": "2020-06-10"}]
    enriched = gold.enriched_from_raw(raw_inputs(spark, rows))
    got = reports.price_age_correlation(gold.lga_month_summary_exact(enriched)).collect()
    assert len(got) == 1 and got[0].corr_medianage_revenue is None


def test_host_with_only_unmapped_listings_is_spread(spark):
    rows = [{"listing_id": "1", "listing_neighbourhood": "Nowhere"},
            {"listing_id": "2", "listing_neighbourhood": "Elsewhere"},
            {"listing_id": "3", "host_id": "11"}, {"listing_id": "4", "host_id": "11"}]
    got = reports.host_concentration(gold.enriched_from_raw(raw_inputs(spark, rows))).collect()
    assert sorted((r.host_distribution_type, r.num_hosts, r.percentage) for r in got) == [
        (reports.CONCENTRATED, 1, 50.0), (reports.SPREAD, 1, 50.0)]


def test_rent_coverage_rounds_before_comparing_and_null_rent_gives_zero(spark):
    rows = [{"price": "52"}, {"host_id": "11", "listing_id": "2", "listing_neighbourhood": "Gamma", "price": "90"}]
    raw = raw_inputs(spark, rows, suburbs=[("ALPHA", "Northvale"), ("GAMMA", "Eastvale")],
                     codes=[("10100", "NORTHVALE"), ("10300", "Eastvale")],
                     g02=[{"lga_code_2016": "LGA10100", "median_rent_weekly": "360"},
                          {"lga_code_2016": "LGA10300", "median_rent_weekly": ""}])
    enriched = gold.enriched_from_raw(raw)
    got = {r.lga_name: r for r in reports.rent_coverage(enriched, gold.lga_month_summary_exact(enriched)).collect()}
    assert got["northvale"].est_annual_revenue == 18720.0 and got["northvale"].annual_rent_proxy == 18720.0
    assert got["northvale"].pct_hosts_cover_mortgage == 100.0
    assert got["eastvale"].annual_rent_proxy is None and got["eastvale"].pct_hosts_cover_mortgage == 0.0


def test_enrich_broadcasts_lookups_and_never_shuffles_facts(spark, small_dir):
    from rentgrid.sources.tables import load_raw_inputs
    plan = gold.enriched_from_raw(load_raw_inputs(spark, small_dir))._jdf.queryExecution().executedPlan().toString()
    # Both listing joins are broadcast left joins; only the two small census tables meet in a
    # shuffle (a full outer join cannot be broadcast).
    assert plan.count("BroadcastHashJoin") >= 3
    assert plan.count("LeftOuter, BuildRight") == 3  # two listing joins and the mapping's own
    assert plan.count("SortMergeJoin") <= 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_is_one_scan_without_python(spark, small_dir):
    from rentgrid.sources.tables import load_raw_inputs
    summary = gold.lga_month_summary(gold.enriched_from_raw(load_raw_inputs(spark, small_dir)))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 5  # the listings once, plus the four lookups
    assert "Python" not in plan
    assert summary.where(F.col("median_price").isNull()).count() == 0
