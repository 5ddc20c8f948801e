"""Diagnostics, market and activity jobs against DuckDB reference SQL, plus hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duck_over
from rows import listings

from rentgrid import jobs
from rentgrid.plans import activity, diagnostics, market, reconcile, silver

CASES = [
    ("suburb_spelling_variants", diagnostics.SUBURB_SPELLING_VARIANTS_SQL),
    ("unmapped_suburbs", diagnostics.UNMAPPED_SUBURBS_SQL),
    ("ambiguous_suburb_mappings", diagnostics.AMBIGUOUS_SUBURB_MAPPINGS_SQL),
    ("census_coverage_gaps", diagnostics.CENSUS_COVERAGE_GAPS_SQL),
    ("duplicate_scrape_rows", diagnostics.DUPLICATE_SCRAPE_ROWS_SQL),
    ("listing_quality_checks", diagnostics.LISTING_QUALITY_CHECKS_SQL),
    ("bronze_row_count_audit", diagnostics.BRONZE_ROW_COUNT_AUDIT_SQL),
    ("lga_price_trend", market.LGA_PRICE_TREND_SQL),
    ("price_outliers_by_lga_month", market.PRICE_OUTLIERS_BY_LGA_MONTH_SQL),
    ("room_type_mix_by_lga", market.ROOM_TYPE_MIX_BY_LGA_SQL),
    ("review_score_profile_by_lga", market.REVIEW_SCORE_PROFILE_BY_LGA_SQL),
    ("property_type_price_deciles", market.PROPERTY_TYPE_PRICE_DECILES_SQL),
    ("lga_demographic_profile", market.LGA_DEMOGRAPHIC_PROFILE_SQL),
    ("rent_break_even_nights", market.RENT_BREAK_EVEN_NIGHTS_SQL),
    ("occupancy_revenue_by_lga_month", market.OCCUPANCY_REVENUE_BY_LGA_MONTH_SQL),
    ("lga_listing_density", market.LGA_LISTING_DENSITY_SQL),
    ("review_velocity_by_lga_month", market.REVIEW_VELOCITY_BY_LGA_MONTH_SQL),
    ("listing_month_fact", activity.LISTING_MONTH_FACT_SQL),
    ("latest_listing_state", activity.LATEST_LISTING_STATE_SQL),
    ("listing_lifespan", activity.LISTING_LIFESPAN_SQL),
    ("listing_churn_by_month", activity.LISTING_CHURN_BY_MONTH_SQL),
    ("host_growth_by_month", activity.HOST_GROWTH_BY_MONTH_SQL),
    ("host_portfolio_summary", activity.HOST_PORTFOLIO_SUMMARY_SQL),
    ("top_hosts_per_lga", activity.TOP_HOSTS_PER_LGA_SQL),
    ("host_area_churn", activity.HOST_AREA_CHURN_SQL),
    ("suburb_name_reconciliation", reconcile.SUBURB_NAME_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), duck_over(odd_dir), sql)


def _month(s):
    return dt.date.fromisoformat(s)


def test_churn_counts_returning_and_departed_listings(spark):
    rows = [{"listing_id": "1", "scraped_date": "2020-05-10"}, {"listing_id": "1", "scraped_date": "2020-07-10"},
            {"listing_id": "2", "scraped_date": "2020-05-11"}, {"listing_id": "2", "scraped_date": "2020-06-11"}]
    got = activity.listing_churn_by_month(silver.clean_listings(listings(spark, *rows))).orderBy("month").collect()
    assert [(r.month, r.active, r.new, r.returning, r.departed) for r in got] == [
        (_month("2020-05-01"), 2, 2, 0, 0), (_month("2020-06-01"), 1, 0, 0, 1), (_month("2020-07-01"), 1, 0, 1, 1)]


def test_lifespan_counts_gap_months_and_still_active(spark):
    rows = [{"listing_id": "1", "scraped_date": "2020-05-10"}, {"listing_id": "1", "scraped_date": "2020-08-1"},
            {"listing_id": "2", "scraped_date": "2020-06-11"}]
    got = {r.listing_id: r for r in activity.listing_lifespan(silver.clean_listings(listings(spark, *rows))).collect()}
    assert (got[1].active_months, got[1].gap_months, got[1].still_active) == (2, 2, True)
    assert (got[2].active_months, got[2].gap_months, got[2].still_active) == (1, 0, False)


def test_month_fact_takes_latest_scrape_and_skips_missing_months(spark):
    rows = [{"price": "100", "scraped_date": "2020-05-01"}, {"price": "120", "scraped_date": "2020-05-20"},
            {"price": "90", "scraped_date": "2020-05-20"}, {"price": "150", "scraped_date": "2020-07-02"}]
    got = activity.listing_month_fact(silver.clean_listings(listings(spark, *rows))).orderBy("month").collect()
    assert [(str(r.price), str(r.prev_price), str(r.price_change)) for r in got] == [
        ("120.0000", "None", "None"), ("150.0000", "120.0000", "30.0000")]


def test_audit_fails_when_a_table_is_missing(spark, tmp_path):
    audit = diagnostics.bronze_row_count_audit(spark, str(tmp_path))
    assert {r.status for r in audit.collect()} == {"missing"}
    with pytest.raises(diagnostics.AuditFailed):
        diagnostics.require_all_ok(audit)


def test_reconciliation_finds_nearest_name_with_ties_and_gives_up_past_two_edits(spark):
    # Made-up suburb names.
    raw = listings(spark, {"listing_neighbourhood": " Bayvew "}, {"listing_neighbourhood": "Ab"},
                   {"listing_neighbourhood": "Zzzzzz"}, {"listing_neighbourhood": "Bayview"})
    suburbs = spark.createDataFrame([("BAYVIEW", "X"), ("BAYVIEX", "X"), ("AC", "X"), ("AD", "X"), (None, "X")],
                                    "suburb_name string, lga_name string")
    got = {r.unmapped: (r.candidate, r.distance) for r in reconcile.suburb_name_reconciliation(raw, suburbs).collect()}
    assert got == {"bayvew": ("bayview", 1), "ab": ("ac", 1), "zzzzzz": (None, None)}


def test_review_velocity_counts_rises_across_skipped_months_and_floors_falls(spark):
    from rows import raw_inputs
    from rentgrid.plans import gold
    rows = [{"number_of_reviews": "5", "scraped_date": "2020-05-10"},
            {"number_of_reviews": "8", "scraped_date": "2020-06-10"},
            {"number_of_reviews": "7", "scraped_date": "2020-08-10"},
            {"listing_id": "2", "number_of_reviews": "1", "scraped_date": "2020-06-11"}]
    got = market.review_velocity_by_lga_month(gold.enriched_from_raw(raw_inputs(spark, rows))).orderBy("month").collect()
    assert [(str(r.month), r.listings, r.listings_with_history, r.reviews_gained, r.avg_reviews_gained) for r in got] == [
        ("2020-05-01", 1, 0, 0, None), ("2020-06-01", 2, 1, 3, 3.0), ("2020-08-01", 1, 1, 0, 0.0)]


def test_host_area_churn_counts_entries_and_exits_across_gaps(spark):
    from rows import raw_inputs
    from rentgrid.plans import gold
    rows = [{"host_id": "10", "scraped_date": "2020-05-10"}, {"host_id": "10", "scraped_date": "2020-07-10"},
            {"host_id": "11", "listing_id": "2", "scraped_date": "2020-06-10"}]
    got = activity.host_area_churn(gold.enriched_from_raw(raw_inputs(spark, rows))).orderBy("month").collect()
    assert [(str(r.month), r.active_hosts, r.entering, r.leaving) for r in got] == [
        ("2020-05-01", 1, 1, 0), ("2020-06-01", 1, 1, 1), ("2020-07-01", 1, 1, 1)]
