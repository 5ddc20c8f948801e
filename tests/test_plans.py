"""Physical-plan properties that keep the jobs scalable: no pairwise joins, no row-at-a-time
Python, column pruning at the scan and a per-task limit before ranking."""

from __future__ import annotations

import pytest
from rows import listings

from rentgrid.plans import activity, approx, diagnostics, gold, history, market, reconcile, reports, silver
from rentgrid.sources.tables import load_raw_inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _builders(raw):
    enriched = gold.enriched_from_raw(raw)
    summary = gold.lga_month_summary_exact(enriched)
    clean = silver.clean_listings(raw.listings)
    return {
        "lga_month_summary": gold.lga_month_summary(enriched),
        "top_bottom_lgas": reports.top_bottom_lgas(summary),
        "best_property_mix": reports.best_property_mix(enriched),
        "host_concentration": reports.host_concentration(enriched),
        "rent_coverage": reports.rent_coverage(enriched, summary),
        "unmapped_suburbs": diagnostics.unmapped_suburbs(raw.listings, raw.suburb_lgas),
        "listing_quality_checks": diagnostics.listing_quality_checks(raw.listings, raw.suburb_lgas),
        "price_outliers_by_lga_month": market.price_outliers_by_lga_month(enriched),
        "top_hosts_per_lga": activity.top_hosts_per_lga(enriched),
        "latest_listing_state": activity.latest_listing_state(clean),
        "listing_lifespan": activity.listing_lifespan(clean),
        "host_history": history.one_shot(history.host_rows(clean), history.HOST),
        "approx_median_price_by_lga_month": approx.approx_median_price_by_lga_month(enriched),
        "heavy_hitter_hosts": approx.heavy_hitter_hosts(raw.listings),
        "suburb_name_reconciliation": reconcile.suburb_name_reconciliation(raw.listings, raw.suburb_lgas),
    }


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    return {name: _plan(df) for name, df in _builders(load_raw_inputs(spark, small_dir)).items()}


def test_no_pairwise_joins_or_row_python(plans):
    for name, plan in plans.items():
        assert "CartesianProduct" not in plan, name
        assert "BroadcastNestedLoopJoin" not in plan, name
        assert "BatchEvalPython" not in plan, name


def test_listing_scans_read_only_needed_columns(plans):
    scan = [line for line in plans["host_concentration"].splitlines() if "listings_raw" in line]
    assert scan and all("review_scores" not in line for line in scan)


def test_ranking_limits_each_task_before_the_shuffle(plans):
    assert "WindowGroupLimit" in plans["top_hosts_per_lga"]


def test_aggregations_combine_map_side(plans):
    for name in ["lga_month_summary", "host_concentration", "latest_listing_state", "heavy_hitter_hosts"]:
        assert "partial_" in plans[name], name


def test_only_rows_with_a_repeated_hash_are_compared_whole(spark):
    found = diagnostics.duplicate_scrape_rows(listings(spark, {}, {}, {"price": None}, {"price": None}, {"price": ""}))
    assert sorted((r.price or "none", r.copies) for r in found.collect()) == [("100", 2), ("none", 2)]
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
