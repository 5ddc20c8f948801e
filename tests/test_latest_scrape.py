"""Choosing a listing's latest scrape of a month carries only the columns that can matter."""

from __future__ import annotations

import pytest
from rows import listings, suburb_lgas

from rentgrid.plans import activity, price_moves, silver


def _monthly(clean, mapping):
    return activity.listing_month_fact(clean)


QUERIES = {
    "listing_month_fact": _monthly,
    "listing_price_volatility": lambda *tables: price_moves.listing_price_volatility(price_moves.facts_by_area(*tables)),
    "matched_price_index": lambda *tables: price_moves.matched_price_index(price_moves.facts_by_area(*tables)),
    "price_change_distribution": lambda *tables: price_moves.price_change_distribution(price_moves.facts_by_area(*tables)),
}


@pytest.mark.parametrize("name", QUERIES)
def test_columns_that_cannot_change_a_fact_are_not_compared(spark, name):
    clean = silver.clean_listings(listings(spark, {}))
    mapping = suburb_lgas(spark, ("Alpha", "Northvale")).selectExpr("suburb_name AS suburb", "lga_name")
    plan = QUERIES[name](clean, mapping)._jdf.queryExecution().optimizedPlan().toString()
    latest = [line for line in plan.splitlines() if "Aggregate" in line and "struct(scraped_date" in line]
    assert latest and not any("property_type" in line for line in latest)


@pytest.mark.parametrize("name", [*QUERIES, "latest_listing_state"])
def test_rows_are_dealt_out_by_listing_before_they_are_sorted(spark, name):
    clean = silver.clean_listings(listings(spark, {}))
    mapping = suburb_lgas(spark, ("Alpha", "Northvale")).selectExpr("suburb_name AS suburb", "lga_name")
    found = activity.latest_listing_state(clean) if name == "latest_listing_state" else QUERIES[name](clean, mapping)
    # From the scan upwards: a sort below the exchange would hold a whole input file.
    steps = [line for line in reversed(found._jdf.queryExecution().sparkPlan().toString().splitlines()) if "listing_id" in line]
    dealt = next(i for i, line in enumerate(steps) if "hashpartitioning(listing_id" in line or "RepartitionByExpression" in line)
    picked = next(i for i, line in enumerate(steps) if "Aggregate" in line and "struct(scraped_date" in line)
    assert dealt < picked
