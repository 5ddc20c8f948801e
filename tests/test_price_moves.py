"""Price movement, cohort, tenure and region jobs: reference SQL and hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import assert_same_rows, duck_over
from rows import listings, raw_inputs

from rentgrid import jobs
from rentgrid.plans import activity, history, market, price_moves, silver

CASES = [
    ("price_change_distribution", price_moves.PRICE_CHANGE_DISTRIBUTION_SQL),
    ("listing_price_volatility", price_moves.LISTING_PRICE_VOLATILITY_SQL),
    ("matched_price_index", price_moves.MATCHED_PRICE_INDEX_SQL),
    ("price_against_comparables", price_moves.PRICE_AGAINST_COMPARABLES_SQL),
    ("listing_cohort_retention", activity.LISTING_COHORT_RETENTION_SQL),
    ("superhost_tenure", history.SUPERHOST_TENURE_SQL),
    ("census_weighted_area_rollup", market.CENSUS_WEIGHTED_AREA_ROLLUP_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    base = str(data_root / folder)
    assert_same_rows(getattr(jobs, name)(spark, base), duck_over(base), sql)


def _scrape(listing, date, price, **cells):
    return {"listing_id": str(listing), "scraped_date": date, "price": str(price), **cells}


def _facts(spark, *rows):
    raw = raw_inputs(spark, list(rows))
    return price_moves.facts_by_area(silver.clean_listings(raw.listings),
                                     silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes))


def test_price_changes_of_one_area(spark):
    facts = _facts(spark, _scrape(1, "2020-05-10", 100), _scrape(1, "2020-07-10", 150),
                   _scrape(2, "2020-05-10", 100), _scrape(2, "2020-06-10", 80), _scrape(2, "2020-07-10", 80))
    row = price_moves.price_change_distribution(facts).first()
    assert (row.lga_name, row.changes) == ("northvale", 3)
    assert row.share_up == row.share_down == pytest.approx(100 / 3)
    assert (row.p10, row.p50, row.p90) == pytest.approx((-16, 0, 40))
    july = price_moves.listing_price_volatility(facts).where("month = '2020-07-01'").first()
    assert (july.compared, july.repriced, july.repriced_share, july.median_abs_change) == (2, 1, 50, 50)


def test_index_ignores_a_changing_mix_and_keeps_its_level_over_gaps(spark):
    facts = _facts(spark, _scrape(1, "2020-05-10", 100), _scrape(1, "2020-06-10", 110), _scrape(2, "2020-06-10", 900),
                   _scrape(2, "2020-08-10", 500))
    got = [(r.listings, r.matched, r.link, r.price_index) for r in price_moves.matched_price_index(facts).orderBy("month").collect()]
    assert got[0] == (1, 0, None, 100)
    assert got[1] == (2, 1, pytest.approx(1.1), pytest.approx(110))
    assert got[2] == (1, 0, None, pytest.approx(110))


def test_comparables_leave_out_the_listing_itself(spark):
    rows = [_scrape(i, "2020-05-10", price) for i, price in enumerate([10, 20, 20, 50], 1)]
    rows += [_scrape(5, "2020-05-10", 70, accommodates="9"), _scrape(6, "2020-05-10", 70, listing_neighbourhood=" ")]
    got = price_moves.price_against_comparables(silver.clean_listings(listings(spark, *rows))).orderBy("listing_id").collect()
    assert [(r.comparables, r.comparable_median) for r in got] == [(3, 20), (3, 20), (3, 20), (3, 20), (0, None), (0, None)]
    assert got[3].gap_pct == 150 and got[4].gap_pct is None


def test_a_new_name_does_not_end_a_superhost_spell(spark):
    day = dt.datetime
    rows = [(1, "A", "t", day(2020, 1, 5), day(2020, 2, 5)), (1, "B", "t", day(2020, 2, 5), day(2020, 3, 5)),
            (1, "B", "", day(2020, 3, 5), day(2020, 4, 5)), (1, "B", "t", day(2020, 4, 5), None),
            (2, "C", "f", day(2020, 1, 5), None)]
    versions = spark.createDataFrame(rows, "host_id long, host_name string, host_is_superhost string, "
                                           "valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = history.superhost_tenure(versions, dt.date(2020, 4, 15)).orderBy("spell_no").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, dt.date(2020, 1, 5), dt.date(2020, 3, 5), 60),
                                       (1, 2, 2, dt.date(2020, 4, 5), None, 10)]
