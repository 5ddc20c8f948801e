"""Drift of scraped values between months: reference SQL and a hand-computed case."""

from __future__ import annotations

import pytest
from compare import assert_same_rows, duck_over
from rows import listings

from rentgrid import jobs
from rentgrid.plans.drift import SCRAPE_DISTRIBUTION_DRIFT_SQL, scrape_distribution_drift


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_matches_reference_sql(spark, data_root, folder):
    base = str(data_root / folder)
    assert_same_rows(jobs.scrape_distribution_drift(spark, base), duck_over(base), SCRAPE_DISTRIBUTION_DRIFT_SQL, places=8)


def test_shift_of_numbers_texts_and_blanks(spark):
    may = [{"scraped_date": "2020-05-01", "price": p, "room_type": r, "review_scores_value": ""}
           for p, r in [("100", "A"), ("100.00", "A"), ("200", "B"), ("300", "")]]
    july = [{"scraped_date": "2020-07-01", "price": p, "room_type": r} for p, r in [("200", "B"), ("900", "C")]]
    rows = scrape_distribution_drift(listings(spark, *may, *july, {"scraped_date": " "})).collect()
    found = {r.column_name: r for r in rows}
    assert len(rows) == 16 and {(str(r.month), str(r.previous_month)) for r in rows} == {("2020-07-01", "2020-05-01")}
    # Prices up to 100: half in May, none in July; up to 300: all in May, half in July.
    assert found["price"].shift == pytest.approx(0.5)
    # Shares of A, B and C: 2/3, 1/3 and 0 in May, 0, 1/2 and 1/2 in July.
    assert found["room_type"].shift == pytest.approx(2 / 3)
    assert (found["room_type"].previous_blank_share, found["room_type"].blank_share) == (25.0, 0.0)
    assert found["review_scores_value"].shift is None and found["review_scores_value"].previous_blank_share == 100.0
    assert found["has_availability"].shift == 0.0
