"""Market subtotals against reference SQL, and percentiles of large groups against sorted values."""

from __future__ import annotations

import random
import re
import statistics
from decimal import Decimal

import pytest
from compare import assert_same_rows, duck_over

from rentgrid import jobs
from rentgrid.operators.aggregates import exact_percentiles
from rentgrid.plans.cube import MARKET_CUBE_SQL, market_cube
from rentgrid.plans.silver import CLEAN_LISTING_COLUMNS


def test_percentiles_by_ranges_equal_those_of_sorted_values(spark):
    draw = random.Random(5)
    groups = {"spread": [Decimal(draw.randint(-10**9, 10**9)) / 10000 for _ in range(801)],
              "narrow": [Decimal(100) + Decimal(draw.randint(0, 50)) / 10000 for _ in range(400)],
              "apart": [Decimal(1), Decimal(9000)], "single": [Decimal(7)], None: [Decimal(0), Decimal("-0.5"), Decimal("0.5")]}
    rows = [(name, value) for name, values in groups.items() for value in [*values, None]]
    frame = spark.createDataFrame(rows, "name string, value decimal(18,4)")
    got = {r["name"]: r for r in exact_percentiles(frame, ["name"], "value", {"q1": 0.25, "mid": 0.5}).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        ordered, at = sorted(values), (len(values) - 1) / 4
        low, high = ordered[int(at)], ordered[min(int(at) + 1, len(values) - 1)]
        assert got[name].n_values == len(values)
        assert got[name].mid == pytest.approx(float(statistics.median(values)))
        assert got[name].q1 == pytest.approx(float(low) + float(high - low) * (at % 1))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_market_cube_matches_reference_sql(spark, data_root, folder):
    base = str(data_root / folder)
    assert_same_rows(jobs.market_cube(spark, base), duck_over(base), MARKET_CUBE_SQL)


def test_only_hosts_are_compared_within_a_month(spark):
    listings = spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in {
        **dict.fromkeys(CLEAN_LISTING_COLUMNS, "string"), "listing_id": "bigint", "host_id": "bigint", "price": "decimal(18,4)",
        "scraped_date": "date"}.items()))
    mapping = spark.createDataFrame([], "suburb string, lga_code string, lga_name string")
    plan = market_cube(listings, mapping, spark.createDataFrame([], "lga_code string, region_name string"))._jdf.queryExecution().optimizedPlan()
    grouped = re.findall(r"Aggregate \[([^\]]*)\]", plan.toString())
    assert any("host_id#" in keys and "month#" in keys for keys in grouped)
    assert not [keys for keys in grouped if "listing_id#" in keys and "month#" in keys or " id#" in keys]
