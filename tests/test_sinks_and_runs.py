"""Exports, month partitions, incremental upserts, estimates and the whole run."""

from __future__ import annotations

import csv
import datetime as dt
import glob

import pytest
from compare import duck_over
from pyspark.sql import functions as F

from rentgrid import jobs
from rentgrid.plans import approx, gold, history, pipeline, silver, upserts
from rentgrid.session import job_folder
from rentgrid.sources import sinks
from rentgrid.sources.store import TableStore
from rentgrid.sources.tables import load_raw_inputs


def _read_csv_folder(path):
    rows = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, newline="", encoding="utf-8") as handle:
            reader = csv.reader(handle)
            header = next(reader)
            rows.extend(reader)
    return header, rows


def test_csv_export_round_trips_text_exactly(spark, tmp_path):
    # Made-up text with the characters a CSV writer must protect.
    df = spark.createDataFrame([("a,b", ' x "y" ', ""), (None, "line\nbreak", "z")], "p string, q string, r string")
    report = sinks.export_csv(spark, {"t": df, "bad": df.select(F.col("p").cast("int"))}, str(tmp_path))
    got = {r.table_name: (r.row_count, r.status) for r in report.collect()}
    assert got == {"t": (2, "ok"), "bad": (None, "failed")}
    header, rows = _read_csv_folder(tmp_path / "t")
    assert header == ["p", "q", "r"]
    assert sorted(rows) == sorted([["a,b", ' x "y" ', ""], ["", "line\nbreak", "z"]])
    raw = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{tmp_path}/t/part-*.csv"))
    assert '""' in raw and ',,' not in raw.replace('"",', "")


def test_month_partitions_rewrite_only_the_months_written(spark, small_dir, tmp_path):
    enriched = gold.enriched_from_raw(load_raw_inputs(spark, small_dir)).limit(900)
    enriched = enriched.unionByName(enriched.limit(2).withColumn("scraped_date", F.lit(None).cast("date"))).cache()
    store = TableStore(spark, str(tmp_path))

    def write(rows, months=None):
        found = sinks.write_by_month(store, "by_month", rows, months)
        return {r.month: r["count"] for r in found.groupBy("month").count().collect()}

    before, may, june = write(enriched), dt.date(2020, 5, 1), dt.date(2020, 6, 1)
    assert sum(before.values()) == enriched.count() and None in before
    some = enriched.where("scraped_date < '2020-06-01'").limit(3)
    assert write(some, [may]) == before | {may: 3}
    # Months that lose all their rows disappear, also the one without dates.
    assert write(some, [june, None]) == {m: c for m, c in (before | {may: 3}).items() if m not in (june, None)}
    assert write(enriched.limit(0)) == {}
    assert write(enriched) == before
    files = TableStore(spark, str(tmp_path)).latest("by_month").parts
    assert len(files) == len(before) and TableStore(spark, str(tmp_path)).read("by_month").count() == enriched.count()


def test_an_append_adds_files_and_rewrites_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("t", spark.createDataFrame([("1", "x")], "a string, b string"))
    first = store.latest("t").parts
    assert store.append("t", spark.createDataFrame([("y", "2")], "b string, a string")).count() == 2
    assert store.latest("t").parts[:1] == first
    assert sorted(tuple(r) for r in TableStore(spark, str(tmp_path)).read("t").select("a", "b").collect()) == [("1", "x"), ("2", "y")]
    assert store.append("t", spark.createDataFrame([("3",)], "a string"), fresh=True).columns == ["a"]


def test_upserts_scan_only_new_months_and_touch_only_changed_groups(spark, small_dir, tmp_path):
    raw = load_raw_inputs(spark, small_dir)
    rows = [*raw.listings.where("scraped_date <> ''").limit(400).collect()]
    for name, part in (("census_g01", raw.census_g01), ("census_g02", raw.census_g02), ("lga_codes", raw.lga_codes), ("suburb_lgas", raw.suburb_lgas)):
        part.write.parquet(f"{tmp_path}/{name}.parquet")

    def summary(listed):
        spark.createDataFrame(listed, raw.listings.schema).write.mode("overwrite").parquet(f"{tmp_path}/listings_raw.parquet")
        found = sorted(str(tuple(r)) for r in jobs.lga_summary_incremental_upsert(spark, str(tmp_path)).collect())
        assert found == sorted(str(tuple(r)) for r in jobs.lga_month_summary(spark, str(tmp_path)).collect())
        name = f"lga_summary_incremental_upsert_{history.source_id(str(tmp_path))}"
        return TableStore(spark, job_folder(spark, "tables", name)).latest("enriched")

    first = summary(rows[:300])
    assert summary(rows[:300]) == first
    more = summary(rows)
    assert more.number == first.number + 1


def test_upserts_in_any_order_equal_the_full_rebuild(spark, small_dir, tmp_path):
    raw = load_raw_inputs(spark, small_dir)
    mapping = silver.build_suburb_lga_mapping(raw.suburb_lgas, raw.lga_codes)
    census = silver.merge_census(raw.census_g01, raw.census_g02)
    listed = raw.listings.withColumn("_m", F.trunc(silver.parse_ymd("scraped_date"), "month"))
    months = [r[0] for r in listed.select("_m").distinct().collect()]
    store = upserts.MonthlyGold(spark, str(tmp_path))
    for m in sorted(months, key=lambda v: (v is None, v), reverse=True) + months[:1]:
        batch = listed.where(F.col("_m").eqNullSafe(F.lit(m))).drop("_m")
        store.merge(gold.enrich_listings(silver.clean_listings(batch), mapping, census))
    full = gold.enriched_from_raw(raw)

    def canon(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    assert canon(store.enriched()) == canon(full.select(*gold.ENRICHED_COLUMNS))
    assert canon(store.summary()) == canon(gold.lga_month_summary(full))


def test_estimates_stay_within_their_bounds(spark, odd_dir):
    enriched = gold.enriched_from_raw(load_raw_inputs(spark, odd_dir))
    con = duck_over(odd_dir)
    exact = {tuple(r[:2]): r[2:] for r in con.execute(approx.EXACT_PRICE_QUARTILES_BY_ROOM_TYPE_SQL).fetchall()}
    got = {(r.lga_name, r.room_type): r for r in approx.approx_price_percentiles_by_room_type(enriched).collect()}
    assert set(got) == set(exact)
    for key, (n, p25, p50, p75) in exact.items():
        row = got[key]
        assert row.row_count == n and row.p25 <= row.p50 <= row.p75
        for want, have in [(p25, row.p25), (p50, row.p50), (p75, row.p75)]:
            assert abs(have - want) <= 0.02 * want
    hosts = {tuple(r[:3]): r[3] for r in con.execute(approx.EXACT_HOSTS_BY_LGA_MONTH_SQL).fetchall()}
    for r in approx.approx_distinct_hosts_by_lga_month(enriched).collect():
        want = hosts[(r.lga_code, r.lga_name, r.month)]
        assert abs(r.approx_hosts - want) <= 0.05 * want and (want != 1 or r.approx_hosts == 1)


def test_estimated_medians_heavy_hosts_and_segments(spark, small_dir):
    exact = {tuple(r)[:3]: r.median_price for r in jobs.lga_month_summary(spark, small_dir).collect()}
    found = jobs.approx_median_price_by_lga_month(spark, small_dir).collect()
    assert {tuple(r)[:3] for r in found} == exact.keys()
    assert all(abs(r[-1] - exact[tuple(r)[:3]]) <= 0.02 * exact[tuple(r)[:3]] for r in found)
    hosts = {r[0] for r in duck_over(small_dir).execute(approx.HEAVY_HITTER_HOSTS_SQL).fetchall()}
    assert hosts and {r[0] for r in jobs.heavy_hitter_hosts(spark, small_dir).collect()} == hosts
    segments = jobs.lga_market_segments(spark, small_dir).collect()
    names = {key[1] for key in exact} - {None}
    assert {r.lga_name for r in segments} == names and len(segments) == len(names) and {r.segment for r in segments} == {0, 1, 2, 3}


def test_sample_is_reproducible_and_a_sub_multiset(spark, small_dir):
    rows = load_raw_inputs(spark, small_dir).listings
    a = approx.sampled_listing_rows(rows, 0.2, seed=3).collect()
    b = approx.sampled_listing_rows(rows, 0.2, seed=3).collect()
    assert a == b
    n = rows.count()
    assert abs(len(a) - 0.2 * n) <= 4 * (n * 0.2 * 0.8) ** 0.5 + 1


def test_whole_run_counts_rerun_and_failure(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    day = dt.date(2021, 5, 1)
    first = {r.table_name: r.row_count for r in pipeline.run_all(spark, small_dir, store, day).collect()}
    assert list(first)[0] == "bronze_row_count_audit" and len(first) == 15
    assert first["enrich_listings"] == gold.enriched_from_raw(load_raw_inputs(spark, small_dir)).count()
    again = {r.table_name: r.row_count for r in pipeline.run_all(spark, small_dir, store, day).collect()}
    assert again == first
    with pytest.raises(pipeline.StepFailed) as failed:
        pipeline.run_all(spark, str(tmp_path / "nowhere"), TableStore(spark, str(tmp_path / "other")), day)
    assert failed.value.step == "bronze_row_count_audit"


def test_append_binds_by_name_and_keeps_duplicates(spark, tmp_path):
    path = str(tmp_path / "t")
    sinks.append_table(spark.createDataFrame([("1", "x")], "a string, b string"), path)
    sinks.append_table(spark.createDataFrame([("x", "1")], "b string, a string"), path)
    sinks.append_table(spark.createDataFrame([(2,)], "a int"), path)
    rows = sorted(tuple(r) for r in spark.read.parquet(path).select("a", "b").collect())
    assert rows == [("1", "x"), ("1", "x"), ("2", None)]
    with pytest.raises(ValueError):
        sinks.append_table(spark.createDataFrame([("z",)], "c string"), path)
