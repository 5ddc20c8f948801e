"""Inputs that must not be lost or misread: odd CSV bodies and names, late rows, exact fences."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rentgrid.operators import scd2
from rentgrid.plans import diagnostics, history, ingest, market
from rentgrid.sources import csv_files
from rentgrid.sources import landing as L
from rentgrid.sources.store import TableStore


def test_only_an_open_quote_leaves_a_body_unterminated():
    long = "x" * 200_000
    assert L._parse_one('a,b\n"x"y,2') == ([["a", "b"], ["xy", "2"]], False)
    assert L._parse_one(f"a\n{long}\n") == ([["a"], [long]], False)
    assert L._parse_one(f'a\n"{long}\n') == ([["a"], [f"{long}\n"]], True)
    assert L._parse_one("a\nend") == ([["a"], ["end"]], False)


def test_csv_files_with_spaces_and_codes(spark, tmp_path):
    (tmp_path / "x y.csv").write_text("id,code\n1,12D\n2,3f\n")
    (tmp_path / "z.csv").write_text("Code,Id\n7,3\n")
    rows = csv_files.scan_csv_prefix(spark, str(tmp_path)).orderBy("id").collect()
    assert [(r.id, r.code, r.load_order) for r in rows] == [("1", "12D", 1), ("2", "3f", 1), ("3", "7", 2)]
    assert rows[0].source_file.endswith("/x y.csv")
    assert dict(csv_files.read_csv_inferred(spark, str(tmp_path / "x y.csv")).dtypes) == {"id": "bigint", "code": "string"}


def test_file_contents_never_meet_in_one_window(spark):
    landing = spark.createDataFrame([("landing/listings/a.csv", dt.datetime(2020, 1, 1), 3, "a\n1")],
                                    "object_name string, uploaded_at timestamp_ntz, size_bytes bigint, body string")
    plan = ingest.listing_objects(landing)._jdf.queryExecution().optimizedPlan().toString()
    orders = [line for line in plan.splitlines() if "row_number()" in line]
    assert orders and not any("data" in line or "body" in line for line in orders)


def test_late_rows_give_the_history_of_one_run(spark, tmp_path):
    rows = [("h1", "Ann", "2020-05-01"), ("h1", "Anna", "2020-07-01"), ("h2", "Bo", "2020-05-03"), ("h3", "Cy", "2020-05-28"),
            ("h1", "Annie", "2020-06-01"), ("h2", "Bob", "2020-05-30")]  # made up; the last three arrive late
    frame = (spark.createDataFrame(rows, "k string, name string, d string")
             .select("k", "name", F.col("d").cast("timestamp_ntz").alias("ts"), F.trunc(F.to_date("d"), "month").alias("batch")))
    dim = scd2.Dimension(key=["k"], tracked=["name"], order=["ts"])
    whole = {tuple(r) for r in history.one_shot(frame, dim).collect()}
    for each in (False, True):
        table = history.HistoryTable(TableStore(spark, str(tmp_path / str(each))), "t", dim)
        table.apply(frame.where("name in ('Ann', 'Anna', 'Bo')"), persist_each=each)
        assert {tuple(r) for r in table.apply(frame, persist_each=each).collect()} == whole
        assert {tuple(r) for r in table.apply(frame, persist_each=each).collect()} == whole


def test_a_stop_between_the_writes_of_a_history_loses_nothing(spark, tmp_path, monkeypatch):
    days = [dt.date(2021, 5, d) for d in (1, 2, 3)]
    census = spark.createDataFrame([("LGA1", "5", "40", "300", "2.5")],  # made up
                                   "lga_code_2016 string, tot_p_p string, median_age_persons string, median_rent_weekly string, average_household_size string")

    def run(day):
        table = history.HistoryTable(TableStore(spark, str(tmp_path)), "lga", history.LGA)
        rows = history.lga_rows(census, day).withColumn("batch", F.lit(day))
        return [r.valid_from.day for r in table.apply(rows, batches=[str(day)], persist_each=False).orderBy("valid_from").collect()]

    assert run(days[0]) == [1]
    write = TableStore.replace_partitions
    for stopped_at in ("lga_rows", "lga"):
        def stop(store, name, df, *args, **kwargs):
            if name == stopped_at:
                raise KeyboardInterrupt
            return write(store, name, df, *args, **kwargs)
        monkeypatch.setattr(TableStore, "replace_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            run(days[1])
        monkeypatch.setattr(TableStore, "replace_partitions", write)
    assert run(days[2]) == [1, 3]
    assert run(days[1]) == [1, 2, 3]


def test_price_change_is_unrounded_and_fences_are_exact(spark):
    months = [("1", "A", dt.date(2020, 5, 1), Decimal(300)), ("1", "A", dt.date(2020, 6, 1), Decimal(301))]
    trend = market.lga_price_trend(spark.createDataFrame(months, "lga_code string, lga_name string, month date, avg_price decimal(30,12)"))
    assert abs(trend.where("prev_month is not null").first().pct_change - 100 / 300) < 1e-12


def test_unreadable_table_is_reported_missing(spark, tmp_path):
    (tmp_path / "census_g01.parquet").write_text("not a table")
    found = {r.table_name: r.status for r in diagnostics.bronze_row_count_audit(spark, str(tmp_path)).collect()}
    assert found and set(found.values()) == {"missing"}
