"""Landing-area jobs on small made-up uploads, checked against hand-computed results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rentgrid import jobs
from rentgrid.plans import history, ingest
from rentgrid.sources import landing as L
from rentgrid.sources.store import TableStore

# Made-up uploads for the tests: a clean file, a re-upload cut short inside a quoted field,
# a file with a drifted header, and objects loaders must skip.
HEADER = "LISTING_ID,HOST_ID,HOST_NAME,PRICE,SCRAPED_DATE"
GOOD = HEADER + '\r\n1,10,"Smith, Jo",150.00,2020-05-10\r\n2,11,"Say ""hi""",NA,2020-5-1\r\n'
CUT = HEADER + '\n1,10,"Smith, Jo",150.00,2020-05-10\n2,11,"Open quote'
DRIFT = ",listing_id, Host Id ,price,scraped_date,Unnamed: 9\n0,3,12,$1,200.00,2020-13-01,\n"


def _landing(spark, rows):
    return spark.createDataFrame(
        [(n, dt.datetime(2020, 6, d), len(b), b) for n, d, b in rows],
        "object_name string, uploaded_at timestamp_ntz, size_bytes bigint, body string")


def _uploads(spark):
    return _landing(spark, [
        ("landing/listings/06_2020_a.csv", 1, GOOD),
        ("landing/listings/06_2020_a.csv", 5, CUT),
        ("landing/listings/07_2020_b.csv", 2, DRIFT),
        ("landing/listings/07_2020_c.CSV", 3, GOOD),
        ("landing/listings/_SUCCESS", 3, ""),
    ])


def test_parse_keeps_quotes_commas_and_detects_unterminated_bodies():
    records, open_quote = L._parse_one(GOOD)
    assert records == [HEADER.split(","), ["1", "10", "Smith, Jo", "150.00", "2020-05-10"],
                       ["2", "11", 'Say "hi"', "NA", "2020-5-1"]]
    assert not open_quote
    assert L._parse_one(CUT)[1] is True
    assert L._parse_one("") == ([], False)


def test_inventory_flags_supersession_shape_and_health(spark):
    got = {(r.object_name, r.uploaded_at.day): r for r in ingest.landing_object_inventory(_uploads(spark)).collect()}
    first = got[("landing/listings/06_2020_a.csv", 1)]
    assert (first.loadable, first.superseded, first.header_fields, first.records, first.well_formed) == (True, True, 5, 2, True)
    assert got[("landing/listings/06_2020_a.csv", 5)].well_formed is False
    assert got[("landing/listings/07_2020_c.CSV", 3)].loadable is False
    assert got[("landing/listings/07_2020_c.CSV", 3)].records is None


def test_header_drift_compares_normalised_sets(spark):
    got = ingest.listing_header_drift(_uploads(spark)).orderBy("load_order").collect()
    assert [r.object_name for r in got] == ["landing/listings/06_2020_a.csv", "landing/listings/07_2020_b.csv"]
    assert got[0].drift and got[0].missing == []
    assert got[1].added == [] and got[1].missing == ["host_name"] and got[1].drift


def test_records_bind_by_name_and_quarantine_reasons(spark):
    records = ingest.listing_upload_records(_uploads(spark))
    rows = {(r.object_name, r.record_no): r for r in records.collect()}
    # The cut re-upload is skipped, so the first upload's two records stay current.
    assert rows[("landing/listings/06_2020_a.csv", 2)].host_name == 'Say "hi"'
    drifted = rows[("landing/listings/07_2020_b.csv", 1)]
    assert (drifted.listing_id, drifted.host_id, drifted.host_name) == ("3", "12", None)
    fails = {(r.record_no, r.column_name): r.reason for r in ingest.record_failures(records)
             .where(F.col("object_name") == "landing/listings/07_2020_b.csv").collect()}
    assert fails == {(1, "price"): "not_decimal", (1, "scraped_date"): "not_date"}
    na = ingest.record_failures(records).where(F.col("value") == "NA").collect()
    assert [(r.column_name, r.reason) for r in na] == [("price", "not_decimal")]


def test_prefix_load_rebuilds_on_drift_and_keeps_last_run(spark):
    report, table = ingest.bronze_load_prefix(_uploads(spark))
    got = [(r.object_name, r.status, r.rows_loaded, r.rows_kept) for r in report.collect()]
    assert got == [("landing/listings/06_2020_a.csv", "rejected", None, 0),
                   ("landing/listings/07_2020_b.csv", "rebuilt", 1, 1)]
    assert table.columns == ["listing_id", "host_id", "price", "scraped_date"]


def test_type_inference_counts_missing_and_altered_cells(spark):
    uploads = _landing(spark, [("landing/listings/01_2021_x.csv", 1,
                                "a,b,c,d\n07,1.5,x,1\n8,NA,y,2\n9,2,z,3\n")])
    got = {r.column_name: (r.inferred, r.missing_cells, r.altered_cells)
           for r in ingest.infer_csv_column_types(uploads).collect()}
    assert got == {"a": ("bigint", 0, 1), "b": ("double", 1, 1), "c": ("string", 0, 0), "d": ("bigint", 0, 0)}


def test_header_catalog_lists_kept_and_colliding_fields(spark):
    uploads = _landing(spark, [("landing/listings/x.csv", 1, "a,A,, b c,Unnamed: 4\n1,2,3,4,5\n"), ("landing/listings/x.txt", 1, "a\n1\n")])
    got = [tuple(r)[2:] for r in ingest.csv_header_catalog(uploads).orderBy("position").collect()]
    assert got == [(1, "a", "a", True, True), (2, "A", "a", True, True), (3, "", "", False, False), (4, " b c", "b_c", True, False),
                   (5, "Unnamed: 4", "unnamed:_4", False, False)]


def test_fixed_files_are_loaded_verbatim(spark):
    uploads = _landing(spark, [("landing/listings/b.csv", 1, GOOD), ("landing/listings/a.csv", 1, "Id,\n07,\n"), ("landing/census/c.csv", 1, "Old\n1\n"),
                               ("landing/census/c.csv", 2, 'Code,Name\n1,"x, y"\n2,NA\n')])
    report, tables = ingest.bronze_load_fixed_files(uploads, files={"census": "landing/census/c.csv"})
    assert [tuple(r) for r in report.collect()] == [("listings", "landing/listings/a.csv", 1, 2), ("census", "landing/census/c.csv", 2, 2)]
    assert tables["listings"].columns == ["Id", "_c1"] and tuple(tables["listings"].first()) == ("07", "")
    assert sorted(tuple(r) for r in tables["census"].collect()) == [("1", "x, y"), ("2", "NA")]
    with pytest.raises(LookupError):
        ingest.bronze_load_fixed_files(uploads, files={"census": "landing/census/none.csv"})


def test_prefix_load_appends_again_on_a_rerun(spark, tmp_path):
    _landing(spark, [("landing/listings/1.csv", 1, "a,A,b\n1,2,\n"), ("landing/listings/2.csv", 1, "B,a\nNA,3\n")]).write.parquet(f"{tmp_path}/landing_files.parquet")
    name = f"bronze_listings_prefix_{history.source_id(str(tmp_path))}"
    for statuses, times in ((["rebuilt", "appended"], 1), (["appended", "appended"], 2)):
        assert [r.status for r in jobs.bronze_load_prefix(spark, str(tmp_path)).collect()] == statuses
        table = TableStore(spark).read(name)
        assert sorted(tuple(r) for r in table.select("a", "b").collect()) == sorted([("1", None), ("3", None)] * times)
