"""Uploads are read record by record: no job holds all records of a body at once."""

from __future__ import annotations

import datetime as dt
import re
import tracemalloc

import pytest

from rentgrid.plans import ingest, restatement
from rentgrid.sources import landing as L
from rentgrid.streaming import landing as streams

JOBS = {
    "landing_object_inventory": ingest.landing_object_inventory,
    "csv_header_catalog": ingest.csv_header_catalog,
    "infer_csv_column_types": ingest.infer_csv_column_types,
    "bronze_load_prefix": lambda landing: ingest.bronze_load_prefix(landing)[1],
    "quarantine_landing_records": lambda landing: ingest.record_failures(ingest.listing_upload_records(landing)),
    "late_data_restatement": restatement.late_data_restatement,
    "incremental_landing_ingest": lambda landing: L.latest_uploads(L.parsed(landing)),
    "stream_landing_quality_counts": streams.upload_quality,
}


def test_the_shape_of_a_body_needs_no_list_of_its_records():
    body = "a,b\n" + "1,2\n" * 200_000
    tracemalloc.start()
    try:
        assert L._shape(body) == (["a", "b"], 200_000, True, False)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(body)
    finally:
        tracemalloc.stop()


def _plan(spark, job):
    landing = spark.createDataFrame([("landing/listings/01_2020_a.csv", dt.datetime(2020, 1, 1), 7, "a,b\n1,2")],  # made up
                                    "object_name string, uploaded_at timestamp_ntz, size_bytes bigint, body string")
    return JOBS[job](landing)._jdf.queryExecution().analyzed()


@pytest.mark.parametrize("job", ["csv_header_catalog", "bronze_load_prefix", "infer_csv_column_types", "quarantine_landing_records", "late_data_restatement", "incremental_landing_ingest", "stream_landing_quality_counts"])
def test_python_gets_lines_and_no_whole_body(spark, job):
    nodes = re.findall(r"(?:MapInArrow|csv_shape)[^(]*\(([^)]*)\)", _plan(spark, job).toString())
    assert nodes and not [columns for columns in nodes if "body#" in columns]


def test_lines_give_the_records_of_the_text():
    # Made-up text: both line ends, a break inside quotes, blank lines, a lone carriage return and an open quote.
    for body in ["", "a", "a,b\r\n1,2\r\n", 'a\n"x\ny"\n\n', "a\rb\n", 'a\n"open\n', "a\r"]:
        assert list(L._records(iter(body.split("\n")))) == list(L._records(body))


@pytest.mark.parametrize("job", JOBS)
def test_no_row_holds_all_records_of_an_upload(spark, job):
    plan = _plan(spark, job).toJSON()
    assert '"elementType":{"type":"array"' not in plan
