"""Streams fed in several shuffled micro-batches must equal the batch jobs on the same rows."""

from __future__ import annotations

import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rentgrid import jobs
from rentgrid.plans import gold, history, ingest
from rentgrid.sources.store import TableStore
from rentgrid.sources.tables import RAW_TABLES, load_raw_inputs, read_table
from rentgrid.streaming import landing as stream_landing
from rentgrid.streaming import listings as stream_listings


def _canon(df, cols=None):
    return sorted(tuple(str(v) for v in r) for r in df.select(*(cols or df.columns)).collect())


@pytest.fixture(scope="module")
def chunked(spark, odd_dir, tmp_path_factory):
    """The odd-row tables, with listings split into four files in shuffled row order."""
    base = tmp_path_factory.mktemp("chunked")
    for name in RAW_TABLES[1:] + ["landing_files"]:
        shutil.copy(Path(odd_dir) / f"{name}.parquet", base / f"{name}.parquet")
    rows = read_table(spark, odd_dir, "listings_raw").orderBy(F.rand(7))
    rows.repartition(4).write.parquet(str(base / "listings_raw.parquet"))
    return str(base)


def test_host_history_stream_equals_batch(spark, chunked, tmp_path):
    streamed = stream_listings.stream_host_history(spark, chunked, folder=str(tmp_path), max_files_per_trigger=1)
    batch = history.one_shot(history.host_rows(jobs._clean(spark, chunked)), history.HOST)
    assert _canon(streamed) == _canon(batch, streamed.columns)
    again = stream_listings.stream_host_history(spark, chunked, folder=str(tmp_path), max_files_per_trigger=1)
    assert _canon(again) == _canon(streamed)


def test_summary_stream_equals_batch(spark, chunked, tmp_path):
    streamed = stream_listings.stream_lga_month_summary(spark, chunked, folder=str(tmp_path), max_files_per_trigger=1)
    batch = gold.lga_month_summary(gold.enriched_from_raw(load_raw_inputs(spark, chunked)))
    assert _canon(streamed) == _canon(batch, streamed.columns)


def test_dedup_stream_passes_each_distinct_row_once(spark, chunked, tmp_path):
    streamed = stream_listings.stream_dedup_scrapes(spark, chunked, folder=str(tmp_path), max_files_per_trigger=1)
    assert _canon(streamed) == _canon(load_raw_inputs(spark, chunked).listings.distinct())


def test_landing_streams_match_batch_and_rerun_is_a_no_op(spark, odd_dir, tmp_path):
    ingested = stream_landing.incremental_landing_ingest(spark, odd_dir, folder=str(tmp_path / "i"))
    batch = ingest.listing_upload_records(read_table(spark, odd_dir, "landing_files"))
    assert _canon(ingested) == _canon(batch, ingested.columns)
    assert _canon(stream_landing.incremental_landing_ingest(spark, odd_dir, folder=str(tmp_path / "i"))) == _canon(ingested)
    late = stream_landing.stream_late_file_report(spark, odd_dir, folder=str(tmp_path / "l"))
    listing_uploads = read_table(spark, odd_dir, "landing_files").where(
        F.col("object_name").startswith("landing/listings/") & F.col("object_name").endswith(".csv"))
    assert late.count() == listing_uploads.count()
    counts = stream_landing.stream_landing_quality_counts(spark, odd_dir, folder=str(tmp_path / "q"))
    assert counts.agg(F.sum("uploads")).first()[0] == listing_uploads.count()


def test_late_file_report_keeps_one_upload_per_month(spark, tmp_path):
    # Made-up uploads, one list per batch: file month and day of the upload in 2021.
    batches = [[("05_2020", 3), ("06_2020", 2), ("06_2020", 9)], [("04_2020", 1), ("05_2020", 2), ("notes", 5)],
               [("07_2020", 4), ("06_2020", 4), ("06_2020", 5)]]
    seen, want = [], set()
    for number, batch in enumerate(batches):
        rows = [(f"landing/listings/{name}_{number}{i}.csv", datetime(2021, 1, day)) for i, (name, day) in enumerate(batch)]
        frame = spark.createDataFrame([(*row, "") for row in rows], "object_name string, uploaded_at timestamp_ntz, body string")
        frame.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing_files.parquet"))
        seen += [(name, day) for name, day in batch if name != "notes"]
        want |= {(path, any(at < day and other > name for other, at in seen))
                 for (path, _), (name, day) in zip(rows, batch) if name != "notes"} | {
                     (path, False) for (path, _), (name, _) in zip(rows, batch) if name == "notes"}
        report = stream_landing.stream_late_file_report(spark, str(tmp_path), folder=str(tmp_path / "run"))
        assert {(row.object_name, row.out_of_order) for row in report.collect()} == want
        assert report.count() == len(want)
        assert TableStore(spark, str(tmp_path / "run/state")).read("seen").count() == len({name for name, _ in seen})
