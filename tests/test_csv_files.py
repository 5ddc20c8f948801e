"""CSV files on disk: the file readers agree exactly with the landing-body parser."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentgrid.plans import ingest
from rentgrid.sources import csv_files
from rentgrid.sources import landing as L
from rentgrid.sources.tables import read_table


def _write_bodies(spark, odd_dir, folder):
    """Write the current, well-terminated listing uploads as files; return their names."""
    landing = read_table(spark, odd_dir, "landing_files")
    usable = L.latest_uploads(L.parsed(landing.where(L.is_listing_upload(F.col("object_name"))))
                              .where(~F.col("unterminated")))
    names = []
    for row in usable.select("object_name", "body").collect():
        name = row["object_name"].rsplit("/", 1)[-1]
        (folder / name).write_bytes(row["body"].encode("utf-8"))
        names.append(row["object_name"])
    return names


def test_prefix_scan_binds_by_name_like_the_body_parser(spark, odd_dir, tmp_path):
    names = _write_bodies(spark, odd_dir, tmp_path)
    (tmp_path / "skip.CSV").write_text("a,b\n1,2\n")
    scanned = csv_files.scan_csv_prefix(spark, str(tmp_path))
    assert scanned.select("source_file").distinct().count() == len(names)
    records = ingest.listing_upload_records(read_table(spark, odd_dir, "landing_files"))
    common = ["listing_id", "host_name", "price", "scraped_date"]
    got = sorted(tuple(r) for r in scanned.select(*[F.coalesce(F.col(c), F.lit("")) for c in common]).collect())
    want = sorted(tuple(r) for r in records.select(*[F.coalesce(F.col(c), F.lit("")) for c in common]).collect())
    assert got == want


def test_verbatim_read_keeps_text_and_header_helpers(spark, tmp_path):
    # Made-up cells: blank, NA, a zero-padded number and a quoted comma with a line break.
    (tmp_path / "f.csv").write_text('A, B c ,,Unnamed: 9\n,NA,007,"x,\ny"\n')
    df = csv_files.read_csv_verbatim(spark, str(tmp_path / "f.csv"))
    row = df.first()
    assert list(row) == ["", "NA", "007", "x,\ny"]
    tidy = csv_files.normalize_headers(csv_files.drop_unnamed(df))
    assert tidy.columns == ["a", "b_c"]
    typed = csv_files.read_csv_inferred(spark, str(tmp_path / "f.csv"))
    assert dict(typed.dtypes)["_c2"] == "bigint" and typed.first()["_c2"] == 7
