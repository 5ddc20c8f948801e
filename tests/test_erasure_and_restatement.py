"""Erasing hosts from stored tables, and figures that move after publication; all rows are made up."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from rows import raw_inputs

from rentgrid.plans import erasure, gold, history, restatement, silver
from rentgrid.sources.store import TableStore


def test_erased_hosts_are_gone_from_every_file(spark, tmp_path):
    rows = [{"host_id": "007"}, {"host_id": "7", "listing_id": "2", "price": "300"}, {"host_id": "8", "listing_id": "3"},
            {"host_id": "8", "listing_id": "3"}, {"host_id": "70", "listing_id": "4", "listing_neighbourhood": "Elsewhere"}]
    raw = raw_inputs(spark, rows)
    assert erasure.largest_host(raw.listings) == [7] and erasure.largest_host(raw.listings.limit(0)) == []
    store = TableStore(spark, str(tmp_path))
    clean = store.replace("clean_listings", silver.clean_listings(store.replace("listings_raw", raw.listings)))
    store.replace("host_history", history.one_shot(history.host_rows(clean), history.HOST))
    store.replace("enrich_listings", gold.enriched_from_raw(raw))
    store.replace("lga_month_summary", gold.lga_month_summary(gold.enriched_from_raw(raw)))

    def erase(*hosts):
        return {r.table_name: (r.rows_before, r.rows_removed, r.rows_after) for r in erasure.erase_hosts(store, hosts).collect()}

    assert erase(7) == {"listings_raw": (5, 2, 3), "clean_listings": (5, 2, 3), "enrich_listings": (5, 2, 3), "host_history": (3, 1, 2),
                        "lga_month_summary": (2, 0, 2)}
    assert {r.avg_price for r in store.read("lga_month_summary").collect()} == {100.0}
    for name in erasure.HOST_TABLES:
        files = glob.glob(f"{tmp_path}/{name}/**/*.parquet", recursive=True)
        held = {int(r.host_id) for r in spark.read.option("recursiveFileLookup", "true").parquet(*files).collect()}
        assert held == {8, 70}
    assert all(removed == 0 for _, removed, _ in erase(7, 12345).values())
    assert erase(70)["lga_month_summary"] == (2, 1, 1)


def test_figures_known_at_publication_and_now(spark):
    head = "LISTING_ID,HOST_ID,PRICE"
    uploads = [("05_2020_a", "2020-06-14 23:59:59", f"{head}\n1,1,$100\n2,1,0\n3,1,x"),  # the last moment before publication
               ("05_2020_a", "2020-06-15 00:00:00", f"{head}\n1,1,$100\n1,1,200"), ("05_2020_a", "2020-07-01 00:00:00", f'{head}\n1,1,"9'),
               ("05_2020_b", "2020-06-20 00:00:00", f"{head}\n5,1,400"), ("06_2020_c", "2020-07-01 00:00:00", f"{head}\n5,1,50"),
               ("06_2020_c", "2020-07-02 00:00:00", head), ("07_2020_d", "2020-08-01 00:00:00", f'{head}\n1,"'), ("notes", "2020-06-01 00:00:00", head)]
    landing = spark.createDataFrame([(f"landing/listings/{n}.csv", dt.datetime.fromisoformat(at), len(b), b) for n, at, b in uploads],
                                    "object_name string, uploaded_at timestamp_ntz, size_bytes bigint, body string")
    found = {r.file_month.month: (r.published_rows, r.published_avg_price, r.current_rows, r.current_avg_price, r.late_uploads)
             for r in restatement.late_data_restatement(landing).collect()}
    assert found == {5: (1, 100.0, 3, pytest.approx(700 / 3), 3), 6: (0, None, 0, None, 0), 7: (0, None, 0, None, 0)}
    # A replay that only knows what had arrived by the publication gives the published figures.
    early = restatement.late_data_restatement(landing.where("uploaded_at < '2020-06-15'")).where("file_month = '2020-05-01'").first()
    assert (early.current_rows, early.current_avg_price) == (1, 100.0)
