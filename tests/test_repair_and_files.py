"""Typing of messy landing cells, and building every layer from CSV files, on made-up records."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from rentgrid import jobs
from rentgrid.plans import ingest, repair
from rentgrid.plans.pipeline import StepFailed

HEADER = "LISTING_ID,HOST_ID,HOST_NAME,PRICE,SCRAPED_DATE,ACCOMMODATES,LISTING_NEIGHBOURHOOD,REVIEW_SCORES_RATING"


def _landing(spark, *bodies):
    rows = [(f"landing/listings/0{i}_2020_x.csv", dt.datetime(2020, 6, i + 1), len(body), body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "object_name string, uploaded_at timestamp_ntz, size_bytes bigint, body string")


def test_cells_are_read_in_every_notation(spark):
    body = "\n".join([HEADER, '12345.0, 07 ," $x ","$1,234.00",09/5/2020,02,Alpha,-0.00005', "1,2,NA,NA,2020-5-9,N/A,,null", "3,4,n,-$5,,-1,b,12"])
    found = repair.readable(repair.typed_records(ingest.listing_upload_records(_landing(spark, body)))).orderBy("record_no").collect()
    assert [(r.listing_id, r.host_id, r.host_name, r.price, r.scraped_date, r.accommodates, r.review_rating, r.repaired) for r in found] == [
        (12345, 7, " $x ", Decimal("1234"), dt.date(2020, 5, 9), 2, Decimal("-0.0001"), ["host_id", "listing_id", "price", "scraped_date"]),
        (1, 2, "NA", None, dt.date(2020, 5, 9), None, None, ["accommodates", "price", "review_scores_rating"]),
        (3, 4, "n", Decimal("-5"), None, -1, Decimal(12), ["accommodates", "price"])]


@pytest.mark.parametrize("cells, column, reason", [
    (",4,n,5,2020-05-01,1,b,1", "listing_id", "missing_required"), ("NA,4,n,5,2020-05-01,1,b,1", "listing_id", "missing_required"),
    ("1.5,4,n,5,2020-05-01,1,b,1", "listing_id", "not_integer"), ("1,4,n,5,30/02/2020,1,b,1", "scraped_date", "not_date"),
    ('1,4,n,"12,34",2020-05-01,1,b,1', "price", "not_decimal"), ("1,4,n,5,2020-05-01,99999999999,b,1", "accommodates", "not_integer"),
    ("1,4,n,5,2020-05-01,na,b,1", "accommodates", "not_integer"), ('1,4,n,"5\n",2020-05-01,1,b,1', "price", "not_decimal")])
def test_unreadable_records_are_held_back_with_a_reason(spark, cells, column, reason):
    typed = repair.typed_records(ingest.listing_upload_records(_landing(spark, f"{HEADER}\n{cells}\n1,2,x,5,,1,b,1")))
    assert [r.record_no for r in repair.readable(typed).collect()] == [2]
    assert [(r.record_no, r.column_name, r.reason) for r in repair.unreadable_cells(typed).collect()] == [(1, column, reason)]


def test_numbers_too_large_do_not_stop_the_quarantine(spark):
    records = ingest.listing_upload_records(_landing(spark, f"{HEADER}\n1,4,n,5,2020-05-01,99999999999,b,1"))
    assert [r.accommodates for r in ingest.passing_records(records).collect()] == [None]


CENSUS_1 = "LGA_CODE_2016,Tot_P_M,Tot_P_F,Tot_P_P,Age_0_4_yr_M,Age_0_4_yr_F,Age_0_4_yr_P,Age_5_14_yr_M,Age_5_14_yr_F,Age_5_14_yr_P\nLGA10100,1,2,3,4,5,6,7,8,9\n"
CENSUS_2 = ("LGA_CODE_2016,Median_age_persons,Median_mortgage_repay_monthly,Median_tot_prsnl_inc_weekly,Median_rent_weekly,Median_tot_fam_inc_weekly,"
            "Average_num_psns_per_bedroom,Median_tot_hhd_inc_weekly,Average_household_size\nLGA10100,40,1,1,360,1,1,1,2.5\n")


def _write(folder, files):
    for name, text in files.items():
        path = folder / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())


def test_layers_from_files(spark, tmp_path):
    lookups = {"census/2016Census_G01_NSW_LGA.csv": CENSUS_1, "census/2016Census_G02_NSW_LGA.csv": CENSUS_2,
               "mapping/NSW_LGA_CODE.csv": "LGA_CODE,LGA_NAME\n10100,NORTHVALE\n", "mapping/NSW_LGA_SUBURB.csv": "SUBURB_NAME,LGA_NAME\nALPHA,Northvale\n"}
    files = {"listings/05_2020 a.csv": f'{HEADER}\n1,10,"A, B",$100,2020-05-03,2,Alpha,90\n2,10,x,NA,2020-05-03,2,alpha,\nx,1,x,1,,1,x,1\n',
             "listings/06.csv": ",price,Listing Id, listing_neighbourhood ,host_id,SCRAPED_DATE,Price,extra\n0,200,3,ALPHA ,11,05/05/2020,7,z\n1,50,4,Elsewhere,12,06/05/2020,7,z\n",
             "listings/empty.csv": "", "listings/other.CSV": f"{HEADER}\n9,9,x,9,2020-05-03,2,Alpha,90\n"}
    _write(tmp_path / "one", lookups | files)
    summary = jobs.elt_from_csv_files(spark, str(tmp_path / "one"))
    rows = {r.lga_code: r for r in summary.collect()}
    assert rows.keys() == {"10100", None} and summary.count() == 2
    own = rows["10100"]
    assert (own.lga_name, own.month, own.total_listings, own.avg_price, own.median_price, own.avg_review_rating, own.avg_population, own.avg_median_rent) == (
        "northvale", dt.date(2020, 5, 1), 2, 150.0, 150.0, 90.0, 3.0, 360.0)
    assert (rows[None].total_listings, rows[None].avg_price) == (1, 50.0)
    assert [tuple(r) for r in jobs.elt_from_csv_files(spark, str(tmp_path / "one")).collect()] == [tuple(r) for r in summary.collect()]

    _write(tmp_path / "two", dict([*lookups.items()][1:]) | files)
    with pytest.raises(StepFailed) as failed:
        jobs.elt_from_csv_files(spark, str(tmp_path / "two"))
    assert failed.value.step == "bronze_census_g01"
