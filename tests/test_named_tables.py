"""Tables published by name, and their data dictionary."""

from __future__ import annotations

from rentgrid import jobs
from rentgrid.sources import catalog


def test_tables_are_readable_by_name_from_a_new_session(spark, odd_dir):
    first = {tuple(r) for r in jobs.publish_named_tables(spark, odd_dir).collect()}
    other = spark.newSession()
    assert other.sql("SELECT COUNT(*) FROM silver.clean_listings").first()[0] == jobs.clean_listings(spark, odd_dir).count()
    assert other.table("gold.lga_month_summary").columns == jobs.lga_month_summary(spark, odd_dir).columns
    assert {row.namespace for row in other.sql("SHOW NAMESPACES").collect()} >= {"bronze", "silver", "gold", "snapshots"}
    rows = {(r[0], r[1]): r[5] for r in first}
    assert len(rows) == 14 and rows["bronze", "census_g01"] == spark.read.parquet(f"{odd_dir}/census_g01.parquet").count()
    assert {tuple(r) for r in jobs.publish_named_tables(spark, odd_dir).collect()} == first


def test_publishing_replaces_columns_and_rows(spark):
    rows = spark.createDataFrame([(1, None), (1, None)], "a int, b string")
    assert catalog.publish_table(rows, "scratch", "t").count() == 2
    assert [tuple(r) for r in catalog.data_dictionary(spark, [("scratch", "t")]).collect()] == [
        ("scratch", "t", "a", 1, "int", 2, 0), ("scratch", "t", "b", 2, "string", 2, 2)]
    catalog.publish_table(rows.selectExpr("CAST(a AS DECIMAL(18,4)) AS `odd name`").limit(1), "scratch", "t")
    catalog.publish_table(spark.table("scratch.t").limit(0), "scratch", "none")
    assert [tuple(r) for r in catalog.data_dictionary(spark, [("scratch", "t"), ("scratch", "none")]).collect()] == [
        ("scratch", "t", "odd name", 1, "decimal(18,4)", 1, 0), ("scratch", "none", "odd name", 1, "decimal(18,4)", 0, 0)]
