"""Helpers that compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

RAW_TABLES = ["listings_raw", "census_g01", "census_g02", "lga_codes", "suburb_lgas", "landing_files", "lga_regions"]


def duck_over(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(value, places: int):
    if isinstance(value, (float, decimal.Decimal)):
        return float(f"{float(value):.{places}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, places) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalised(rows, places: int = 10):
    return sorted((tuple(_norm(v, places) for v in row) for row in rows), key=_key)


def assert_same_rows(df, con, sql: str, places: int = 10) -> None:
    """Spark rows equal DuckDB rows as a multiset, numbers compared to ``places`` significant digits."""
    got = normalised(df.collect(), places)
    want = normalised(con.execute(sql).fetchall(), places)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from DuckDB"
    missing = [r for r in want if r not in got][:3]
    extra = [r for r in got if r not in want][:3]
    assert got == want, f"DuckDB rows missing from Spark: {missing}; Spark rows not in DuckDB: {extra}"
