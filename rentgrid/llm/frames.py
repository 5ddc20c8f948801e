"""Shared helpers: tables written to shared storage, size-checked broadcasts and let-bound expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentgrid.session import fresh_folder

BROADCAST_ROWS = 1_000_000
"""Most rows of a few numbers each that are sent to every executor (some tens of MB)."""


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the shared storage folder and read it back, so later jobs don't recompute it."""
    path = fresh_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it is small; larger ones join by a shuffle."""
    return F.broadcast(table) if table.count() <= max_rows else table


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and use it several times within `body`, inside a single expression."""
    return F.transform(F.array(value), body)[0]
