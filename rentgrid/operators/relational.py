"""Generic relational operators the jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentgrid.operators.aggregates import decimal_mean


def dedupe_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the greatest by ``order`` (each descending, NULLs last), then by the
    remaining columns, so the choice is total and identical rows count once. ``extra`` are
    further aggregates of each key's rows, computed in the same pass and appended.

    Implemented as ``max`` over a struct, which Spark combines map-side: a key with a large
    share of the rows is reduced in every task before the shuffle instead of being sorted whole.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    picked = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"), *extra)
    extra_names = [c for c in picked.columns if c not in (*keys, "_latest")]
    chosen = picked.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in [*order, *rest]], *extra_names)
    return chosen.select(*df.columns, *extra_names)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``: each task keeps its own top ``k`` before merging."""
    return df.orderBy(*order).limit(k)


def share_of_total(count: str | Column, partition: Sequence[str] = ()) -> Column:
    """Each row's percentage of the total of ``count`` over ``partition`` (all rows if empty).

    Used on aggregated rows, so a window partition holds one row per group, not raw rows.
    """
    c = F.col(count) if isinstance(count, str) else count
    return decimal_mean(c * 100, F.sum(c).over(Window.partitionBy(*partition)), 0).cast("double")


def in_either(df: DataFrame, key: str, first: DataFrame, second: DataFrame) -> DataFrame:
    """Rows whose ``key`` is in either key set (a key in both still matches once; NULL never)."""
    keys = first.select(key).unionByName(second.select(key)).where(F.col(key).isNotNull()).distinct()
    return df.join(keys, key, "left_semi")
