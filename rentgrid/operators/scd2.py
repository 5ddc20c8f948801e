"""Type-2 slowly changing dimensions (history tables with validity intervals).

A history holds one row per version: the key, the tracked and carried columns, ``scd_id``,
``updated_at`` and the interval ``[valid_from, valid_to)`` (``valid_to`` NULL while open).

Two change rules are supported:

* ``check``: a batch opens a version when a tracked column differs, null-safely, from the open
  version; the batch row's timestamp becomes the new version's start.
* ``timestamp``: a batch opens a version whenever its timestamp is strictly later than the open
  version's ``updated_at``, even if nothing else changed.

A key missing from a batch stays open (no delete tracking). A batch row whose timestamp is not
later than the open version's start is ignored, so reapplying an applied batch changes nothing.

Batches are reduced to one representative row per key first (``representatives``), with a
combinable ``max`` over a struct of the ordering columns, so a key holding many rows is
absorbed by map-side combining. Merging a batch then joins only the open versions, one row per
key, with the batch; closed versions are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


@dataclass(frozen=True)
class Dimension:
    """How a history table is keyed and which columns it tracks.

    ``order`` lists the columns that choose a key's representative row within a batch, most
    significant first, each descending with NULLs last; ``ts`` is the column holding the batch
    row's timestamp (a ``timestamp_ntz``).
    """

    key: Sequence[str]
    tracked: Sequence[str]
    carried: Sequence[str] = field(default_factory=tuple)
    order: Sequence[str] = field(default_factory=tuple)
    strategy: str = "check"
    ts: str = "ts"

    @property
    def value_columns(self) -> list[str]:
        return [c for c in [*self.tracked, *self.carried] if c not in self.key]

    @property
    def columns(self) -> list[str]:
        return [*self.key, *self.value_columns]


def representatives(rows: DataFrame, dim: Dimension, batch_cols: Sequence[str] = ()) -> DataFrame:
    """One row per key (and per ``batch_cols``): the greatest by ``dim.order`` then the values."""
    order = [c for c in dim.order] + [c for c in [dim.ts, *dim.value_columns] if c not in dim.order]
    picked = rows.groupBy(*dim.key, *batch_cols).agg(F.max(F.struct(*order)).alias("_rep"))
    return picked.select(*dim.key, *batch_cols, *[F.col(f"_rep.{c}").alias(c) for c in order])


def _scd_id(dim: Dimension) -> Column:
    parts = [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in dim.key]
    return F.md5(F.concat_ws("\u0001", *parts, F.col("valid_from").cast("string")))


def _null_safe_differs(cols: Sequence[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~F.col(f"{left}{c}").eqNullSafe(F.col(f"{right}{c}"))
    return cond


def _finish(versions: DataFrame, dim: Dimension) -> DataFrame:
    return versions.select(*dim.columns, _scd_id(dim).alias("scd_id"), "updated_at", "valid_from", "valid_to")


def history_from_batches(reps: DataFrame, dim: Dimension, batch_col: str) -> DataFrame:
    """History produced by applying every batch in ascending ``batch_col`` order from empty.

    ``reps`` holds one representative row per key and batch. The result equals applying the
    batches one by one with ``merge_batch``, but is computed in one pass: a version starts at
    a key's first batch and wherever its tracked values change (``check``) or at every batch
    (``timestamp``, since later batches carry later timestamps); it ends where the next starts.
    """
    w = Window.partitionBy(*dim.key).orderBy(batch_col)
    if dim.strategy == "check":
        prev = reps.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in dim.tracked],
                           F.row_number().over(w).alias("_n"))
        opens = prev.where((F.col("_n") == 1) | _null_safe_differs(dim.tracked, "", "_prev_"))
    else:
        opens = reps
    versions = opens.select(*dim.columns, F.col(dim.ts).alias("updated_at"), F.col(dim.ts).alias("valid_from"))
    w2 = Window.partitionBy(*dim.key).orderBy("valid_from")
    return _finish(versions.withColumn("valid_to", F.lead("valid_from").over(w2)), dim)


def empty_history(spark, dim: Dimension, schema_of: DataFrame) -> DataFrame:
    """An empty history whose columns take their types from ``schema_of``."""
    return _finish(schema_of.select(*dim.columns, F.col(dim.ts).alias("updated_at"),
                                    F.col(dim.ts).alias("valid_from"), F.col(dim.ts).alias("valid_to"))
                   .limit(0), dim)


def merge_batch(history: DataFrame, batch: DataFrame, dim: Dimension) -> DataFrame:
    """Apply one batch (one representative row per key) to a history; returns the new history."""
    closed = history.where(F.col("valid_to").isNotNull())
    open_now = history.where(F.col("valid_to").isNull())
    o = open_now.select(*[F.col(c).alias(f"_o_{c}") for c in open_now.columns])
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in dim.columns], F.col(dim.ts).alias("_b_ts"))
    on = [F.col(f"_o_{k}").eqNullSafe(F.col(f"_b_{k}")) for k in dim.key]
    joined = o.join(b, on, "full")
    has_open = F.col("_o_valid_from").isNotNull()
    has_batch = F.col("_b_ts").isNotNull()
    later = F.col("_b_ts") > F.col("_o_valid_from")
    if dim.strategy == "check":
        changes = later & _null_safe_differs(dim.tracked, "_o_", "_b_")
    else:
        changes = F.col("_b_ts") > F.col("_o_updated_at")
    opens_new = has_batch & (~has_open | changes)
    closes_old = has_open & has_batch & changes
    kept_open = joined.where(has_open).select(
        *[F.col(f"_o_{c}").alias(c) for c in dim.columns], F.col("_o_updated_at").alias("updated_at"),
        F.col("_o_valid_from").alias("valid_from"),
        F.when(closes_old, F.col("_b_ts")).cast("timestamp_ntz").alias("valid_to"))
    new_versions = joined.where(opens_new).select(
        *[F.col(f"_b_{c}").alias(c) for c in dim.columns], F.col("_b_ts").alias("updated_at"),
        F.col("_b_ts").alias("valid_from"), F.lit(None).cast("timestamp_ntz").alias("valid_to"))
    return (closed.select(*dim.columns, "updated_at", "valid_from", "valid_to")
            .unionByName(kept_open).unionByName(new_versions)
            .transform(lambda df: _finish(df, dim)))
