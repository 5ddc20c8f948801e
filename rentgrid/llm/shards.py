"""Histogram sort: rows go to shards of nearly equal bytes in one exchange, along exact splitters.

Rows are ordered by a 64-bit key whose high half is a hash of the text and whose low half a hash of
the id, so equal texts are neighbours and a shard border falls inside a group of copies only if the
group is too large to lie on one side. Each round counts the exact bytes below candidate borders and
narrows the search around each target until the border is within the tolerance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.frames import stored
from rentgrid.sources.tables import read_table

_LOW, _HIGH = -(1 << 63), (1 << 63) - 1
_PROBES = 256


def bytes_below(rows: DataFrame, probes: list[int]) -> dict[int, tuple[int, int]]:
    """Exact bytes and rows with a key below each probe (`rows` has `key` and `size`)."""
    borders = np.array(probes, np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, numbers = np.zeros(len(borders) + 1, np.int64), np.zeros(len(borders) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(borders, batch["key"].to_numpy(), side="right")
            np.add.at(sizes, at, batch["size"].to_numpy())
            numbers += np.bincount(at, minlength=len(numbers))
        used = np.flatnonzero(numbers)
        yield pd.DataFrame({"bin": used, "size": sizes[used], "n": numbers[used]})

    sizes, numbers = np.zeros(len(borders) + 1, np.int64), np.zeros(len(borders) + 1, np.int64)
    counted = rows.select("key", "size").mapInPandas(count, "bin long, size long, n long")
    for row in counted.groupBy("bin").agg(F.sum("size").alias("size"), F.sum("n").alias("n")).collect():
        sizes[row.bin], numbers[row.bin] = row["size"], row["n"]
    return {p: (int(s), int(n)) for p, s, n in zip(probes, np.cumsum(sizes), np.cumsum(numbers))}


def find_splitters(rows: DataFrame, parts: int, total: int, tolerance: int) -> list[tuple[int, int]]:
    """Borders between `parts` ranges of nearly equal bytes, each with the number of rows below it."""
    targets = [total * i // parts for i in range(1, parts)]
    spans = {target: (_LOW, _HIGH) for target in targets}
    best: dict[int, tuple[int, int, int]] = {}
    per_target = max(2, min(_PROBES, 200_000 // max(1, parts)))
    while spans:
        wanted = {target: sorted({low + (high - low) * i // per_target for i in range(1, per_target)} - {low})
                  for target, (low, high) in spans.items()}
        below = bytes_below(rows, sorted({probe for probes in wanted.values() for probe in probes}))
        for target, probes in wanted.items():
            low, high = spans.pop(target)
            for probe in probes:
                gap = abs(below[probe][0] - target)
                if target not in best or gap < best[target][0]:
                    best[target] = gap, probe, below[probe][1]
            low = max([low, *[p for p in probes if below[p][0] <= target]])
            high = min([high, *[p for p in probes if below[p][0] > target]])
            if best[target][0] > tolerance and high - low > 1:
                spans[target] = low, high
    return sorted(best[target][1:] for target in targets)


def shard_rows(rows: DataFrame, shards: int = 8, rows_per_task: int = 1_000_000, tolerance: float = 0.001) -> DataFrame:
    """Add `shard` and `slot` (the row's place in its shard) to rows with `key`, `size` and `doc_id`.

    Each shard is cut into ranges of about `rows_per_task` rows, so no task holds a whole shard.
    An empty table gives no rows. Rows with equal keys stay together.
    """
    sizes = stored(rows.select("key", "size"))
    total, count = sizes.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    per_shard = max(1, -(-count // (shards * rows_per_task)))
    parts = shards * per_shard
    splitters = find_splitters(sizes, parts, total, int(tolerance * total / parts))
    borders = np.array([border for border, _ in splitters], np.int64)
    below = np.array([0, *[n for _, n in splitters]], np.int64)

    @F.pandas_udf("part int, shard int, base long")
    def place(keys: pd.Series) -> pd.DataFrame:
        part = np.searchsorted(borders, keys.to_numpy(), side="right")
        shard = part // per_shard
        return pd.DataFrame({"part": part, "shard": shard, "base": below[part] - below[shard * per_shard]})

    placed = rows.withColumn("place", place("key"))
    within = Window.partitionBy("place.part").orderBy("key", "doc_id")
    slot = F.col("place.base") + F.row_number().over(within) - 1
    return placed.withColumn("slot", slot).withColumn("shard", F.col("place.shard")).drop("place")


def text_key(text: str = "text", key: str = "doc_id") -> F.Column:
    """Sort key that puts equal texts side by side."""
    high = F.shiftleft(F.shiftright(F.xxhash64(F.coalesce(F.col(text), F.lit(""))), 32), 32)
    return high.bitwiseOR(F.shiftrightunsigned(F.xxhash64(F.col(key)), 32))


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in eight shards of nearly equal bytes, with its size and checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), text_key().alias("key"))
    return shard_rows(stored(rows)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
