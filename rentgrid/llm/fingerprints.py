"""Near duplicates by SimHash fingerprints, found with pigeonring filtering.

A fingerprint has 64 bits; two texts link when theirs differ in at most `limit` of them. The bits are cut
into a ring of segments. Differences that keep to the limit cannot all lie above average: some run of
neighbouring segments, however far it is followed, never has more than its proportional share of them.
So only fingerprints that agree in the first segment of a run meet, and a pair is dropped as soon as
the run exceeds its share. The last step of the run is the full check.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.components import components
from rentgrid.llm.frames import small_side, stored
from rentgrid.sources.tables import read_table

_BITS = 64
_BLOCK = 1024
_HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, size: int) -> int:
    """The bits that are set in over half of the hashes of a text's word shingles (none: zero)."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    count = max(1, len(words) - size + 1)
    starts, ends = (ends - lengths)[:count].tolist(), ends[-count:].tolist()
    hashed = np.fromiter((xxhash.xxh64_intdigest(line[a:b], 42) for a, b in zip(starts, ends)), np.uint64, count)
    held = np.zeros(_BITS, np.int64)
    for start in range(0, count, _HASHES_AT_ONCE):
        part = hashed[start : start + _HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        held += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * held > count, bitorder="little").tobytes(), "little", signed=True)


def _ring(limit: int) -> list[int]:
    """First bit of each segment, and the end: one segment more than the limit, so that one always agrees."""
    return [round(i * _BITS / (limit + 1)) for i in range(limit + 2)]


def chained_pairs(prints: np.ndarray, segment: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs within `limit` bits whose differences keep to their share all along the ring from `segment`."""
    ring, (first, second) = _ring(limit), np.triu_indices(len(prints), 1)
    differing = prints[first] ^ prints[second]
    met = np.zeros(len(differing), np.int64)
    for length in range(1, limit + 2):
        at = (segment + length - 1) % (limit + 1)
        mask = np.uint64((1 << ring[at + 1]) - (1 << ring[at]))
        met += np.bitwise_count(differing & mask)
        held = met <= length * limit // (limit + 1)
        first, second, differing, met = first[held], second[held], differing[held], met[held]
    return first, second


def smallest_reachable(count: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of `count` rows, the smallest row that links lead to."""
    root = np.arange(count)
    while True:
        low, found = np.minimum(root[first], root[second]), root.copy()
        np.minimum.at(found, first, low)
        np.minimum.at(found, second, low)
        found = found[found]
        if (found == root).all():
            return root
        root = found


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows that arrive sorted by `keys`, also those that several batches share."""
    held = None
    for rows in batches:
        rows = rows if held is None else pd.concat([held, rows])
        marks = rows[keys].to_numpy()
        cuts = [0, *(np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1).tolist()]
        for low, high in zip(cuts, cuts[1:]):
            yield rows.iloc[low:high]
        held = rows.iloc[cuts[-1]:]
    if held is not None:
        yield held


def close_links(prints: DataFrame, limit: int) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints (column `print`) within `limit` bits."""
    ring = _ring(limit)
    values = [F.shiftrightunsigned("print", start).bitwiseAND((1 << end - start) - 1) for start, end in zip(ring, ring[1:])]
    placed = prints.select("print", F.posexplode(F.array(*values)).alias("segment", "value"))
    # A value that very many fingerprints share is compared block by block.
    blocks = stored(placed.groupBy("segment", "value").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks")).filter("blocks > 1"))
    placed = (placed.join(small_side(blocks), ["segment", "value"], "left").fillna(1, ["blocks"])
              .withColumn("own", F.pmod(F.xxhash64("print"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("segment", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "print"))
    keys = ["segment", "value", "i", "j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_groups(batches, keys):
            if len(rows) > 1:
                found = rows["print"].to_numpy()
                root = smallest_reachable(len(found), *chained_pairs(found.view(np.uint64), rows["segment"].iloc[0], limit))
                linked = root != np.arange(len(found))
                if linked.any():
                    yield pd.DataFrame({"a": found[linked], "b": found[root[linked]]})

    return placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long")


def fingerprint_classes(docs: DataFrame, size: int = 5, limit: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's `doc_id`, `print` (64 bits as a long) and `component_id`, the smallest id of its class.

    Rows link when the fingerprints of their shingles of `size` words differ in at most `limit` bits (1 or more), and classes
    are connected by links. A text with fewer words is one shingle. Null texts and texts without words have
    fingerprint zero and link like any other. Repeated rows are all returned; rows without an id take part but
    never name a class. Other columns are ignored.
    """
    printed = F.pandas_udf(lambda texts: pd.Series([simhash(t, size) for t in texts], dtype="int64"), "long")
    rows = stored(docs.select(F.col(key).alias("doc_id"), printed(text).alias("print")))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = components(close_links(prints.select("print"), limit)).withColumnRenamed("id", "print")
    rooted = stored(prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = stored(rooted.join(names, "root").select("print", "component_id"))
    return rows.join(small_side(named), "print").select("doc_id", "print", "component_id")


def fingerprinted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint of four-word shingles and its class at four or fewer differing bits."""
    classes = fingerprint_classes(read_table(spark, base_dir, "documents"), size=4, limit=4)
    return classes.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
