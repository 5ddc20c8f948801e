"""Packing of tokenised documents into fixed windows by non-negative least squares.

Lengths are rounded up to units and counted in a histogram. All combinations of up to three lengths
that fill a window exactly are enumerated, and non-negative least squares finds how often to use each
so that together they use up the histogram. The counts are rounded down and what is left over is packed
greedily. Only the histogram reaches the driver; documents find their place by their rank among those
of equal length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.frames import stored
from rentgrid.llm.tokens import encoder, tokenizer_file
from rentgrid.sources.tables import read_table

WINDOW_TOKENS = 2048
UNITS = 128
_RANK_GROUPS = 32
Recipe = tuple[tuple[int, ...], int]


def combinations(units: int) -> list[tuple[int, ...]]:
    """Up to three lengths, longest first, that sum to `units`."""
    found = [(units,)] + [(a, units - a) for a in range((units + 1) // 2, units)]
    for a in range(1, units - 1):
        found += [(a, b, units - a - b) for b in range(1, a + 1) if 1 <= units - a - b <= b]
    return found


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |matrix x - target|, by the active-set method."""
    x, active = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, np.abs(matrix.T @ target).max())
    for _ in range(3 * matrix.shape[0]):
        slope = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        if slope.max() <= tolerance:
            break
        active[slope.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            below = active & (trial <= 0)
            if not below.any():
                break
            x += (trial - x) * np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            active &= x > 1e-12
            x[~active] = 0
        x = trial
    return x


def plan_windows(histogram: np.ndarray) -> list[Recipe]:
    """Combinations of lengths with repeat counts that use every piece of the histogram once.

    `histogram[i]` counts the pieces of i units; the last entry is a full window.
    """
    units, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    recipes: list[Recipe] = [((units,), int(left[units]))]
    left[units] = 0
    options = combinations(units)[1:]
    matrix = np.zeros((units, len(options)))
    for column, lengths in enumerate(options):
        np.add.at(matrix, (np.array(lengths), column), 1)
    for column in np.argsort(-(repeats := non_negative_least_squares(matrix, left[:units].astype(float)))):
        count = min(int(repeats[column] + 1e-6), *(left[x] // options[column].count(x) for x in options[column]))
        if count > 0:
            recipes.append((options[column], int(count)))
            np.subtract.at(left, np.array(options[column]), count)
    while left.any():
        lengths, room, free = [], units, left.copy()
        while (fitting := np.flatnonzero(free[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            free[lengths[-1]] -= 1
            room -= lengths[-1]
        count = min(int(left[x]) // lengths.count(x) for x in lengths)
        recipes.append((tuple(lengths), count))
        np.subtract.at(left, np.array(lengths), count)
    return [recipe for recipe in recipes if recipe[1]]


def cut_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                  window: int = WINDOW_TOKENS) -> DataFrame:
    """Each document's token ids in pieces of at most one window, described by place and checksum.

    A document ends with the end id, so a null or empty text is one piece of one token.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc, ids in zip(batch["doc_id"], encode(batch["text"].tolist())):
                total = len(ids) // 4
                rows += [(doc, at, min(window, total - at), zlib.crc32(ids[4 * at : 4 * (at + window)]), total)
                         for at in range(0, total, window)]
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).mapInPandas(
        cut, f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long")


def pack_pieces(pieces: DataFrame, window: int = WINDOW_TOKENS, units: int = UNITS) -> DataFrame:
    """Add `sequence_id` and `offset` to a stored table of pieces (`doc_id`, `start`, `length`, ...)."""
    unit = window // units
    binned = pieces.withColumn("bin", F.ceil(F.col("length") / unit)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "start"), F.lit(_RANK_GROUPS)))
    counts = binned.groupBy("bin", "part").count().orderBy("bin", "part").collect()
    histogram, before = np.zeros(units + 1, np.int64), np.zeros((units + 1, _RANK_GROUPS), np.int64)
    for row in counts:
        before[row.bin, row.part] = histogram[row.bin]
        histogram[row.bin] += row["count"]

    slots, used, sequence = [], np.zeros(units + 1, np.int64), 0
    for lengths, count in plan_windows(histogram):
        for position, length in enumerate(lengths):
            slots.append((length, used[length], sequence, position))
            used[length] += count
        sequence += count
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    codes = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, position long")
    def place(bins: pd.Series, parts: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        bins = bins.to_numpy()
        code = (bins << 48) + before[bins, parts.to_numpy()] + ranks.to_numpy() - 1
        at = np.searchsorted(codes, code, side="right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + code - codes[at], "position": table[at, 3]})

    rank = F.row_number().over(Window.partitionBy("bin", "part").orderBy("doc_id", "start", "ids_crc32"))
    placed = binned.withColumn("rank", rank.cast("long")).withColumn("place", place("bin", "part", "rank"))
    earlier = Window.partitionBy("place.sequence_id").orderBy("place.position")
    return placed.select(*pieces.columns, F.col("place.sequence_id"),
                         (F.sum("length").over(earlier) - F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut all documents into pieces and place each piece in a sequence of at most one window."""
    return pack_pieces(stored(cut_documents(docs, tokenizer, key, text)))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
