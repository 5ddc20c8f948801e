"""Exact deduplication of texts with counting quotient filters and byte verification.

Every task builds a quotient filter of its texts' 64-bit fingerprints: the high bits (quotient) say
which run a fingerprint belongs to, the low bits (remainder) are stored sorted within it, with a
count. Filters merge without loss by merging sorted remainders, one range of quotients at a time.
Only texts whose fingerprint has a count above one are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.frames import small_side, stored
from rentgrid.sources.tables import read_table

_QUOTIENT_BITS = 10
_REMAINDER_BITS = 64 - _QUOTIENT_BITS


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _counted(remainders: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct remainders with their summed counts."""
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    first = np.flatnonzero(np.diff(remainders, prepend=remainders[0] ^ np.uint64(1)) != 0)
    return remainders[first], np.add.reduceat(counts, first)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """The values of the long column `print` that occur more than once, by merged quotient filters."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.concatenate([np.empty(0, np.uint64), *[b["print"].to_numpy().view(np.uint64) for b in batches]])
        values, counts = np.unique(found, return_counts=True)
        quotients = (values >> np.uint64(_REMAINDER_BITS)).astype(np.int64)
        remainders = values & np.uint64((1 << _REMAINDER_BITS) - 1)
        for quotient, begin, count in zip(*np.unique(quotients, return_index=True, return_counts=True)):
            run = slice(begin, begin + count)
            yield pd.DataFrame({"quotient": [quotient], "remainders": [remainders[run].tobytes()],
                                "counts": [counts[run].astype(np.int64).tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        runs: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for quotient, rows in batch.groupby("quotient"):
                held = runs.get(quotient, (np.empty(0, np.uint64), np.empty(0, np.int64)))
                runs[quotient] = _counted(
                    np.concatenate([held[0], *[np.frombuffer(x, np.uint64) for x in rows["remainders"]]]),
                    np.concatenate([held[1], *[np.frombuffer(x, np.int64) for x in rows["counts"]]]))
        for quotient, (remainders, counts) in runs.items():
            values = remainders[counts > 1] | np.uint64(quotient << _REMAINDER_BITS)
            yield pd.DataFrame({"print": values.view(np.int64)})

    filters = prints.select("print").mapInPandas(build, "quotient long, remainders binary, counts binary")
    return filters.repartition("quotient").mapInPandas(merge, "print long")


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's id with the smallest id that has an equal text, and the number of such rows.

    Texts are equal when they match after white-space normalisation; null counts as empty. Rows
    without an id are counted, but never chosen to stay unless the whole group has none.
    """
    texts = docs.select(F.col(key).alias("doc_id"), normalised(F.col(text)).alias("text"))
    texts = texts.select("doc_id", "text", F.xxhash64("text").alias("print"))
    digests = stored(texts.select("doc_id", "print", F.sha2("text", 256).alias("text_sha256")))
    repeated = stored(repeated_fingerprints(digests))
    groups = stored(
        texts.join(small_side(repeated), "print", "left_semi")
        .groupBy("text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    return (digests.join(small_side(groups, 100_000), "text_sha256", "left")
            .select("doc_id", F.coalesce("keep_id", "doc_id").alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays."""
    groups = copy_groups(read_table(spark, base_dir, "documents"))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         "text_sha256")
