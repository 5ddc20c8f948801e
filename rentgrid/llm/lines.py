"""Removal of lines that several documents share, keeping each in the first document that holds it.

Two Bloom filters find the suspects: one holds the hashes of lines seen once, the other those seen
again. Each task fills its own pair and the pairs merge into one (what is in two "once" filters has
been seen twice), so only lines that the second filter reports are shuffled, to be confirmed exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentgrid.llm.frames import small_side, stored
from rentgrid.sources.tables import read_table

_PROBES = 4
_SEGMENT_BYTES = 1 << 17
_SPACES = b" \t\n\x0b\x0c\r"


def line_keys(text: str | None, min_chars: int) -> list[bytes | None]:
    """Each line's key: stripped of outer white space, A-Z lower-cased; None if it is too short to count."""
    keys = [line.strip(_SPACES) for line in (text or "").encode().lower().split(b"\n")]
    return [key if len(key) >= min_chars and len(key.decode()) >= min_chars else None for key in keys]


def _positions(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The filter bits of each hash, one row per probe."""
    step = (hashes >> np.uint64(32)) | np.uint64(1)
    return np.stack([(hashes + np.uint64(i) * step * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(bits)
                     for i in range(_PROBES)]).astype(np.int64)


def _hashes(texts: pd.Series, min_chars: int) -> np.ndarray:
    """One hash per document and distinct line."""
    return np.array([xxhash.xxh3_64_intdigest(key) for text in texts
                     for key in {*line_keys(text, min_chars)} - {None}], np.uint64)


def _set(packed: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(packed, at.ravel() >> 3, (1 << (at.ravel() & 7)).astype(np.uint8))


def _has(packed: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether all probes of each hash are set."""
    return ((packed[at >> 3] >> (at & 7).astype(np.uint8)) & 1).all(axis=0)


def seen_twice(texts: DataFrame, bits: int, min_chars: int) -> np.ndarray:
    """The merged filter of lines that occur in two documents or more, as packed bits."""
    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            hashes, counts = np.unique(_hashes(batch["text"], min_chars), return_counts=True)
            at = _positions(hashes, bits)
            _set(twice, at[:, (counts > 1) | _has(once, at)])
            _set(once, at)
        for segment in np.unique(np.flatnonzero(once) // _SEGMENT_BYTES):
            part = slice(segment * _SEGMENT_BYTES, (segment + 1) * _SEGMENT_BYTES)
            yield pd.DataFrame({"segment": [segment], "once": [zlib.compress(once[part].tobytes(), 1)],
                                "twice": [zlib.compress(twice[part].tobytes(), 1)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for segment, *pair in zip(batch["segment"], batch["once"], batch["twice"]):
                once, twice = (np.frombuffer(zlib.decompress(data), np.uint8) for data in pair)
                if segment in merged:
                    before, again = merged[segment]
                    once, twice = once | before, twice | again | (once & before)
                merged[segment] = once, twice
        for segment, (_, twice) in merged.items():
            yield pd.DataFrame({"segment": [segment], "twice": [zlib.compress(twice.tobytes(), 1)]})

    parts = texts.mapInPandas(fill, "segment long, once binary, twice binary").repartition("segment")
    result = np.zeros(bits // 8, np.uint8)
    for row in parts.mapInPandas(merge, "segment long, twice binary").collect():
        flags = np.frombuffer(zlib.decompress(row.twice), np.uint8)
        result[row.segment * _SEGMENT_BYTES : row.segment * _SEGMENT_BYTES + len(flags)] = flags
    return result


def filter_bits(documents: int) -> int:
    """Filter size for a corpus: 128 bits a document, between 1 and 64 MB in all.

    Beyond the upper bound more lines are suspected, which costs shuffling but changes no result.
    """
    return min(1 << 29, max(1 << 23, 1 << (128 * documents).bit_length()))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_chars: int = 10,
                        report: str | None = "line_report") -> DataFrame:
    """The documents without lines that an earlier document holds, plus a `report` column unless that is None.

    Lines compare by their text without outer white space and with A-Z in lower case; those under
    `min_chars` characters always stay. The report has `n_lines` before and `n_dropped`, and takes the place
    of a column of the same name; other columns come back as they are. Null texts
    count as one empty line and come back as they are. Rows that share an id are one document, whose
    own repetitions stay; rows without an id lose nothing and take nothing from others.
    """
    texts = docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    bits = filter_bits(docs.count())
    shared = docs.sparkSession.sparkContext.broadcast(seen_twice(texts.select("text"), bits, min_chars))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = shared.value
        for batch in batches:
            ids, keys = [], []
            for doc, body in zip(batch["id"], batch["text"]):
                own = list({*line_keys(body, min_chars)} - {None})
                at = _positions(np.array([xxhash.xxh3_64_intdigest(line) for line in own], np.uint64), bits)
                hit = _has(packed, at)
                keys += [blake2b(own[i], digest_size=16).digest() for i in np.flatnonzero(hit)]
                ids += [doc] * int(hit.sum())
            yield pd.DataFrame({"id": pd.Series(ids, dtype=batch["id"].dtype), "line": keys})

    id_type = texts.schema["id"].dataType.simpleString()
    pairs = stored(texts.mapInPandas(suspects, f"id {id_type}, line binary"))
    repeated = stored(pairs.groupBy("line").agg(F.min("id").alias("first"), F.max("id").alias("last"))
                      .filter("first < last").select("line", "first"))
    dropped = stored(pairs.join(small_side(repeated), "line").filter("id > first")
                     .groupBy("id").agg(F.collect_set("line").alias("lines")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def without(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
        rows = []
        for body, gone in zip(texts, lines):
            if gone is None or not len(gone):
                rows.append((body, (body or "").count("\n") + 1, 0))
                continue
            gone = {bytes(line) for line in gone}
            keys = line_keys(body, min_chars)
            kept = [line for line, own in zip((body or "").split("\n"), keys)
                    if own is None or blake2b(own, digest_size=16).digest() not in gone]
            rows.append(("\n".join(kept), len(keys), len(keys) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    # Other columns travel in one struct, so that their names clash with nothing.
    others = F.struct(*[docs[name].alias(name) for name in docs.columns if name != text]).alias("others")
    joined = docs.select(docs[key].alias("id"), docs[text].alias("text"), others).join(dropped, "id", "left")
    found = joined.select("others", without("text", "lines").alias("found"))
    columns = [F.col("found.text").alias(text) if name == text else F.col("others")[name].alias(name)
               for name in docs.columns if name != report]
    return found.select(*columns, *([F.struct("found.n_lines", "found.n_dropped").alias(report)] if report else []))


def shared_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line counts before and after removing lines that earlier documents hold, with a digest of what stays."""
    cleaned = drop_repeated_lines(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "line_report.n_lines", "line_report.n_dropped",
                          F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
