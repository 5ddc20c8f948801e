"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

1. Equal texts are joined first; one of each goes on.
2. Two similar sets share many of their lowest shingle hashes. Documents whose lowest hashes are mostly
   unique in the corpus can have no partner and leave.
3. The rest are compared in one global shingle order, rarest first: similar sets share a shingle near the
   front, so common passages connect nobody. That leaves families of documents that may be similar.
4. Within blocks of a family the order is cut into fragments (vertical partitioning). Overlaps are
   counted fragment by fragment and summed per pair; only links that connect something new are returned.

No similar pair is lost: steps 2 and 3 leave out only pairs that cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.components import components
from rentgrid.llm.frames import small_side, stored
from rentgrid.llm.shingles import shingle_sets
from rentgrid.sources.tables import read_table

_BLOCK = 512
_FRAGMENT = 2048
_TEXTS_AT_ONCE = 500


def _spare(n: int, percent: int) -> int:
    """How many of n shingles a similar document may lack."""
    return n - -(-percent * n // 100)


def _common(n: int) -> int:
    """How many of the lowest hashes similar sets of n shingles are asked to share."""
    return max(1, n // 8)


def _sets(texts: DataFrame, size: int, columns: str, row) -> DataFrame:
    """One row per text with `id` and what `row` derives from its sorted shingle hashes."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["id", *[part.split()[0] for part in columns.split(", ")]]
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_AT_ONCE):
                part = batch.iloc[start : start + _TEXTS_AT_ONCE]
                found = shingle_sets(part["text"].tolist(), size)
                yield pd.DataFrame([(doc, *row(own)) for doc, own in zip(part["id"], found)], columns=names)

    return texts.mapInPandas(build, f"id long, {columns}")


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Complete groups of rows that arrive sorted by `keys`."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        for _, rows in batch.groupby(keys, sort=False):
            if held and tuple(held[0][keys].iloc[0]) != tuple(rows[keys].iloc[0]):
                yield pd.concat(held)
                held = []
            held.append(rows)
    if held:
        yield pd.concat(held)


def linked(shingles: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets reach the similarity, from overlaps summed over fragments of the shingle order."""
    columns = np.unique(np.concatenate(shingles), return_inverse=True)[1]
    docs = np.repeat(np.arange(len(shingles)), [len(s) for s in shingles])
    order = np.argsort(columns, kind="stable")
    columns, docs = columns[order], docs[order]
    overlap = np.zeros((len(shingles), len(shingles)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, _FRAGMENT):
        low, high = np.searchsorted(columns, [start, start + _FRAGMENT])
        held = np.zeros((len(shingles), int(columns[high - 1]) - start + 1), np.float32)
        held[docs[low:high], columns[low:high] - start] = 1
        overlap += held @ held.T
    common = overlap.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def spanning_links(links: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect the same rows as a symmetric link matrix, one fewer than each group has rows."""
    found, open_rows = [], np.ones(len(links), bool)
    for first in range(len(links)):
        todo = [first] if open_rows[first] else []
        open_rows[first] = False
        while todo:
            near = np.flatnonzero(links[todo.pop()] & open_rows)
            open_rows[near] = False
            found += [(first, int(row)) for row in near]
            todo += near.tolist()
    return found


def similar_links(texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Shingle counts (`id`, `n`) of distinct texts, and links (`a`, `b`) that connect all similar ones."""
    lowest = stored(_sets(texts, size, "n long, lowest array<long>", lambda own: (
        len(own), own[: _spare(len(own), percent) + _common(len(own))].view(np.int64) if len(own) else [])))
    shared = (lowest.select("id", "n", F.explode("lowest").alias("shingle"))
              .withColumn("holders", F.count("*").over(Window.partitionBy("shingle"))).filter("holders > 1"))
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("n") * percent / 100) / 8))
    possible = stored(shared.groupBy("id", "n").count().filter(F.col("count") >= least).select("id"))

    full = _sets(texts.join(small_side(possible), "id", "left_semi"), size, "n long, shingles array<long>",
                 lambda own: (len(own), own.view(np.int64)))
    held = (full.select("id", "n", F.explode("shingles").alias("shingle"))
            .withColumn("holders", F.count("*").over(Window.partitionBy("shingle"))).filter("holders > 1"))
    front = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("shingles"))
    ordered = (held.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("rows"))
               .select("id", "n", F.col("rows.shingle").alias("shingles")).withColumn("front", front.cast("int")))
    ordered = stored(ordered.filter("front > 0"))

    fronts = ordered.select("id", F.explode(F.slice("shingles", 1, F.col("front"))).alias("shingle"))
    met = fronts.select("id", F.min("id").over(Window.partitionBy("shingle")).alias("other")).filter("id <> other")
    families = components(met.select(F.col("id").alias("a"), F.col("other").alias("b")))
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / _BLOCK).alias("blocks"))
    placed = (ordered.join(families, "id").join(blocks, "root")
              .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .select("root", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "id", "n", "shingles"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, ["root", "i", "j"]):
            ids = rows["id"].to_numpy()
            found = spanning_links(linked(list(rows["shingles"]), rows["n"].to_numpy(), percent))
            if found:
                yield pd.DataFrame(ids[np.array(found)], columns=["a", "b"])

    keys = ["root", "i", "j"]
    links = placed.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long")
    return lowest.select("id", "n"), links


def near_copy_classes(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, number of distinct shingles, and class: the smallest id it is linked with.

    Documents link when their shingle sets overlap in at least `percent` of their union; classes are
    connected by links. Null and empty texts have no shingles and are alone in their class. Ids are
    integers; rows that share an id are one document, rows without an id are left out.
    """
    texts = docs.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"),
                                                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    digests = stored(texts.select("id", F.sha2("text", 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    copied = stored(first.filter("first < last").select("digest", "first"))
    members = digests.join(small_side(copied, 300_000), "digest", "left").select("id", F.coalesce("first", "id").alias("first"))
    members = stored(members.groupBy("id").agg(F.min("first").alias("first")))
    later = stored(members.filter("id <> first").select("id"))
    sizes, links = similar_links(texts.join(small_side(later), "id", "left_anti"), size, percent)
    classes = stored(components(links))
    # Stored, so that the join below reads plain shuffles and Spark can split a text with very many copies.
    sized = stored(sizes.groupBy("id").agg(F.max("n").alias("n")).join(classes, "id", "left"))
    return (members.join(sized.withColumnRenamed("id", "first"), "first")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when(F.col("n") == 0, F.col("id")).otherwise(F.coalesce("root", "first")).alias("component_id")))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of documents whose four-word shingles overlap in at least 85 percent."""
    return near_copy_classes(read_table(spark, base_dir, "documents"), size=4, percent=85)
