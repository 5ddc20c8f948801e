"""Hard negatives for contrastive training, found with segment summaries.

Each vector is cut into segments, and each segment's mean and deviation are kept. The inner product of two
vectors then lies within the sum of their means' products plus or minus their deviations' products. For one
anchor, few coarse segments are tried first and finer ones only on rows that may still enter its best list;
what is left is scored exactly.

Anchors and rows are dealt into blocks of bounded size, and every pair of blocks is one small group of work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentgrid.llm.frames import stored
from rentgrid.sources.tables import read_table

_BLOCK = 65_536
_FIRST_ROWS = 256
SEGMENTS = (8, 32)
"""Numbers of segments of each refinement."""


def matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Integer vectors as rows, shorter ones filled up with zeros."""
    if len({*map(len, vectors), width or len(vectors.iloc[0])}) == 1:
        return np.stack(vectors.to_numpy())
    columns = [np.fromiter(column, np.int64, len(vectors)) for column in zip_longest(*vectors, fillvalue=0)]
    columns += [np.zeros(len(vectors), np.int64)] * (width - len(columns))
    return np.stack(columns, axis=1) if columns else np.zeros((len(vectors), 0), np.int64)


def summary(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Each segment's mean and deviation, scaled so that their products add up to inner products."""
    means, deviations = [], []
    for part in np.array_split(vectors.astype(float), min(segments, max(1, vectors.shape[1])), axis=1):
        mean = part.mean(axis=1) if part.shape[1] else np.zeros(len(part))
        means.append(mean * np.sqrt(part.shape[1]))
        deviations.append(np.sqrt(((part - mean[:, None]) ** 2).sum(axis=1)))
    return np.stack(means, axis=1), np.stack(deviations, axis=1)


@dataclass
class Rows:
    """One block of rows with their summaries."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        self.levels = [summary(self.vectors, segments) for segments in SEGMENTS]
        self.norms = np.sqrt((self.vectors.astype(float) ** 2).sum(axis=1))

    def scores(self, rows: np.ndarray, anchors: Rows, anchor: int, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
        """Those of `rows` whose exact score with the anchor lies from low to high, and the scores."""
        for (means, deviations), (own_means, own_deviations) in zip(self.levels, anchors.levels):
            middle, spread = means[rows] @ own_means[anchor], deviations[rows] @ own_deviations[anchor]
            spread += 1e-9 * (1 + self.norms[rows] * anchors.norms[anchor])  # rounding of the sums
            rows = rows[(middle + spread >= low) & (middle - spread <= high)]
        scores = self.vectors[rows] @ anchors.vectors[anchor]
        held = (scores >= low) & (scores <= high)
        return rows[held], scores[held]


def best(ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The highest scores, ties by smaller id; an id that occurs several times counts once."""
    order = np.lexsort((ids, -scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])][:count]
    return ids[order], scores[order]


def _best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int, window: Callable[[int], tuple[float, float]]) -> DataFrame:
    """For every anchor and each of its `targets` (id, score), the `count` best rows within the target's window.

    Both tables have `id`, `label` and `vector`. Returns `anchor`, `target`, `target_score`, and each row's `id`, `score` and `rank`.
    """
    spark = rows.sparkSession
    n_rows, n_anchors = rows.count(), anchors.count()
    row_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n_rows // _BLOCK))
    anchor_blocks = -(-n_anchors // _BLOCK) or 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both tables need block numbers of one type, or equal ones would hash to different partitions.
        return (table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(some: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(some) and len(block):
            width = max(max(map(len, some["vector"])), max(map(len, block["vector"])))
            own = Rows(some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["vector"], width))
            held = Rows(block["id"].to_numpy(), block["label"].to_numpy(), matrix(block["vector"], width))
            for i, targets in enumerate(some["targets"]):
                allowed = np.flatnonzero(((held.labels == own.labels[i]) == same_label) & (held.ids != own.ids[i]))
                for target in targets:
                    low, high = window(target["score"])
                    ids, scores = np.empty(0, np.int64), np.empty(0, np.int64)
                    # The first rows set the mark that the others have to reach.
                    for part in (allowed[:_FIRST_ROWS], allowed[_FIRST_ROWS:]):
                        rows, new = held.scores(part, own, i, max(low, scores[-1]) if len(ids) == count else low, high)
                        ids, scores = best(np.concatenate([ids, held.ids[rows]]), np.concatenate([scores, new]), count)
                    found.append(pd.DataFrame({"anchor": own.ids[i], "target": target["id"], "target_score": target["score"],
                                               "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({name: [] for name in ("anchor", "target", "target_score", "id", "score")}, dtype="int64")

    fields = "anchor long, target long, target_score long, id long, score long"
    blocks = ["anchor_block", "row_block"]
    found = (dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*blocks)
             .cogroup(dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*blocks))
             .applyInPandas(search, fields))
    found = found.groupBy("anchor", "target", "target_score", "id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80,
                   key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """For every anchor and each of its nearest rows of the same label, the nearest rows of other labels that
    score from `low_percent` percent of the positive's score up to that score.

    Vectors hold integers, and a score is their inner product, which must fit 64 bits; shorter vectors count as
    filled up with zeros. `anchors` is a condition on the rows; every row is searched. Higher scores come first, ties by
    smaller id. Rows with a null id, label or vector take no part. Repeated rows count once; if rows that share
    an id differ, each can be found and the smallest label and vector is the anchor. Other columns are ignored.
    """
    names = [F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")]
    rows = stored(vectors.select(*names, F.coalesce(anchors, F.lit(False)).alias("is_anchor")).dropna())
    chosen = stored(rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of"))
                    .select("id", "of.label", "of.vector"))
    rows = rows.select("id", "label", "vector")

    start = F.array(F.struct(F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")))
    near = stored(_best_rows(chosen.withColumn("targets", start), rows, True, positives, lambda _: (-np.inf, np.inf)))
    targets = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("targets"))
    found = _best_rows(stored(chosen.join(targets, "id")), rows, False, negatives, lambda score: (-(-low_percent * score // 100), score))
    return found.select(F.col("anchor").alias("anchor_id"), F.col("target").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), F.col("target_score").alias("positive_score"),
                        F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, from all embeddings in steps of 1/256.

    Every seventh row gets the next label first, so that some close rows of the same cluster carry another label.
    """
    rows = read_table(spark, base_dir, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    return hard_negatives(rows.filter(finite).select("vec_id", label.alias("label"), steps.alias("embedding")), F.col("vec_id") % 100 == 0)
