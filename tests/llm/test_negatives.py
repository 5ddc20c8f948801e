"""Hard negatives against scoring every pair, on generated embeddings and on odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from rentgrid.llm import negatives

ODD_ROWS = [
    (0, [0.5, 0.25, -0.5], 1), (100, [0.5, 0.5, 0.5], 2), (200, [], 1), (7, [0.5, 0.25, -0.5], 1), (8, None, 1), (9, [0.1, None, 0.2], 1),
    (10, [float("nan"), 0.0, 0.0], 1), (11, [float("inf"), 0.0, 0.0], 2), (12, [0.5, 0.25], 1), (13, [0.5, 0.25, -0.5], 2),
    (14, [0.4, 0.25, -0.5], 3), (15, [0.4, 0.25, -0.5], 3), (16, [0.5, 0.25, -0.5], None), (17, [0.0, 0.0, 0.0], 1), (300, [1.0, 1.0, 1.0], None),
]


def wanted(rows):
    kept = {}
    for vec_id, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            kept[vec_id] = ((label + 1) % 10 if vec_id % 7 == 0 else label, [math.floor(256 * float(x)) for x in vector])
    found = set()
    for anchor, (label, vector) in kept.items():
        if anchor % 100 == 0:
            scores = sorted((-sum(x * y for x, y in zip(vector, other)), vec_id) for vec_id, (_, other) in kept.items() if vec_id != anchor)
            for positive_score, positive in [row for row in scores if kept[row[1]][0] == label][:5]:
                low, high = -80 * positive_score, -100 * positive_score
                held = [(s, i) for s, i in scores if kept[i][0] != label and low <= -100 * s <= high]
                found |= {(anchor, positive, rank + 1, i, -positive_score, -s) for rank, (s, i) in enumerate(held[:5])}
    return found


@pytest.mark.parametrize("case", ["small", "odd", "made", "repeated", "copies", "empty"])
def test_hard_negatives(spark, request, tmp_path, case):
    if case in ("small", "odd"):
        folder = request.getfixturevalue(f"{case}_dir")
    else:
        folder = str(tmp_path)
        rows = {"made": ODD_ROWS, "repeated": ODD_ROWS * 2, "empty": [],
                "copies": [(i, [0.5, -0.25], i % 3) for i in range(700)]}[case]
        frame = spark.createDataFrame([(*row, "x", 1.0) for row in rows], "vec_id long, embedding array<float>, label int, id string, score double")
        frame.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    table = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    found = [tuple(row) for row in negatives.embedding_negatives(spark, folder).collect()]
    assert len(found) == len(set(found))
    assert set(found) == wanted(table)


def test_bounds_hold_every_inner_product():
    vectors = np.random.default_rng(5).integers(-256, 256, (60, 21))
    for segments in (1, 4, 8, 32):
        means, deviations = negatives.summary(vectors, segments)
        middle, spread = means @ means.T, deviations @ deviations.T
        exact = vectors @ vectors.T
        assert (np.abs(exact - middle) <= spread + 1e-6).all()


def test_no_rows_are_lost_over_several_partitions(spark, small_dir):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small tables would else meet in one partition
    try:
        found = {tuple(row) for row in negatives.embedding_negatives(spark, small_dir).collect()}
    finally:
        spark.conf.set(setting, before)
    assert found == wanted(spark.read.parquet(f"{small_dir}/embeddings.parquet").select("vec_id", "embedding", "label").collect())
