"""Shared operators on small hand-made frames: ties, NULLs and exact values."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentgrid.operators.aggregates import exact_percentiles, pearson
from rentgrid.operators.relational import dedupe_latest, in_either, share_of_total, top_k


def test_dedupe_latest_orders_nulls_last_and_is_total(spark):
    df = spark.createDataFrame([(1, None, "b"), (1, 5, "a"), (1, 5, "c"), (2, None, "z"), (2, None, "y")],
                               "k int, d int, v string")
    got = {r.k: (r.d, r.v, r.n) for r in dedupe_latest(df, ["k"], ["d"], extra=[F.count(F.lit(1)).alias("n")]).collect()}
    assert got == {1: (5, "c", 3), 2: (None, "z", 2)}


def test_in_either_matches_once_and_never_on_null(spark):
    facts = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "s string")
    first = spark.createDataFrame([("a",), ("b",), (None,)], "s string")
    second = spark.createDataFrame([("b",)], "s string")
    assert sorted(r.s for r in in_either(facts, "s", first, second).collect()) == ["a", "b"]


def test_share_and_top_k(spark):
    df = spark.createDataFrame([("x", 1), ("x", 3), ("y", 4)], "g string, n long")
    shares = sorted(tuple(r) for r in df.select("g", "n", share_of_total("n", ["g"]).alias("s")).collect())
    assert shares == [("x", 1, 25.0), ("x", 3, 75.0), ("y", 4, 100.0)]
    assert [r.n for r in top_k(df, [F.col("n").desc()], 2).collect()] == [4, 3]


def test_exact_percentiles_interpolate_and_ignore_nulls(spark):
    df = spark.createDataFrame([("a", v) for v in [1.0, 2.0, 2.0, 10.0, None]] + [(None, 7.0)], "g string, v double")
    got = {r.g: (r.p50, r.p25, r.n_values) for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p25": 0.25}).collect()}
    assert got == {"a": (2.0, 1.75, 4), None: (7.0, 7.0, 1)}


def test_pearson_is_null_for_a_constant_side(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, y double")
    assert df.agg(pearson(F.col("y"), F.col("x"))).first()[0] is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0)], "x double, y double")
    assert abs(df2.agg(pearson(F.col("y"), F.col("x"))).first()[0] - df2.stat.corr("x", "y")) < 1e-12
