"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """For links `a`, `b` between integer ids: each linked `id` with the smallest id it can reach as `root`.

    Every round points nodes at the smallest neighbour seen so far (first from above, then from below)
    until each component is a star around its smallest id. No component is held in one task.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # Every larger neighbour of a node is linked to the smallest id next to that node.
        wide = (edges.select(F.col("b").alias("a"), F.col("a").alias("v")).join(lowest, "a")
                .select(F.col("v").alias("a"), F.col("m").alias("b")).distinct())
        wide = stored(wide)
        # A node's smaller neighbours, and the node, are linked to the smallest of them.
        least = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        after = stored(narrow.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        if after.count() == edges.count() and not after.join(edges, ["a", "b"], "left_anti").head(1):
            return after.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
                after.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct())
        edges = after
