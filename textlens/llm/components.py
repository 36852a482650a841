"""Connected components of an edge table, without collecting edges or groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlens.session import materialize


def _star(edges: DataFrame, *, small: bool) -> DataFrame:
    """One star step: point neighbours of a node at the least node near it.

    The large step re-hangs the neighbours above a node, the small step those
    below it and the node itself. Both keep components as they are.
    """
    if small:
        near = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        near = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select("b", "a"))
    least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = near.join(least, "u")
    if small:
        out = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select(F.col("u"), F.col("m")))
    else:
        out = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of the edges `(a, b)`: the least node reachable.

    Alternates large-star and small-star steps until the edges stop changing;
    each round is checkpointed, so a lost executor repeats one round at most.
    Nodes without an edge to another node are left out.
    """
    stars = materialize(edges.where("a <> b").select("a", "b").distinct())
    mark = None
    while True:
        count, total = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if (count, total) == mark or not count:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct()
            )
        mark = (count, total)
        stars = materialize(_star(_star(stars, small=False), small=True))
