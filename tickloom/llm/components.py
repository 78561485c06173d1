"""Connected components of an undirected graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import saved


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")) \
        .select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its
    smallest node.

    Alternates large-star and small-star steps until the edges no longer change.
    The edges never grow in number, and each step is two joins on node ids, so
    neither a large component nor a node of many links meets in one task. Loops,
    repeated edges and null ends are ignored; an empty table gives no rows.
    """
    current = saved(
        edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(), "edges")
    digest = None
    while True:
        now = current.agg(F.count(F.lit(1)), F.sum(F.hash("u", "v").cast("long"))).first()
        if now == digest:
            break
        digest = now
        current = saved(_small_star(_large_star(current).distinct()).distinct(), "edges")
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
