"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _towards_least(edges: DataFrame) -> DataFrame:
    """Joins every edge (a, b) with the least of a and its neighbours."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the (a, b) edges; a component is named by its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then itself and its smaller ones, to the least node it knows. The
    edges never grow in number and end as stars around the least nodes. Each round
    is checkpointed, so a lost executor costs one round at most.
    """
    # a > b on every edge
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        edges = _towards_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        moved = _towards_least(edges)
        edges = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).filter("a <> b")
        edges = edges.distinct().checkpoint()
