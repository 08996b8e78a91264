"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortclimate.llm.storage import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of an edge table (a, b); a component is its least node.

    Each round links all larger neighbours of a node to its least neighbour, and
    then all smaller ones, until every node points at its component. Neighbours
    are only reduced to a minimum, never gathered, and the number of rounds grows
    with the logarithm of the longest path. Null nodes are ignored.
    """
    edges = written(edges.select("a", "b").where("a <> b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = written(_relinked(both, F.col("b") > F.col("a")))
        edges = written(_relinked(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                                  F.lit(True)))
        # The edges have settled when their number and contents stay the same.
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(roots.select(F.col("b").alias("node"), F.col("b").alias("component"))))


def _relinked(edges: DataFrame, chosen) -> DataFrame:
    """Point the chosen neighbours of each node, and the node, at its least neighbour."""
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (edges.where(chosen).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))
            .where("a <> b").distinct())
