"""Connected components of a graph of integer nodes, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusflow.session import written_table


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``) but the smallest of each component.

    ``component`` is the smallest node that can be reached. Rounds go on until the edges stay the
    same, which takes a number of them that grows with the logarithm of the longest path. Each
    round is written out, so a lost executor repeats one round at most. Loops, repeated edges and
    edges with a null end are ignored.
    """
    edges = written_table(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                          .distinct(), "components")
    state = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = None
    while before != (before := state(edges)):
        edges = written_table(_small_star(_large_star(edges)), "components")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
