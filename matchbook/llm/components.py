"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchbook.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of ``edges(a, b)`` with the smallest node it can reach.

    Returns ``node, component`` for nodes that have an edge to another node.  Each round
    hangs larger neighbours, then smaller ones, on the smallest neighbour, until all
    edges point at a component's smallest node.  Edges never grow in number, a node's
    neighbours are only ever aggregated or joined, and each round is checkpointed.
    """
    stars = cut_lineage(_distinct_edges(edges.select("a", "b").where("a <> b")))
    mark = _mark(stars)
    while mark[0]:
        stars = cut_lineage(_hang_smaller(_hang_larger(stars)))
        new = _mark(stars)
        if new == mark:
            break
        mark = new
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger node to the smaller."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(edges: DataFrame) -> tuple:
    """A count and a checksum that tell whether a round changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Join every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """Join a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (moved.where("a <> b")
            .unionByName(least.select("a", F.col("least").alias("b"))).distinct())
