"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.stored import stored


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest of itself and its neighbours; combined before the shuffle."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))


def _settled(edges: DataFrame) -> bool:
    """Whether every edge leads from a node with no other edge to its component's smallest node."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
    return nodes.where("up > 1 OR (up = 1 AND least = 0)").isEmpty()


def connected_components(edges: DataFrame, left: str = "u", right: str = "v") -> DataFrame:
    """One row per node that has an edge: ``node`` and ``component``, its component's smallest node.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then so do the node and its smaller ones.  The
    rounds grow with the logarithm of the longest path.  Only edges move; each
    round's edges are written to the shared folder.  Nulls and loops are left
    out; no edges give no rows.
    """
    pairs = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    now = stored(pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    while not _settled(now):
        both = now.unionByName(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_smallest_neighbour(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.max("v").alias("most"))
        # Only nodes with several smaller neighbours have any to move.
        small = large.join(least.where("m < most"), "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
    roots = now.select(F.col("v").alias("node")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
