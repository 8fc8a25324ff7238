"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.common import stored


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Links each node's neighbours to the least of them and the node itself:
    the larger neighbours, or the smaller ones together with the node."""
    if larger:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = edges.where("b > a") if larger else edges
    moved = linked.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node it can reach, for every node
    with an edge to another.  ``edges`` has the columns ``a`` and ``b``.

    Each round turns the graph into flatter stars without changing what is
    connected, and writes them to the shared folder; the number of rounds grows
    with the logarithm of the longest chain.  It ends when every node has one
    edge and leads to a node that leads nowhere.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        edges = stored(_towards_least(_towards_least(edges, larger=True), larger=False), "component-edges")
        count, nodes = edges.agg(F.count(F.lit(1)), F.count_distinct("a")).first()
        leading = edges.select(F.col("a").alias("node"))
        if count == nodes and edges.join(leading, F.col("b") == F.col("node"), "left_semi").isEmpty():
            break
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return members.union(roots)
