"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hivewatch.llm.columns import cut


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the node's smallest one."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return both.where("b > a").join(least, "a").select(
        F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return (down.join(least, "a").where("b <> least").select("b", "least")
            .union(least.select("a", "least")).toDF("a", "b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node of ``edges`` (a, b).

    Alternately links larger and smaller neighbours to the smallest one until all edges end at
    roots, which takes about as many rounds as the logarithm of the longest path.  No node's
    neighbours ever meet in one place.
    """
    edges = cut(edges.toDF("a", "b").where("a <> b"))
    last = None
    while True:
        edges = cut(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select("b", "b").distinct())
