"""Connected components of a large graph, as alternating joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.session import materialize


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Add each node's ``least`` to its edges.

    The node is compared within a struct, so the minima do not stay where they were grouped.
    Spark then deals out both sides for this join alone and can split a node with very many edges.
    """
    by_node = least.select(F.struct("a").alias("node"), "least")
    return edges.withColumn("node", F.struct("a")).join(by_node, "node").drop("node")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns ``a`` and ``b``); the root is the component's smallest node.

    Each round hangs the larger neighbours of every node under its smallest one, then the
    smaller neighbours too, until only stars are left. The number of rounds grows with the
    logarithm of the number of nodes. Neighbours are reduced to a minimum, never collected.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = _with_least(both, least).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = _with_least(larger, least).select(
            F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b")
        )
        linked = materialize(smaller.distinct())
        if linked.count() == edges.count() and linked.join(edges, ["a", "b"], "left_anti").isEmpty():
            break
        edges = linked
    roots = linked.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return linked.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
