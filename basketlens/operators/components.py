"""Connected components of a graph given as an edge table, by randomised contraction.

In each pass every node joins the neighbour that comes first in a fresh pseudo-random order, and
the edges are carried over to the joined nodes. A pass is expected to remove a fixed share of the
nodes whatever the shape of the graph, so long chains take few passes too. Nodes are aggregated
before they are shuffled, and each pass ends in a table in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.session import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row (node, component) for every node with an edge to another node.

    ``component`` is one of the component's own nodes. Repeated edges, both directions and edges
    from a node to itself are allowed; edges with a null end are ignored.
    """
    left = stored(_tidy(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))), "edges")
    members = None
    turn = 0
    while not left.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(turn), node).alias("rank"), node.alias("node"))
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(order(F.col("b"))).alias("near"))
                       .select("node", F.least("near", order(F.col("node")))["node"].alias("next")), "joined-nodes")
        members = first if members is None else stored(
            members.join(first.select(F.col("node").alias("next"), F.col("next").alias("later")), "next", "left")
            .select("node", F.coalesce("later", "next").alias("next")), "members")
        left = stored(_tidy(
            left.join(first.select(F.col("node").alias("a"), F.col("next").alias("na")), "a")
            .join(first.select(F.col("node").alias("b"), F.col("next").alias("nb")), "b")
            .select(F.col("na").alias("a"), F.col("nb").alias("b"))), "edges")
        turn += 1
    if members is None:
        members = left.select(F.col("a").alias("node"), F.col("b").alias("next"))
    return members.withColumnRenamed("next", "component")


def _tidy(edges: DataFrame) -> DataFrame:
    return (edges.filter(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
