"""Connected components of a graph that no single machine holds.

Large-star and small-star steps take turns: each hangs the neighbours of a
node on the least node among them. Both only ever compute a minimum per node
and join it back, so a node with millions of edges is aggregated before the
shuffle and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.shared import cut_lineage


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """``edges`` (a, b) with a > b, rewired."""
    if large:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = around.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                              F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.withColumnRenamed("least", "b"))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); the component is its least node.

    Null ends are left out; repeated edges and loops do no harm. Nodes
    without an edge to another node are not returned, nor are the least nodes
    themselves.
    """
    edges = cut_lineage(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a > b").distinct())
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        edges = cut_lineage(_star(_star(edges, large=True), large=False))
