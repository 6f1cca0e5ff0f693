"""Connected components of an edge list, by alternating large-star and
small-star steps (Kiveris et al., "Connected Components in MapReduce and
Beyond", SoCC 2014).

Each step is a group-by plus a join, so a node of very high degree is an
aggregation key (combined map-side), never a list held by one task. The
number of rounds grows with log(n)^2 in the worst case, not with the
diameter. Every round's edges are checkpointed to the session's checkpoint
folder, which cuts the lineage and lets a lost executor recompute only the
current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    both = _both_directions(edges)
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter(F.col("v") > F.col("u")).join(mins, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and every smaller neighbour of u to the smallest of them."""
    directed = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter(F.col("u") != F.col("v"))
    mins = directed.groupBy("u").agg(F.min("v").alias("m"))
    to_min = directed.join(mins, ["u"]).select(F.col("v").alias("u"), F.col("m").alias("v"))
    self_link = mins.select("u", F.col("m").alias("v"))
    return to_min.unionByName(self_link).filter(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; the component is its smallest node.

    Node values must be comparable and non-NULL. Self-loops are allowed.
    """
    nodes = _both_directions(edges).select(F.col("u").alias("node")).distinct()
    current = edges.select("u", "v").filter(F.col("u") != F.col("v")).distinct().checkpoint()
    size = current.count()
    while True:
        nxt = _small_star(_large_star(current)).checkpoint()
        before, size = size, nxt.count()
        # Edges are distinct, so equal numbers and no new edge mean that nothing changed.
        same = size == before and nxt.join(current, ["u", "v"], "left_anti").isEmpty()
        current = nxt
        if same:
            break
    # After convergence every non-minimal node points at its component's minimum.
    labels = current.groupBy("u").agg(F.min("v").alias("component"))
    return nodes.join(labels, nodes["node"] == labels["u"], "left").select(
        "node", F.coalesce(F.least(F.col("component"), F.col("node")), F.col("node")).alias("component")
    )
