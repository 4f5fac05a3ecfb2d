"""Connected components of an edge table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexlab.llm.rows import saved


def _linked_to_least(edges: DataFrame) -> DataFrame:
    """Per node ``u`` of ``(u, v)``: the least of itself and its neighbours, as ``m``."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's least neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (both.where("v > u").join(_linked_to_least(both), "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them (here ``v < u``)."""
    least = _linked_to_least(edges)
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``(u, v)`` links between integers.

    ``component`` is the least node reachable.  Repeated links, both directions
    and loops are allowed; a node that has only a loop, or a null end, is not
    listed.  Every step joins and aggregates the links, so a node with very many
    neighbours is pre-aggregated, and each step is checkpointed.
    """
    links = saved(edges.where("u <> v").select(F.greatest("u", "v").alias("u"),
                                              F.least("u", "v").alias("v")).distinct())
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        if now[0] == 0:
            break
        links = saved(_small_star(_large_star(links)))
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.union(links.select("v", "v").distinct())
