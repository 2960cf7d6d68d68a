"""Connected components of an edge list, using hooking and pointer jumping (Liu and Tarjan, 2019)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercraft.llm.frames import skew_aware_lookup
from tiercraft.storage import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``parent``, the smallest id in its component.

    The root (smallest id) of each component has no output row. Each iteration halves path lengths and is
    materialized, so neither the query plan nor recomputation after executor loss grows with the iteration count.
    """
    edges = scratch.store(_orient_edges(input_edges, *map(F.col, input_edges.columns)))
    while True:
        nodes = scratch.store(_aggregate_neighbours(edges))
        if not nodes.where("parents > 1 OR parents = 1 AND children > 0").count():
            scratch.release(nodes)
            return edges
        node_stats = nodes.selectExpr("id AS node", "lowest AS node_lowest", "parents")
        parent_stats = nodes.selectExpr(
            "id AS parent", "lowest AS parent_lowest", "children"
        )
        joined = skew_aware_lookup(
            skew_aware_lookup(edges, node_stats, "node", "parents"),
            parent_stats,
            "parent",
            "children",
        )
        # Pointer-jump the edge to a node's smallest neighbour, and reattach its other edges to that neighbour.
        source = F.expr("IF(parent = node_lowest, node, node_lowest)")
        prev_edges = edges
        edges = scratch.store(_orient_edges(joined, source, F.col("parent_lowest")))
        scratch.release(prev_edges, nodes)


def _orient_edges(input_edges: DataFrame, source: Column, target: Column) -> DataFrame:
    edges = input_edges.select(
        F.greatest(source, target).alias("node"),
        F.least(source, target).alias("parent"),
    )
    return edges.where("node != parent").distinct()


def _aggregate_neighbours(edges: DataFrame) -> DataFrame:
    endpoints = edges.select("parent", F.explode(F.array("node", "parent")).alias("id"))
    is_child = F.col("id") != F.col("parent")
    counts = F.count_if(is_child).alias("parents"), F.count_if(~is_child).alias(
        "children"
    )
    return endpoints.groupBy("id").agg(F.min("parent").alias("lowest"), *counts)
