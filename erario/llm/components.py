"""Connected components by alternating star contractions, in a logarithmic number of shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.operators.joins import MAX_BROADCAST_ROWS, join_lookup
from erario.session import checkpoint_to_shared_dir


def _with_min_parent(edges: DataFrame, join_key: str, use_broadcast: bool) -> DataFrame:
    """Add ``least``, the minimum parent of the node in the ``join_key`` column, if it has one."""
    min_parents = edges.groupBy("node").agg(F.min("parent")).toDF(join_key, "least")
    return join_lookup(
        edges, F.broadcast(min_parents) if use_broadcast else min_parents, join_key
    )


def _contract_edges(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Link each node's parents to its minimum parent, then repoint all edges to grandparents."""
    node = F.col("node")
    parent = F.col("parent")
    min_parent = F.col("least")
    relinked = _with_min_parent(edges, "node", use_broadcast).select(
        F.when(parent == min_parent, node).otherwise(parent).alias("node"),
        min_parent.alias("parent"),
    )
    with_grandparents = _with_min_parent(relinked, "parent", use_broadcast)
    return with_grandparents.select(
        node, F.coalesce(min_parent, parent).alias("parent")
    )


def _convergence_stats(edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which have a parent and at least one other edge."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, upward)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("upward").alias("up"), F.count("*").alias("edges")
    )
    return degrees.selectExpr("sum(up)", "count_if(up > 0 AND edges > 1)").first()


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its smallest node (the root).

    ``input_edges`` must have two integer columns. Self-loops, duplicate edges and edges with a null
    endpoint are ignored. Neighbours are aggregated rather than collected into arrays, so a
    high-degree node does not overload its task.
    """
    num_partitions = input_edges.sparkSession.sparkContext.defaultParallelism
    edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS parent"
    )
    while True:
        edges = checkpoint_to_shared_dir(
            edges.filter("node > parent").distinct().coalesce(num_partitions)
        )
        edge_count, unconverged_count = _convergence_stats(edges)
        if not unconverged_count:
            return edges.toDF("node", "component")
        edges = _contract_edges(edges, edge_count <= MAX_BROADCAST_ROWS)
