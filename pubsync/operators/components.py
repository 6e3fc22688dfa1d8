"""Connected components of rows that are linked by shared keys.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (SoCC 2014). The edge count never grows, a path of n edges
takes about log n iterations, and each step is a per-node minimum followed by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pubsync.operators.joins import (
    EXPLODED_KEY_COLUMNS,
    JoinKeys,
    explode_keys,
    skew_join,
)
from pubsync.sources.storage import WorkingTable


def _edges(df: DataFrame, node_column: str, keys: JoinKeys) -> DataFrame:
    """Link each node to the minimum node for each of its keys: one edge per node, not per pair."""
    node_keys = explode_keys(df, keys, F.col(node_column).alias("high"))
    shared_keys = (
        node_keys.groupBy(*EXPLODED_KEY_COLUMNS)
        .agg(F.min("high").alias("low"), F.max("high").alias("highest"))
        .where("low < highest")
    )
    joined = skew_join(node_keys, shared_keys, EXPLODED_KEY_COLUMNS)
    return joined.where("low < high").select("high", "low").distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    parents = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = skew_join(edges, parents, "low", "left")
    return joined.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = skew_join(edges, _min_neighbours(edges), "high")
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, points)")
    node_status = endpoints.groupBy("node").agg(
        F.expr("bool_or(points) AND count(*) > 1 AS tangled")
    )
    return node_status.where("tangled").isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each node ``high`` to its root ``low``, the minimum node in its connected component.

    ``edges`` must contain distinct pairs with ``high > low``. Root nodes get no row of their own.
    """
    graph = WorkingTable(edges)
    while not _has_converged(graph.rows):
        graph.replace(_small_star(_large_star(graph.rows)))
    return graph.rows


def with_cluster_id(
    nodes: DataFrame, node_column: str, links: DataFrame, keys: JoinKeys
) -> DataFrame:
    """Add ``cluster_id``, the minimum node reachable through shared keys.

    ``links`` must contain ``node_column`` and the columns used by ``keys``. It may have any number
    of rows per node.
    """
    root_edges = find_component_roots(_edges(links, node_column, keys))
    roots = root_edges.selectExpr(f"high AS {node_column}", "low AS cluster_id")
    return nodes.join(roots, node_column, "left").withColumn(
        "cluster_id", F.coalesce("cluster_id", node_column)
    )
