"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014).

Each step needs only the minimum neighbour of each node, which supports partial aggregation. The neighbours of a
high-degree node are therefore never collected, and adaptive query execution can split skewed partitions when the
minimum is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, greatest, least

from peakcast.operators.joins import lookup_join
from peakcast.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with its ``parent``, the minimum node in its component.

    The minimum node of each component has no row of its own. Self-loops, duplicate edges and edges with a null
    endpoint are ignored.
    """
    endpoints = edge_list.toDF("one", "other")
    edges = endpoints.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("parent")
    )
    edges = materialize(edges.filter("node > parent").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("lowest")
    )
    return lookup_join(edges, min_neighbours, ["parent"], "left").select(
        "node", least("parent", "lowest").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    endpoints = explode(array("node", "parent")).alias("node")
    new_edges = lookup_join(edges, min_neighbours, ["node"]).select(
        endpoints, col("lowest").alias("parent")
    )
    return new_edges.filter("node > parent").distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return whether the edges form stars: no node has multiple parents or is both a child and a parent."""
    roles = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, n_parents, is_parent)"
    )
    role_counts = roles.groupBy("node").agg(
        (F.sum("n_parents") + F.max("is_parent")).alias("n")
    )
    return role_counts.filter("n > 1").count() == 0
