"""Connected components, based on Kiveris et al. (2014), "Connected Components in MapReduce and Beyond"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from peakcast.operators.joins import lookup_join
from peakcast.sources.scratch import materialize


def group_by_shared_values(df: DataFrame, node_col: str, value_col: str) -> DataFrame:
    """Find the connected components of nodes that are linked, directly or transitively, by shared values.

    Returns ``node_col`` and ``group_id``, the minimum node of the component, for every node except that minimum.
    Nodes that share a value are linked only to the minimum node with that value, never pairwise, and the number of
    iterations is logarithmic in the path length.
    """
    df = materialize(df.select(node_col, value_col).dropna())
    min_nodes = df.groupBy(value_col).agg(F.min(node_col).alias("low"))
    edges = lookup_join(df, min_nodes, [value_col]).select(
        col(node_col).alias("high"), "low"
    )
    edges = materialize(edges.filter("high != low").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(col("high").alias(node_col), col("low").alias("group_id"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"], "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = lookup_join(edges, _min_neighbours(edges), ["high"])
    return edges_with_min.select(
        source_node.alias("high"), col("least").alias("low")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "side", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("side") == "high").alias("leaf")
    )
    return degrees.filter("leaf AND degree > 1").isEmpty()
