"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of iterations is polylogarithmic in the size of a component, regardless of its
diameter, and the number of edges never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantlake.operators.joins import lookup, union_by_name
from plantlake.session import IterationCheckpointer


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, "low").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = lookup(edges, _min_neighbours(edges), "high")
    return edges_with_min.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = union_by_name(
        edges.select(F.col("high").alias("node"), F.lit(True).alias("points")),
        edges.select(F.col("low").alias("node"), F.lit(False).alias("points")),
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("edges"), F.max("points").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("edges") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, omitting that root node's row."""
    edges = input_edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    checkpointer = IterationCheckpointer("edges")
    edges = checkpointer.advance(edges.filter(F.col("high") != F.col("low")).distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
