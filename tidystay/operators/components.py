"""Compute the connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.operators.skew import join_summary
from tidystay.sources.scratch import materialize


def component_roots(links_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and isolated nodes are omitted. This implements algorithm A of Liu and Tarjan, "Simple Concurrent
    Connected Components Algorithms" (2022): each iteration roughly halves path lengths and never adds an edge.
    Each iteration is materialized, so losing an executor only requires recomputing part of one iteration.
    """
    src, dst = links_df.columns
    edges_df = materialize(
        links_df.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low"))
        .distinct()
    )
    while True:
        edges_df = materialize(_move_to_parents(edges_df))
        if edges_df.filter("moved").isEmpty():
            return edges_df.select(
                F.col("high").alias("node"), F.col("low").alias("root")
            )


def _move_to_parents(edges_df: DataFrame) -> DataFrame:
    """Run one iteration. A node's parent is the minimum of the node and its neighbours.

    An edge from a node to its parent is shortcut to the grandparent. Any other edge is replaced by an edge
    between the parents of its endpoints.
    """
    parents_df = edges_df.groupBy("high").agg(F.min("low").alias("high_parent"))
    with_high_parent_df = join_summary(edges_df, parents_df, ["high"])
    with_parents_df = join_summary(
        with_high_parent_df, parents_df.toDF("low", "low_parent"), ["low"], "left"
    )

    high, low = F.col("high"), F.col("low")
    new_src = F.when(low == F.col("high_parent"), high).otherwise(F.col("high_parent"))
    new_dst = F.coalesce("low_parent", low)
    return (
        with_parents_df.filter(new_src != new_dst)
        .select(
            F.greatest(new_src, new_dst).alias("high"),
            F.least(new_src, new_dst).alias("low"),
            ((new_src != high) | (new_dst != low)).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )


def with_group_id(df: DataFrame, node_column: str, roots_df: DataFrame) -> DataFrame:
    """Add ``group_id``: the component root for ``node_column``, defaulting to the node itself."""
    joined_df = join_summary(
        df, roots_df.toDF(node_column, "group_id"), [node_column], "left"
    )
    return joined_df.withColumn("group_id", F.coalesce("group_id", node_column))
