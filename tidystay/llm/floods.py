"""Find dense clusters of near-duplicate embeddings using angles to a centroid instead of pairwise comparisons.

Angular distance satisfies the triangle inequality, so the vectors within half the threshold angle of a centroid form
a clique, called a core. An outside vector matches every member if it is close enough to the centroid, and none if it
is far enough away. Only vectors between these two bounds need to be compared with individual members.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.operators.reshape import union_all
from tidystay.operators.skew import join_with_size_check, join_summary
from tidystay.sources.scratch import materialize

# Upper bound on angular rounding error, in radians. Vectors this close to a boundary are compared pairwise.
ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DenseCores:
    """Cliques of near-duplicate vectors. Each ``core`` is identified by its minimum vector id.

    ``members`` has columns ``core``, ``vec_id``, ``copies``, ``vector`` and ``cells``. ``shapes`` has one row per
    ``core`` with its ``core_size`` (including duplicates), ``centre``, and the angular ``radius`` covering all members.
    """

    members: DataFrame
    shapes: DataFrame

    def visitors(
        self, nodes: DataFrame, vectors: DataFrame, threshold: float
    ) -> DataFrame:
        """Return the non-members that share a cell with a ``core`` and may match its members.

        ``links_all`` flags candidates guaranteed to match every member. To avoid double counting between two cores,
        only members of the core with the higher id are candidates for the other.
        """
        core_cells = self.members.select(
            "core", F.explode("cells").alias("cell")
        ).distinct()
        vector_cells = nodes.select(
            "vec_id", "side", "copies", "in_core", F.explode("cells").alias("cell")
        )
        collisions = join_with_size_check(vector_cells, core_cells, ["cell"]).filter(
            ~F.col("in_core") | (F.col("side") > F.col("core"))
        )
        candidates = vectors.select("vec_id", "vector").join(
            collisions.drop("cell", "in_core").distinct(), "vec_id"
        )

        angle_slack = math.acos(threshold) - _angle_between("vector", "centre")
        margin = F.col("radius") + ANGLE_TOLERANCE
        in_range = join_with_size_check(candidates, self.shapes, ["core"]).filter(
            angle_slack >= -margin
        )
        return materialize(
            in_range.withColumn("links_all", angle_slack > margin).drop(
                "centre", "radius"
            )
        )


def find_dense_cores(
    distinct_vectors: DataFrame, vectors: DataFrame, threshold: float, block_size: int
) -> DenseCores | None:
    """Find the cores in cells with more than ``2 * block_size`` distinct vectors. Return None if there are none.

    Each iteration extracts at most one core per hot cell, so cores that share a cell are found in successive iterations.
    """
    extracted, remaining = [], distinct_vectors
    while (
        hot_vectors := _find_hot_cell_vectors(remaining, vectors, 2 * block_size)
    ) is not None:
        cores = _extract_densest_cores(
            hot_vectors, math.acos(threshold), block_size // 2
        )
        if cores.shapes.isEmpty():
            break
        extracted.append(cores)
        remaining = hot_vectors.join(cores.members, "vec_id", "left_anti")
    if not extracted:
        return None
    return DenseCores(
        union_all(cores.members for cores in extracted),
        union_all(cores.shapes for cores in extracted),
    )


def _find_hot_cell_vectors(
    distinct_vectors: DataFrame, vectors: DataFrame, max_cell_size: int
) -> DataFrame | None:
    """Return the vectors in cells larger than ``max_cell_size``, or None if there are none.

    ``cell`` is each vector's largest hot cell, and ``crowding`` is the total size of all its hot cells.
    """
    vector_cells = distinct_vectors.select(
        "vec_id", "copies", F.explode("cells").alias("cell")
    )
    hot_cells = materialize(
        vector_cells.groupBy("cell").count().filter(F.col("count") > max_cell_size)
    )
    if hot_cells.isEmpty():
        return None
    largest_cell = F.max(F.struct("count", "cell"))["cell"].alias("cell")
    total_size = F.sum("count").alias("crowding")
    assignments = (
        join_summary(vector_cells, hot_cells, ["cell"])
        .groupBy("vec_id", "copies")
        .agg(largest_cell, total_size)
    )
    return materialize(
        join_with_size_check(
            vectors.select("vec_id", "vector", "cells"), assignments, ["vec_id"]
        )
    )


def _extract_densest_cores(
    hot_vectors: DataFrame, threshold_angle: float, min_members: int
) -> DenseCores:
    """Extract one core per cell, keeping those with at least ``min_members`` members.

    The seed is the vector with the highest ``crowding``. The core is centred on the mean of the vectors that match it.
    """
    seeds = hot_vectors.groupBy("cell").agg(
        F.max_by("vector", F.struct("crowding", "vec_id")).alias("seed")
    )
    neighbours = join_with_size_check(hot_vectors, seeds, ["cell"]).filter(
        _angle_between("vector", "seed") <= threshold_angle
    )
    elements = neighbours.select(
        "cell", F.posexplode("vector").alias("dimension", "value")
    )
    sums = elements.groupBy("cell", "dimension").agg(F.sum("value").alias("value"))
    centroid = F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"]
    centroids = materialize(sums.groupBy("cell").agg(centroid.alias("centre")))

    with_angles = join_with_size_check(hot_vectors, centroids, ["cell"]).withColumn(
        "angle", _angle_between("vector", "centre")
    )
    inliers = materialize(
        with_angles.filter(F.col("angle") < threshold_angle / 2 - ANGLE_TOLERANCE).drop(
            "centre"
        )
    )
    cell_stats = inliers.groupBy("cell").agg(
        F.min("vec_id").alias("core"),
        F.sum("copies").alias("core_size"),
        F.max("angle").alias("radius"),
        F.count("*").alias("count"),
    )
    core_stats = materialize(
        cell_stats.filter(F.col("count") >= min_members).join(centroids, "cell")
    )
    members = join_summary(inliers, core_stats, ["cell"]).select(
        "core", "vec_id", "copies", "vector", "cells"
    )
    return DenseCores(
        members, core_stats.select("core", "core_size", "centre", "radius")
    )


def _angle_between(left: str, right: str) -> Column:
    """Return the angle in radians between two non-zero vectors."""
    cosine = _dot_product(left, right) / F.sqrt(
        _dot_product(left, left) * _dot_product(right, right)
    )
    return F.acos(F.greatest(F.least(cosine, F.lit(1.0)), F.lit(-1.0)))


def _dot_product(left: str, right: str) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
