"""Exact geospatial nearest-neighbour search from points to centres, using only equi-joins."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystay.operators.reshape import explode_rows
from tidystay.operators.skew import join_summary
from tidystay.operators.upsert import first_per_key

EARTH_RADIUS_KM = 6371.0

# Grid cell sizes in degrees, from coarse to fine. Powers of two nest without rounding errors.
CELL_DEGREES = (256.0, 8.0, 1 / 4, 1 / 128)


def great_circle_km(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Return the haversine distance in kilometres between two coordinates given in degrees."""
    sin_half_dlat = F.sin(F.radians(other_lat - lat) / 2)
    sin_half_dlon = F.sin(F.radians(other_lon - lon) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(F.radians(lat))
        * F.cos(F.radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0))))


def find_nearest_centre(
    points_df: DataFrame, keys: Sequence[str], centres_df: DataFrame, tie_break: str
) -> DataFrame:
    """Return one row per point key, with the nearest centre's columns and ``distance_km``.

    Points need ``lat`` and ``lon``; centres need ``centre_lat`` and ``centre_lon``. Occupied grid cells are
    refined level by level, and each inherits only the centres that could be nearest to a location inside it.
    Each point is then compared with the few candidates in its finest cell, regardless of the total centre count.
    """
    indexed_points_df = points_df.withColumns(
        {
            "cell_y": F.floor((F.col("lat") + 90) / CELL_DEGREES[-1]),
            "cell_x": F.floor((F.col("lon") + 180) / CELL_DEGREES[-1]),
        }
    )
    cell_keys = ["cell_y", "cell_x"]
    finest_cells_df = indexed_points_df.select(*cell_keys).distinct()

    candidates_df = centres_df.select(
        "*", explode_rows({"cell_y": 0, "cell_x": cell_x} for cell_x in (0, 1))
    )
    for parent_size, cell_size in pairwise(CELL_DEGREES):
        cells_df = finest_cells_df.select(
            *(
                F.floor(F.col(axis) * (CELL_DEGREES[-1] / cell_size)).alias(axis)
                for axis in cell_keys
            )
        )
        parent_keys = {
            f"outer_{axis}": F.floor(F.col(axis) * (cell_size / parent_size))
            for axis in cell_keys
        }
        parent_candidates_df = candidates_df.withColumnsRenamed(
            dict(zip(cell_keys, parent_keys, strict=True))
        )
        candidates_df = _prune_candidates(
            cells_df.distinct()
            .withColumns(parent_keys)
            .join(parent_candidates_df, list(parent_keys)),
            cell_size,
        )
        candidates_df = candidates_df.select(*cell_keys, *centres_df.columns)

    distance = great_circle_km(
        F.col("lat"), F.col("lon"), F.col("centre_lat"), F.col("centre_lon")
    )
    distances_df = (
        join_summary(indexed_points_df, candidates_df, cell_keys)
        .withColumn("distance_km", distance)
        .drop(*cell_keys)
    )
    return first_per_key(distances_df, keys, ["distance_km", tie_break])


def _prune_candidates(candidates_df: DataFrame, cell_size: float) -> DataFrame:
    """Drop centres whose distance to the cell midpoint exceeds the minimum by more than one cell diagonal."""
    diagonal_km = EARTH_RADIUS_KM * math.radians(cell_size) * math.sqrt(2)
    midpoint = (
        (F.col("cell_y") + 0.5) * cell_size - 90,
        (F.col("cell_x") + 0.5) * cell_size - 180,
    )
    return (
        candidates_df.withColumn(
            "reach",
            great_circle_km(*midpoint, F.col("centre_lat"), F.col("centre_lon")),
        )
        .withColumn(
            "least_reach", F.min("reach").over(Window.partitionBy("cell_y", "cell_x"))
        )
        .filter(F.col("reach") <= F.col("least_reach") + diagonal_km)
    )
