"""Build a proximity graph whose edge count is linear in the number of points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.parsing import integer_divide
from tidystay.operators.reshape import explode_rows, union_all
from tidystay.operators.running import RunningAggregate, with_sliced_running_aggregates
from tidystay.operators.skew import join_summary
from tidystay.sources.scratch import materialize

# Offsets to half of a cell's neighbours, so each pair of adjacent cells is checked only once.
_DIRECTIONS = ((0, 1), (1, -1), (1, 0), (1, 1))
_SWEEP_SLICES = 1024


def find_proximity_links(
    points_df: DataFrame, keys: Sequence[str], max_distance: int
) -> DataFrame:
    """Return ``id`` pairs that give the same connected components per key as linking all nearby pairs.

    Two points are nearby if their integer ``x`` and ``y`` each differ by at most ``max_distance`` (Chebyshev
    distance). On a grid with that cell size, all points in a cell are nearby, and any other nearby pair spans
    adjacent cells.
    """
    offsets = {axis: F.pmod(axis, F.lit(max_distance)) for axis in "xy"}
    cell_indices = {
        f"cell_{axis}": integer_divide(F.col(axis) - offset, F.lit(max_distance))
        for axis, offset in offsets.items()
    }
    indexed_points_df = points_df.withColumns({**cell_indices, **offsets})

    cell_keys = [*keys, *cell_indices]
    bounding_boxes_df = materialize(
        indexed_points_df.groupBy(*cell_keys).agg(
            F.min("id").alias("leader"),
            *(
                F.array(F.min(axis), F.max(axis)).alias(f"{axis}_range")
                for axis in "xy"
            ),
        )
    )
    intra_cell_links_df = join_summary(
        indexed_points_df, bounding_boxes_df, cell_keys
    ).select("id", F.col("leader").alias("other"))
    cell_pairs_df = materialize(_find_candidate_cell_pairs(bounding_boxes_df, keys))
    is_diagonal = (F.col("step_x") != 0) & (F.col("step_y") != 0)
    orthogonal_links_df = cell_pairs_df.filter(~is_diagonal).select(
        F.col("leader").alias("id"), "other"
    )
    return union_all(
        [
            intra_cell_links_df,
            orthogonal_links_df,
            _verify_diagonal_pairs(
                cell_pairs_df.filter(is_diagonal), indexed_points_df, keys, max_distance
            ),
        ]
    )


def _find_candidate_cell_pairs(
    bounding_boxes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return pairs of adjacent cells with nearby bounding boxes, along with each cell's representative ID.

    With cell-relative coordinates projected onto the step direction, a point in the neighbouring cell is nearby
    if neither of its coordinates exceeds that of the point in the current cell. For orthogonal neighbours only
    one axis matters, so the bounding box test is exact.
    """
    directions_df = bounding_boxes_df.select(
        "*",
        explode_rows(
            {"step_x": step_x, "step_y": step_y} for step_x, step_y in _DIRECTIONS
        ),
    )
    neighbours_df = directions_df.select(
        *keys,
        *(
            (F.col(f"cell_{axis}") - F.col(f"step_{axis}")).alias(f"cell_{axis}")
            for axis in "xy"
        ),
        "step_x",
        "step_y",
        F.col("leader").alias("other"),
        *(
            F.least(*_project_range_on_step(axis)).alias(f"least_{axis}")
            for axis in "xy"
        ),
    )
    cell_pairs_df = bounding_boxes_df.join(neighbours_df, [*keys, "cell_x", "cell_y"])
    for axis in "xy":
        cell_pairs_df = cell_pairs_df.filter(
            F.col(f"least_{axis}") <= F.greatest(*_project_range_on_step(axis))
        )
    return cell_pairs_df.select(
        *keys, "cell_x", "cell_y", "step_x", "step_y", "leader", "other"
    )


def _project_range_on_step(axis: str) -> list[Column]:
    return [F.col(f"{axis}_range")[index] * F.col(f"step_{axis}") for index in (0, 1)]


def _verify_diagonal_pairs(
    cell_pairs_df: DataFrame,
    indexed_points_df: DataFrame,
    keys: Sequence[str],
    max_distance: int,
) -> DataFrame:
    """Link the representative IDs of diagonally adjacent cells that have a nearby pair of points.

    A sweep along ``x`` with a running minimum of the neighbouring cell's ``y`` finds such a pair if one exists.
    """
    cell_pair = F.struct(*cell_pairs_df.columns).alias("border")
    sides = (
        {
            "beyond": bool(side),
            **{
                f"cell_{axis}": F.col(f"cell_{axis}") + F.col(f"step_{axis}") * side
                for axis in "xy"
            },
        }
        for side in (0, 1)
    )
    x, y = (F.col(axis) * F.col(f"border.step_{axis}") for axis in "xy")
    sweep_events_df = (
        cell_pairs_df.select(cell_pair, *keys, explode_rows(sides))
        .join(indexed_points_df, [*keys, "cell_x", "cell_y"])
        .groupBy("border", x.alias("x"))
        .agg(
            F.max(F.when(~F.col("beyond"), y)).alias("near"),
            F.min(F.when(F.col("beyond"), y)).alias("far"),
        )
    )
    slice_id = F.floor(F.col("x") / max_distance * _SWEEP_SLICES)
    return (
        with_sliced_running_aggregates(
            sweep_events_df,
            ["border"],
            ["x"],
            slice_id,
            passed=RunningAggregate("min", "far"),
        )
        .filter(F.least("far", "passed") <= F.col("near"))
        .select(F.col("border.leader").alias("id"), "border.other")
    )
