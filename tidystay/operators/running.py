"""Running aggregates per key that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystay.functions.text import ColumnOrName
from tidystay.operators.skew import has_hot_key, get_shuffle_partitions
from tidystay.sources.scratch import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """The ``min``, ``max`` or ``sum`` of a value over a key's preceding rows, or its following rows if ``ahead``.

    The current row is excluded. For an empty frame, ``sum`` is 0 and ``min`` and ``max`` are null.
    """

    function: Literal["min", "max", "sum"]
    value: ColumnOrName
    ahead: bool = False

    def total(self) -> Column:
        """Return the aggregate expression for a whole group."""
        return F.call_function(self.function, self.value)

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the running aggregate as a window expression, without skew handling."""
        window = Window.partitionBy(*keys).orderBy(
            *map(F.desc if self.ahead else F.asc, order)
        )
        running_value = self.total().over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(running_value) if self.function == "sum" else running_value

    def combine(self, left: Column, right: Column) -> Column:
        """Merge two partial aggregates of a group."""
        if self.function == "sum":
            return left + right
        return (
            F.least(left, right) if self.function == "min" else F.greatest(left, right)
        )


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key. Keys must be non-null, and ``order`` must be unique within each key.

    Uses a single window unless a key is too large for one task, in which case the rows are range-partitioned first.
    The partitions are materialized because Spark would sample different range boundaries on each recomputation.
    """
    if not has_hot_key(rows, keys):
        return rows.withColumns(
            {name: agg.over(keys, order) for name, agg in aggregates.items()}
        )
    range_partitioned = rows.repartitionByRange(
        get_shuffle_partitions(rows), *keys, *order
    )
    with_range_id = materialize(
        range_partitioned.withColumn("_range", F.spark_partition_id())
    )
    return with_sliced_running_aggregates(
        with_range_id, keys, order, F.col("_range"), **aggregates
    ).drop("_range")


def with_sliced_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    slice_by: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates per key, using ``slice_by`` to split each key's rows into slices that fit one task.

    Each slice is aggregated independently, then combined with a running aggregate over the other slices' totals.
    ``slice_by`` must be non-decreasing in ``order``, and neither keys nor slices may be null.
    """
    slice_keys = [*keys, "_slice"]
    sliced = rows.withColumn("_slice", slice_by)
    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(agg.total().alias(name) for name, agg in aggregates.items())
    )
    running_totals = slice_totals.withColumns(
        {
            name: RunningAggregate(agg.function, name, agg.ahead).over(keys, ["_slice"])
            for name, agg in aggregates.items()
        }
    )
    combined = {
        name: agg.combine(agg.over(slice_keys, order), F.col(name))
        for name, agg in aggregates.items()
    }
    return (
        sliced.join(running_totals, slice_keys)
        .withColumns(combined)
        .select(*rows.columns, *aggregates)
    )
