"""Sigma clipping: iteratively remove outliers until convergence, using exact arithmetic.

Clipping only removes values from the two tails of a group. Spark therefore aggregates each group to its sums
and a fixed number of its smallest and largest values, and a pandas UDF clips within those tails. A group that
exhausts a tail before converging gets another pass with its updated bounds.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from decimal import Decimal
from math import isqrt

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.operators.reshape import union_all
from tidystay.operators.upsert import top_n_per_key
from tidystay.sources.scratch import materialize

# Pickle this module by value so executors can run the UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIGMAS = 3

_CLIP_RESULT_SCHEMA = (
    "steps int, low int, high int, kept bigint, mean double, settled boolean"
)


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value_column: str, tail_size: int = 1000
) -> DataFrame:
    """Iteratively drop integers more than ``SIGMAS`` population standard deviations from their group's mean.

    Return the keys, ``steps`` (iterations that dropped values), the ``kept`` and ``dropped`` row counts, and
    the ``low``, ``high`` and ``mean`` of the retained values. ``tail_size`` affects only the number of passes.
    """
    keys = list(keys)
    histogram_df = materialize(
        df.groupBy(*keys, F.col(value_column).alias("value")).count()
    )
    remaining_df = histogram_df.withColumn("steps", F.lit(0))
    converged_dfs = []
    while True:
        clipped_df = materialize(_clip_tails(remaining_df, keys, tail_size))
        converged_dfs.append(clipped_df.where("settled"))
        unconverged_df = clipped_df.where("NOT settled").select(
            *keys, "steps", "low", "high"
        )
        if unconverged_df.isEmpty():
            break
        remaining_df = histogram_df.join(unconverged_df, keys).where(
            F.col("value").between(F.col("low"), F.col("high"))
        )

    group_sizes_df = histogram_df.groupBy(*keys).agg(F.sum("count").alias("size"))
    dropped_count = (F.col("size") - F.col("kept")).alias("dropped")
    return (
        union_all(converged_dfs)
        .join(group_sizes_df, keys)
        .select(*keys, "steps", "kept", dropped_count, "low", "high", "mean")
    )


def _clip_tails(histogram_df: DataFrame, keys: list[str], tail_size: int) -> DataFrame:
    value = F.col("value").cast("decimal(10,0)")
    count = F.col("count").cast("decimal(16,0)")
    summary_df = histogram_df.groupBy(*keys, "steps").agg(
        F.sum("count").alias("size"),
        F.sum(value * count).alias("total"),
        F.sum(value * value * count).alias("squares"),
    )
    counts_by_value = F.map_from_entries(F.collect_list(F.struct("value", "count")))
    for name, order in (("smallest", F.asc("value")), ("largest", F.desc("value"))):
        tail_df = top_n_per_key(histogram_df, keys, [order], tail_size)
        summary_df = summary_df.join(
            tail_df.groupBy(*keys).agg(counts_by_value.alias(name)), keys
        )

    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip_groups(groups_pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [_clip_group(**group) for group in groups_pdf.to_dict("records")]
        )

    group_stats = F.struct("steps", "size", "total", "squares", "smallest", "largest")
    return summary_df.select(*keys, clip_groups(group_stats).alias("outcome")).select(
        *keys, "outcome.*"
    )


def _clip_group(
    steps: int,
    size: int,
    total: Decimal,
    squares: Decimal,
    smallest: dict,
    largest: dict,
) -> tuple:
    """Clip one group until it converges or exhausts a tail. Each tail maps values to row counts."""
    total, squares = int(total), int(squares)
    while smallest and largest:
        scaled_threshold = isqrt(SIGMAS**2 * (size * squares - total**2))
        low = max(min(smallest), -((scaled_threshold - total) // size))
        high = min(max(largest), (total + scaled_threshold) // size)
        outliers = {
            value: count
            for value, count in (smallest | largest).items()
            if not low <= value <= high
        }
        if not outliers:
            return steps, low, high, size, total / size, True
        steps += 1
        for value, count in outliers.items():
            size = size - count
            total = total - count * value
            squares = squares - count * value**2
            smallest.pop(value, None)
            largest.pop(value, None)
    return steps, low, high, size, total / size, False
