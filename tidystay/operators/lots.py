"""Reduce a large table by a high-cardinality, nearly unique key.

Before a shuffle, Spark sorts or hashes every row of an input split for map-side partial aggregation. With nearly unique
keys this saves nothing, and one split of a well-compressed calendar holds tens of millions of rows. This module shuffles
such rows directly and applies partial aggregation only to skewed keys.

Rows are partitioned by bucket (``LOT``): keys that differ only in their last two characters, such as a listing's nights
in one month. Co-locating these similar rows improves compression in both the shuffle and the output files.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.text import as_text, record_key
from tidystay.operators.skew import get_shuffle_partitions

LOT = "_lot"

# Target rows per task, and the fraction of that target above which a bucket is considered skewed.
TASK_ROWS = 1_000_000
CROWDED_SHARE = 0.25

# Sampling fraction for size estimates. The estimates affect only the choice of plan, never the result.
SIZING_FRACTION = 0.001

# Spark's default bypass merge threshold: shuffle writes to at most this many partitions do not buffer rows in memory.
UNBUFFERED_TASKS = 200


def reduce_by_key(
    df: DataFrame,
    keys: Sequence[str],
    step: Callable[[DataFrame, list[str]], DataFrame],
) -> DataFrame:
    """Compute ``step(df, keys)`` in partitions of about ``TASK_ROWS`` rows.

    ``step`` must process each key independently and group by all the columns passed to it. The keys are scanned once
    up front to estimate the table size, so expensive inputs should be materialized. Small tables and DataFrames with
    no input files, such as micro-batches, are passed to ``step`` unchanged.
    """
    if not df.inputFiles():
        return step(df, list(keys))
    size, skewed_bucket_sizes = _estimate_bucket_sizes(df, keys)
    if size <= TASK_ROWS:
        return step(df, list(keys))

    bucketed_df = df.withColumn(LOT, _lot(keys))
    is_skewed = F.col(LOT).isin(list(skewed_bucket_sizes))
    non_skewed_df = bucketed_df.filter(~is_skewed).repartition(
        _choose_partition_count(df, size - sum(skewed_bucket_sizes.values())), LOT
    )
    result_df = step(non_skewed_df, [*keys, LOT]).drop(LOT)
    if not skewed_bucket_sizes:
        return result_df
    # Hash on the source partition ID and all columns so even identical rows are partially aggregated across many tasks.
    skewed_df = bucketed_df.filter(is_skewed).drop(LOT)
    rebalanced_df = skewed_df.repartition(
        _choose_partition_count(df, sum(skewed_bucket_sizes.values())),
        F.spark_partition_id(),
        *df.columns,
    )
    return result_df.unionByName(step(rebalanced_df, list(keys)))


def _lot(keys: Sequence[str]) -> Column:
    key_text = record_key(map(as_text, keys))
    return F.xxhash64(F.left(key_text, F.length(key_text) - 2))


def _estimate_bucket_sizes(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float, dict[int, float]]:
    """Estimate row counts for the table and each skewed bucket. There are at most a few skewed buckets per task."""
    sample_df = df.select(*keys).sample(SIZING_FRACTION, seed=0)
    bucket_sizes_df = sample_df.groupBy(_lot(keys).alias(LOT)).agg(
        (F.count("*") / SIZING_FRACTION).alias("size")
    )
    skewed_bucket = F.when(
        F.col("size") > CROWDED_SHARE * TASK_ROWS, F.struct(LOT, "size")
    )
    size, skewed_bucket_sizes = bucket_sizes_df.agg(
        F.sum("size"), F.collect_list(skewed_bucket)
    ).first()
    return size or 0, dict(skewed_bucket_sizes)


def _choose_partition_count(df: DataFrame, size: float) -> int:
    """Choose enough partitions to hold ``size`` rows and use every core.

    The count is capped at ``UNBUFFERED_TASKS`` or the session's shuffle partition count, whichever is larger.
    """
    target_partitions = max(
        math.ceil(size / TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism
    )
    return min(target_partitions, max(UNBUFFERED_TASKS, get_shuffle_partitions(df)))
