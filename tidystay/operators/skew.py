"""Hot key detection and joins that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.functions.text import ColumnOrName, as_column, as_text
from tidystay.sources.scratch import materialize

# The broadcast threshold for ``join_with_size_check``, and the estimated size of a row beyond its text.
MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 64

# The sample fraction for estimating rows per key. Keys below the minimum are too small to cause stragglers.
PROBE_FRACTION = 0.01
MIN_HOT_ROWS = 2000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has more rows than an average shuffle partition.

    This is estimated from a sample, so use it only to choose between plans that give the same result.
    """
    key_counts = (
        rows.select(*keys).sample(PROBE_FRACTION, seed=0).groupBy(*keys).count()
    )
    max_count, total_count = (
        key_counts.agg(F.max("count"), F.sum("count")).na.fill(0).first()
    )
    return max_count > max(
        MIN_HOT_ROWS * PROBE_FRACTION, total_count / get_shuffle_partitions(rows)
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a summary with one row per key to possibly skewed rows, allowing hot keys to be split.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come straight from a shuffle and
    no later step relies on the join's partitioning. The summary, which is the small side, is therefore rebalanced,
    and the join keys are replaced with equivalent expressions in the output.
    """
    joined = rows.join(summary.hint("rebalance"), list(on), how)
    return joined.withColumns({key: F.greatest(key, key) for key in on})


def join_with_size_check(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if the summary is small enough, otherwise fall back to ``join_summary``.

    The summary is materialized and measured first. Use this when ``rows`` is expensive to shuffle.
    """
    materialized = materialize(summary)
    row_bytes = ROW_OVERHEAD_BYTES + sum(
        F.octet_length(as_text(name)) for name in summary.columns
    )
    total_bytes = materialized.agg(F.sum(row_bytes)).first()[0] or 0
    if total_bytes <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(materialized), list(on), how)
    return join_summary(rows, materialized, on, how)


def filter_by_keys(
    rows: DataFrame, keys_df: DataFrame, how: Literal["left_semi", "left_anti"]
) -> DataFrame:
    """Semi- or anti-join ``rows`` against the distinct keys in ``keys_df``, matching on all of its columns."""
    return join_with_size_check(rows, keys_df, keys_df.columns, how).select(
        *rows.columns
    )


def repartition_for_fanout(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that multiplies rows, such as an explode.

    AQE coalesces partitions by input size, so it would otherwise run that step in very few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def with_match_flag(
    rows: DataFrame, column: str, other: DataFrame, value: ColumnOrName, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` for whether ``column`` equals ``value`` in any row of ``other``, without duplicating rows."""
    lookup = (
        other.select(as_column(value).alias(column))
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return join_summary(rows, lookup, [column], "left").select(
        *rows.columns, F.col(flag).isNotNull().alias(flag)
    )
