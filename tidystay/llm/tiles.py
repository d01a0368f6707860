"""Tiling of pairwise comparisons, so that arbitrarily large groups are processed in tasks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.operators.skew import join_with_size_check


def compute_group_loads(members: DataFrame, group_col: str) -> DataFrame:
    """Return each group's largest side (``main_side``), its load (``main_load``) and the remainder (``stray_load``)."""
    side_loads = members.groupBy(group_col, "side").agg(F.sum("load").alias("load"))
    return side_loads.groupBy(group_col).agg(
        F.max(F.struct("load", "side"))["side"].alias("main_side"),
        F.max("load").alias("main_load"),
        (F.sum("load") - F.max("load")).alias("stray_load"),
    )


def estimate_tiled_load(members: DataFrame, group_col: str, block_load: int) -> float:
    """Estimate the total load across all tiles. Each group is replicated once per block of its ``stray_load``."""
    replication_factor = F.ceil(F.col("stray_load") / block_load).cast("double")
    return (
        compute_group_loads(members, group_col)
        .agg(F.sum(replication_factor * (F.col("main_load") + F.col("stray_load"))))
        .first()[0]
        or 0
    )


def with_tiles(
    members: DataFrame, group_col: str, member_col: str, block_load: int
) -> DataFrame:
    """Replicate rows with a ``tile`` key so that any two group members with different ``side`` values share a tile.

    Members of the same ``side`` are already known to match. A group whose ``load`` fits in two blocks is a single tile.
    Larger groups are hash-partitioned into blocks, with one or two blocks per tile; ``block`` is the row's own block.
    The largest side gets dedicated blocks that are never paired with each other, so the cost stays linear for skewed
    groups with many duplicates and a few outliers.
    """
    loads = compute_group_loads(members, group_col)
    oversized_groups = loads.filter(
        F.col("main_load") + F.col("stray_load") > 2 * block_load
    ).select(
        group_col,
        "main_side",
        F.ceil(F.col("main_load") / block_load).alias("main_blocks"),
        F.ceil(F.col("stray_load") / block_load).alias("stray_blocks"),
    )

    n_other_blocks = F.coalesce("stray_blocks", F.lit(1))
    n_main_blocks = F.zeroifnull("main_blocks")
    is_main = F.col("side").eqNullSafe(F.col("main_side"))
    member_hash = F.xxhash64(member_col)
    block = F.when(
        is_main, n_other_blocks + F.pmod(member_hash, n_main_blocks)
    ).otherwise(F.pmod(member_hash, n_other_blocks))
    n_partners = F.when(is_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    tile = F.struct(
        group_col,
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    )
    return (
        join_with_size_check(members, oversized_groups, [group_col], "left")
        .filter(n_other_blocks > 0)
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(F.sequence(F.lit(0), n_partners - 1)).alias("partner"),
        )
        .select(*members.columns, "block", tile.alias("tile"))
    )
