"""Sketch-based approximate aggregations that need one scan and a shuffle whose size is independent of the values.

Sketches are merged in two stages, first within ``MERGE_GROUPS`` groups of input partitions, so that no single
task receives a sketch from every partition of a very large table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import AMOUNT_TYPE, cents, parse_year_month
from tidystay.operators.reshape import (
    explode_rows,
    union_with_table_name,
    combine_totals,
    with_computed,
)
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.upsert import filter_mergeable_rows
from tidystay.profiles import ALL_TABLES, CALENDAR, KEYED_TABLES
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored
from tidystay.sources.literals import create_literal_df

MERGE_GROUPS = 256

# Log2 of the sketch sizes. They give standard errors of about 0.8% (HLL) and 0.55% (Theta).
HLL_BITS = 14
THETA_BITS = 15

PERCENTILES = (1, 25, 50, 75, 99)
# A KLL sketch of this size has a rank error below 0.1% of the row count.
QUANTILE_SKETCH_SIZE = 4096


def _merge_group() -> Column:
    return F.spark_partition_id() % MERGE_GROUPS


def _build_column_sketches(df: DataFrame) -> DataFrame:
    """Build partial HLL sketches of each text column's non-blank values. Hashes are faster to insert than strings."""
    hashes_df = df.select(
        *(
            F.expr(f"if({name} != '', xxhash64({name}), null) AS {name}")
            for name in df.columns
        )
    )
    sketch_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name),
            F.hll_sketch_agg(name, HLL_BITS),
        )
        for name in df.columns
    )
    partial_sketches_df = (
        hashes_df.groupBy(_merge_group())
        .agg(F.array(*sketch_structs).alias("lines"))
        .select(F.inline("lines"))
    )
    default_rows = [(name, 0, None) for name in df.columns]
    schema = "column_name string, filled_rows bigint, sketch binary"
    return create_literal_df(df.sparkSession, default_rows, schema).union(
        partial_sketches_df
    )


@job
def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the three raw tables.

    Blanks are excluded. ``filled_rows`` is exact, and ``distinct_estimate`` is typically within 2%.
    """
    sketches_df = union_with_table_name(
        {
            profile.name: _build_column_sketches(read_raw(spark, data_dir, profile))
            for profile in ALL_TABLES
        }
    )
    return sketches_df.groupBy("table_name", "column_name").agg(
        F.sum("filled_rows").alias("filled_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


@job
def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of nightly prices per month. Each estimate is a price that occurs in the input.

    Returns one row per month and percentile (1, 25, 50, 75 and 99), for use in setting expected price ranges.
    """
    prices_df = with_computed(
        read_raw(spark, data_dir, CALENDAR),
        night_month=parse_year_month("date"),
        cents=cents("price"),
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([pct / 100 for pct in PERCENTILES])
    )
    percentile_rows = (
        {
            "pct": pct,
            "row_count": F.col("rows"),
            "price": (quantiles[index] / 100).cast(AMOUNT_TYPE),
        }
        for index, pct in enumerate(PERCENTILES)
    )
    return (
        prices_df.dropna(subset=["night_month", "cents"])
        .groupBy("night_month", _merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy("night_month")
        .agg(
            F.sum("rows").alias("rows"),
            F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("night_month", explode_rows(percentile_rows))
    )


@job
def approx_hot_listings(
    spark: SparkSession, data_dir: str, min_share: float = 0.003
) -> DataFrame:
    """Find the listings that account for at least ``min_share`` of calendar rows, to within 10% of that threshold.

    These hot keys usually come from heavily duplicated nights and would cause skew in jobs that group by listing.
    """
    top_k = int(1 / min_share) + 1
    max_items_tracked = int(30 / min_share)
    return (
        read_raw(spark, data_dir, CALENDAR)
        .filter(F.col("listing_id") != "")
        .groupBy(_merge_group())
        .agg(
            F.count("*").alias("rows"),
            F.expr(f"approx_top_k_accumulate(listing_id, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy(F.lit(True))
        .agg(
            F.sum("rows").alias("total_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "total_rows", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= min_share * F.col("total_rows"))
        .select(
            F.col("item").alias("listing_id"),
            F.col("count").alias("rows_estimate"),
            "total_rows",
        )
    )


def estimate_key_overlap(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Return a single row with estimated distinct counts of incoming, stored, shared and new keys."""

    def build_theta_sketch(df: DataFrame) -> DataFrame:
        partial_sketches_df = df.groupBy(_merge_group()).agg(
            F.theta_sketch_agg(key, THETA_BITS).alias("sketch")
        )
        return partial_sketches_df.agg(
            F.theta_union_agg("sketch", THETA_BITS).alias("sketch")
        )

    incoming_count = F.theta_sketch_estimate("delivered.sketch")
    stored_count = F.theta_sketch_estimate("stored.sketch")
    intersection_count = F.theta_sketch_estimate(
        F.theta_intersection("delivered.sketch", "stored.sketch")
    )
    shared_count = F.least(intersection_count, incoming_count, stored_count)
    return combine_totals(
        delivered=build_theta_sketch(incoming_df), stored=build_theta_sketch(stored_df)
    ).select(
        incoming_count.alias("delivered_keys"),
        stored_count.alias("stored_keys"),
        shared_count.alias("shared_keys"),
        (incoming_count - shared_count).alias("new_keys"),
    )


@job
def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many incoming keys are new and how many already exist, to size both upserts in advance."""
    return union_with_table_name(
        {
            profile.name: estimate_key_overlap(
                prepare_for_merge(read_raw(spark, data_dir, profile), profile),
                filter_mergeable_rows(read_stored(spark, data_dir, profile), profile),
                profile.key,
            )
            for profile in KEYED_TABLES
        }
    )
