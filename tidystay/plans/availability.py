"""Calendar availability jobs: date gaps, available and blocked ranges, and occupancy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.parsing import parse_year_month
from tidystay.operators.nights import (
    build_night_masks,
    find_consecutive_runs,
    clear_bits,
)
from tidystay.operators.reshape import explode_rows, with_computed
from tidystay.operators.stages import identified
from tidystay.operators.upsert import last_written
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored


@job
def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges that are missing between each listing's first and last night.

    Returns one row per gap, with inclusive bounds. Rows without a valid date are ignored.
    """
    runs = find_consecutive_runs(
        build_night_masks(read_raw(spark, data_dir, CALENDAR), mask=F.lit(True))
    )
    previous_end = F.lag("last_night").over(
        Window.partitionBy("listing_id").orderBy("first_night")
    )
    return runs.select(
        "listing_id",
        F.date_add(previous_end, 1).alias("gap_start"),
        F.date_sub("first_night", 1).alias("gap_end"),
        (F.date_diff("first_night", previous_end) - 1).alias("missing_nights"),
    ).filter(F.col("missing_nights") > 0)


@job
def availability_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the calendar into ranges of consecutive available or blocked nights.

    A night is available if any of its rows is marked available. Bounds are inclusive, and a missing night ends a range.
    """
    availability = F.col("available")
    masks = build_night_masks(
        read_raw(spark, data_dir, CALENDAR),
        free=availability == "t",
        blocked=availability == "f",
    )
    states = [
        {"available": True, "mask": F.col("free")},
        {"available": False, "mask": clear_bits(F.col("blocked"), F.col("free"))},
    ]
    runs = find_consecutive_runs(
        masks.select("listing_id", "block", explode_rows(states))
    )

    # Gaps and islands: the end date minus the state's cumulative night count is constant across adjacent runs.
    nights = F.date_diff("last_night", "first_night") + 1
    cumulative_window = Window.partitionBy("listing_id", "available").orderBy(
        "first_night"
    )
    return (
        runs.withColumn(
            "range", F.unix_date("last_night") - F.sum(nights).over(cumulative_window)
        )
        .groupBy("listing_id", "available", "range")
        .agg(
            F.min("first_night").alias("first_night"),
            F.max("last_night").alias("last_night"),
        )
        .select(
            "listing_id",
            "first_night",
            "last_night",
            nights.alias("nights"),
            "available",
        )
    )


def compute_occupancy(listings: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up blocked share and mean price by area, room type and month. Inputs must have one row per key."""
    dimensions = ["neighbourhood_group", "room_type", "night_month"]
    monthly = (
        with_computed(calendar, night_month=parse_year_month("date"))
        .filter(F.col("night_month").isNotNull())
        .groupBy(F.col("listing_id").alias("id"), "night_month")
        .agg(
            F.count("*").alias("nights"),
            F.count_if(F.col("available") == "f").alias("blocked"),
            F.count("price").alias("priced"),
            F.sum("price").alias("takings"),
        )
    )
    # A listing has one area and room type, so totals across months count only its first month. A distinct count
    # would instead hold and shuffle every id once per month and rollup level.
    is_first_month = (
        F.row_number().over(Window.partitionBy("id").orderBy("night_month")) == 1
    )
    listing_count = F.when(
        F.grouping("night_month") == 1, F.count_if("is_first")
    ).otherwise(F.count("*"))
    return (
        monthly.withColumn("is_first", is_first_month)
        .join(listings, "id")
        .rollup(*dimensions)
        .agg(
            F.sum("nights").alias("nights"),
            listing_count.alias("listings"),
            (F.sum("blocked") / F.sum("nights")).alias("blocked_share"),
            F.try_divide(F.sum("takings"), F.sum("priced")).alias("mean_price"),
        )
        .select(F.size(F.array_compact(F.array(*dimensions))).alias("depth"), "*")
        .na.fill("*")
    )


@job
def occupancy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy and mean price from the stored tables by area, room type and month, with subtotals.

    Only the last written row of each listing and night is used. ``depth`` is the number of dimensions that a row is
    grouped by; rolled-up dimensions hold ``*``.
    """
    listings = last_written(
        identified(read_stored(spark, data_dir, LISTINGS), "id"), LISTINGS.identity
    )
    return compute_occupancy(
        listings,
        last_written(read_stored(spark, data_dir, CALENDAR), CALENDAR.identity),
    )
