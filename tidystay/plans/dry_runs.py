"""Dry-run jobs that preview the changes a load would make without writing any data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.parsing import positive_or_null, valid_date
from tidystay.operators.reshape import explode_rows, with_computed
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.upsert import pair_old_and_new
from tidystay.profiles import CALENDAR, LISTINGS, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored


def _read_old_and_new(
    spark: SparkSession, data_dir: str, profile: TableProfile
) -> DataFrame:
    incoming_df = prepare_for_merge(read_raw(spark, data_dir, profile), profile)
    return pair_old_and_new(read_stored(spark, data_dir, profile), incoming_df, profile)


@job
def calendar_merge_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge action the load would take for each calendar key, with the old and new price.

    ``action`` is ``insert`` for a key found only in the incoming data, ``keep`` for a key found only in the stored
    table, and ``update`` or ``unchanged`` for a key found in both.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "keep")
        .when(old == new, "unchanged")
    )
    return _read_old_and_new(spark, data_dir, CALENDAR).select(
        CALENDAR.key,
        action.otherwise("update").alias("action"),
        old["price"].alias("old_price"),
        new["price"].alias("new_price"),
    )


@job
def listing_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored listing field that the load would change, with its old and new value."""
    old, new = F.col("old"), F.col("new")
    field_rows = (
        {"column_name": name, "old_value": old[name], "new_value": new[name]}
        for name in LISTINGS.columns
        if name != LISTINGS.key
    )
    return (
        _read_old_and_new(spark, data_dir, LISTINGS)
        .filter(old != new)
        .select(LISTINGS.key, explode_rows(field_rows))
        .filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


@job
def infer_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer booked and released stays from availability changes. Run before the load overwrites the stored calendar.

    A night is ``booked`` if it changed from available to blocked, and ``released`` if the reverse. Returns one row
    per run of consecutive nights of the same kind, with inclusive start and end dates. ``amount`` sums the positive
    prices the nights had while available, and ``priced_nights`` counts the nights with such a price.
    """
    old, new = F.col("old"), F.col("new")
    is_booked = (old.available == "t") & (new.available == "f")
    is_released = (old.available == "f") & (new.available == "t")
    is_same_night = (old.listing_id == new.listing_id) & (old.date == new.date)
    changed_df = with_computed(
        _read_old_and_new(spark, data_dir, CALENDAR).filter(
            is_same_night & (is_booked | is_released)
        ),
        listing_id=new.listing_id,
        night=valid_date(new.date),
        kind=F.when(is_booked, "booked").otherwise("released"),
        price=positive_or_null(F.when(is_booked, old.price).otherwise(new.price)),
    ).filter(F.col("night").isNotNull())

    # Gaps and islands: rows are already deduplicated, so each listing has at most one row per day.
    row_number = F.row_number().over(
        Window.partitionBy("listing_id", "kind").orderBy("night")
    )
    return (
        changed_df.withColumn("stay", F.unix_date("night") - row_number)
        .groupBy("listing_id", "kind", "stay")
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.count("*").cast("int").alias("nights"),
            F.count("price").cast("int").alias("priced_nights"),
            F.zeroifnull(F.sum("price")).alias("amount"),
        )
        .select(
            "listing_id",
            "first_night",
            "last_night",
            "kind",
            "nights",
            "priced_nights",
            "amount",
        )
    )
