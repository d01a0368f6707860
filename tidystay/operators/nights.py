"""Encode sets of nights as bitmasks.

Each integer holds sixty nights of a listing. Aggregating rows into masks before the shuffle deduplicates them,
greatly reduces shuffle size, and limits even the most skewed listing to a few rows per year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.parsing import valid_date

BLOCK_DAYS = 60


def bit_at(offset: Column) -> Column:
    """Return a mask with only the bit at ``offset`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), offset)


def clear_bits(mask: Column, bits_to_clear: Column) -> Column:
    """Return ``mask`` without the bits set in ``bits_to_clear``."""
    return mask.bitwiseAND(F.bitwise_not(bits_to_clear))


def with_night_bit(calendar_df: DataFrame) -> DataFrame:
    """Keep rows with a listing ID and encode each date as ``block`` and ``bit``. Both are null for invalid dates."""
    epoch_day = F.col("day")
    return (
        calendar_df.filter(F.col("listing_id") != "")
        .withColumn("day", F.unix_date(valid_date("date")))
        .withColumns(
            {
                "block": F.floor(epoch_day / BLOCK_DAYS),
                "bit": bit_at(F.pmod(epoch_day, F.lit(BLOCK_DAYS))),
            }
        )
    )


def build_night_masks(calendar_df: DataFrame, **conditions: Column) -> DataFrame:
    """Build one mask per condition for each ``listing_id`` and ``block``, marking the nights with a matching row."""
    masks = (
        F.zeroifnull(F.bit_or(F.when(condition, F.col("bit")))).alias(name)
        for name, condition in conditions.items()
    )
    return with_night_bit(calendar_df).groupBy("listing_id", "block").agg(*masks)


def night_at(offset: Column) -> Column:
    """Convert a bit offset in the row's ``block`` to a date."""
    return F.date_from_unix_date((F.col("block") * BLOCK_DAYS + offset).cast("int"))


def last_night(mask: Column) -> Column:
    """Return the latest night in ``mask`` for the row's ``block``, or null if the mask is empty."""
    return F.when(mask != 0, night_at(F.length(F.bin(mask)) - 1))


def explode_nights(masks_df: DataFrame, mask: Column) -> DataFrame:
    """Explode ``mask`` into one row per night, with its ``offset`` in the block."""
    return (
        masks_df.filter(mask != 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1))))
        .filter(F.getbit(mask, F.col("offset")) == 1)
    )


def find_consecutive_runs(masks_df: DataFrame) -> DataFrame:
    """Return one row per run of consecutive nights in ``mask``, with its ``first_night`` and ``last_night``.

    Runs are split at block boundaries.
    """
    mask, offset = F.col("mask"), F.col("offset")
    run_starts = clear_bits(mask, F.shiftleft(mask, 1))
    shifted_mask = F.call_function("shiftright", mask, offset)
    # Adding one clears exactly the lowest run of set bits.
    run_length = F.bit_count(clear_bits(shifted_mask, shifted_mask + 1))
    return (
        explode_nights(masks_df, run_starts)
        .withColumns(
            {
                "first_night": night_at(offset),
                "last_night": night_at(offset + run_length - 1),
            }
        )
        .drop("block", "mask", "offset")
    )
