"""Spot checks that verify the expected cleaned form of each raw value exists in the treated table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import price_from_digits
from tidystay.functions.text import (
    ColumnOrName,
    as_text,
    clean_text,
    remove_punctuation,
    matches,
)
from tidystay.operators.checks import build_check_row
from tidystay.operators.reshape import alias_columns
from tidystay.operators.skew import with_match_flag
from tidystay.operators.stages import identified
from tidystay.profiles import CALENDAR, LISTINGS, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored

# The standard raw price format, such as $85.00 or $1,250.00.
STANDARD_PRICE_PATTERN = r"\$[0-9][0-9,]*\.[0-9]{2}"


def expected_name(name: ColumnOrName) -> Column:
    """Lowercase a name and remove punctuation, to cross-check ``clean_text``, which replaces it with spaces."""
    return remove_punctuation(F.lower(name))


def _count_delivered_values(
    raw_df: DataFrame, profile: TableProfile, column: str
) -> DataFrame:
    valid_df = identified(raw_df, profile.id_column)
    return valid_df.groupBy(F.col(column).alias(f"raw_{column}")).agg(
        F.count("*").alias("row_count")
    )


def check_delivered_values(
    raw_df: DataFrame, treated_df: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return a check row counting distinct raw names or standard prices, and those missing from the treated table."""
    column = profile.spot_column
    values_df = _count_delivered_values(raw_df, profile, column)
    raw_value = F.col(f"raw_{column}")
    if column in profile.price_columns:
        integer_part = F.translate(F.substring_index(raw_value, ".", 1), "$,", "")
        values_df = values_df.filter(matches(raw_value, STANDARD_PRICE_PATTERN))
        expected_value = integer_part.try_cast("bigint")
        treated_value = F.col(column).try_cast("bigint")
    else:
        expected_value = clean_text(raw_value)
        treated_value = as_text(column)

    missing_count = F.count_if(~F.col("found"))
    flagged_df = with_match_flag(
        values_df.withColumn("expected", expected_value),
        "expected",
        treated_df,
        treated_value,
        "found",
    )
    return flagged_df.agg(
        *alias_columns(
            build_check_row(
                "missing_values",
                column,
                F.count("*"),
                missing_count,
                missing_count > 0,
                "spot",
            )
        )
    )


@job
def spot_check_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw name in the stored listings, using both ``clean_text`` and an independent normalization.

    A name that matches only in its ``clean_text`` form would be a false positive of the independent check.
    """
    stored_df = read_stored(spark, data_dir, LISTINGS)
    names_df = _count_delivered_values(
        read_raw(spark, data_dir, LISTINGS), LISTINGS, "name"
    ).withColumns(
        {
            "expected_name": expected_name("raw_name"),
            "cleaned_name": clean_text("raw_name"),
        }
    )
    names_df = with_match_flag(
        names_df, "expected_name", stored_df, "name", "expected_found"
    )
    return with_match_flag(names_df, "cleaned_name", stored_df, "name", "cleaned_found")


@job
def spot_check_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each raw price in the stored calendar, parsing its digits as cents.

    Returns one row per distinct price string. Parsing is independent of the load job's parser, so it exposes values
    that parser loses, such as prices with a thousands separator. ``found`` is null for unparseable prices.
    """
    prices_df = _count_delivered_values(
        read_raw(spark, data_dir, CALENDAR), CALENDAR, "price"
    ).withColumn("expected_price", price_from_digits("raw_price"))
    prices_df = with_match_flag(
        prices_df,
        "expected_price",
        read_stored(spark, data_dir, CALENDAR),
        "price",
        "found",
    )
    return prices_df.withColumn(
        "found", F.when(F.col("expected_price").isNotNull(), F.col("found"))
    )
