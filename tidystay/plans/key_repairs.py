"""Suggest valid keys for rows whose id or date was corrupted upstream.

Loads compare keys by exact string match, so each such row would be stored as a separate record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import cast_if_matches, valid_date
from tidystay.functions.text import matches
from tidystay.operators.reshape import union_all
from tidystay.operators.skew import filter_by_keys, join_summary, with_match_flag
from tidystay.operators.stages import identified
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_feed, read_raw, read_stored
from tidystay.sources.scratch import materialize

VALID_ID_PATTERN = "[0-9]+"

# Alternative date formats, each mapped to the regex replacement that converts it to year-month-day.
DATE_REWRITE_PATTERNS = {
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]00:00:00": "$1-$2-$3",
    r"([0-9]{4})([0-9]{2})([0-9]{2})": "$1-$2-$3",
    r"([0-9]{2})/([0-9]{2})/([0-9]{4})": "$3-$2-$1",
}

# Formats that a spreadsheet produces when it coerces an id to a number.
NUMBER_FORMATS = ("%.5E", "%.1f")


def parse_date_lenient(text: Column) -> Column:
    """Parse a valid date in year-month-day format (leading zeros optional) or one of the ``DATE_REWRITE_PATTERNS``."""
    for pattern, replacement in DATE_REWRITE_PATTERNS.items():
        text = F.regexp_replace(text, rf"\A{pattern}\z", replacement)
    return cast_if_matches(text, "(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", "date")


def _repair_keys(invalid_keys: DataFrame) -> DataFrame:
    shifted_digit = F.regexp_extract("date", r"\A([0-9])[0-9]{4}-", 1)
    id_digits = F.nullif(
        F.regexp_extract("listing_id", rf"\A *({VALID_ID_PATTERN})(?:\.0)? *\z", 1),
        F.lit(""),
    )
    date_text = F.substr("date", F.length(shifted_digit) + 1)
    return invalid_keys.withColumns(
        {
            "repaired_id": F.concat(id_digits, shifted_digit),
            "repaired_date": parse_date_lenient(date_text),
        }
    )


@job
def repair_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair calendar keys with a padded id, a non-standard date format, or an id digit shifted into the date.

    ``status`` classifies the repaired key: it ``fills_gap`` in the calendar, duplicates a night that is
    ``already_delivered``, or references an ``unknown_listing``. A key that cannot be parsed is ``unreadable``.
    """
    raw = identified(read_raw(spark, data_dir, CALENDAR), "listing_id")
    is_valid_key = (
        matches("listing_id", VALID_ID_PATTERN) & valid_date("date").isNotNull()
    )
    invalid_keys = (
        raw.filter(~is_valid_key)
        .groupBy(*CALENDAR.identity)
        .agg(F.count("*").alias("row_count"))
    )
    repaired_keys = materialize(_repair_keys(invalid_keys))

    lookup_keys = repaired_keys.select(
        "repaired_id", F.col("repaired_date").cast("string")
    ).toDF(*CALENDAR.identity)
    delivered_keys = (
        filter_by_keys(raw, lookup_keys.distinct(), "left_semi")
        .groupBy(
            F.col("listing_id").alias("repaired_id"),
            valid_date("date").alias("repaired_date"),
        )
        .agg(F.lit(True).alias("delivered"))
    )
    flagged_keys = join_summary(
        repaired_keys, delivered_keys, ["repaired_id", "repaired_date"], "left"
    )
    flagged_keys = with_match_flag(
        flagged_keys, "repaired_id", read_raw(spark, data_dir, LISTINGS), "id", "listed"
    )
    status = (
        F.when(
            F.col("repaired_id").isNull() | F.col("repaired_date").isNull(),
            "unreadable",
        )
        .when(~F.col("listed"), "unknown_listing")
        .when(F.col("delivered"), "already_delivered")
        .otherwise("fills_gap")
    )
    return flagged_keys.select(*repaired_keys.columns, status.alias("status"))


@job
def recover_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover listing ids that were padded or reformatted by a spreadsheet, such as ``6.00068E+17``.

    Lost digits are recovered from the same host's ids that appear in the stored table or the update feed, but not
    in the delivery. ``recovered_id`` is set only if exactly one of those ``candidates`` matches the malformed id.
    """
    raw = identified(read_raw(spark, data_dir, LISTINGS), "id")
    malformed_ids = (
        raw.filter(~matches("id", VALID_ID_PATTERN))
        .groupBy("id", "host_id")
        .agg(F.count("*").alias("row_count"))
    )

    known_ids = union_all(
        reader(spark, data_dir, LISTINGS).select("id", "host_id")
        for reader in (read_stored, read_feed)
    )
    flagged_ids = with_match_flag(
        known_ids.filter(matches("id", VALID_ID_PATTERN)).distinct(),
        "id",
        raw,
        "id",
        "delivered",
    )
    id_variants = F.array(
        "id",
        *(
            F.format_string(fmt, F.col("id").try_cast("double"))
            for fmt in NUMBER_FORMATS
        ),
    )
    candidates = (
        flagged_ids.filter(~F.col("delivered"))
        .withColumn("form", F.explode(id_variants))
        .groupBy("host_id", "form")
        .agg(F.count("*").alias("candidates"), F.min("id").alias("origin"))
    )
    return (
        malformed_ids.withColumn("form", F.trim("id"))
        .join(candidates, ["host_id", "form"], "left")
        .select(
            *malformed_ids.columns,
            F.zeroifnull("candidates").alias("candidates"),
            F.when(F.col("candidates") == 1, F.col("origin")).alias("recovered_id"),
        )
    )
