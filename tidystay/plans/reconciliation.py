"""Cross-table reconciliation of the raw data.

Both sides of every join are first aggregated to one row per listing or host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import natural_number, valid_date
from tidystay.functions.text import clean_text
from tidystay.operators.nights import build_night_masks
from tidystay.operators.reshape import union_with_table_name
from tidystay.operators.skew import with_match_flag
from tidystay.operators.stages import identified
from tidystay.profiles import CALENDAR, LISTINGS, REVIEWS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return identified(read_raw(spark, data_dir, LISTINGS), "id")


@job
def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing ids in calendar and reviews that are missing from the raw listings, with the likely cause.

    The cause is ``padding`` if the id matches a raw listing id after trimming spaces, ``delisted`` if it still
    exists in the stored listings, and ``unknown`` otherwise.
    """
    listings_df = _read_listings(spark, data_dir)
    references_df = union_with_table_name(
        {
            profile.name: read_raw(spark, data_dir, profile).select("listing_id")
            for profile in (CALENDAR, REVIEWS)
        }
    )
    reference_counts_df = (
        identified(references_df, "listing_id")
        .groupBy("table_name", "listing_id")
        .count()
    )
    orphans_df = (
        with_match_flag(
            reference_counts_df, "listing_id", listings_df, "id", "delivered"
        )
        .filter(~F.col("delivered"))
        .withColumn("trimmed", F.nullif(F.trim("listing_id"), F.lit("")))
    )
    orphans_df = with_match_flag(
        orphans_df, "trimmed", listings_df, F.trim("id"), "padded"
    )
    orphans_df = with_match_flag(
        orphans_df, "listing_id", read_stored(spark, data_dir, LISTINGS), "id", "stored"
    )
    cause = (
        F.when(F.col("padded"), "padding")
        .when(F.col("stored"), "delisted")
        .otherwise("unknown")
    )
    return orphans_df.select(
        "table_name",
        "listing_id",
        F.col("count").alias("row_count"),
        cause.alias("cause"),
    )


@job
def availability_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's declared availability with the number of available nights in its calendar.

    ``status`` is ``no_calendar`` if the listing has no calendar nights, ``undeclared`` if it has no valid
    ``availability_365``, and otherwise ``ok`` or ``mismatch``.
    """
    declared_df = (
        _read_listings(spark, data_dir)
        .groupBy("id")
        .agg(F.max(natural_number("availability_365")).alias("declared_free"))
    )
    night_counts_df = (
        build_night_masks(
            read_raw(spark, data_dir, CALENDAR),
            known=F.lit(True),
            free=F.col("available") == "t",
        )
        .groupBy(F.col("listing_id").alias("id"))
        .agg(
            F.sum(F.bit_count("known")).alias("calendar_nights"),
            F.sum(F.bit_count("free")).alias("free_nights"),
        )
    )
    status = (
        F.when(F.col("calendar_nights") == 0, "no_calendar")
        .when(F.col("declared_free").isNull(), "undeclared")
        .when(F.col("declared_free") == F.col("free_nights"), "ok")
        .otherwise("mismatch")
    )
    joined_df = declared_df.join(night_counts_df, "id", "left").na.fill(
        0, ["calendar_nights", "free_nights"]
    )
    return joined_df.withColumn("status", status)


@job
def review_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each listing's declared review count and last review date with the raw reviews.

    A mismatch indicates a stale counter in the listing, or missing or duplicate reviews.
    """
    declared_df = (
        _read_listings(spark, data_dir)
        .groupBy("id")
        .agg(
            F.max(natural_number("number_of_reviews")).alias("declared_reviews"),
            F.max(valid_date("last_review")).alias("declared_last"),
        )
    )
    review_stats_df = (
        read_raw(spark, data_dir, REVIEWS)
        .groupBy(F.col("listing_id").alias("id"))
        .agg(
            F.count("*").alias("counted_reviews"),
            F.max(valid_date("date")).alias("counted_last"),
        )
    )
    return (
        declared_df.join(review_stats_df, "id", "left")
        .na.fill(0, ["counted_reviews"])
        .withColumn(
            "count_matches", F.equal_null("declared_reviews", "counted_reviews")
        )
        .withColumn("last_matches", F.equal_null("declared_last", "counted_last"))
    )


@job
def host_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per host, flagging whether its name and listing count are consistent across its listings.

    ``host_name`` is the most frequent cleaned name among the host's listings.
    """
    host_listings_df = _read_listings(spark, data_dir).filter(F.col("host_id") != "")
    declared_count = natural_number("calculated_host_listings_count")
    counts_df = host_listings_df.groupBy("host_id").agg(
        F.count_distinct("id").alias("listings"),
        F.min(declared_count).alias("declared_min"),
        F.max(declared_count).alias("declared_max"),
    )
    most_frequent_name = F.min(F.struct(-F.col("uses"), "host_name"))["host_name"]
    names_df = (
        host_listings_df.groupBy("host_id", clean_text("host_name").alias("host_name"))
        .agg(F.count_distinct("id").alias("uses"))
        .filter(F.col("host_name") != "")
        .groupBy("host_id")
        .agg(most_frequent_name.alias("host_name"), F.count("*").alias("name_count"))
    )
    is_consistent = (
        (F.col("name_count") <= 1)
        & F.equal_null("declared_min", "listings")
        & F.equal_null("declared_max", "listings")
    )
    return (
        counts_df.join(names_df, "host_id", "left")
        .na.fill(0, ["name_count"])
        .select(
            "host_id",
            "host_name",
            "name_count",
            "listings",
            "declared_min",
            "declared_max",
        )
        .withColumn("consistent", is_consistent)
    )
