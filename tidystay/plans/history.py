"""Listing change history and late-arrival metrics, derived from the update feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.clock import (
    epoch_micros,
    duration_to_micros,
    count_whole_periods,
)
from tidystay.functions.text import clean_text
from tidystay.operators.reshape import union_with_table_name
from tidystay.operators.running import RunningAggregate, with_running_aggregates
from tidystay.operators.stages import identified
from tidystay.operators.upsert import greatest_per_key
from tidystay.profiles import KEYED_TABLES, LISTINGS, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_feed
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse

LATENESS_THRESHOLD = timedelta(hours=1)


def build_state_periods(feed: DataFrame) -> DataFrame:
    """Return one row per period in which a listing's host, room type and price were unchanged."""
    state = F.struct("host_id", clean_text("room_type").alias("room_type"), "price")
    snapshots = greatest_per_key(
        identified(feed, "id").select(
            "id", "scraped_at", "arrival_id", state.alias("state")
        ),
        ["id", "scraped_at"],
        ["arrival_id"],
    )
    window_keys = (["id"], ["scraped_at"])
    changes = materialize(
        with_running_aggregates(
            snapshots,
            *window_keys,
            previous=RunningAggregate("max", F.struct("scraped_at", "state")),
        )
        .filter(~F.col("state").eqNullSafe(F.col("previous.state")))
        .select("id", "scraped_at", "state")
    )
    return with_running_aggregates(
        changes,
        *window_keys,
        earlier=RunningAggregate("sum", F.lit(1)),
        valid_to=RunningAggregate("min", "scraped_at", ahead=True),
    ).select(
        "id",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "state.*",
        F.col("scraped_at").alias("valid_from"),
        "valid_to",
    )


@job
def listing_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each listing's host, room type and price, which an upsert would overwrite.

    Versions are ordered by scrape time, not arrival time. Each ends where the next begins; the last is open-ended.
    """
    return Warehouse(spark, output_dir).write(
        "listing_history", build_state_periods(read_feed(spark, data_dir, LISTINGS))
    )


def summarize_lateness(feed: DataFrame, profile: TableProfile) -> DataFrame:
    """Return each batch's maximum delay and its counts of total, late and outdated-on-arrival rows."""
    delay_micros = epoch_micros("received_at") - epoch_micros("scraped_at")
    delay_stats = feed.groupBy("batch_no").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_micros > duration_to_micros(LATENESS_THRESHOLD)).alias(
            "late_rows"
        ),
        count_whole_periods(F.max(delay_micros), timedelta(seconds=1)).alias(
            "max_delay_seconds"
        ),
    )
    # Rows with the same arrival time are sorted oldest first, so they cannot mark each other as outdated.
    order_by = ["received_at", "scraped_at", "arrival_id"]
    arrivals = identified(feed, profile.id_column).select(
        *profile.identity, *order_by, "batch_no"
    )
    outdated_counts = (
        with_running_aggregates(
            arrivals,
            profile.identity,
            order_by,
            known=RunningAggregate("max", "scraped_at"),
        )
        .filter(F.col("known") > F.col("scraped_at"))
        .groupBy("batch_no")
        .agg(F.count("*").alias("outdated_rows"))
    )
    return delay_stats.join(outdated_counts, "batch_no", "left").na.fill(
        0, ["outdated_rows"]
    )


@job
def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival delays and out-of-order rows for each batch of both feeds.

    A row is late if it arrived more than an hour after it was scraped, and outdated if a newer row with the same
    key had arrived before it.
    """
    return union_with_table_name(
        {
            profile.name: summarize_lateness(
                read_feed(spark, data_dir, profile), profile
            )
            for profile in KEYED_TABLES
        }
    )
