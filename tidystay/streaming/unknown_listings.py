"""Match the calendar stream against the listing stream.

A stream-stream join would pair every calendar update with every event for the same listing, drop out-of-order rows,
and never emit rows still buffered when the feeds end. Instead, unmatched updates and listing events are partitioned
by day, and a micro-batch joins only against its own and adjacent partitions.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.clock import (
    epoch_micros,
    duration_to_micros,
    count_whole_periods,
)
from tidystay.operators.reshape import explode_rows
from tidystay.operators.skew import join_summary
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_stored, stream_feed
from tidystay.sources.scratch import cached
from tidystay.sources.warehouse import Warehouse
from tidystay.streaming.runner import MicroBatch, run_micro_batches

# Maximum time between a calendar update and a matching listing event, in either direction.
MATCH_TOLERANCE = timedelta(hours=24)

UPDATE_COLUMNS = ("arrival_id", "listing_id", "date", "received_at")


def find_unmatched_updates(updates: DataFrame, listing_events: DataFrame) -> DataFrame:
    """Return the updates with no event for their ``listing_id`` within ``MATCH_TOLERANCE`` of their ``received_at``.

    Time is bucketed into periods of that length. An event covers all of its own period, the start of the next and
    the end of the previous one, so a period's coverage reduces to two bounds regardless of the number of events.
    """
    received_micros = epoch_micros("received_at")
    tolerance_micros = duration_to_micros(MATCH_TOLERANCE)
    period = count_whole_periods(received_micros, MATCH_TOLERANCE)
    null_bound = F.lit(None).cast("bigint")
    match_ranges = [
        {
            "period": period - 1,
            "until": null_bound,
            "since": received_micros - tolerance_micros,
        },
        {
            "period": period,
            "until": received_micros + tolerance_micros,
            "since": null_bound,
        },
        {
            "period": period + 1,
            "until": received_micros + tolerance_micros,
            "since": null_bound,
        },
    ]
    period_bounds = (
        listing_events.select("listing_id", explode_rows(match_ranges))
        .groupBy("listing_id", "period")
        .agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )
    is_matched = (received_micros <= F.col("until")) | (
        received_micros >= F.col("since")
    )
    return (
        join_summary(
            updates.withColumn("period", period),
            period_bounds,
            ["listing_id", "period"],
            "left",
        )
        .filter(~is_matched.eqNullSafe(True))
        .select(*updates.columns)
    )


def _include_adjacent_periods(periods: set[int]) -> set[int]:
    return {period + offset for period in periods for offset in (-1, 0, 1)}


@job
def stream_unknown_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Quarantine calendar updates whose listing is neither stored nor streamed within a day of the update.

    An unmatched update is quarantined immediately and stays there across runs, until a listing event received within
    the tolerance is read. After every run, the quarantine is therefore exact for all files read so far, regardless
    of their order.
    """
    warehouse = Warehouse(spark, output_dir)
    period = count_whole_periods(epoch_micros("received_at"), MATCH_TOLERANCE)
    updates = stream_feed(spark, data_dir, CALENDAR, files_per_batch).select(
        *UPDATE_COLUMNS
    )
    listings = stream_feed(spark, data_dir, LISTINGS, files_per_batch)
    listing_events = listings.select(F.col("id").alias("listing_id"), "received_at")
    quarantine_table = warehouse.parted_table(
        "calendar_unknown_listings", updates.schema, period
    )
    listing_events_table = warehouse.parted_table(
        "new_listing_sightings", listing_events.schema, period
    )
    stored_ids = (
        read_stored(spark, data_dir, LISTINGS)
        .select(F.col("id").alias("listing_id"))
        .distinct()
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        unknown_id_events = join_summary(
            batch_df.filter(F.col("listing_id") != ""),
            stored_ids,
            ["listing_id"],
            "left_anti",
        )
        with cached(unknown_id_events) as new_events:
            new_updates = new_events.filter("is_update").select(*UPDATE_COLUMNS)
            new_listing_events = new_events.filter("is_update IS NULL").select(
                *listing_events.columns
            )
            stale_partitions = _include_adjacent_periods(
                listing_events_table.parts_of(new_listing_events)
            )
            prior_listing_events = batch.read(
                listing_events_table,
                _include_adjacent_periods(quarantine_table.parts_of(new_updates)),
            )
            pending_updates = new_updates.unionByName(
                batch.read(quarantine_table, stale_partitions)
            )
            batch.add(
                quarantine_table,
                find_unmatched_updates(
                    pending_updates,
                    new_listing_events.unionByName(prior_listing_events),
                ),
                stale_partitions,
            )
            batch.add(listing_events_table, new_listing_events.distinct())

    events = updates.withColumn("is_update", F.lit(True)).unionByName(
        listing_events, allowMissingColumns=True
    )
    run_micro_batches(warehouse, "calendar_unknown_listings", events, process_batch)
    return quarantine_table.read()
