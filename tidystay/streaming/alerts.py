"""Streaming jobs that monitor calendar updates for hourly data quality and price jumps."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.functions.clock import epoch_micros, period_start
from tidystay.functions.parsing import AMOUNT_TYPE, amount, is_valid_amount, valid_date
from tidystay.functions.text import is_blank
from tidystay.operators.reshape import union_all, with_computed
from tidystay.operators.running import RunningAggregate, with_running_aggregates
from tidystay.operators.skew import join_summary
from tidystay.profiles import CALENDAR
from tidystay.registry import job
from tidystay.sources.inputs import stream_feed
from tidystay.sources.scratch import cached
from tidystay.sources.warehouse import Warehouse
from tidystay.streaming.runner import MicroBatch, append_to_files, run_micro_batches

LATENESS_THRESHOLD = timedelta(hours=24)
MAX_INVALID_PERCENT = 5
MAX_PRICE_JUMP_PERCENT = 20

CALENDAR_KEY_COLUMNS = list(CALENDAR.identity)
ARRIVAL_ORDER = ["received_at", "arrival_id"]
PRICE_JUMP_SCHEMA = (
    "arrival_id bigint, listing_id string, date string, scraped_at timestamp_ntz, "
    f"old_price {AMOUNT_TYPE}, new_price {AMOUNT_TYPE}"
)


@job
def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute calendar data quality metrics per scrape hour, and flag hours with too many invalid rows.

    Rows that arrive more than a day late go to a separate table. Lateness comes from each row's own timestamps,
    because a watermark would make the metrics depend on read order. The state holds one row per hour.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = stream_feed(spark, data_dir, CALENDAR, files_per_batch)
    is_late = F.col("received_at") - F.col("scraped_at") > F.lit(LATENESS_THRESHOLD)
    has_blank_key = is_blank("listing_id")
    has_invalid_price = ~is_valid_amount("price")
    hourly_metrics = (
        feed.filter(~is_late)
        .groupBy(period_start("scraped_at", timedelta(hours=1)).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(has_blank_key).alias("blank_key_rows"),
            F.count_if(has_invalid_price).alias("bad_price_rows"),
            F.count_if(is_blank("minimum_nights")).alias("blank_minimum_rows"),
            (
                100 * F.count_if(has_blank_key | has_invalid_price)
                > MAX_INVALID_PERCENT * F.count("*")
            ).alias("alert"),
        )
    )
    # An hour's row count only increases, so the highest count identifies its latest metrics.
    table = warehouse.table(
        "calendar_hourly_quality", hourly_metrics.schema, ["hour_start"], ["row_count"]
    )

    def upsert_metrics(batch_df: DataFrame, batch: MicroBatch) -> None:
        """Upsert the metrics. Replays go to the noop sink, as Spark must compute every batch to keep its state."""
        if batch.is_due(table):
            batch.add(table, batch_df)
        else:
            batch_df.write.save(format="noop", mode="overwrite")

    run_concurrently(
        spark,
        [
            lambda: run_micro_batches(
                warehouse,
                "calendar_hourly_quality",
                hourly_metrics,
                upsert_metrics,
                "update",
            ),
            lambda: append_to_files(
                warehouse, "calendar_late_rows", feed.filter(is_late)
            ),
        ],
    )
    return table.read()


def get_accepted_updates(updates: DataFrame) -> DataFrame:
    """Return the updates scraped later than all earlier arrivals for the same key, adding ``old_price``.

    The old price comes from the prior update with the latest ``scraped_at``, with ties broken by earliest arrival.
    This is a running maximum, so there is no need to iterate over each key's updates.
    """
    tie_breakers = (
        F.bitwise_not(epoch_micros("received_at")),
        F.bitwise_not("arrival_id"),
    )
    running_max = RunningAggregate(
        "max", F.struct("scraped_at", *tie_breakers, "price")
    )
    is_newer = F.col("previous").isNull() | (
        F.col("scraped_at") > F.col("previous.scraped_at")
    )
    accepted = with_running_aggregates(
        updates, CALENDAR_KEY_COLUMNS, ARRIVAL_ORDER, previous=running_max
    ).filter(is_newer)
    return accepted.select(*updates.columns, F.col("previous.price").alias("old_price"))


def detect_price_jumps(accepted_updates: DataFrame) -> DataFrame:
    """Return the updates that change a price by more than ``MAX_PRICE_JUMP_PERCENT``, in ``PRICE_JUMP_SCHEMA``."""
    old_price = F.col("old_price")
    new_price = F.col("price")
    jumps = accepted_updates.filter(
        100 * F.abs(new_price - old_price) > MAX_PRICE_JUMP_PERCENT * old_price
    )
    return jumps.select(
        "arrival_id",
        *CALENDAR_KEY_COLUMNS,
        "scraped_at",
        old_price,
        new_price.alias("new_price"),
    )


@job
def stream_price_jumps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Emit an alert when an update changes a nightly price by more than 20%.

    Updates apply in ``received_at`` order; duplicate and stale updates are ignored. Accepted updates are partitioned
    by the month of ``date``, and a micro-batch reads only the partitions it affects. Writes are normally appends.
    If files are read out of order, the partitions containing their shared keys are recomputed.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = stream_feed(spark, data_dir, CALENDAR, files_per_batch)
    price_updates = (
        with_computed(
            feed.filter((F.col("listing_id") != "") & (F.col("date") != "")),
            amount=amount("price"),
        )
        .filter(F.col("amount") > 0)
        .select(
            *CALENDAR_KEY_COLUMNS,
            "scraped_at",
            F.col("amount").alias("price"),
            "received_at",
            "arrival_id",
        )
    )
    month = F.zeroifnull(100 * F.year(valid_date("date")) + F.month(valid_date("date")))
    history_table = warehouse.parted_table(
        "calendar_accepted_prices", price_updates.schema, month
    )
    alerts_table = warehouse.parted_table(
        "calendar_price_jumps", PRICE_JUMP_SCHEMA, month
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write alerts and accepted updates. Rejected updates can never become accepted, so they are not stored."""
        history = batch.read(history_table, history_table.parts_of(batch_df))
        arrival_order = F.struct(*ARRIVAL_ORDER)
        matched_history = join_summary(
            history,
            batch_df.groupBy(*CALENDAR_KEY_COLUMNS).agg(
                F.min(arrival_order).alias("first_new")
            ),
            CALENDAR_KEY_COLUMNS,
        )
        stale_partitions = history_table.parts_of(
            matched_history.filter(arrival_order > F.col("first_new"))
        )
        pending_updates = batch_df.unionByName(
            history.filter(month.isin(stale_partitions))
        ).withColumn("due", F.lit(True))
        prior_updates = matched_history.filter(~month.isin(stale_partitions)).drop(
            "first_new"
        )
        with cached(
            get_accepted_updates(
                union_all([pending_updates, prior_updates], fill_missing=True)
            ).filter("due")
        ) as accepted:
            batch.add(alerts_table, detect_price_jumps(accepted), stale_partitions)
            batch.add(
                history_table, accepted.select(*batch_df.columns), stale_partitions
            )

    run_micro_batches(warehouse, "calendar_price_jumps", price_updates, process_batch)
    return alerts_table.read()
