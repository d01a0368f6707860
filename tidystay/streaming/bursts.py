"""Sessionize each listing's calendar updates into bursts.

Spark's session windows would send all rows of a hot key to one task, drop out-of-order rows, and never emit the
final bursts. Instead, rows are pre-aggregated per listing, calendar date and 30-minute bucket.
Bursts are partitioned by day, and those that cross midnight are merged on read.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.functions.clock import epoch_days, period_start
from tidystay.operators.stages import identified
from tidystay.profiles import CALENDAR
from tidystay.registry import job
from tidystay.sources.inputs import stream_feed
from tidystay.sources.warehouse import Warehouse
from tidystay.streaming.runner import MicroBatch, run_micro_batches

# An inactivity gap longer than this starts a new burst.
MAX_BURST_GAP = timedelta(minutes=30)

# The number of updates received for one listing and calendar date within an activity interval.
ACTIVITY_SCHEMA = "listing_id string, burst_start timestamp_ntz, burst_end timestamp_ntz, date string, row_count bigint"


def merge_bursts(activity: DataFrame, keys: list[str]) -> DataFrame:
    """Merge each key's intervals that are at most ``MAX_BURST_GAP`` apart, returning one row per burst and date."""
    start = F.col("burst_start")
    end = F.col("burst_end")
    interval_bounds = [F.min(start).alias("burst_start"), F.max(end).alias("burst_end")]
    row_count = F.sum("row_count").alias("row_count")
    # Intervals that start in the same time bucket belong to one burst, so the window needs only one row per bucket.
    bucketed = activity.withColumn("slot", period_start(start, MAX_BURST_GAP))
    window_spec = Window.partitionBy(*keys).orderBy("slot")
    gap = start - F.max(end).over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    bursts = (
        bucketed.groupBy(*keys, "slot")
        .agg(*interval_bounds)
        .withColumn(
            "opening", F.when(gap.isNull() | (gap > F.lit(MAX_BURST_GAP)), start)
        )
        .withColumn("burst_start", F.max("opening").over(window_spec))
        .withColumn(
            "burst_end", F.max(end).over(Window.partitionBy(*keys, "burst_start"))
        )
    )
    return (
        bucketed.groupBy(*keys, "slot", "date")
        .agg(row_count)
        .join(bursts, [*keys, "slot"])
        .groupBy(*keys, "burst_start", "burst_end", "date")
        .agg(row_count)
    )


@job
def stream_update_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Return all calendar update bursts so far, with row and distinct night counts, to detect volume spikes.

    A micro-batch reads and rewrites only the partitions for its rows' ``received_at`` days, however late they are read.
    """
    warehouse = Warehouse(spark, output_dir)
    day = epoch_days("burst_start")
    bursts_table = warehouse.parted_table("calendar_daily_bursts", ACTIVITY_SCHEMA, day)
    activity = identified(
        stream_feed(spark, data_dir, CALENDAR, files_per_batch), "listing_id"
    ).select(
        "listing_id",
        F.col("received_at").alias("burst_start"),
        F.col("received_at").alias("burst_end"),
        "date",
        F.lit(1).cast("bigint").alias("row_count"),
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        partitions = bursts_table.parts_of(batch_df)
        combined = (
            batch.read(bursts_table, partitions)
            .unionByName(batch_df)
            .withColumn("day", day)
        )
        batch.add(
            bursts_table,
            merge_bursts(combined, ["listing_id", "day"]).drop("day"),
            partitions,
        )

    run_micro_batches(warehouse, "calendar_daily_bursts", activity, process_batch)
    return (
        merge_bursts(bursts_table.read(), ["listing_id"])
        .groupBy("listing_id", "burst_start", "burst_end")
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("nights"))
    )
