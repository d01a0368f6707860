"""Incremental loads from the update feeds: one table version per batch, or a single merge into the treated tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.functions.parsing import is_valid_amount, valid_date
from tidystay.functions.text import is_blank
from tidystay.operators.lots import reduce_by_key
from tidystay.operators.reshape import union_with_table_name
from tidystay.operators.skew import filter_by_keys
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.upsert import (
    greatest_per_key,
    with_commit_time,
    upsert,
    filter_mergeable_rows,
)
from tidystay.profiles import (
    CALENDAR,
    FEED_ORDER,
    KEYED_TABLES,
    LISTINGS,
    RUN_ORDER,
    TableProfile,
)
from tidystay.registry import job
from tidystay.sources.batch_log import (
    apply_batches,
    count_rows_after_batches,
    get_batch_version,
)
from tidystay.sources.inputs import read_feed
from tidystay.sources.literals import create_literal_df
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse

CALENDAR_VERSIONS = "calendar_versions"


def _count_batch_rows(feed: DataFrame) -> dict[int, int]:
    """Return the row count per batch. Only one count per day of the feed is collected to the driver."""
    return dict(feed.groupBy("batch_no").count().collect())


@job
def incremental_listing_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the listing batches that have not been applied yet. A late-arriving row never overwrites a newer one.

    Commits one table version per batch and returns the latest.
    """
    feed = read_feed(spark, data_dir, LISTINGS)
    table = Warehouse(spark, output_dir).feed_table("listings_incremental", LISTINGS)
    apply_batches(table, prepare_for_merge(feed, LISTINGS), _count_batch_rows(feed))
    return table.read()


def summarize_batch_changes(updates: DataFrame, key: str) -> DataFrame:
    """Count each batch's keys as inserted (first seen), updated (newer than in all earlier batches) or stale."""
    # A key has at most one row per batch here, however many updates it received.
    prior_batches_window = (
        Window.partitionBy(key)
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = F.col("latest")
    previous_latest = F.col("known")
    return (
        updates.groupBy(key, "batch_no")
        .agg(F.max("scraped_at").alias("latest"))
        .withColumn("known", F.max(latest).over(prior_batches_window))
        .groupBy("batch_no")
        .agg(
            F.count_if(previous_latest.isNull()).alias("inserted"),
            F.count_if(latest > previous_latest).alias("updated"),
            F.count_if(latest <= previous_latest).alias("stale"),
        )
    )


@job
def calendar_version_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Commit a version of the calendar after each batch of updates, and report what each one changed.

    A batch's keys are ``inserted``, ``updated`` or, if no newer than the existing row, ``stale``. ``rows_after``
    is the row count of the committed version, which ``calendar_as_of_batch`` can read or restore.
    """
    feed = read_feed(spark, data_dir, CALENDAR)
    updates = prepare_for_merge(feed, CALENDAR)
    rows_read = _count_batch_rows(feed)
    table = Warehouse(spark, output_dir).feed_table(CALENDAR_VERSIONS, CALENDAR)
    apply_batches(table, updates, rows_read)

    rows_after = count_rows_after_batches(table)
    batch_stats = [
        (batch, count, rows_after[batch]) for batch, count in rows_read.items()
    ]
    return (
        create_literal_df(
            spark, batch_stats, "batch_no int, rows_read bigint, rows_after bigint"
        )
        .join(summarize_batch_changes(updates, CALENDAR.key), "batch_no", "left")
        .na.fill(0)
        .select("batch_no", "rows_read", "inserted", "updated", "stale", "rows_after")
    )


@job
def calendar_as_of_batch(
    spark: SparkSession, output_dir: str, batch_no: int, restore: bool = False
) -> DataFrame:
    """Read the versioned calendar as it was after a batch; ``restore`` also makes that the current version.

    After a restore, the next ``calendar_version_log`` run reapplies the later batches.
    """
    table = Warehouse(spark, output_dir).feed_table(CALENDAR_VERSIONS, CALENDAR)
    version = get_batch_version(table, batch_no)
    return table.read_version(table.restore(version) if restore else version)


@job
def gated_calendar_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bad_percent: int = 2,
) -> DataFrame:
    """Upsert the calendar batches that pass a data quality check, and quarantine the others in full.

    A row is invalid if it lacks a listing id, a valid date or a valid price. A batch is quarantined if more than
    ``max_bad_percent`` of its rows are invalid; it leaves the table unchanged and does not block later batches.
    """
    feed = read_feed(spark, data_dir, CALENDAR)
    is_invalid = (
        is_blank("listing_id") | valid_date("date").isNull() | ~is_valid_amount("price")
    )
    batch_stats = sorted(
        feed.groupBy("batch_no").agg(F.count("*"), F.count_if(is_invalid)).collect()
    )
    quarantined = {
        batch
        for batch, row_count, invalid_count in batch_stats
        if 100 * invalid_count > max_bad_percent * row_count
    }

    warehouse = Warehouse(spark, output_dir)
    table = warehouse.feed_table("calendar_gated", CALENDAR)
    apply_batches(warehouse.table("calendar_held", feed.schema), feed, quarantined)
    apply_batches(
        table,
        prepare_for_merge(feed, CALENDAR),
        {row.batch_no for row in batch_stats} - quarantined,
    )

    rows_after_by_batch = count_rows_after_batches(table)
    rows_after = 0
    report = []
    for batch, row_count, invalid_count in batch_stats:
        rows_after = rows_after_by_batch.get(batch, rows_after)
        report.append(
            (
                batch,
                row_count,
                invalid_count,
                "held" if batch in quarantined else "published",
                rows_after,
            )
        )
    return create_literal_df(
        spark,
        report,
        "batch_no int, row_count bigint, bad_rows bigint, status string, rows_after bigint",
    )


def _get_newer_updates(
    feed: DataFrame, watermarks: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return the latest update per key, unless it is at or below that key's high watermark from earlier merges."""
    latest = greatest_per_key(
        prepare_for_merge(feed, profile), [profile.key], FEED_ORDER
    )
    key_watermarks = watermarks.select(
        profile.key, F.struct(*FEED_ORDER).alias("standing")
    )
    is_newer = F.col("standing").isNull() | (F.struct(*FEED_ORDER) > F.col("standing"))
    return (
        latest.join(key_watermarks, profile.key, "left")
        .filter(is_newer)
        .select(*profile.treated_columns, *FEED_ORDER)
    )


def stored_keys(stored: DataFrame, profile: TableProfile) -> DataFrame:
    """Return the distinct record keys of the mergeable stored rows."""
    keys_df = filter_mergeable_rows(stored, profile).select(profile.key)
    return reduce_by_key(
        keys_df, [profile.key], lambda rows, keys: rows.dropDuplicates(keys)
    )


def _apply_updates(
    stored: DataFrame, updates: DataFrame, profile: TableProfile
) -> tuple[DataFrame, int]:
    """Return the updated table and its key count before the updates.

    A table written by a load already has one row per key, so its rows are copied without deduplication or a shuffle.
    """
    if stored.columns != profile.loaded_schema.names:
        return upsert(stored, updates, profile), stored_keys(stored, profile).count()
    return (
        filter_by_keys(stored, updates.select(profile.key), "left_anti").unionByName(
            with_commit_time(updates)
        ),
        stored.count(),
    )


def _merge_feed(
    warehouse: Warehouse, data_dir: str, profile: TableProfile, first_batch: int | None
) -> DataFrame:
    """Merge the batches that are new or have gained rows.

    A side table holds each key's high watermark: the scrape time and arrival id of its last merged update. The treated
    table's commit metadata records the matching version of that table, so the two can be resynchronized after a
    failure between their commits or after a restore.
    """
    spark = warehouse.spark
    table = warehouse.table(profile.treated_name)
    watermark_schema = (
        f"{profile.key} string, scraped_at timestamp_ntz, arrival_id bigint"
    )
    watermark_table = warehouse.table(
        f"{profile.name}_merged_times", watermark_schema, [profile.key], FEED_ORDER
    )
    checkpoint = next(
        (
            version.notes
            for version in table.lineage()
            if "feed_batches" in version.notes
        ),
        None,
    )
    merged_batch_sizes = dict(checkpoint["feed_batches"]) if checkpoint else {}
    watermark_version = (
        watermark_table.version(checkpoint["times_version"]) if checkpoint else None
    )

    feed = read_feed(spark, data_dir, profile)
    batch_sizes = _count_batch_rows(feed)
    changed_batches = (
        batch
        for batch, size in batch_sizes.items()
        if size > merged_batch_sizes.get(batch, 0)
    )
    pending_batches = [
        batch
        for batch in changed_batches
        if first_batch is None or batch >= first_batch
    ]
    pending_rows = feed.filter(F.col("batch_no").isin(pending_batches))
    updates = materialize(
        _get_newer_updates(
            pending_rows, watermark_table.read_version(watermark_version), profile
        )
    )

    new_watermarks = updates.select(profile.key, *FEED_ORDER)
    if watermark_version and watermark_version != watermark_table.current():
        watermark_table.restore(watermark_version)
    commit_metadata = {
        "times_version": (
            watermark_table.add(new_watermarks)
            if watermark_version
            else watermark_table.replace(new_watermarks)
        ).number,
        "feed_batches": sorted((merged_batch_sizes | batch_sizes).items()),
    }
    merged_rows, keys_before = _apply_updates(
        warehouse.treated(profile, data_dir), updates.drop(*FEED_ORDER), profile
    )
    upsert_count = updates.count()
    if upsert_count or not checkpoint:
        table.replace(merged_rows, **commit_metadata)
    else:
        table.commit(table.current().folders, table.current().schema, **commit_metadata)

    rows_after = warehouse.publish(profile.treated_name).count()
    metrics = (
        rows_after - keys_before,
        upsert_count - (rows_after - keys_before),
        rows_after,
    )
    return create_literal_df(
        spark, [metrics], "inserted bigint, updated bigint, rows_after bigint"
    )


@job
def merge_feeds_into_treated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    first_batch: int | None = None,
) -> DataFrame:
    """Merge the latest update per key into the published tables to keep them current between full loads.

    Each batch is merged once, and a late-arriving update never overwrites one scraped after it. Updates do overwrite
    rows from a full load, so if unmerged batches predate the last full load, skip them once with ``first_batch``.
    """
    warehouse = Warehouse(spark, output_dir, database)
    merge_tasks = (
        partial(_merge_feed, warehouse, data_dir, profile, first_batch)
        for profile in KEYED_TABLES
    )
    return union_with_table_name(
        dict(zip(RUN_ORDER, run_concurrently(spark, merge_tasks), strict=True))
    )
