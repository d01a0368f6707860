"""Streaming ingestion jobs: calendar upserts, review files, and deduplicated listing updates.

Duplicates can arrive at any time, so no watermark can bound the state, and a streaming ``dropDuplicates``
would send all duplicates of a hot key to one task. Rows are therefore deduplicated within each micro-batch,
where Spark aggregates before the shuffle, and then checked against the output of earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.clock import epoch_days
from tidystay.functions.text import digest
from tidystay.operators.stages import (
    build_cleaning_pipeline,
    identified,
    prepare_for_merge,
)
from tidystay.operators.uploads import (
    QUARANTINE_SCHEMA,
    get_rejected_records,
    get_valid_rows,
    explode_upload_records,
)
from tidystay.profiles import CALENDAR, LISTINGS, REVIEWS
from tidystay.registry import job
from tidystay.sources.inputs import stream_feed, stream_uploads
from tidystay.sources.scratch import cached
from tidystay.sources.warehouse import Warehouse
from tidystay.streaming.runner import MicroBatch, run_micro_batches


@job
def stream_calendar_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the update stream into a cleaned calendar table. A late row never overwrites a newer one.

    Return the current table. The result is independent of arrival order, so no row is dropped for being late.
    """
    warehouse = Warehouse(spark, output_dir)
    table = warehouse.feed_table("calendar_streamed", CALENDAR)
    updates = prepare_for_merge(
        stream_feed(spark, data_dir, CALENDAR, files_per_batch), CALENDAR
    )
    run_micro_batches(
        warehouse,
        "calendar_streamed",
        updates.select(*table.schema.names),
        lambda batch_df, batch: batch.add(table, batch_df),
    )
    return table.read()


@job
def stream_review_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the records from uploaded review files, skipping duplicate uploads.

    The ``reviews_streamed_files`` table stores the content hash and upload ID of every ingested file.
    """
    warehouse = Warehouse(spark, output_dir)
    schema = REVIEWS.raw_schema.add("uploaded_at", "timestamp_ntz")
    reviews_table = warehouse.parted_table(
        "reviews_streamed", schema, epoch_days("uploaded_at")
    )
    quarantine_table = warehouse.table("reviews_streamed_quarantine", QUARANTINE_SCHEMA)
    ingested_files_table = warehouse.table(
        "reviews_streamed_files", "content binary, upload_id bigint"
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        unique_files = batch_df.groupBy(digest("csv_text").alias("content")).agg(
            F.min("upload_id").alias("upload_id")
        )
        with (
            cached(
                unique_files.join(
                    batch.read(ingested_files_table), "content", "left_anti"
                )
            ) as new_files,
            cached(
                explode_upload_records(
                    batch_df.join(new_files, "upload_id", "left_semi")
                )
            ) as records,
        ):
            batch.add(ingested_files_table, new_files)
            batch.add(quarantine_table, get_rejected_records(records))
            batch.add(
                reviews_table,
                build_cleaning_pipeline(REVIEWS).transform(
                    get_valid_rows(records, REVIEWS, "uploaded_at")
                ),
            )

    review_files = stream_uploads(spark, data_dir, files_per_batch).filter(
        F.col("folder") == REVIEWS.name
    )
    run_micro_batches(warehouse, "reviews_streamed", review_files, process_batch)
    return reviews_table.read().drop("uploaded_at")


@job
def stream_drop_resent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate listing updates and drop rows without an ID.

    Duplicates share the same ``scraped_at``, so a micro-batch reads only the daily partitions its rows fall in.
    """
    warehouse = Warehouse(spark, output_dir)
    feed = stream_feed(spark, data_dir, LISTINGS, files_per_batch)
    updates = identified(feed, "id").select("scraped_at", *LISTINGS.columns)
    updates_table = warehouse.parted_table(
        "listing_updates", updates.schema, epoch_days("scraped_at")
    )

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        existing_updates = batch.read(updates_table, updates_table.parts_of(batch_df))
        batch.add(
            updates_table,
            batch_df.distinct().join(existing_updates, batch_df.columns, "left_anti"),
        )

    run_micro_batches(warehouse, "listing_updates", updates, process_batch)
    return updates_table.read()
