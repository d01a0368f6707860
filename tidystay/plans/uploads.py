"""Audit and load uploaded CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.functions.csv_text import split_fields
from tidystay.functions.text import digest
from tidystay.operators.skew import filter_by_keys, join_summary
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.uploads import (
    parse_uploads,
    get_rejected_records,
    get_valid_rows,
    explode_upload_records,
)
from tidystay.profiles import CALENDAR, LISTINGS, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_uploads
from tidystay.sources.scratch import materialize
from tidystay.sources.warehouse import Warehouse


@job
def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header, count its malformed records and detect duplicate uploads.

    ``status`` is ``ok``, ``empty``, ``unknown_folder``, ``wrong_table`` (the header matches another table) or
    ``schema_drift``. ``repeat_of`` is the id of the first upload with the same content in the same folder.
    """
    header_field_count = F.col("header_fields")
    malformed_records = F.filter(
        "records", lambda record: F.size(split_fields(record)) != header_field_count
    )
    audit_df = materialize(
        parse_uploads(read_uploads(spark, data_dir))
        .withColumn("header_fields", F.zeroifnull(F.array_size("header")))
        .select(
            "upload_id",
            "folder",
            "status",
            header_field_count,
            F.size("records").cast("bigint").alias("records"),
            F.size(malformed_records).cast("bigint").alias("bad_records"),
            digest("csv_text").alias("content"),
        )
    )
    first_uploads_df = audit_df.groupBy("folder", "content").agg(
        F.min("upload_id").alias("original")
    )
    return (
        join_summary(audit_df, first_uploads_df, ["folder", "content"])
        .select(
            *audit_df.columns,
            F.nullif(F.col("original"), F.col("upload_id")).alias("repeat_of"),
        )
        .drop("content")
    )


def _read_table_uploads(
    spark: SparkSession, data_dir: str, profile: TableProfile
) -> DataFrame:
    return read_uploads(spark, data_dir).filter(F.col("folder") == profile.name)


@job
def read_listings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded listings files into string columns, and quarantine rejected files and records."""
    records_df = materialize(
        explode_upload_records(_read_table_uploads(spark, data_dir, LISTINGS))
    )
    Warehouse(spark, output_dir).write(
        "listings_edit_upload_quarantine", get_rejected_records(records_df)
    )
    return get_valid_rows(records_df, LISTINGS, "upload_id")


@job
def load_calendar_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally upsert new calendar uploads, keeping the latest upload's row for each listing and date.

    Files are marked as loaded in the final step, so an interrupted run reprocesses them on retry. This is
    idempotent because both the calendar and quarantine tables are keyed.
    """
    warehouse = Warehouse(spark, output_dir)
    upload_columns = ["uploaded_at", "upload_id"]
    schema = CALENDAR.treated_schema.add("uploaded_at", "timestamp_ntz").add(
        "upload_id", "long"
    )
    calendar_table = warehouse.table(
        "calendar_uploaded",
        schema,
        [CALENDAR.key],
        [*upload_columns, *CALENDAR.columns],
    )
    quarantine_table = warehouse.table(
        "calendar_upload_quarantine", key=["upload_id", "record_no"], order=["reason"]
    )
    loaded_files_table = warehouse.table("calendar_uploaded_files")

    uploads_df = _read_table_uploads(spark, data_dir, CALENDAR)
    if loaded_files_table.current():
        uploads_df = filter_by_keys(
            uploads_df,
            uploads_df.select("upload_id").subtract(loaded_files_table.read()),
            "left_semi",
        )
    if not uploads_df.isEmpty():
        records_df = materialize(explode_upload_records(uploads_df))
        updates_df = prepare_for_merge(
            get_valid_rows(records_df, CALENDAR, *upload_columns), CALENDAR
        ).select(*schema.names)
        run_concurrently(
            spark,
            [
                lambda: calendar_table.add(updates_df),
                lambda: quarantine_table.add(get_rejected_records(records_df)),
            ],
        )
        loaded_files_table.add(uploads_df.select("upload_id"))
    return calendar_table.read().drop("uploaded_at")
