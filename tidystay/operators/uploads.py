"""Validation of uploaded CSV files against the table schemas, splitting them into valid and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.csv_text import split_fields, split_records
from tidystay.operators.reshape import with_computed
from tidystay.profiles import ALL_TABLES, TableProfile

QUARANTINE_SCHEMA = "upload_id bigint, record_no int, reason string, text string"


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Add each file's ``header`` fields, its data ``records`` as text, and its header validation ``status``."""
    with_records = with_computed(uploads, records=split_records("csv_text"))
    return with_records.withColumns(
        {
            "header": split_fields(F.get("records", 0)),
            "records": F.slice("records", 2, F.size("records")),
        }
    ).withColumn("status", _header_status(F.col("folder"), F.col("header")))


def _header_status(folder: Column, header: Column) -> Column:
    known_headers = F.array(*(F.lit(list(profile.columns)) for profile in ALL_TABLES))
    expected = F.try_element_at(
        F.map_from_arrays(
            F.lit([profile.name for profile in ALL_TABLES]), known_headers
        ),
        folder,
    )
    return (
        F.when(expected.isNull(), "unknown_folder")
        .when(header.isNull(), "empty")
        .when(header == expected, "ok")
        .when(F.array_contains(known_headers, header), "wrong_table")
        .otherwise("schema_drift")
    )


def explode_upload_records(uploads: DataFrame) -> DataFrame:
    """Explode ``csv_text`` into one row per record of an accepted file and one row per rejected file.

    ``reason`` is null for a valid record. Otherwise it names the error, and ``text`` holds the raw record or
    the whole raw file. ``record_no`` starts at 1 after the header.
    """
    passthrough_columns = [name for name in uploads.columns if name != "csv_text"]
    is_accepted = F.col("status") == "ok"
    raw_texts = F.when(is_accepted, F.col("records")).otherwise(F.array("csv_text"))
    field_count_diff = F.size("fields") - F.col("width")
    reason = (
        F.when(~is_accepted, F.col("status"))
        .when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
    )
    return (
        parse_uploads(uploads)
        .select(
            *passthrough_columns,
            "status",
            F.size("header").alias("width"),
            raw_texts.alias("pieces"),
        )
        .select(
            *passthrough_columns,
            "status",
            "width",
            F.posexplode_outer("pieces").alias("index", "text"),
        )
        .filter(F.col("text").isNotNull())
        .withColumn("fields", F.when(is_accepted, split_fields("text")))
        .select(
            *passthrough_columns,
            F.when(is_accepted, F.col("index") + 1).alias("record_no"),
            "fields",
            reason.alias("reason"),
            F.when(reason.isNotNull(), F.col("text")).alias("text"),
        )
    )


def get_valid_rows(
    records: DataFrame, profile: TableProfile, *leading_columns: str
) -> DataFrame:
    """Return the valid records from ``explode_upload_records``, with ``leading_columns`` before the table's columns."""
    fields = (
        F.get("fields", index).alias(name) for index, name in enumerate(profile.columns)
    )
    return records.filter(F.col("reason").isNull()).select(*leading_columns, *fields)


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected files and records from ``explode_upload_records``, in ``QUARANTINE_SCHEMA``."""
    return records.filter(F.col("reason").isNotNull()).select(
        "upload_id", "record_no", "reason", "text"
    )
