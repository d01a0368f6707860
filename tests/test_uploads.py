"""Tests for the CSV upload jobs, using Python's ``csv`` module as the reference parser."""

import csv
import io

from tests.plain import parse_integer_price
from tests.support import (
    append_parquet_file,
    sort_rows,
    read_input_rows,
    stopped_at_commit,
    collect_sorted_tuples,
)
from tidystay.plans import uploads
from tidystay.plans.replay import replay_refused_uploads
from tidystay.profiles import ALL_TABLES, CALENDAR, LISTINGS, REVIEWS
from tidystay.sources.warehouse import Warehouse
from tidystay.streaming.ingest import stream_review_files

HEADERS = {profile.name: list(profile.columns) for profile in ALL_TABLES}


def parse_uploads(data_dir):
    """Yield each upload with its ``header``, its data ``records`` and the ID of the first upload of the same file."""
    first_upload_ids = {}
    for upload in sorted(
        read_input_rows(data_dir, "csv_uploads"), key=lambda upload: upload["upload_id"]
    ):
        content = io.StringIO(upload["csv_text"].removeprefix("﻿"), newline="")
        header, *records = [record for record in csv.reader(content) if record] or [[]]
        original_id = first_upload_ids.setdefault(
            (upload["folder"], upload["csv_text"]), upload["upload_id"]
        )
        yield upload | {"header": header, "records": records, "original": original_id}


def iter_valid_records(data_dir, profile):
    for upload in parse_uploads(data_dir):
        if (upload["folder"], upload["header"]) == (
            profile.name,
            HEADERS[profile.name],
        ):
            yield from (
                (upload, record)
                for record in upload["records"]
                if len(record) == len(profile.columns)
            )


def status(upload):
    if upload["folder"] not in HEADERS:
        return "unknown_folder"
    if upload["header"] in HEADERS.values():
        return "ok" if upload["header"] == HEADERS[upload["folder"]] else "wrong_table"
    return "schema_drift" if upload["header"] else "empty"


def expected_rejects(parsed_uploads, profile):
    for upload in parsed_uploads:
        if upload["folder"] == profile.name and status(upload) != "ok":
            yield upload["upload_id"], None, status(upload)
        elif upload["folder"] == profile.name:
            for record_number, record in enumerate(upload["records"], start=1):
                if field_count_diff := len(record) - len(profile.columns):
                    yield upload["upload_id"], record_number, (
                        "too_many_fields" if field_count_diff > 0 else "too_few_fields"
                    )


def test_upload_audit_matches_reference_parser(spark, any_data):
    expected = [
        (
            upload["upload_id"],
            upload["folder"],
            status(upload),
            len(upload["header"]),
            len(upload["records"]),
            sum(len(record) != len(upload["header"]) for record in upload["records"]),
            None if upload["original"] == upload["upload_id"] else upload["original"],
        )
        for upload in parse_uploads(any_data)
    ]
    assert collect_sorted_tuples(
        uploads.csv_upload_audit(spark, any_data)
    ) == sort_rows(expected)


def test_reads_valid_listings_unchanged_and_quarantines_rejects(spark, any_data, out):
    expected = [
        (upload["upload_id"], *record)
        for upload, record in iter_valid_records(any_data, LISTINGS)
    ]
    assert collect_sorted_tuples(
        uploads.read_listings_csv(spark, any_data, out)
    ) == sort_rows(expected)
    quarantine_df = (
        Warehouse(spark, out).table("listings_edit_upload_quarantine").read()
    )
    assert collect_sorted_tuples(quarantine_df.drop("text")) == sort_rows(
        expected_rejects(parse_uploads(any_data), LISTINGS)
    )


def test_calendar_load_keeps_latest_upload_per_key_and_is_idempotent(
    spark, any_data, out
):
    ranked_rows = []
    for upload, (
        listing_id,
        date,
        available,
        price,
        adjusted_price,
        min_nights,
        max_nights,
    ) in iter_valid_records(any_data, CALENDAR):
        row = (
            listing_id,
            date,
            available,
            parse_integer_price(price),
            parse_integer_price(adjusted_price),
            min_nights or "1",
            max_nights,
        )
        sort_key = (
            upload["uploaded_at"],
            upload["upload_id"],
            [(value is not None, value) for value in row],
        )
        ranked_rows.append((sort_key, (*row, listing_id + date, upload["upload_id"])))
    latest_by_key = {row[-2]: row for _, row in sorted(ranked_rows) if row[0]}
    for _ in range(2):
        assert collect_sorted_tuples(
            uploads.load_calendar_csv(spark, any_data, out)
        ) == sort_rows(latest_by_key.values())


def test_calendar_files_are_loaded_exactly_once_across_reruns_and_interruptions(
    spark, awkward_data, tmp_path, out
):
    upload_rows = read_input_rows(awkward_data, "csv_uploads")
    warehouse = Warehouse(spark, out)
    append_parquet_file(tmp_path, "csv_uploads", upload_rows[::2])
    uploads.load_calendar_csv(spark, str(tmp_path), out)
    append_parquet_file(tmp_path, "csv_uploads", upload_rows[1::2])
    with stopped_at_commit("calendar_uploaded_files"):
        uploads.load_calendar_csv(spark, str(tmp_path), out)

    resumed_df = uploads.load_calendar_csv(spark, str(tmp_path), out)
    assert collect_sorted_tuples(resumed_df) == collect_sorted_tuples(
        uploads.load_calendar_csv(spark, awkward_data)
    )
    quarantine_df = warehouse.table("calendar_upload_quarantine").read().drop("text")
    assert collect_sorted_tuples(quarantine_df) == sort_rows(
        expected_rejects(parse_uploads(awkward_data), CALENDAR)
    )

    committed_version = warehouse.table("calendar_uploaded").current()
    uploads.load_calendar_csv(spark, str(tmp_path), out)
    assert warehouse.table("calendar_uploaded").current() == committed_version


def test_each_review_file_is_streamed_once(spark, any_data):
    expected = [
        record
        for upload, record in iter_valid_records(any_data, REVIEWS)
        if record[0] and upload["original"] == upload["upload_id"]
    ]
    assert collect_sorted_tuples(stream_review_files(spark, any_data)) == sort_rows(
        expected
    )


def iter_replayed_cells(upload):
    header = upload["header"]
    matching_tables = [
        name
        for name, columns in HEADERS.items()
        if columns[0] in header and 2 * len(set(columns) & set(header)) > len(columns)
    ]
    if (
        status(upload) in ("ok", "empty")
        or len(matching_tables) != 1
        or len(set(header)) < len(header)
    ):
        return
    columns = HEADERS[matching_tables[0]]
    for record_number, record in enumerate(upload["records"], start=1):
        values = dict(zip(header, record, strict=False))
        if len(record) == len(header) and values[columns[0]]:
            for name in {*columns, *header}:
                origin = (
                    "missing"
                    if name not in header
                    else "matched" if name in columns else "added"
                )
                yield upload["upload_id"], record_number, matching_tables[
                    0
                ], name, values.get(name), origin


def test_replay_routes_rejected_files_by_header(spark, any_data):
    expected = [
        cell
        for upload in parse_uploads(any_data)
        for cell in iter_replayed_cells(upload)
    ]
    assert collect_sorted_tuples(replay_refused_uploads(spark, any_data)) == sort_rows(
        expected
    )


def test_replay_preserves_extra_columns_and_quarantines_rejects_once(
    spark, tmp_path, out
):
    csv_texts = [
        'date,"a ""note""",listing_id,price,Price,available\n2025-03-05,"x,\ny",7,,9,t\n1,2,,4,5,6\n1,2\n1,2,3,4,5,6,7',
        "listing_id,date,available,price,price\n7,2025-03-05,t,1,2",
        "listing_id,date,available\n7,2025-03-05,t",
        "listing_id,date,available,price,id,comments\n7,2025-03-05,t,1,2,3",
        "",
    ]
    upload_rows = [
        {"upload_id": upload_id, "folder": "elsewhere", "csv_text": text}
        for upload_id, text in enumerate(csv_texts)
    ]
    append_parquet_file(tmp_path, "csv_uploads", upload_rows)
    for _ in range(2):
        cells = collect_sorted_tuples(replay_refused_uploads(spark, str(tmp_path), out))
    assert cells == sort_rows(
        cell
        for upload in parse_uploads(tmp_path)
        for cell in iter_replayed_cells(upload)
    )

    warehouse = Warehouse(spark, out)
    extra_columns_json = r'{"a \"note\"":"x,\ny","Price":"9"}'
    expected_row = (
        0,
        1,
        "7",
        "2025-03-05",
        "t",
        "",
        None,
        None,
        None,
        extra_columns_json,
    )
    assert collect_sorted_tuples(warehouse.table("calendar_replayed").read()) == [
        expected_row
    ]
    assert collect_sorted_tuples(
        warehouse.table("replay_quarantine").read().drop("text")
    ) == [
        (0, 2, "blank_id"),
        (0, 3, "too_few_fields"),
        (0, 4, "too_many_fields"),
        (1, None, "repeated_column"),
        (2, None, "fits_no_table"),
        (3, None, "fits_several_tables"),
        (4, None, "fits_no_table"),
    ]
