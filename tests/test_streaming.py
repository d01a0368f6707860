"""Tests that streaming results do not depend on micro-batch boundaries or on where a run is interrupted."""

import shutil
from datetime import datetime, timedelta
from random import Random

import pytest

from tests.support import (
    append_parquet_file,
    read_input_rows,
    night,
    stopped_at_commit,
    collect_sorted_tuples,
)
from tidystay.sources.tables import VersionedTable
from tidystay.sources.warehouse import Warehouse
from tidystay.streaming import alerts, bursts, ingest, unknown_listings

# Maps each streaming job to its input feeds and the table that a micro-batch commits last.
STREAMS = {
    ingest.stream_calendar_upsert: (["calendar_feed"], "calendar_streamed"),
    ingest.stream_review_files: (["csv_uploads"], "reviews_streamed"),
    ingest.stream_drop_resent: (["listing_feed"], "listing_updates"),
    alerts.stream_quality_windows: (["calendar_feed"], "calendar_hourly_quality"),
    alerts.stream_price_jumps: (["calendar_feed"], "calendar_accepted_prices"),
    bursts.stream_update_bursts: (["calendar_feed"], "calendar_daily_bursts"),
    unknown_listings.stream_unknown_listings: (
        ["calendar_feed", "listing_feed"],
        "new_listing_sightings",
    ),
}
BATCH_CUTOFFS = (datetime(2025, 3, 8, 12), datetime(2025, 3, 10, 12))
START = datetime(2025, 3, 6)


def by_time(rows):
    return [
        [
            row
            for row in rows
            if sum(row["received_at"] > cutoff for cutoff in BATCH_CUTOFFS)
            == batch_index
        ]
        for batch_index in range(3)
    ]


def at_random(rows):
    Random(5).shuffle(rows)
    return [rows[batch_index::3] for batch_index in range(3)]


def update(arrival_id, time_offset, listing_id="1", **overrides):
    arrival_metadata = {
        "arrival_id": arrival_id,
        "batch_no": 1,
        "scraped_at": START + time_offset,
        "received_at": START + time_offset,
    }
    return night(listing_id) | {"id": listing_id} | arrival_metadata | overrides


@pytest.mark.parametrize(
    ("job", "cut"),
    [
        (ingest.stream_calendar_upsert, at_random),
        (ingest.stream_review_files, at_random),
        (ingest.stream_drop_resent, at_random),
        (alerts.stream_quality_windows, at_random),
        (alerts.stream_price_jumps, by_time),
        (alerts.stream_price_jumps, at_random),
        (bursts.stream_update_bursts, by_time),
        (bursts.stream_update_bursts, at_random),
        (unknown_listings.stream_unknown_listings, by_time),
        (unknown_listings.stream_unknown_listings, at_random),
    ],
)
def test_incremental_runs_with_interruption_match_single_run(
    spark, awkward_data, tmp_path, out, job, cut
):
    feeds, last_table = STREAMS[job]
    data_dir = str(tmp_path / "in")
    append_parquet_file(
        data_dir, "stored_listings", read_input_rows(awkward_data, "stored_listings")
    )
    batches_by_feed = {feed: cut(read_input_rows(awkward_data, feed)) for feed in feeds}
    for batch_index in range(3):
        for feed in feeds:
            append_parquet_file(data_dir, feed, batches_by_feed[feed][batch_index])
        if batch_index == 1:
            with stopped_at_commit(last_table):
                job(spark, data_dir, out)
        else:
            result_df = job(spark, data_dir, out, files_per_batch=1)
    expected = collect_sorted_tuples(job(spark, awkward_data))
    assert expected
    assert collect_sorted_tuples(result_df) == expected


def test_deduplicates_row_resent_a_year_later_after_restart(spark, tmp_path, out):
    for arrival_id, received_at in enumerate([START, START + timedelta(days=365)]):
        append_parquet_file(
            tmp_path,
            "listing_feed",
            [update(arrival_id, timedelta(), received_at=received_at)],
        )
        assert ingest.stream_drop_resent(spark, str(tmp_path), out).count() == 1


def test_routes_rows_more_than_a_day_late_to_late_rows_table(spark, tmp_path, out):
    for arrival_id, delay in enumerate(
        [timedelta(days=1), timedelta(days=1, microseconds=1)]
    ):
        append_parquet_file(
            tmp_path, "calendar_feed", [update(arrival_id, delay, scraped_at=START)]
        )
    hourly_df = alerts.stream_quality_windows(
        spark, str(tmp_path), out, files_per_batch=1
    )
    assert collect_sorted_tuples(hourly_df) == [(START, 1, 0, 0, 0, False)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out}/calendar_late_rows").select("arrival_id")
    ) == [(1,)]


def test_updates_stay_quarantined_across_restarts_unless_listing_arrives_in_time(
    spark, tmp_path, out
):
    def run_and_get_quarantined_ids():
        result_df = unknown_listings.stream_unknown_listings(spark, str(tmp_path), out)
        return collect_sorted_tuples(result_df.select("listing_id"))

    append_parquet_file(
        tmp_path,
        "calendar_feed",
        [update(1, timedelta(), "comes"), update(2, timedelta(), "too late")],
    )
    append_parquet_file(tmp_path, "listing_feed", [])
    with stopped_at_commit("new_listing_sightings"):
        run_and_get_quarantined_ids()
    assert run_and_get_quarantined_ids() == [("comes",), ("too late",)]
    listing_updates = [
        update(1, timedelta(hours=24), "comes"),
        update(2, timedelta(hours=24, microseconds=1), "too late"),
    ]
    append_parquet_file(tmp_path, "listing_feed", listing_updates)
    assert run_and_get_quarantined_ids() == [("too late",)]


def test_late_intermediate_update_retracts_price_jump_alert(spark, tmp_path, out):
    def ingest_and_get_alerts(*price_updates):
        append_parquet_file(
            tmp_path,
            "calendar_feed",
            [
                update(hour, timedelta(hours=hour), price=price)
                for hour, price in price_updates
            ],
        )
        return collect_sorted_tuples(
            alerts.stream_price_jumps(spark, str(tmp_path), out).select(
                "old_price", "new_price"
            )
        )

    assert ingest_and_get_alerts((1, "$100"), (3, "$130")) == [(100, 130)]
    assert ingest_and_get_alerts((2, "$115")) == []
    assert ingest_and_get_alerts((4, "$100")) == [(130, 100)]


@pytest.mark.parametrize(
    "job", [ingest.stream_calendar_upsert, alerts.stream_quality_windows]
)
def test_rejects_existing_tables_without_checkpoint(spark, tmp_path, out, job):
    append_parquet_file(tmp_path, "calendar_feed", [update(1, timedelta())])
    job(spark, str(tmp_path), out)
    dir_without_checkpoint = shutil.copytree(
        out, tmp_path / "copy", ignore=shutil.ignore_patterns("progress")
    )
    append_parquet_file(tmp_path, "calendar_feed", [update(2, timedelta(hours=1))])
    for _ in range(2):
        with pytest.raises(Exception, match="saved progress"):
            job(spark, str(tmp_path), str(dir_without_checkpoint))


@pytest.mark.parametrize(
    ("job", "steps"),
    [
        (bursts.stream_update_bursts, 40),
        (ingest.stream_drop_resent, 6),
        (alerts.stream_price_jumps, 6),
    ],
)
def test_micro_batch_reads_and_writes_only_affected_partition(
    spark, tmp_path, out, monkeypatch, job, steps
):
    (feed,), table_name = STREAMS[job]

    def append_update(arrival_id, time_offset):
        append_parquet_file(
            tmp_path,
            feed,
            [update(arrival_id, time_offset, date=str((START + time_offset).date()))],
        )

    for arrival_id in range(steps):
        append_update(
            arrival_id, timedelta(days=31 * (arrival_id // 2), minutes=1 + arrival_id)
        )
    original_scan = VersionedTable.scan
    scanned_folder_counts = []
    monkeypatch.setattr(
        VersionedTable,
        "scan",
        lambda *args: scanned_folder_counts.append(len(args[1]))
        or original_scan(*args),
    )
    job(spark, str(tmp_path), out, files_per_batch=1)
    assert len(scanned_folder_counts) > steps and max(scanned_folder_counts[:-1]) == 1

    table = Warehouse(spark, out).table(table_name)
    folders_before = set(table.current().folders)
    append_update(steps, timedelta(days=31))
    job(spark, str(tmp_path), out)
    assert (
        len(
            {
                folder.split("/")[1]
                for folder in folders_before ^ set(table.current().folders)
            }
        )
        == 1
    )
