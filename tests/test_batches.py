"""Test incremental feed loads: failure recovery, time travel and batch quarantine."""

from datetime import datetime

from tests.support import (
    append_parquet_file,
    assert_results_equal,
    read_input_rows,
    night,
    run_sql,
    stopped_at_commit,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.plans import batches, batches_sql, load
from tidystay.sources.batch_log import get_applied_batches
from tidystay.sources.warehouse import Warehouse
from tidystay.streaming.ingest_sql import STREAM_CALENDAR_UPSERT


def write_feed_through_batch(folder, data_dir, feed, max_batch_no):
    return write_inputs(
        folder,
        **{
            feed: [
                row
                for row in read_input_rows(data_dir, feed)
                if row["batch_no"] <= max_batch_no
            ]
        },
    )


def test_reruns_apply_only_new_batches(spark, awkward_data, tmp_path, out):
    data_dir = write_feed_through_batch(
        tmp_path / "in", awkward_data, "listing_feed", 2
    )
    batches.incremental_listing_load(spark, data_dir, out)
    append_parquet_file(
        data_dir,
        "listing_feed",
        (
            row
            for row in read_input_rows(awkward_data, "listing_feed")
            if row["batch_no"] > 2
        ),
    )
    expected = run_sql(batches_sql.INCREMENTAL_LISTING_LOAD, awkward_data)
    for _ in range(2):
        assert_results_equal(
            batches.incremental_listing_load(spark, data_dir, out), expected
        )
    table = Warehouse(spark, out).table("listings_incremental")
    assert get_applied_batches(table) == [1, 2, 3, 4, 5, 9]
    assert table.current().number == 6


def test_failed_commit_leaves_table_at_previous_batch(
    spark, awkward_data, tmp_path, out
):
    with stopped_at_commit("listings_incremental", after=2):
        batches.incremental_listing_load(spark, awkward_data, out)
    query = batches_sql.INCREMENTAL_LISTING_LOAD
    partial_data_dir = write_feed_through_batch(
        tmp_path, awkward_data, "listing_feed", 2
    )
    assert_results_equal(
        Warehouse(spark, out).table("listings_incremental").read(),
        run_sql(query, partial_data_dir),
    )
    assert_results_equal(
        batches.incremental_listing_load(spark, awkward_data, out),
        run_sql(query, awkward_data),
    )


def test_earlier_version_supports_time_travel_restore_and_replay(
    spark, awkward_data, tmp_path, out
):
    version_log = collect_sorted_tuples(
        batches.calendar_version_log(spark, awkward_data, out)
    )
    expected_at_batch_3 = run_sql(
        STREAM_CALENDAR_UPSERT,
        write_feed_through_batch(tmp_path, awkward_data, "calendar_feed", 3),
    )
    table = Warehouse(spark, out).table(batches.CALENDAR_VERSIONS)

    assert_results_equal(
        batches.calendar_as_of_batch(spark, out, 3), expected_at_batch_3
    )
    assert_results_equal(table.read(), run_sql(STREAM_CALENDAR_UPSERT, awkward_data))
    batches.calendar_as_of_batch(spark, out, 3, restore=True)
    assert_results_equal(table.read(), expected_at_batch_3)
    assert (
        collect_sorted_tuples(batches.calendar_version_log(spark, awkward_data, out))
        == version_log
    )


def test_held_batches_are_fully_quarantined_exactly_once(spark, awkward_data, out):
    with stopped_at_commit("calendar_gated", after=1):
        batches.gated_calendar_batches(spark, awkward_data, out)
    report_df = batches.gated_calendar_batches(spark, awkward_data, out)
    assert_results_equal(
        report_df, run_sql(batches_sql.GATED_CALENDAR_BATCHES, awkward_data)
    )

    warehouse = Warehouse(spark, out)
    quarantined_df = warehouse.table("calendar_held").read()
    published_df = warehouse.table("calendar_gated").read()
    expected = collect_sorted_tuples(
        report_df.filter("status = 'held'").select("batch_no", "row_count")
    )
    assert 0 < len(expected) < report_df.count()
    assert collect_sorted_tuples(quarantined_df.groupBy("batch_no").count()) == expected
    assert published_df.join(quarantined_df, "arrival_id").isEmpty()


def update(listing_id, batch_no, day, price):
    scraped_at = datetime(2025, 3, day)
    return night(listing_id, price=price) | {
        "arrival_id": day,
        "batch_no": batch_no,
        "scraped_at": scraped_at,
    }


def test_updates_since_last_delivery_are_merged_into_published_table(
    spark, tmp_path, out
):
    feed = [
        update("1", 1, 1, "$10"),
        update("2", 2, 7, "$20"),
        update("2", 3, 6, "$30"),
        update("3", 3, 8, "$40"),
    ]
    data_dir = write_inputs(
        tmp_path / "in", raw_calendar=[night("1"), night("2")], calendar_feed=feed
    )
    load.load_calendar(spark, data_dir, out)
    batches.merge_feeds_into_treated(spark, data_dir, out, first_batch=2)
    published_df = spark.table("rentals.calendar_transfo").select("listing_id", "price")
    assert collect_sorted_tuples(published_df) == [("1", 80), ("2", 20), ("3", 40)]


def test_late_or_already_merged_updates_do_not_overwrite_newer_data(
    spark, tmp_path, out
):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_calendar=[night("1")],
        calendar_feed=[update("1", 1, 7, "$200")],
    )

    def run_merge():
        report = (
            batches.merge_feeds_into_treated(spark, data_dir, out)
            .filter("table_name = 'calendar'")
            .first()
        )
        return report[1:], collect_sorted_tuples(
            spark.table("rentals.calendar_transfo").select("listing_id", "price")
        )

    assert run_merge() == ((1, 0, 1), [("1", 200)])
    append_parquet_file(
        data_dir, "calendar_feed", [update("1", 2, 6, "$100"), update("2", 1, 8, "$50")]
    )
    with stopped_at_commit("calendar_transfo"):
        run_merge()
    assert run_merge() == ((1, 0, 2), [("1", 200), ("2", 50)])
    load.load_calendar(spark, data_dir, out)
    assert run_merge() == ((0, 0, 2), [("1", 80), ("2", 50)])


def test_incremental_merges_match_single_merge(spark, awkward_data, tmp_path, out):
    def read_published_tables(database):
        return [
            collect_sorted_tuples(spark.table(f"{database}.{name}_transfo"))
            for name in ("listings_edit", "calendar")
        ]

    stored_tables = {
        name: read_input_rows(awkward_data, name)
        for name in ("stored_listings", "stored_calendar")
    }
    data_dir = write_inputs(tmp_path / "in", **stored_tables)
    for batch_numbers in [(3, 4), (1, 2), (5, 9)]:
        for feed in ("listing_feed", "calendar_feed"):
            append_parquet_file(
                data_dir,
                feed,
                (
                    row
                    for row in read_input_rows(awkward_data, feed)
                    if row["batch_no"] in batch_numbers
                ),
            )
        batches.merge_feeds_into_treated(spark, data_dir, out)
    batches.merge_feeds_into_treated(spark, data_dir)
    assert read_published_tables("rentals") == read_published_tables("rentals_trial")
