"""Tests that large tables are reduced by key without any task buffering a whole input split. All rows are synthetic."""

import re

import pytest

from tests.support import (
    compare_with_sql,
    make_listing,
    night,
    plan_of,
    stored,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.models import rule_discovery
from tidystay.operators import lots
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.upsert import greatest_per_key, upsert
from tidystay.plans import availability, batches, load, typed, verification
from tidystay.profiles import CALENDAR
from tidystay.sources.inputs import read_raw, read_stored
from tidystay.sources.warehouse import Warehouse

NIGHTS = [
    night(str(listing_id), f"2025-03-{day}")
    for listing_id in range(100, 160)
    for day in range(10, 20)
]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Reduce the task size so that a few hundred rows are treated as a large table."""
    monkeypatch.setattr(lots, "TASK_ROWS", 300)
    monkeypatch.setattr(lots, "SIZING_FRACTION", 1.0)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("nights"),
        raw_calendar=NIGHTS[100:],
        stored_calendar=map(stored, NIGHTS[:400]),
        stored_listings=[stored(make_listing("100"))],
    )


@pytest.fixture
def calendars(spark, data_dir):
    return read_stored(spark, data_dir, CALENDAR), read_raw(spark, data_dir, CALENDAR)


def sorts_or_aggregates_before_shuffle(plan):
    """Return whether any calendar scan is sorted or aggregated before its first shuffle."""
    node_path, scan_stages = {}, []
    for indent, node in re.findall(r"^([ :+-]*)(\S.*)$", plan, re.MULTILINE):
        node_path = {
            depth: ancestor
            for depth, ancestor in node_path.items()
            if depth < len(indent)
        } | {len(indent): node}
        if "FileScan" in node and "listing_id" in node:
            scan_stages.append("\n".join(node_path.values()).rpartition("Exchange")[2])
    assert scan_stages
    return any(re.search(r"Sort \[|Aggregate\(", stage) for stage in scan_stages)


def test_upsert_and_verification_each_shuffle_once(spark, calendars, out):
    stored_df, raw_df = calendars
    merged_df = upsert(stored_df, prepare_for_merge(raw_df, CALENDAR), CALENDAR)
    merged_df.write.parquet(out)
    summary_df = verification.summarize_upsert(
        stored_df, raw_df, spark.read.parquet(out), CALENDAR
    )
    for plan in map(plan_of, (merged_df, summary_df)):
        assert plan.count("Exchange hashpartitioning") == 1
        assert not sorts_or_aggregates_before_shuffle(plan)
    assert collect_sorted_tuples(summary_df) == [(500, 100, 600, 0, 0, 0, 0, True)]


def test_partitions_scale_with_table_size_and_colocate_each_listing_month(
    calendars, monkeypatch
):
    monkeypatch.setattr(lots, "TASK_ROWS", 10)
    monkeypatch.setattr(lots, "CROWDED_SHARE", 1)
    deduplicated_df = greatest_per_key(calendars[1], CALENDAR.identity, ["price"])
    assert deduplicated_df.rdd.getNumPartitions() >= 50
    assert (
        len(
            set(
                collect_sorted_tuples(
                    deduplicated_df.selectExpr("listing_id", "spark_partition_id()")
                )
            )
        )
        == 50
    )


def test_hot_key_is_split_and_partially_reduced_before_final_shuffle(spark, tmp_path):
    hot_key_rows = [night("7", price=f"${price}.00") for price in range(100, 1000)]
    raw_df = read_raw(
        spark,
        write_inputs(
            tmp_path, raw_calendar=[*NIGHTS, *hot_key_rows, night(None, None)]
        ),
        CALENDAR,
    )
    deduplicated_df = greatest_per_key(raw_df, CALENDAR.identity, ["price"])
    assert re.search("WindowGroupLimit .* Partial", plan_of(deduplicated_df))
    assert not sorts_or_aggregates_before_shuffle(plan_of(deduplicated_df))
    assert collect_sorted_tuples(deduplicated_df) == collect_sorted_tuples(
        raw_df.filter("listing_id IS DISTINCT FROM '7' OR price = '$999.00'")
    )


def test_large_upsert_verification_matches_sql_on_edge_cases(spark, awkward_data):
    compare_with_sql(spark, verification.upsert_then_verify, awkward_data)


def test_feed_merge_does_not_buffer_stored_keys_before_shuffle(
    spark, calendars, awkward_data
):
    keys_df = batches.stored_keys(calendars[0].union(calendars[0]), CALENDAR)
    assert not sorts_or_aggregates_before_shuffle(plan_of(keys_df))
    assert keys_df.count() == 400
    compare_with_sql(spark, batches.merge_feeds_into_treated, awkward_data)


def test_occupancy_sorts_calendar_only_after_shuffle(spark, data_dir, awkward_data):
    assert not sorts_or_aggregates_before_shuffle(
        plan_of(availability.occupancy_rollup(spark, data_dir))
    )
    compare_with_sql(spark, availability.occupancy_rollup, awkward_data)


def test_occupancy_subtotals_count_distinct_listings_without_grouping_by_id(
    spark, tmp_path
):
    room_types = {"1": "loft", "2": "loft", "3": None}
    listings = [
        stored(
            make_listing(listing_id, neighbourhood_group="north", room_type=room_type)
        )
        for listing_id, room_type in room_types.items()
    ]
    listings.append(stored(make_listing("1", neighbourhood_group="south"), commit=0))
    dates = {
        "1": ("03-30", "03-31", "04-01"),
        "2": ("02-30", "04-01", "04-01", "05-01"),
        "3": ("05-01",),
    }
    nights = [
        night(listing_id, f"2025-{day}")
        for listing_id, days in dates.items()
        for day in days
    ]
    calendar = [stored(row, commit) for commit, row in enumerate(nights)]
    input_dir = write_inputs(
        tmp_path, stored_listings=listings, stored_calendar=calendar
    )
    result_df = availability.occupancy_rollup(spark, input_dir)
    subtotal_keys = re.findall(
        r"keys=\[([^]]*spark_grouping_id[^]]*)\]", plan_of(result_df)
    )
    assert [row[:6] for row in collect_sorted_tuples(result_df)] == [
        (0, "*", "*", "*", 6, 3),
        (1, "north", "*", "*", 6, 3),
        (2, "north", "", "*", 1, 1),
        (2, "north", "loft", "*", 5, 2),
        (3, "north", "", "2025-05", 1, 1),
        (3, "north", "loft", "2025-03", 2, 1),
        (3, "north", "loft", "2025-04", 2, 2),
        (3, "north", "loft", "2025-05", 1, 1),
    ]
    assert subtotal_keys
    assert not any(re.search(r"\bid#", keys) for keys in subtotal_keys)


def test_load_metrics_are_computed_in_one_shuffle(spark, calendars, awkward_data):
    metrics_df = load._compute_load_metrics(*calendars, CALENDAR)
    assert plan_of(metrics_df).count("Exchange hashpartitioning") == 1
    assert not sorts_or_aggregates_before_shuffle(plan_of(metrics_df))
    assert collect_sorted_tuples(metrics_df) == [(500, 0, 0, 0, 200, 300, 600)]
    compare_with_sql(spark, load.load_all_tables, awkward_data)


def test_candidate_key_evaluation_does_not_buffer_keys_before_shuffle(calendars):
    stored_df, raw_df = calendars
    combined_df = rule_discovery.TablePair(
        CALENDAR, stored_df, raw_df.union(raw_df.filter("listing_id = '150'"))
    ).rows()
    evaluation_df = rule_discovery._evaluate_key(
        combined_df, "calendar", CALENDAR.identity
    )
    assert not sorts_or_aggregates_before_shuffle(plan_of(evaluation_df))
    assert collect_sorted_tuples(evaluation_df) == [
        ("calendar", "listing_id,date", "repeated_key", 400, 510, 0, 10)
    ]


def test_typed_calendar_parses_once_and_sorts_only_after_shuffle(
    spark, data_dir, awkward_data, monkeypatch
):
    original_write_all = Warehouse.write_all
    plans = {}

    def capture_plans_and_write(warehouse, tables):
        plans.update({name: plan_of(df) for name, df in tables.items()})
        return original_write_all(warehouse, tables)

    monkeypatch.setattr(Warehouse, "write_all", capture_plans_and_write)
    assert typed.typed_calendar(spark, data_dir).count() == 500
    assert not sorts_or_aggregates_before_shuffle(plans["calendar_typed"])
    assert not any("RLIKE" in plan for plan in plans.values())
    compare_with_sql(spark, typed.typed_calendar, awkward_data)
