"""Tests that verification passes a correct load and classifies the errors in a corrupted one. The faults are synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    collect_dicts,
    make_listing,
    night,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.upsert import upsert
from tidystay.plans import verification
from tidystay.profiles import CALENDAR
from tidystay.sources.inputs import read_raw
from tidystay.sources.warehouse import Warehouse

KEY_ERROR_METRICS = ("lost_keys", "wrong_keys", "repeated_keys", "stray_keys")


@pytest.fixture(scope="module")
def first(tmp_path_factory):
    calendar_rows = [night("1"), night("2", price="")]
    return write_inputs(
        tmp_path_factory.mktemp("first"),
        raw_listings=[make_listing("1")],
        raw_calendar=calendar_rows,
    )


@pytest.fixture(scope="module")
def second(tmp_path_factory):
    calendar_rows = [night("1", price="$95.00"), night("3")]
    return write_inputs(
        tmp_path_factory.mktemp("second"),
        raw_listings=[make_listing("3")],
        raw_calendar=calendar_rows,
    )


def test_verifies_initial_load_without_reloading(spark, first, out):
    assert all(
        row.passed for row in verification.load_then_verify(spark, first, out).collect()
    )
    calendar_table = Warehouse(spark, out).table("calendar_transfo")
    calendar_table.replace(calendar_table.read().filter("listing_id = '1'"))
    report_df = verification.verify_first_load(spark, first, out).select(
        "table_name", "passed"
    )
    assert collect_sorted_tuples(report_df) == [
        ("calendar", False),
        ("listings_edit", True),
    ]


def test_verifies_incremental_load_against_previous_version(spark, first, second, out):
    verification.upsert_then_verify(spark, first, out)
    for job in (verification.upsert_then_verify, verification.verify_upsert):
        report_df = job(spark, second, out).drop(*KEY_ERROR_METRICS)
        assert collect_sorted_tuples(report_df) == [
            ("calendar", 2, 1, 3, True),
            ("listings_edit", 1, 1, 2, True),
        ]


def test_failed_verification_leaves_both_tables_unchanged(
    spark, first, second, out, monkeypatch
):
    verification.upsert_then_verify(spark, first, out)
    monkeypatch.setattr(verification, "upsert", lambda *args: upsert(*args).limit(2))
    report_df = verification.upsert_then_verify(spark, second, out).select(
        "table_name", "passed"
    )
    assert collect_sorted_tuples(report_df) == [
        ("calendar", False),
        ("listings_edit", True),
    ]
    assert collect_sorted_tuples(
        spark.table("rentals.listings_edit_transfo").select("id")
    ) == [("1",)]
    assert Warehouse(spark, out).table("calendar_transfo").current().number == 1


def make_listing_mutator(listing_id, **overrides):
    def mutate(df):
        is_target = F.col("listing_id") == listing_id
        return df.withColumns(
            {
                name: F.when(is_target, value).otherwise(F.col(name))
                for name, value in overrides.items()
            }
        )

    return mutate


@pytest.mark.parametrize(
    ("spoil", "fault"),
    [
        pytest.param(
            lambda df: df.filter("listing_id != '2'"),
            "lost_keys",
            id="stored row dropped",
        ),
        pytest.param(
            make_listing_mutator("1", price=80), "wrong_keys", id="update not applied"
        ),
        pytest.param(
            make_listing_mutator("2", price=80, adjusted_price=None),
            "wrong_keys",
            id="null in another column",
        ),
        pytest.param(
            lambda df: df.union(df.filter("listing_id = '3'")),
            "repeated_keys",
            id="inserted twice",
        ),
        pytest.param(
            lambda df: df.union(
                df.filter("listing_id = '3'").withColumn("key", F.lit(None))
            ),
            "stray_keys",
            id="row without a key",
        ),
    ],
)
def test_each_upsert_fault_increments_only_its_own_metric(
    spark, first, second, spoil, fault
):
    stored_df = prepare_for_merge(read_raw(spark, first, CALENDAR), CALENDAR)
    raw_df = read_raw(spark, second, CALENDAR)
    corrupted_df = spoil(
        upsert(stored_df, prepare_for_merge(raw_df, CALENDAR), CALENDAR)
    )
    (summary,) = collect_dicts(
        verification.summarize_upsert(stored_df, raw_df, corrupted_df, CALENDAR)
    )
    assert {name: summary[name] for name in KEY_ERROR_METRICS if summary[name]} == {
        fault: 1
    }
    assert not summary["passed"]
