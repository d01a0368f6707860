"""Tests for the output of jobs that rewrite stored tables."""

import shutil

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_results_equal,
    collect_dicts,
    run_sql,
    stopped_at_commit,
    collect_sorted_tuples,
)
from tidystay.functions.expressions_sql import clean_text, listed
from tidystay.operators.stages import FormatColumns
from tidystay.plans import dry_runs, load, storage, storage_sql, verification
from tidystay.plans.verification_sql import UPSERT_THEN_VERIFY
from tidystay.profiles import KEYED_TABLES, LISTINGS
from tidystay.sources.tables import VerificationError
from tidystay.sources.warehouse import Warehouse


def assert_published(spark, output_dir, profile, expected):
    """Assert that the files contain every column and the catalog table has the same rows without metadata columns."""
    assert_results_equal(
        Warehouse(spark, output_dir).table(profile.treated_name).read(), expected
    )
    assert_results_equal(
        spark.table(f"rentals.{profile.treated_name}"),
        expected.select(profile.treated_columns),
    )


def test_every_month_is_registered_as_a_partition(spark, awkward_data, out):
    months_df = storage.partition_calendar_by_month(spark, awkward_data, out).select(
        "night_month", "row_count"
    )
    assert collect_sorted_tuples(
        spark.table("rentals.calendar_by_month").groupBy("night_month").count()
    ) == collect_sorted_tuples(months_df)
    assert (
        spark.sql("SHOW PARTITIONS rentals.calendar_by_month").count()
        == months_df.count()
    )


def test_rewrite_that_loses_rows_is_not_published(
    spark, awkward_data, out, monkeypatch
):
    monkeypatch.setattr(storage, "last_written", lambda df, _: df.limit(5))
    with pytest.raises(VerificationError):
        storage.partition_calendar_by_month(spark, awkward_data, out)
    assert Warehouse(spark, out).table("calendar_by_month").current() is None


def test_reclean_changes_only_text_columns_and_is_idempotent(spark, awkward_data, out):
    assert not storage.reclean_stored_listings(spark, awkward_data, out).isEmpty()
    clean_exprs = listed(f"{clean_text('@')} AS @", LISTINGS.text_columns)
    expected = run_sql(
        f"SELECT * REPLACE ({clean_exprs}) FROM stored_listings", awkward_data
    )
    assert_published(spark, out, LISTINGS, expected)
    assert storage.reclean_stored_listings(spark, awkward_data, out).isEmpty()


def test_incomplete_reclean_is_not_published(spark, awkward_data, out, monkeypatch):
    monkeypatch.setattr(storage, "format_stage", lambda _: FormatColumns(["name"]))
    with pytest.raises(VerificationError):
        storage.reclean_stored_listings(spark, awkward_data, out)
    assert Warehouse(spark, out).table("listings_edit_transfo").current() is None


@pytest.mark.parametrize(
    ("table", "after"), [("listings_edit_transfo", 0), ("delisted", 1)]
)
def test_interrupted_purge_completes_on_rerun_with_same_report(
    spark, awkward_data, out, table, after
):
    with stopped_at_commit(table, after):
        storage.purge_delisted(spark, awkward_data, out)
    expected = run_sql(storage_sql.PURGE_DELISTED, awkward_data)
    assert expected.num_rows > 0
    assert_results_equal(storage.purge_delisted(spark, awkward_data, out), expected)
    for profile in KEYED_TABLES:
        retained_rows_sql = f"""
            FROM stored_{profile.dataset} stored
            ANTI JOIN ({storage_sql.PURGE_DELISTED}) gone ON gone.id = stored.{profile.id_column}
        """
        assert_published(spark, out, profile, run_sql(retained_rows_sql, awkward_data))


def test_reports_reflect_latest_load_when_input_and_output_share_a_directory(
    spark, small_data, tmp_path
):
    base_dir = str(tmp_path)
    for profile in KEYED_TABLES:
        shutil.copy(f"{small_data}/raw_{profile.dataset}.parquet", base_dir)
        (tmp_path / profile.treated_name).mkdir()
        shutil.copy(
            f"{small_data}/stored_{profile.dataset}.parquet",
            tmp_path / profile.treated_name,
        )

    def get_planned_actions():
        return {
            row.action
            for row in dry_runs.calendar_merge_plan(spark, base_dir).collect()
        }

    assert "insert" in get_planned_actions()
    load_summary = (
        load.load_all_tables(spark, base_dir, base_dir)
        .filter("table_name = 'calendar'")
        .first()
    )
    assert get_planned_actions() == {"keep", "unchanged"}
    assert (
        storage.current_calendar_snapshot(spark, base_dir).count()
        == load_summary.rows_after
    )
    assert_results_equal(
        verification.verify_upsert(spark, base_dir, base_dir),
        run_sql(UPSERT_THEN_VERIFY, small_data),
    )


@pytest.mark.parametrize("listed", [True, False], ids=["given listing", "own listing"])
def test_storage_reports_stay_accurate_after_loads_into_data_directory(
    spark, small_data, tmp_path, listed
):
    base_dir = str(tmp_path)
    input_names = [
        f"{prefix}_{profile.dataset}"
        for prefix in ("raw", "stored")
        for profile in KEYED_TABLES
    ]
    for name in input_names + ["bucket_objects"] * listed:
        shutil.copy(f"{small_data}/{name}.parquet", base_dir)
    missing_files = collect_sorted_tuples(storage.missing_data_files(spark, base_dir))
    initial_inventory = collect_dicts(storage.file_inventory(spark, base_dir))
    load.load_listings(spark, base_dir, base_dir)
    row_counts = dict(
        collect_sorted_tuples(
            load.load_all_tables(spark, base_dir, base_dir).select(
                "table_name", "rows_after"
            )
        )
    )

    defects = collect_dicts(storage.defects_by_commit(spark, base_dir))
    assert all(
        row["commit_time"] and row["file_count"] and not row["repeated_key_rows"]
        for row in defects
    )
    assert sum(row["row_count"] for row in defects) == sum(row_counts.values())
    assert (
        collect_sorted_tuples(storage.missing_data_files(spark, base_dir))
        == missing_files
    )

    inventory = collect_dicts(storage.file_inventory(spark, base_dir))
    new_files = [
        row
        for row in inventory
        if row not in initial_inventory and row["kind"] != "other"
    ]
    assert all(row in inventory for row in initial_inventory)
    assert {tmp_path / row["object_key"] for row in new_files} == set(
        tmp_path.glob("*/data/*/part-*.parquet")
    )
    assert all(
        row["row_count"] == pq.read_metadata(tmp_path / row["object_key"]).num_rows
        for row in new_files
    )
    for kind, total in [
        ("current", sum(row_counts.values())),
        ("superseded", row_counts["listings_edit"]),
    ]:
        assert (
            sum(row["row_count"] for row in new_files if row["kind"] == kind) == total
        )
