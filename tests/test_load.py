"""Tests for the side effects of load jobs: publishing tables, rerunning and resuming."""

import pytest
from pyspark.ml import Pipeline, PipelineModel

from tests.support import (
    assert_results_equal,
    make_listing,
    night,
    run_sql,
    stopped_at_commit,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.operators.stages import (
    DropInvalidRows,
    build_cleaning_pipeline,
    format_stage,
)
from tidystay.plans import cleaning, cleaning_sql, load, load_sql, typed, versions
from tidystay.profiles import CALENDAR, REVIEWS
from tidystay.sources.inputs import read_raw
from tidystay.sources.warehouse import Warehouse

LOADS = {
    "listings_edit_transfo": (load.load_listings, load_sql.LOAD_LISTINGS),
    "calendar_transfo": (load.load_calendar, load_sql.LOAD_CALENDAR),
    "reviews_transfo": (load.load_reviews, load_sql.LOAD_REVIEWS),
}


@pytest.mark.parametrize("table", LOADS)
def test_load_is_idempotent(spark, awkward_data, out, table):
    job, query = LOADS[table]
    for _ in range(2):
        job(spark, awkward_data, out)
        assert_results_equal(
            spark.table(f"rentals.{table}"), run_sql(query, awkward_data)
        )


def test_interrupted_load_leaves_table_readable_and_completes_on_rerun(
    spark, tmp_path, out
):
    first_batch_dir = write_inputs(
        tmp_path / "first",
        raw_listings=[make_listing("1", name="Old"), make_listing("2", name="Kept")],
    )
    second_batch_dir = write_inputs(
        tmp_path / "second",
        raw_listings=[make_listing("1", name="New"), make_listing("3", name="Added")],
    )

    def read_published_rows():
        return collect_sorted_tuples(
            spark.table("rentals.listings_edit_transfo").select("id", "name")
        )

    load.load_listings(spark, first_batch_dir, out)
    with stopped_at_commit("listings_edit_transfo"):
        load.load_listings(spark, second_batch_dir, out)
    assert read_published_rows() == [("1", "old"), ("2", "kept")]
    load.load_listings(spark, second_batch_dir, out)
    assert read_published_rows() == [("1", "new"), ("2", "kept"), ("3", "added")]


def test_load_resumes_after_last_committed_table_with_same_metrics(
    spark, awkward_data, out
):
    with stopped_at_commit("calendar_transfo"):
        load.load_all_tables(spark, awkward_data, out)
    assert_results_equal(
        load.load_all_tables(spark, awkward_data, out),
        run_sql(load_sql.LOAD_ALL_TABLES, awkward_data),
    )
    for table in ("listings_edit_transfo", "calendar_transfo"):
        assert Warehouse(spark, out).table(table).current().number == 1
        assert_results_equal(
            spark.table(f"rentals.{table}"), run_sql(LOADS[table][1], awkward_data)
        )


def test_load_jobs_write_files_with_same_schema(spark, small_data, tmp_path):
    for job in (load.load_calendar, load.load_all_tables):
        job(spark, small_data, str(tmp_path / job.__name__))
        written_df = spark.read.parquet(
            *spark.table("rentals.calendar_transfo").inputFiles()
        )
        assert written_df.schema == CALENDAR.loaded_schema


def test_new_batch_is_loaded_under_same_job_name(spark, tmp_path, out):
    review = {"listing_id": "1"}
    for expected in [(3, 0, 1, 0, 2, 0, 2), (6, 0, 2, 0, 4, 0, 4)]:
        data_dir = write_inputs(
            tmp_path / "in", raw_reviews=[review, review, {"listing_id": ""}]
        )
        assert collect_sorted_tuples(
            load.load_all_tables(spark, data_dir, out, tables=["reviews"])
        ) == [("reviews", *expected)]


def test_load_can_be_rolled_back_and_reapplied(spark, tmp_path, out):
    batch_dirs = [
        write_inputs(tmp_path / name, raw_reviews=[{"listing_id": name}])
        for name in ("1", "2")
    ]
    for data_dir in batch_dirs:
        load.load_all_tables(spark, data_dir, out, tables=["reviews"])

    assert versions.restore_treated(spark, out, "reviews", 1).first().listing_id == "1"
    load.load_all_tables(spark, batch_dirs[1], out, tables=["reviews"])
    assert spark.table("rentals.reviews_transfo").first().listing_id == "2"
    versions_df = versions.table_versions(spark, out, "reviews_transfo").select(
        "version", "in_effect"
    )
    assert collect_sorted_tuples(versions_df) == [
        (1, False),
        (2, False),
        (3, True),
        (4, True),
    ]
    with pytest.raises(LookupError, match="no version 5"):
        versions.restore_treated(spark, out, "reviews", 5)


def test_unknown_table_is_rejected_before_any_write(spark, small_data, tmp_path):
    with pytest.raises(ValueError, match="unknown table payouts"):
        load.load_all_tables(
            spark, small_data, str(tmp_path), tables=["calendar", "payouts"]
        )
    assert not list(tmp_path.iterdir())


def test_thousands_separator_parsing_is_opt_in(spark, tmp_path):
    data_dir = write_inputs(tmp_path, raw_calendar=[night("1", price="$1,250.99")])
    assert load.load_calendar(spark, data_dir).first().price is None
    assert (
        load.load_calendar(spark, data_dir, keep_thousands=True).first().price == 1250
    )


def test_cleaning_stages_can_be_saved_and_loaded_as_pipeline(spark, awkward_data, out):
    raw_df = read_raw(spark, awkward_data, CALENDAR)
    Pipeline(stages=build_cleaning_pipeline(CALENDAR).stages).fit(raw_df).save(out)
    assert_results_equal(
        PipelineModel.load(out).transform(raw_df),
        run_sql(cleaning_sql.CLEAN_CALENDAR, awkward_data),
    )


def test_format_stage_is_noop_without_format_rules(spark, awkward_data):
    raw_df = read_raw(spark, awkward_data, REVIEWS)
    assert collect_sorted_tuples(
        format_stage(REVIEWS).transform(raw_df)
    ) == collect_sorted_tuples(raw_df)


def test_every_calendar_row_is_either_kept_or_quarantined(spark, awkward_data, out):
    cleaning.dropped_calendar_rows(spark, awkward_data, out)
    dropped_count = (
        Warehouse(spark, out)
        .table("calendar_dropped")
        .read()
        .groupBy()
        .sum("dropped_rows")
        .first()[0]
    )
    raw_df = read_raw(spark, awkward_data, CALENDAR)
    assert (
        DropInvalidRows("listing_id").transform(raw_df).count() + dropped_count
        == raw_df.count()
    )


def test_unparseable_rows_are_quarantined_with_raw_values(spark, tmp_path, out):
    data_dir = write_inputs(
        tmp_path / "in",
        raw_listings=[
            make_listing("1", price=""),
            make_listing("2", price="ask", latitude="91"),
        ],
        raw_calendar=[
            night("1"),
            night("1", price="ask"),
            night("1", price="ask"),
            night("", "2025-02-30"),
        ],
    )
    typed.typed_listings(spark, data_dir, out)
    typed.typed_calendar(spark, data_dir, out)

    def read_table_rows(table, *columns):
        return collect_sorted_tuples(
            Warehouse(spark, out).table(table).read().select(*columns)
        )

    assert read_table_rows("listings_typed", "id", "price") == [("1", None)]
    assert read_table_rows("listings_quarantine", "price", "bad_columns") == [
        ("ask", "latitude,price")
    ]
    assert read_table_rows("calendar_typed", "listing_id", "price") == [("1", 80)]
    quarantined = [("$80.00", "listing_id,date"), ("ask", "price"), ("ask", "price")]
    assert read_table_rows("calendar_quarantine", "price", "bad_columns") == quarantined
