"""Tests that the lineage of published rows matches the loads that wrote them and the files on disk."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_dicts,
    make_listing,
    night,
    stopped_at_commit,
    stored,
    collect_sorted_tuples,
    write_inputs,
)
from tidystay.plans.tracing import trace_published_rows, trace_tables
from tidystay.sources.warehouse import Warehouse

MARCH = "20250303120000000"
APRIL = "20250403120000000"


def test_key_has_commit_time_of_latest_load_containing_it(spark, tmp_path, out):
    stored_rows = [
        stored(make_listing("old"), 1),
        stored(make_listing("old"), 2),
        stored(make_listing("both"), 10**17 - 1),
    ]
    first_dir = write_inputs(
        tmp_path / "first",
        stored_listings=stored_rows,
        raw_listings=[make_listing("both"), make_listing("new")],
    )
    second_dir = write_inputs(
        tmp_path / "second",
        raw_listings=[make_listing("new")],
        raw_calendar=[night("7")],
    )

    def get_commit_times(df):
        return dict(collect_sorted_tuples(df.select("record_key", "commit_time")))

    expected = {"old": f"{2:017d}", "both": MARCH, "new": MARCH}
    assert get_commit_times(trace_published_rows(spark, first_dir, out)) == expected
    expected |= {"new": APRIL, "72025-03-05": APRIL}
    assert (
        get_commit_times(
            trace_published_rows(spark, second_dir, out, commit_time=APRIL)
        )
        == expected
    )
    assert get_commit_times(trace_tables(spark, out)) == expected
    with pytest.raises(ValueError, match="commit time"):
        trace_published_rows(spark, second_dir, out, commit_time="today")


def test_trace_references_existing_files_and_ignores_orphaned_files(
    spark, awkward_data, tmp_path
):
    output_dir = str(tmp_path / "the tables")
    trace_published_rows(spark, awkward_data, output_dir)
    with stopped_at_commit("calendar_transfo"):
        trace_published_rows(spark, awkward_data, output_dir)
    rows = collect_dicts(
        trace_published_rows(spark, awkward_data, output_dir).filter(
            "table_name = 'calendar'"
        )
    )
    assert len(rows) == spark.table("rentals.calendar_transfo").count()
    for path in {row["file_path"] for row in rows}:
        file, rows_in_file = Path(path.removeprefix("file:")), [
            row for row in rows if row["file_path"] == path
        ]
        assert sorted(pq.read_table(file)["key"].to_pylist()) == sorted(
            row["record_key"] for row in rows_in_file
        )
        assert {(row["file_bytes"], row["file_rows"]) for row in rows_in_file} == {
            (file.stat().st_size, len(rows_in_file))
        }

    table_dir = Path(output_dir, "calendar_transfo")
    inventory = collect_dicts(
        Warehouse(spark, output_dir).table("calendar_files").read()
    )
    assert {table_dir / row["file"] for row in inventory} == set(
        filter(Path.is_file, table_dir.rglob("*"))
    )
    row_counts_by_kind = Counter()
    for row in inventory:
        row_counts_by_kind[row["kind"]] += row["file_rows"] or 0
    assert row_counts_by_kind == {
        "current": len(rows),
        "superseded": len(rows),
        "other": 0,
    }
    assert any(
        row["kind"] == "other" and row["file"].endswith(".parquet") for row in inventory
    )


def test_trace_returns_no_rows_for_empty_tables(spark, empty_data):
    assert collect_sorted_tuples(trace_published_rows(spark, empty_data)) == []
