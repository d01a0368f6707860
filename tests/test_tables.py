"""Tests for versioned tables, catalog publishing and scratch storage."""

from pathlib import PurePosixPath
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import stopped_at_commit, collect_sorted_tuples
from tidystay.sources import files, tables
from tidystay.sources.literals import create_literal_df
from tidystay.sources.scratch import materialize, new_scratch_path
from tidystay.sources.warehouse import Warehouse

SCHEMA = "id string, seen int"


@pytest.fixture
def warehouse(spark, out):
    return Warehouse(spark, out, "table_tests")


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, SCHEMA)


def test_interrupted_write_preserves_last_committed_version(warehouse, rows):
    table = warehouse.table("things")
    table.replace(rows(("a", 1)))
    with stopped_at_commit("things"):
        table.replace(rows(("b", 2)))
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_unwritten_table_reads_as_empty_only_if_schema_is_known(warehouse):
    assert collect_sorted_tuples(warehouse.table("things", SCHEMA).read()) == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("things").read()


def test_compaction_preserves_latest_row_per_key_and_version_history(
    warehouse, rows, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = warehouse.table("things", SCHEMA, ["id"], ["seen"])
    for seen in (1, 5, 2, 4, 3):
        table.add(rows(("shared", seen), ("shared", 0), (f"own {seen}", seen)))

    reader = warehouse.table("things")
    assert collect_sorted_tuples(reader.read()) == [
        *((f"own {seen}", seen) for seen in range(1, 6)),
        ("shared", 5),
    ]
    assert [reader.read_version(version).count() for version in reader.history()] == [
        6,
        5,
        4,
        3,
        2,
    ]
    assert max(len(version.folders) for version in reader.history()) == 3


def test_unkeyed_tables_are_compacted_per_partition(warehouse, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    unpartitioned = warehouse.table("flat")
    partitioned = warehouse.parted_table("parted", SCHEMA, F.col("seen"))
    (untouched_folder,) = partitioned.add(rows(("old", -1))).folders
    for table in (unpartitioned, partitioned) * 5:
        table.add(rows(("new", 2)))
    assert (
        len(unpartitioned.current().folders),
        collect_sorted_tuples(unpartitioned.read()),
    ) == (3, [("new", 2)] * 5)
    assert (
        len(partitioned.current().folders) == 4
        and untouched_folder in partitioned.current().folders
    )
    assert (
        collect_sorted_tuples(partitioned.read_version(partitioned.current(), {2, 3}))
        == [("new", 2)] * 5
    )
    partitioned.add(rows(("only", 2)), replacing={2})
    assert collect_sorted_tuples(warehouse.table("parted").read()) == [
        ("old", -1),
        ("only", 2),
    ]


def test_table_is_readable_after_each_republish_statement(
    spark, warehouse, rows, monkeypatch
):
    table = warehouse.table("monthly")
    original_sql = spark.sql
    snapshots = []

    def publish(*values):
        table.commit([table.stage(rows(*values), ["seen"])], SCHEMA)
        return collect_sorted_tuples(warehouse.publish("monthly", ["seen"]))

    def run_and_snapshot(statement):
        result_df = original_sql(statement)
        snapshots.append(
            collect_sorted_tuples(spark.table("table_tests.monthly").filter("seen = 2"))
        )
        return result_df

    publish(("old", 1), ("old", 2))
    monkeypatch.setattr(spark, "sql", run_and_snapshot)
    assert publish(("new", 2), ("new", 3)) == [("new", 2), ("new", 3)]
    assert {tuple(snapshot) for snapshot in snapshots} == {(("old", 2),), (("new", 2),)}


@pytest.mark.parametrize(
    "failures", [1, 2], ids=["undone at once", "mended by the next run"]
)
def test_interrupted_schema_change_preserves_previous_table(
    spark, warehouse, rows, monkeypatch, failures
):
    name = f"swapped_{failures}"
    original_sql = spark.sql
    failed_statements = []
    warehouse.write(name, rows(("a", 1)))
    warehouse.publish(name)
    warehouse.write(name, rows(("b", 2)).drop("id"))

    def fail_on_rename(statement):
        if (
            statement.endswith(f"RENAME TO table_tests.{name}")
            and len(failed_statements) < failures
        ):
            failed_statements.append(statement)
            raise RuntimeError("stopped by the test")
        return original_sql(statement)

    monkeypatch.setattr(spark, "sql", fail_on_rename)
    with pytest.raises(RuntimeError, match="stopped by the test"):
        warehouse.publish(name)
    assert collect_sorted_tuples(
        spark.table(f"table_tests.{name}{'_tidystay_outgoing' * (failures - 1)}")
    ) == [("a", 1)]
    assert collect_sorted_tuples(warehouse.publish(name)) == [(2,)]
    assert [
        table.name for table in spark.catalog.listTables("table_tests", f"{name}*")
    ] == [name]


def test_publish_reflects_data_schema_and_partitioning_changes(spark, warehouse, rows):
    table = warehouse.table("things")
    steps = [
        (rows(("a", 1)), []),
        (rows(("b", 2)), []),
        (rows(("c", 3)), ["seen"]),
        (rows(("d", 4)).drop("id"), []),
    ]
    for df, partition_by in steps:
        table.commit([table.stage(df, partition_by)], df.schema)
        warehouse.publish("things", partition_by)
        assert collect_sorted_tuples(
            spark.table("table_tests.things")
        ) == collect_sorted_tuples(df)
    assert [table.read_version(version).count() for version in table.history()] == [
        1,
        1,
        1,
        1,
    ]


def test_publish_refuses_to_replace_managed_table(spark, warehouse, rows):
    spark.sql("CREATE DATABASE IF NOT EXISTS table_tests")
    rows(("theirs", 1)).write.saveAsTable("table_tests.taken")
    warehouse.write("taken", rows(("ours", 1)))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.publish("taken")
    assert collect_sorted_tuples(spark.table("table_tests.taken")) == [("theirs", 1)]


def test_supports_paths_with_spaces_and_quotes(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path / "the team's tables"), "table_tests")
    for seen in (1, 2):
        warehouse.write("quoted", rows(("a", seen)))
        assert collect_sorted_tuples(warehouse.publish("quoted")) == [("a", seen)]


def test_rejects_sql_injection_in_database_name(spark, out):
    with pytest.raises(ValueError, match="not a valid catalog name"):
        Warehouse(spark, out, "rentals; DROP TABLE x")


def test_intermediate_results_and_default_warehouse_use_session_checkpoint_dir(
    spark, rows
):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(rows(("a", 1))).inputFiles()
    )
    assert checkpoint_dir in Warehouse(spark).root


def test_only_intermediate_results_are_deleted_on_exit(spark, rows):
    def was_marked_for_deletion(df):
        file_system, data_file = files.resolve_path(spark, df.inputFiles()[0])
        folders = PurePosixPath(data_file.toUri().getPath()).parents
        return any(
            file_system.cancelDeleteOnExit(files.resolve_path(spark, str(folder))[1])
            for folder in folders
        )

    assert was_marked_for_deletion(materialize(rows(("a", 1))))
    assert not was_marked_for_deletion(Warehouse(spark).write("things", rows(("a", 1))))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))
