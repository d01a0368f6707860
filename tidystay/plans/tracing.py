"""Row-level lineage: trace published rows to the loads that wrote them and to their physical files."""

from __future__ import annotations

import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.operators.reshape import union_with_table_name
from tidystay.operators.skew import join_with_size_check
from tidystay.plans.load import load_table
from tidystay.profiles import COMMIT_TIME, KEYED_TABLES, RUN_ORDER, TableProfile
from tidystay.registry import job
from tidystay.sources import files
from tidystay.sources.literals import create_literal_df
from tidystay.sources.tables import VerificationError, VersionedTable
from tidystay.sources.warehouse import Warehouse

# Data file path relative to an unpartitioned table's folder. Readers skip names starting with "." or "_" as hidden.
_DATA_FILE_PATTERN = re.compile("data/([^/]+)/[^/._][^/]*")


def _relative_file_path() -> Column:
    """Return the path of a scanned row's file, relative to the table folder."""
    return F.substring_index("_metadata.file_path", "/", -3).alias("file")


def list_written_files(table: VersionedTable) -> DataFrame:
    """List every ``file`` under a treated table's folder, with its ``file_bytes``, ``kind`` and ``file_rows``.

    A data file is ``current``, or ``superseded`` if only earlier versions reference it. Anything else, such as
    metadata, checksums or orphan files from an interrupted run, is ``other`` and has a null row count.
    """
    kind_by_folder = {
        folder: "superseded"
        for version in table.history()
        for folder in version.folders
    }
    kind_by_folder |= dict.fromkeys(table.current().folders, "current")
    entries, folders = [], set()
    for file, size in files.walk(table.spark, table.path):
        folder = (
            match[1] if size and (match := _DATA_FILE_PATTERN.fullmatch(file)) else None
        )
        entries.append((file, size, kind_by_folder.get(folder, "other")))
        folders.add(folder)

    row_counts_df = create_literal_df(table.spark, [], "file string, count bigint")
    if data_folders := sorted(folders & set(kind_by_folder)):
        row_counts_df = (
            table.scan(data_folders, f"{COMMIT_TIME} string")
            .select(_relative_file_path())
            .groupBy("file")
            .count()
        )
    inventory_df = create_literal_df(
        table.spark, entries, "file string, file_bytes bigint, kind string"
    )
    file_rows = F.when(F.col("kind") != "other", F.zeroifnull("count"))
    return inventory_df.join(row_counts_df, "file", "left").select(
        *inventory_df.columns, file_rows.alias("file_rows")
    )


def _trace_records(warehouse: Warehouse, profile: TableProfile) -> DataFrame:
    table = warehouse.table(profile.treated_name)
    records_df = (
        table.read()
        .select(profile.key, COMMIT_TIME, _relative_file_path())
        .toDF("record_key", "commit_time", "file")
    )
    inventory_df = warehouse.write(f"{profile.name}_files", list_written_files(table))
    current_files_df = inventory_df.filter(F.col("kind") == "current")
    traced_df = join_with_size_check(records_df, current_files_df, ["file"], "left")

    row_count, matched_row_count = traced_df.agg(F.count("*"), F.count("kind")).first()
    inventory_row_count = current_files_df.agg(
        F.zeroifnull(F.sum("file_rows"))
    ).first()[0]
    if not row_count == matched_row_count == inventory_row_count:
        raise VerificationError(
            f"{table.path} has {row_count} rows, {matched_row_count} in listed files that hold {inventory_row_count}"
        )
    file_path = F.concat(F.lit(f"{table.path}/"), "file").alias("file_path")
    return traced_df.select(
        "record_key", "commit_time", file_path, "file_bytes", "file_rows"
    )


@job
def trace_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the last commit time and the data file for each row of the treated tables in ``output_dir``.

    Writes an inventory of each table's folder to ``<table>_files``. Raises ``VerificationError`` if a row's file is
    not listed as current, or if the row counts of the current files do not sum to the table's row count.
    """
    warehouse = Warehouse(spark, output_dir)
    traces = run_concurrently(
        spark, (partial(_trace_records, warehouse, profile) for profile in KEYED_TABLES)
    )
    return union_with_table_name(dict(zip(RUN_ORDER, traces, strict=True)))


@job
def trace_published_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    commit_time: str = "20250303120000000",
) -> DataFrame:
    """Load both deliveries with the given ``commit_time`` (yyyyMMddHHmmssSSS), then run ``trace_tables``.

    Every delivered key gets this commit time, even if its row is unchanged. Other keys keep their stored commit time.
    """
    warehouse = Warehouse(spark, output_dir, database)
    load = partial(load_table, warehouse, data_dir, commit_time=commit_time)
    run_concurrently(spark, (partial(load, profile) for profile in KEYED_TABLES))
    return trace_tables(spark, warehouse.root)
