"""Maintenance jobs for the stored tables: file inventory, partitioning and data repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.functions.parsing import parse_year_month
from tidystay.functions.text import has_unclean_text, as_text, clean_text, is_blank
from tidystay.operators.reshape import (
    union_with_table_name,
    union_all,
    with_missing_columns,
)
from tidystay.operators.skew import filter_by_keys, join_summary
from tidystay.operators.snapshots import get_current_rows, with_version_rank
from tidystay.operators.stages import format_stage
from tidystay.operators.upsert import last_written
from tidystay.plans.tracing import list_written_files
from tidystay.profiles import (
    CALENDAR,
    COMMIT_SEQNO,
    COMMIT_TIME,
    FILE_NAME,
    KEYED_TABLES,
    LISTINGS,
    TableProfile,
)
from tidystay.registry import job
from tidystay.sources.inputs import (
    read_copy_on_write_table,
    read_objects,
    read_raw,
    read_stored,
)
from tidystay.sources.tables import VerificationError, VersionedTable
from tidystay.sources.warehouse import Warehouse

# Data file name format: <file group>_<write token>_<write time>.parquet
DATA_FILE = r"([A-Za-z0-9-]+)_[A-Za-z0-9-]+_([0-9]{17})\.parquet"


def build_table_inventory(
    objects_df: DataFrame, stored: DataFrame, profile: TableProfile
) -> DataFrame:
    """List the objects that look like a table's Parquet files, with their ``kind`` and stored row count."""
    object_key = F.col("object_key")

    def extract_group(index: int) -> Column:
        extracted = F.regexp_extract(
            object_key, rf"\A{profile.treated_name}/({DATA_FILE})\z", index
        )
        return F.when((F.col("size_bytes") > 0) & (extracted != ""), extracted)

    files_df = objects_df.filter(
        object_key.startswith(profile.treated_name) & object_key.contains(".parquet")
    ).select(
        object_key,
        "size_bytes",
        extract_group(1).alias(FILE_NAME),
        extract_group(2).alias("group"),
        extract_group(3).alias("written"),
    )
    latest_df = files_df.groupBy("group").agg(F.max("written").alias("latest"))
    row_counts_df = stored.groupBy(FILE_NAME).count()
    is_data_file = F.col(FILE_NAME).isNotNull()
    kind = (
        F.when(~is_data_file, "other")
        .when(F.col("written") == F.col("latest"), "current")
        .otherwise("superseded")
    )
    return join_summary(
        join_summary(files_df, latest_df, ["group"], "left"),
        row_counts_df,
        [FILE_NAME],
        "left",
    ).select(
        object_key,
        "size_bytes",
        kind.alias("kind"),
        F.when(is_data_file, F.zeroifnull("count")).alias("row_count"),
    )


@job
def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each stored table's files and classify them as ``current``, ``superseded`` or ``other``.

    A reader that scans every object with ``.parquet`` in its name double-counts ``superseded`` rows and fails on
    ``other`` objects: checksums, markers, backups and aborted writes. Objects come from ``bucket_objects``, falling
    back to a listing of the table folders. Data files written by loads are always listed from the table folders.
    """
    objects_df = read_objects(spark, data_dir)
    inventories = {}
    for profile in KEYED_TABLES:
        inventory_df = build_table_inventory(
            objects_df, read_copy_on_write_table(spark, data_dir, profile), profile
        )
        table = VersionedTable(spark, f"{data_dir}/{profile.treated_name}")
        if table.current():
            object_key = F.concat(F.lit(f"{profile.treated_name}/"), "file")
            written_files_df = (
                list_written_files(table)
                .filter("kind != 'other'")
                .withColumn("file", object_key)
                .toDF(*inventory_df.columns)
            )
            inventory_df = inventory_df.join(
                written_files_df, "object_key", "left_anti"
            ).unionByName(written_files_df)
        inventories[profile.name] = inventory_df
    return union_with_table_name(inventories)


@job
def missing_data_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data files referenced by legacy rows that are empty or missing in the object store.

    A missing file with ``is_current`` set indicates data loss; a missing superseded file was just cleaned up.
    """
    referenced_files = {}
    for profile in KEYED_TABLES:
        row_counts_df = (
            read_copy_on_write_table(spark, data_dir, profile)
            .groupBy(FILE_NAME)
            .agg(F.count("*").alias("row_count"))
        )
        object_key = F.concat(F.lit(f"{profile.treated_name}/"), FILE_NAME).alias(
            "object_key"
        )
        referenced_files[profile.name] = with_version_rank(row_counts_df).select(
            object_key, "row_count", (F.col("age") == 1).alias("is_current")
        )
    expected_files_df = union_with_table_name(referenced_files)
    non_empty_objects_df = read_objects(spark, data_dir).filter(F.col("size_bytes") > 0)
    return expected_files_df.join(
        non_empty_objects_df, "object_key", "left_anti"
    ).select(*expected_files_df.columns)


@job
def current_calendar_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored calendar, excluding rows from superseded files.

    Rows are filtered by file and not deduplicated by key, so a key that was inserted twice appears twice.
    """
    current_df = get_current_rows(read_stored(spark, data_dir, CALENDAR))
    return current_df.select(
        *CALENDAR.treated_columns, F.col(FILE_NAME).alias("file_name")
    )


@job
def partition_calendar_by_month(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Deduplicate the treated calendar by key, write it partitioned by month, and return monthly statistics.

    The new table is published only if its row count equals the number of distinct keys in the source.
    """
    warehouse = Warehouse(spark, output_dir, database)
    keyed_df = _read_with_metadata(warehouse, CALENDAR, data_dir).filter(
        F.col(CALENDAR.key) != ""
    )
    latest_df = last_written(keyed_df, [CALENDAR.key]).select(
        *CALENDAR.treated_columns,
        F.coalesce(parse_year_month("date"), F.lit("unknown")).alias("night_month"),
    )
    table = warehouse.table("calendar_by_month")
    # Rebalance to write few files per month, while still splitting a month that is too large for one task.
    rebalanced_df = latest_df.hint("rebalance", "night_month")
    keys_df = keyed_df.select(CALENDAR.key).distinct()
    folder, expected_count = run_concurrently(
        spark, [lambda: table.stage(rebalanced_df, ["night_month"]), keys_df.count]
    )

    written_count = table.scan([folder], latest_df.schema).count()
    if written_count != expected_count:
        raise VerificationError(
            f"wrote {written_count} calendar rows for {expected_count} keys"
        )
    version = table.commit([folder], latest_df.schema)
    warehouse.publish("calendar_by_month", ["night_month"])
    return (
        table.read_version(version)
        .groupBy("night_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("listing_id").alias("listings"),
            F.count("price").alias("priced_rows"),
            F.zeroifnull(F.sum("price")).alias("price_sum"),
        )
    )


@job
def reclean_stored_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Apply the current text cleaning rules to the treated listings and return the changed rows.

    The repaired table is published only after its staged files pass validation.
    """
    warehouse = Warehouse(spark, output_dir, database)
    treated_df = warehouse.treated(LISTINGS, data_dir)
    repaired_df = format_stage(LISTINGS).transform(treated_df)
    is_unclean = has_unclean_text(LISTINGS.text_columns)

    table = warehouse.table(LISTINGS.treated_name)
    folder = table.stage(repaired_df)
    if not table.scan([folder], repaired_df.schema).filter(is_unclean).isEmpty():
        raise VerificationError(
            "capitals or special characters remain in the repaired listings"
        )
    table.commit([folder], repaired_df.schema)
    warehouse.publish(LISTINGS.treated_name)

    cleaned_columns = {name: clean_text(name) for name in LISTINGS.text_columns}
    changed_cells = sum(
        (~column.eqNullSafe(F.col(name))).cast("int")
        for name, column in cleaned_columns.items()
    )
    return (
        with_missing_columns(treated_df, LISTINGS.stored_schema)
        .select(
            F.col(FILE_NAME).alias("file_name"),
            F.col(COMMIT_SEQNO).alias("commit_seqno"),
            "id",
            *(column.alias(name) for name, column in cleaned_columns.items()),
            changed_cells.alias("changed_cells"),
        )
        .filter(F.col("changed_cells") > 0)
    )


def delisted(
    delivery: DataFrame, listings_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return the stored listing ids missing from a full delivery, with their row counts in both stored tables."""
    tagged_ids_df = union_all(
        [
            delivery.select("id", F.lit(True).alias("delivered")),
            listings_df.select("id", COMMIT_TIME, F.lit(True).alias("listed")),
            calendar_df.select(
                F.col("listing_id").alias("id"), F.lit(True).alias("night")
            ),
        ],
        fill_missing=True,
    )
    return (
        tagged_ids_df.filter(F.col("id") != "")
        .groupBy("id", COMMIT_TIME)
        .agg(*(F.count(name).alias(name) for name in ("delivered", "listed", "night")))
        .groupBy("id")
        .agg(
            F.sum("listed").alias("listing_rows"),
            F.sum("night").alias("calendar_rows"),
            F.max(COMMIT_TIME).alias("last_commit_time"),
            F.sum("delivered").alias("delivered"),
        )
        .filter((F.col("listing_rows") > 0) & (F.col("delivered") == 0))
        .drop("delivered")
    )


@job
def purge_delisted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Delete the listings missing from the full delivery, along with their calendar rows, and report them.

    The delete list is committed before either table changes, so an interrupted run resumes from the same list. If
    the delivery turns out to be incomplete, use ``restore_treated`` to recover the rows.
    """
    warehouse = Warehouse(spark, output_dir, database)
    delisted_table = warehouse.table("delisted")
    if not delisted_table.notes().get("pending"):
        stored_dfs = (
            _read_with_metadata(warehouse, profile, data_dir)
            for profile in (LISTINGS, CALENDAR)
        )
        delisted_table.replace(
            delisted(read_raw(spark, data_dir, LISTINGS), *stored_dfs), pending=True
        )
    version = delisted_table.current()
    delisted_df = delisted_table.read_version(version)

    # Delete from the calendar first so that readers never see orphaned calendar rows.
    for profile in (CALENDAR, LISTINGS):
        ids_df = delisted_df.select(F.col("id").alias(profile.id_column))
        remaining_df = filter_by_keys(
            warehouse.treated(profile, data_dir), ids_df, "left_anti"
        )
        warehouse.table(profile.treated_name).replace(remaining_df)
        warehouse.publish(profile.treated_name)
    delisted_table.commit(version.folders, version.schema, pending=False)
    return delisted_df


def count_defects_by_commit(
    stored: DataFrame, profile: TableProfile, is_dirty: Column
) -> DataFrame:
    """Count a stored table's rows, files, blank-key rows, dirty rows and duplicate-key rows per commit."""
    defects_df = stored.groupBy(as_text(COMMIT_TIME).alias("commit_time")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(FILE_NAME).alias("file_count"),
        F.count_if(is_blank(profile.id_column)).alias("blank_key_rows"),
        F.count_if(is_dirty).alias("dirty_rows"),
    )
    # A key that occurs once belongs to exactly one commit, so counting those avoids a join back to the rows.
    unique_key_counts_df = (
        stored.groupBy(*map(as_text, profile.identity))
        .agg(
            F.count("*").alias("copies"),
            F.max(as_text(COMMIT_TIME)).alias("commit_time"),
        )
        .filter(F.col("copies") == 1)
        .groupBy("commit_time")
        .count()
    )
    return (
        defects_df.join(unique_key_counts_df, "commit_time", "left")
        .withColumn("repeated_key_rows", F.col("row_count") - F.zeroifnull("count"))
        .drop("count")
    )


@job
def defects_by_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace blank keys, dirty values and duplicate keys in the stored tables to the loads that wrote them.

    Returns one row per table and commit. A listing is dirty if it has unclean text, and a calendar row if its price
    or minimum stay is missing. Duplicate keys are detected across all commits.
    """
    dirty_conditions = {
        LISTINGS.name: has_unclean_text(LISTINGS.text_columns),
        CALENDAR.name: is_blank("minimum_nights") | F.col("price").isNull(),
    }
    return union_with_table_name(
        {
            profile.name: count_defects_by_commit(
                read_stored(spark, data_dir, profile),
                profile,
                dirty_conditions[profile.name],
            )
            for profile in KEYED_TABLES
        }
    )


def _read_with_metadata(
    warehouse: Warehouse, profile: TableProfile, data_dir: str
) -> DataFrame:
    """Read a treated table and add any missing metadata columns, since loads persist only the commit time."""
    return with_missing_columns(
        warehouse.treated(profile, data_dir), profile.stored_schema
    )
