"""Readers for the inputs in a data folder. A ``.parquet`` or ``.csv`` input is a file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.operators.reshape import with_missing_columns
from tidystay.operators.skew import repartition_for_fanout
from tidystay.profiles import COMMIT_SEQNO, FILE_NAME, KEYED_TABLES, TableProfile
from tidystay.sources import files
from tidystay.sources.csv_files import read_csv
from tidystay.sources.literals import create_literal_df
from tidystay.sources.tables import VersionedTable

ARRIVAL_SCHEMA = "arrival_id bigint, batch_no int, scraped_at timestamp_ntz, received_at timestamp_ntz"
UPLOADS_SCHEMA = (
    "upload_id bigint, folder string, uploaded_at timestamp_ntz, csv_text string"
)
OBJECTS_SCHEMA = "object_key string, size_bytes bigint"
NEIGHBOURHOODS_SCHEMA = "neighbourhood string, neighbourhood_group string, latitude double, longitude double"
RULES_SCHEMA = "rule_id bigint, table_name string, column_name string, kind string, argument string, gate boolean"


def get_delivery_csv_path(data_dir: str, profile: TableProfile) -> str:
    """Return the path of a table's CSV delivery."""
    return f"{data_dir}/{profile.name}/{profile.name}.csv"


def get_delivery_path(spark: SparkSession, data_dir: str, profile: TableProfile) -> str:
    """Return a table's delivery path: ``raw_<dataset>.parquet`` if it exists, otherwise ``<table>/<table>.csv``."""
    parquet_path = f"{data_dir}/raw_{profile.dataset}.parquet"
    return (
        parquet_path
        if files.exists(spark, parquet_path)
        else get_delivery_csv_path(data_dir, profile)
    )


def read_raw(
    spark: SparkSession,
    data_dir: str,
    profile: TableProfile,
    actual_schema: bool = False,
) -> DataFrame:
    """Read a delivery as string columns, dropping CSV records with too many fields. Load jobs quarantine those.

    Schema checks set ``actual_schema`` to use the files' schema instead of the declared one.
    """
    path = get_delivery_path(spark, data_dir, profile)
    if path.endswith(".csv"):
        return read_csv(spark, path, profile.columns)
    return (
        spark.read if actual_schema else spark.read.schema(profile.raw_schema)
    ).parquet(path)


def compute_delivery_fingerprint(
    spark: SparkSession, data_dir: str, profile: TableProfile
) -> int | None:
    """Hash a delivery's file paths, sizes and modification times to distinguish a rerun from a new delivery."""
    files_df = spark.read.load(
        get_delivery_path(spark, data_dir, profile), "binaryFile"
    )
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def read_stored(
    spark: SparkSession,
    data_dir: str,
    profile: TableProfile,
    actual_schema: bool = False,
) -> DataFrame:
    """Read the latest version of the treated table in ``data_dir``, falling back to the legacy copy-on-write files.

    The commit time is the only metadata column that load jobs write. Unless ``actual_schema`` is set, each row's file
    name and row index are populated from ``_metadata``, and the remaining metadata columns are null.
    """
    table = VersionedTable(spark, f"{data_dir}/{profile.treated_name}")
    version = table.current()
    if version is None:
        return read_copy_on_write_table(spark, data_dir, profile, actual_schema)
    df = table.read_version(version)
    if actual_schema:
        return df
    if FILE_NAME not in df.columns:
        row_index = F.col("_metadata.row_index").cast("string")
        df = df.withColumns(
            {FILE_NAME: F.col("_metadata.file_name"), COMMIT_SEQNO: row_index}
        )
    return with_missing_columns(df, profile.stored_schema)


def read_copy_on_write_table(
    spark: SparkSession,
    data_dir: str,
    profile: TableProfile,
    actual_schema: bool = False,
) -> DataFrame:
    """Read all files of a copy-on-write table in a single scan, including superseded files.

    Reads ``stored_<dataset>.parquet`` if it exists, otherwise the Parquet files directly under ``<table>_transfo``.
    Returns an empty DataFrame if neither is found.
    """
    reader = spark.read if actual_schema else spark.read.schema(profile.stored_schema)
    export_path = f"{data_dir}/stored_{profile.dataset}.parquet"
    table_path = f"{data_dir}/{profile.treated_name}"
    if files.exists(spark, export_path):
        return reader.parquet(export_path)
    if files.any_match(spark, f"{table_path}/*.parquet"):
        return reader.parquet(table_path, pathGlobFilter="*.parquet")
    return create_literal_df(spark, [], profile.stored_schema)


def read_feed(spark: SparkSession, data_dir: str, profile: TableProfile) -> DataFrame:
    """Read all updates received so far for a table."""
    return _read_parquet(spark, data_dir, profile.feed, _feed_schema(profile))


def read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uploaded CSV files, one row per file.

    Thousands of uploads fit into one Parquet row group, which only one task can read. Parsing them costs far more
    than shuffling them, so they are repartitioned unless there are enough Parquet files to keep every core busy.
    """
    uploads_df = _read_parquet(spark, data_dir, "csv_uploads", UPLOADS_SCHEMA)
    has_enough_files = (
        len(uploads_df.inputFiles()) >= spark.sparkContext.defaultParallelism
    )
    return (
        uploads_df
        if has_enough_files
        else repartition_for_fanout(uploads_df, "upload_id")
    )


def read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored tables' object inventory from ``bucket_objects``, falling back to listing their folders."""
    if files.exists(spark, f"{data_dir}/bucket_objects.parquet"):
        return _read_parquet(spark, data_dir, "bucket_objects", OBJECTS_SCHEMA)
    table_names = (profile.treated_name for profile in KEYED_TABLES)
    objects = (
        (f"{name}/{file}", size)
        for name in table_names
        for file, size in files.walk(spark, f"{data_dir}/{name}")
    )
    return create_literal_df(spark, objects, OBJECTS_SCHEMA)


def read_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the official neighbourhoods and their centre coordinates."""
    return _read_parquet(spark, data_dir, "neighbourhoods", NEIGHBOURHOODS_SCHEMA)


def read_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the user-defined data quality rules."""
    return _read_parquet(spark, data_dir, "quality_rules", RULES_SCHEMA)


def stream_feed(
    spark: SparkSession,
    data_dir: str,
    profile: TableProfile,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table's update feed as a streaming DataFrame."""
    return _stream_parquet(
        spark, data_dir, profile.feed, _feed_schema(profile), files_per_batch
    )


def stream_uploads(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the uploaded CSV files as a streaming DataFrame."""
    return _stream_parquet(
        spark, data_dir, "csv_uploads", UPLOADS_SCHEMA, files_per_batch
    )


def _feed_schema(profile: TableProfile) -> str:
    return ", ".join([ARRIVAL_SCHEMA, *(f"{name} string" for name in profile.columns)])


def _read_parquet(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def _stream_parquet(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: str,
    files_per_batch: int | None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    # The streaming file source requires a folder or a glob, so wrap a single file name in a glob pattern.
    return reader.parquet(
        path if files.is_folder(spark, path) else f"{data_dir}/{{{name}.parquet}}"
    )
