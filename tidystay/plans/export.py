"""CSV export of the raw tables, in the layout that the load jobs expect."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.operators.reshape import combine_totals, union_all
from tidystay.profiles import ALL_TABLES, TableProfile, get_profiles
from tidystay.registry import job
from tidystay.sources.csv_files import read_csv, write_csv
from tidystay.sources.inputs import get_delivery_csv_path, read_raw
from tidystay.sources.warehouse import Warehouse


def compute_fingerprint(df: DataFrame) -> DataFrame:
    """Return a single row with the row count (``rows``) and an order-independent ``checksum``."""
    return df.agg(
        F.count("*").alias("rows"),
        F.sum(F.xxhash64("*").cast("decimal(19,0)")).alias("checksum"),
    )


def _export_table(
    warehouse: Warehouse, data_dir: str, profile: TableProfile
) -> DataFrame:
    source_df = read_raw(warehouse.spark, data_dir, profile).na.fill("")
    path = get_delivery_csv_path(warehouse.root, profile)
    write_csv(source_df, path)
    exported_df = read_csv(warehouse.spark, path, profile.columns)
    return combine_totals(
        delivery=compute_fingerprint(source_df), copy=compute_fingerprint(exported_df)
    ).select(
        F.lit(profile.name).alias("table_name"),
        F.col("delivery.rows").alias("rows_delivered"),
        F.col("copy.rows").alias("rows_read_back"),
        (F.col("delivery") == F.col("copy")).alias("passed"),
    )


@job
def export_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = tuple(profile.name for profile in ALL_TABLES),
) -> DataFrame:
    """Write each raw table to ``<output_dir>/<table>/<table>.csv`` and verify that it reads back unchanged.

    ``output_dir`` can then be used as the ``data_dir`` of any other job. Existing exports are never overwritten.
    """
    profiles = get_profiles(tables)
    warehouse = Warehouse(spark, output_dir)
    return union_all(
        run_concurrently(
            spark,
            (
                partial(_export_table, warehouse, data_dir, profile)
                for profile in profiles
            ),
        )
    )
