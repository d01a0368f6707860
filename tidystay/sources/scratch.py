"""Intermediate results that outlive any executor, kept in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tidystay.sources import files


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tidystay-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tidystay-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession) -> str:
    """Create a temp folder on shared storage. Only this folder is deleted when the application exits."""
    folder = new_scratch_path(spark)
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, computing it once and truncating its lineage.

    Parquet enables column pruning and gives Spark accurate size statistics for planning downstream joins.
    """
    spark = rows.sparkSession
    folder = f"{create_temp_folder(spark)}/rows"
    rows.write.parquet(folder, mode="errorifexists")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed.

    Streaming jobs use this instead of ``materialize``, which would leave a folder behind for every micro-batch.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
