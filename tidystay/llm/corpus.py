"""Corpus table readers, plus the ID deduplication and holdout logic shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.sources import files

# Below this size per core, a table may have fewer Parquet row groups than there are cores.
SMALL_INPUT_BYTES_PER_CORE = 32 * 2**20

NUM_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning small inputs because text processing costs far more than the shuffle."""
    documents_df = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    path = f"{data_dir}/documents.parquet"
    if (
        len(documents_df.inputFiles()) < parallelism
        and files.total_bytes(spark, path) < parallelism * SMALL_INPUT_BYTES_PER_CORE
    ):
        return documents_df.repartition(parallelism)
    return documents_df


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_column: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_column`` for each key.

    Checks for duplicates first, to avoid shuffling full rows when the keys are already unique.
    """
    keyed_df = df.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(order_column)).alias("row"))
        .select("row.*")
    )


def is_held_out(key: str = "doc_id") -> Column:
    """Check whether a row is in the 20% holdout set excluded from training. Null IDs are always held out."""
    return F.coalesce(
        F.crc32(F.col(key).cast("string").cast("binary")) % NUM_FOLDS == 0, F.lit(True)
    )
