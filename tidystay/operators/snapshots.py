"""Snapshot reads of copy-on-write tables whose superseded files are still in storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystay.operators.skew import filter_by_keys
from tidystay.profiles import FILE_NAME


def with_version_rank(files: DataFrame) -> DataFrame:
    """Add ``age``, each file's version rank within its file group, where 1 is the latest.

    Expects one row per file, with names of the form ``<group>_<token>_<version>``.
    """
    file_group = F.substring_index(FILE_NAME, "_", 1)
    version = F.substring_index(FILE_NAME, "_", -1)
    return files.withColumn(
        "age", F.rank().over(Window.partitionBy(file_group).orderBy(version.desc()))
    )


def get_current_rows(stored: DataFrame) -> DataFrame:
    """Drop rows from files that are superseded by a later version in the same file group."""
    superseded_files = with_version_rank(stored.select(FILE_NAME).distinct()).filter(
        F.col("age") > 1
    )
    return filter_by_keys(stored, superseded_files.drop("age"), "left_anti")
