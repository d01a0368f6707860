"""Exact profiling of the raw tables: column statistics, value formats and functional dependencies."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.text import shape
from tidystay.operators.reshape import explode_rows, union_with_table_name, value_counts
from tidystay.operators.stages import DropInvalidRows
from tidystay.profiles import ALL_TABLES, CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw
from tidystay.sources.literals import create_literal_df

DESCRIPTIVE_COLUMNS = (
    "id",
    "name",
    "host_id",
    "host_name",
    "neighbourhood_group",
    "neighbourhood",
    "room_type",
)


@job
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing and distinct counts, length range and mode for each column of the three raw tables.

    All statistics are exact. Nulls and empty strings are counted separately and excluded from the value statistics.
    """
    counts_df = union_with_table_name(
        {
            profile.name: value_counts(
                read_raw(spark, data_dir, profile), profile.columns, keep_empty=True
            )
            for profile in ALL_TABLES
        }
    )
    value = F.col("value")
    row_count = F.col("row_count")
    non_empty_value = F.nullif(value, F.lit(""))
    most_frequent = F.min(
        F.when(value != "", F.struct((-row_count).alias("rarity"), value))
    )
    return counts_df.groupBy("table_name", "column_name").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        F.sum(F.when(value == "", row_count).otherwise(0)).alias("empty_rows"),
        F.count(non_empty_value).alias("distinct_values"),
        F.min(F.length(non_empty_value)).alias("min_length"),
        F.max(F.length(non_empty_value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rarity"]).alias("top_rows"),
    )


@job
def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the format patterns of raw calendar values, such as ``$9,9.9``, with their row share and an example.

    A rare pattern indicates a format that the cleaning rules probably do not handle.
    """
    raw_df = read_raw(spark, data_dir, CALENDAR).na.fill("")
    return (
        value_counts(raw_df, CALENDAR.columns)
        .groupBy("column_name", shape("value").alias("shape"))
        .agg(F.sum("row_count").alias("row_count"), F.min("value").alias("example"))
        .withColumn("row_share", F.col("row_count") / raw_df.agg(F.count("*")).scalar())
        .select("column_name", "shape", "row_count", "row_share", "example")
    )


def measure_functional_dependencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Measure the strength of the functional dependency for each ordered pair of string columns.

    Value combinations are counted once per unordered pair, and the counts are reused for both directions.
    """
    pairs = list(combinations(columns, 2))
    pair_values = (
        {"pair": pair_id, "left": F.col(left), "right": F.col(right)}
        for pair_id, (left, right) in enumerate(pairs)
    )
    directions = [
        {"forward": True, "cause": F.col("left")},
        {"forward": False, "cause": F.col("right")},
    ]
    metrics_df = (
        df.select(explode_rows(pair_values))
        .groupBy("pair", "left", "right")
        .count()
        .select("pair", "count", explode_rows(directions))
        .groupBy("pair", "forward", "cause")
        .agg(
            F.sum("count").alias("rows"),
            (F.sum("count") - F.max("count")).alias("dissent"),
        )
        .groupBy("pair", "forward")
        .agg(
            F.count("*").alias("determinant_values"),
            F.count_if(F.col("dissent") > 0).alias("violating_values"),
            F.sum("dissent").alias("violating_rows"),
            (1 - F.sum("dissent") / F.sum("rows")).alias("strength"),
        )
    )
    pair_labels = [
        (pair_id, True, left, right) for pair_id, (left, right) in enumerate(pairs)
    ]
    pair_labels += [
        (pair_id, False, right, left) for pair_id, (left, right) in enumerate(pairs)
    ]
    return (
        create_literal_df(
            df.sparkSession,
            pair_labels,
            "pair int, forward boolean, determinant string, dependent string",
        )
        .join(metrics_df, ["pair", "forward"], "left")
        .na.fill(0, ["determinant_values", "violating_values", "violating_rows"])
        .drop("pair", "forward")
    )


@job
def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure functional dependencies between descriptive listing columns to find candidate keys and constraints.

    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold, and ``strength`` is the
    fraction of rows that remain.
    """
    return measure_functional_dependencies(
        DropInvalidRows("id").transform(read_raw(spark, data_dir, LISTINGS)),
        DESCRIPTIVE_COLUMNS,
    )
