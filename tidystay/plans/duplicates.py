"""Reports on duplicate keys in raw data and how their rows differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.text import record_key
from tidystay.operators.skew import filter_by_keys
from tidystay.operators.stages import identified
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw


def find_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs more than once.

    Most keys are unique. Counting on the key column alone filters them out before any full rows are shuffled.
    """
    duplicate_keys_df = df.groupBy(key).count().filter(F.col("count") > 1)
    return filter_by_keys(df, duplicate_keys_df.select(key), "left_semi")


@job
def duplicate_listing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the raw listings and the columns in which their rows differ.

    A load keeps one row per id, so ``differing_columns`` shows the conflicts it must resolve. Blank ids are included.
    """
    differing_columns = (
        F.when(F.min(name) != F.max(name), name)
        for name in LISTINGS.columns
        if name != "id"
    )
    return (
        find_duplicate_key_rows(read_raw(spark, data_dir, LISTINGS).na.fill(""), "id")
        .groupBy(*LISTINGS.columns)
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.concat_ws(",", *differing_columns).alias("differing_columns"),
        )
    )


@job
def duplicate_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate calendar keys as exact duplicates, value conflicts or key collisions.

    The key concatenates listing id and date, so different nights collide when a digit shifts from the id to the date.
    """
    raw_df = identified(read_raw(spark, data_dir, CALENDAR), "listing_id")
    kind = F.when(F.col("distinct_pairs") > 1, "collision").when(
        F.col("distinct_rows") > 1, "conflict"
    )
    return (
        find_duplicate_key_rows(
            raw_df.withColumn("key", record_key(CALENDAR.identity)), "key"
        )
        .groupBy("key")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(*CALENDAR.columns).alias("distinct_rows"),
            F.count_distinct(*CALENDAR.identity).alias("distinct_pairs"),
            F.count_distinct("price").alias("distinct_prices"),
        )
        .withColumn("kind", kind.otherwise("repeat"))
    )
