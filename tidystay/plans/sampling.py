"""Reproducible previews and samples of the raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.text import clean_text, digest, has_currency_sign, is_blank
from tidystay.operators.checks import measure
from tidystay.operators.stages import FormatColumns, identified
from tidystay.operators.upsert import top_n_per_key
from tidystay.profiles import CALENDAR, LISTINGS, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_raw


def build_preview(raw_df: DataFrame, profile: TableProfile, size: int) -> DataFrame:
    """Return the first ``size`` rows sorted by all columns with blank ids last, numbered in ``row_no``."""
    sort_keys = [is_blank(profile.id_column), *profile.columns]
    head_df = raw_df.na.fill("").orderBy(*sort_keys).limit(size)
    return (
        head_df.agg(F.sort_array(F.collect_list(F.struct(*sort_keys))).alias("rows"))
        .select(F.posexplode("rows").alias("index", "row"))
        .select(
            (F.col("index") + 1).alias("row_no"),
            *(f"row.{name}" for name in profile.columns),
        )
    )


@job
def preview_calendar(spark: SparkSession, data_dir: str, size: int = 20) -> DataFrame:
    """Return the first rows of the raw calendar, independent of file order and partitioning."""
    return build_preview(read_raw(spark, data_dir, CALENDAR), CALENDAR, size)


@job
def audit_sample(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Sample listings stratified by neighbourhood group and room type, with raw and cleaned names for manual review.

    The ids with the smallest SHA-256 digests are selected, so the sample is stable across runs.
    """
    stratum_columns = ["neighbourhood_group", "room_type"]
    listings_df = (
        FormatColumns(textCols=stratum_columns)
        .transform(identified(read_raw(spark, data_dir, LISTINGS), "id"))
        .groupBy(*stratum_columns, "id")
        .agg(F.max("name").alias("raw_name"))
    )
    stratum_sizes_df = listings_df.groupBy(*stratum_columns).agg(
        F.count("raw_name").alias("stratum_ids")
    )
    return (
        top_n_per_key(listings_df, stratum_columns, [digest("id")], size)
        .join(stratum_sizes_df, stratum_columns)
        .select(
            *stratum_columns,
            "id",
            F.col("place").alias("draw_no"),
            "raw_name",
            clean_text("raw_name").alias("cleaned_name"),
            "stratum_ids",
        )
    )


@job
def sampled_quality_estimate(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the raw calendar's defect rates from a random sample of its rows.

    Intended as a quick check before the full quality job. Each row is sampled with probability ``fraction``.
    """
    metrics = {
        "blank_key": is_blank("listing_id"),
        "currency": has_currency_sign("price"),
        "thousands_separator": F.col("price").contains(","),
        "blank_price": is_blank("price"),
        "blank_minimum_nights": is_blank("minimum_nights"),
    }
    return (
        measure(read_raw(spark, data_dir, CALENDAR).sample(fraction, seed), metrics)
        .unpivot("rows", list(metrics), "metric", "hits")
        .select(
            "metric",
            F.col("rows").alias("sample_rows"),
            "hits",
            F.try_divide("hits", "rows").alias("rate"),
        )
    )
