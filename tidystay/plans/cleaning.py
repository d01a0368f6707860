"""Standalone cleaning jobs, and audits of dropped rows, modified values and data loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import cents
from tidystay.functions.text import clean_text
from tidystay.operators.reshape import explode_rows, alias_columns, value_counts
from tidystay.operators.stages import DropInvalidRows, build_cleaning_pipeline
from tidystay.profiles import CALENDAR, LISTINGS
from tidystay.registry import job
from tidystay.sources.inputs import read_raw
from tidystay.sources.warehouse import Warehouse


@job
def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw listings, drop rows without an id and clean text columns. No upsert is performed."""
    return build_cleaning_pipeline(LISTINGS).transform(
        read_raw(spark, data_dir, LISTINGS)
    )


@job
def clean_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw calendar, drop rows without a listing id and cast prices to int. No upsert is performed."""
    return build_cleaning_pipeline(CALENDAR).transform(
        read_raw(spark, data_dir, CALENDAR)
    )


@job
def dropped_calendar_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the calendar rows that cleaning drops, with the reason and the number of rows dropped.

    The reason is ``blank_key`` (every occurrence is dropped) or ``repeat`` (all duplicates but one are dropped).
    The dropped and retained row counts add up to the raw row count.
    """
    is_blank_key = F.col(CALENDAR.id_column) == ""
    row_count = F.col("count")
    dropped_df = (
        read_raw(spark, data_dir, CALENDAR)
        .na.fill("")
        .groupBy(*CALENDAR.columns)
        .count()
        .filter(is_blank_key | (row_count > 1))
        .select(
            *CALENDAR.columns,
            F.when(is_blank_key, "blank_key").otherwise("repeat").alias("reason"),
            F.when(is_blank_key, row_count)
            .otherwise(row_count - 1)
            .alias("dropped_rows"),
        )
    )
    return Warehouse(spark, output_dir).write("calendar_dropped", dropped_df)


@job
def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that text cleaning changes, empties or collapses together in each listing text column.

    Cleaning only supports ASCII, so it empties non-Latin titles and can map distinct names to the same value.
    """
    raw_value = F.col("value")
    cleaned_value = F.col("cleaned")
    row_count = F.col("row_count")
    metric_conditions = {
        "changed_rows": raw_value != cleaned_value,
        "emptied_rows": (raw_value != "") & (cleaned_value == ""),
        "non_ascii_rows": F.octet_length(raw_value) > F.length(raw_value),
    }
    impact_df = (
        value_counts(
            read_raw(spark, data_dir, LISTINGS).na.fill(""),
            LISTINGS.text_columns,
            keep_empty=True,
        )
        .withColumn("cleaned", clean_text(raw_value))
        .groupBy("column_name", "cleaned")
        .agg(
            *(
                F.sum(F.when(condition, row_count)).alias(name)
                for name, condition in metric_conditions.items()
            ),
            F.count(raw_value).alias("spellings"),
        )
        .groupBy("column_name")
        .agg(
            *(F.sum(name).alias(name) for name in metric_conditions),
            F.sum("spellings").alias("raw_values"),
            F.count(cleaned_value).alias("cleaned_values"),
            F.count_if(F.col("spellings") > 1).alias("merged_values"),
        )
    )
    return impact_df.na.fill(0)


@job
def price_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the amount lost per listing when prices are cast to integers.

    Returns one row per listing and price column with a loss. A ``nulled`` row has a thousands separator and loses
    its whole amount, while a ``truncated`` row loses its cents. No data quality rule detects either case.
    """
    loss_exprs, unpivot_rows = {}, []
    for name in CALENDAR.price_columns:
        has_comma = F.col(name).contains(",")
        loss_exprs[f"{name}_nulled"] = has_comma
        loss_exprs[f"{name}_lost"] = F.when(has_comma, cents(name)).otherwise(
            cents(name) % 100
        )
        unpivot_rows.append(
            {
                "column_name": name,
                "nulled": F.col(f"{name}_nulled"),
                "lost": F.col(f"{name}_lost"),
            }
        )
    is_nulled = F.col("nulled")
    lost_cents = F.col("lost")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    # Most nights of a listing have the same loss, usually zero, so pre-aggregating leaves few decimals to sum.
    return (
        DropInvalidRows(CALENDAR.id_column)
        .transform(read_raw(spark, data_dir, CALENDAR))
        .groupBy("listing_id", *alias_columns(loss_exprs))
        .count()
        .select("listing_id", "count", explode_rows(unpivot_rows))
        .filter(lost_cents.isNotNull())
        .groupBy("listing_id", "column_name")
        .agg(
            F.sum("count").alias("amount_rows"),
            count_rows_where(is_nulled).alias("nulled_rows"),
            count_rows_where(~is_nulled & (lost_cents != 0)).alias("truncated_rows"),
            (F.sum(lost_cents.cast("decimal(11,0)") * F.col("count")) / 100)
            .cast("decimal(24,2)")
            .alias("lost_amount"),
        )
        .filter(F.col("nulled_rows") + F.col("truncated_rows") > 0)
    )
