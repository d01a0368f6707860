"""Data quality jobs: compare each treated table with its raw input and report pass/fail verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.operators.checks import (
    align_columns,
    count_changed_columns,
    build_check_row,
    run_count_checks,
)
from tidystay.operators.reshape import (
    union_with_table_name,
    alias_columns,
    union_all,
    with_missing_columns,
)
from tidystay.plans.spot_checks import check_delivered_values
from tidystay.profiles import (
    CALENDAR,
    KEYED_TABLES,
    LISTINGS,
    RUN_ORDER,
    TableProfile,
    get_profiles,
)
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored
from tidystay.sources.literals import create_literal_df
from tidystay.sources.warehouse import Warehouse


def build_quality_report(
    raw_df: DataFrame, treated_df: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return the raw and treated metrics of each count check. ``gate`` flags the checks that affect a verdict."""
    return (
        run_count_checks(raw_df, treated_df, profile)
        .withColumn("gate", F.col("verdict").isNotNull())
        .drop("verdict")
    )


@job
def quality_report_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank ids, special characters, uppercase text, duplicate ids and total rows in raw and stored listings.

    Returns one row per rule and column. A rule alerts if any stored row violates it, and the row count alerts if it
    differs from the number of distinct raw ids. Uppercase text is informational only (``gate`` is false).
    """
    return build_quality_report(
        read_raw(spark, data_dir, LISTINGS),
        read_stored(spark, data_dir, LISTINGS),
        LISTINGS,
    )


@job
def quality_report_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blank ids and minimum stays, dollar signs, duplicate keys and total rows in the raw and stored calendar.

    Returns one row per rule and column. A rule alerts if any stored row violates it, and the row count alerts if it
    differs from the number of distinct raw keys. Blank minimum stays are informational only (``gate`` is false).
    """
    return build_quality_report(
        read_raw(spark, data_dir, CALENDAR),
        read_stored(spark, data_dir, CALENDAR),
        CALENDAR,
    )


def run_table_checks(
    raw_df: DataFrame, treated_df: DataFrame, profile: TableProfile
) -> DataFrame:
    """Run the count, schema and value checks for one table. A missing column triggers an alert.

    For the ``schema`` check, the raw metric is the expected number of changed columns and the treated metric is
    the actual number.
    """
    expected_changes = F.lit(len(profile.price_columns))
    actual_changes = F.lit(count_changed_columns(raw_df, treated_df))
    schema_check_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        *alias_columns(
            build_check_row(
                "schema",
                "*",
                expected_changes,
                actual_changes,
                actual_changes != expected_changes,
                "quality",
            )
        )
    )
    raw_df = with_missing_columns(raw_df, profile.raw_schema)
    treated_df = with_missing_columns(treated_df, profile.treated_schema)
    return union_all(
        [
            run_count_checks(raw_df, treated_df, profile),
            schema_check_df,
            check_delivered_values(raw_df, treated_df, profile),
        ]
    )


def summarize_verdicts(checks_df: DataFrame) -> DataFrame:
    """Count the rules that alert on any column, per table and verdict. A verdict passes if the count is zero."""
    failed_rules = F.collect_set(F.when(F.col("status") == "alert", F.col("rule")))
    return (
        checks_df.filter(F.col("verdict").isNotNull())
        .groupBy("table_name", "verdict")
        .agg(F.size(failed_rules).cast("bigint").alias("alerts"))
        .withColumn("passed", F.col("alerts") == 0)
    )


@job
def quality_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = RUN_ORDER,
) -> DataFrame:
    """Run every check on the treated tables and write the results to the ``quality_checks`` table.

    Checks the tables that a load has written to ``output_dir``, falling back to those in ``data_dir``.
    """
    profiles = get_profiles(tables, among=KEYED_TABLES)
    warehouse = Warehouse(spark, output_dir)
    checks_by_table = {
        profile.name: run_table_checks(
            read_raw(spark, data_dir, profile, actual_schema=True),
            warehouse.treated(profile, data_dir),
            profile,
        )
        for profile in profiles
    }
    return warehouse.write("quality_checks", union_with_table_name(checks_by_table))


@job
def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tables: Sequence[str] = RUN_ORDER,
) -> DataFrame:
    """Compute three pass/fail verdicts per table: cleaning, table integrity and completeness of the loaded values.

    Writes the verdicts to the ``quality_verdicts`` table and the underlying metrics to ``quality_checks``.
    """
    warehouse = Warehouse(spark, output_dir)
    return warehouse.write(
        "quality_verdicts",
        summarize_verdicts(quality_checks(spark, data_dir, warehouse.root, tables)),
    )


@job
def schema_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the raw and stored schemas by column position and alert on unexpected differences.

    Only the calendar's price columns should change type. A trailing column such as the record key is marked
    ``extra``, and a missing column triggers an alert. No rows are read.
    """
    report_rows = []
    for profile in KEYED_TABLES:
        raw_df = read_raw(spark, data_dir, profile, actual_schema=True)
        stored_df = read_stored(spark, data_dir, profile, actual_schema=True)
        for ordinal, ((raw_name, raw_type), actual_field) in enumerate(
            align_columns(raw_df, stored_df), start=1
        ):
            expected_field = (
                raw_name,
                "int" if raw_name in profile.price_columns else raw_type,
            )
            status = (
                "extra"
                if raw_name is None
                else "ok" if actual_field == expected_field else "alert"
            )
            report_rows.append(
                (profile.name, ordinal, raw_name, raw_type, *actual_field, status)
            )
    return create_literal_df(
        spark,
        report_rows,
        "table_name string, ordinal int, raw_name string, raw_type string, "
        "treated_name string, treated_type string, status string",
    )
