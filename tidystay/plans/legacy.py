"""Data quality metrics that follow the legacy log conventions, for line-by-line reconciliation of a migration.

The legacy conventions differ from ``quality`` as follows:

* a stored null never violates a rule, and a pipe character counts as uppercase;
* duplicate keys are counted in the raw table only;
* treated counts are cumulative across the columns of a rule;
* the treated table must be smaller than the raw one by a fixed number of rows;
* metadata columns are skipped by position instead of by name;
* the spot check looks up a single row's value, normalized differently from the cleaned value.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.parsing import price_from_digits
from tidystay.operators.checks import RowRule, measure, build_row_rules
from tidystay.operators.reshape import (
    explode_rows,
    union_with_table_name,
    combine_totals,
    union_all,
)
from tidystay.plans.quality import summarize_verdicts
from tidystay.plans.sampling import build_preview
from tidystay.plans.spot_checks import expected_name
from tidystay.profiles import (
    CALENDAR,
    KEYED_TABLES,
    LISTINGS,
    METADATA_COLUMNS,
    TableProfile,
)
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_stored

# Number of rows a load is expected to drop.
EXPECTED_DROPPED_ROWS = {LISTINGS.name: 1, CALENDAR.name: 0}
# Preview row number used for the spot check.
SPOT_CHECK_ROW = 2


def _violates_rule(rule: RowRule) -> Column:
    value = F.col(rule.column)
    return (
        value.rlike("[A-Z|]")
        if rule.name == "upper"
        else value.isNotNull() & rule.offends(rule.column)
    )


def legacy_report(
    raw: DataFrame, treated: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return one row per rule and column, with the rule-level ``flag`` and the ``verdict`` it contributes to."""
    rules = build_row_rules(profile)
    conditions = {rule.measure: _violates_rule(rule) for rule in rules}
    raw_metrics = measure(
        raw.na.fill(""), conditions, [F.col(name) for name in profile.identity]
    )
    combined_metrics = combine_totals(
        raw=raw_metrics.select(*conditions, "rows", "duplicate_keys"),
        treated=measure(treated, conditions),
    )

    def build_row(
        rule: str,
        column: str,
        raw_value: Column,
        treated_value: Column,
        alert: Column,
        verdict: str | None,
    ) -> dict:
        metrics = {
            "raw_value": raw_value,
            "treated_value": treated_value,
            "flag": alert.cast("int"),
        }
        return {
            "rule": rule,
            "column_name": column,
            **metrics,
            "verdict": F.lit(verdict).cast("string"),
        }

    report_rows = []
    for _, group in groupby(rules, key=lambda rule: rule.name):
        group_rules = list(group)
        running_totals = list(
            accumulate(F.col(f"treated.{rule.measure}") for rule in group_rules)
        )
        report_rows += [
            build_row(
                rule.name,
                rule.column,
                F.col(f"raw.{rule.measure}"),
                total,
                running_totals[-1] > 0,
                rule.verdict,
            )
            for rule, total in zip(group_rules, running_totals, strict=True)
        ]
    duplicate_count = F.col("raw.duplicate_keys")
    raw_count = F.col("raw.rows")
    treated_count = F.col("treated.rows")
    report_rows.append(
        build_row(
            "duplicate_keys",
            "*",
            duplicate_count,
            duplicate_count,
            duplicate_count > 0,
            "quality",
        )
    )
    report_rows.append(
        build_row(
            "row_count",
            "*",
            raw_count,
            treated_count,
            raw_count - treated_count != EXPECTED_DROPPED_ROWS[profile.name],
            "quality",
        )
    )
    return combined_metrics.select(explode_rows(report_rows))


def legacy_checks(
    raw: DataFrame, stored: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return the ``legacy_report`` with additional flags for the schema check and the spot check."""
    stored_dtypes = stored.dtypes[len(METADATA_COLUMNS) :]
    changed_count = sum(
        raw_field != stored_field
        for raw_field, stored_field in zip(raw.dtypes, stored_dtypes, strict=False)
    )
    has_schema_mismatch = len(stored_dtypes) < len(raw.columns) or changed_count != len(
        profile.price_columns
    )

    column = profile.spot_column
    normalize = price_from_digits if column in profile.price_columns else expected_name
    expected_df = (
        build_preview(raw, profile, SPOT_CHECK_ROW)
        .filter(F.col("row_no") == SPOT_CHECK_ROW)
        .select(normalize(column))
    )
    match_count_df = stored.filter(F.col(column) == expected_df.scalar()).agg(
        F.count("*").alias("matches")
    )
    report_rows = [
        {"rule": "schema", "flag": int(has_schema_mismatch), "verdict": "quality"},
        {
            "rule": "missing_values",
            "flag": (F.col("matches") == 0).cast("int"),
            "verdict": "spot",
        },
    ]
    return union_all(
        [
            legacy_report(raw, stored, profile),
            match_count_df.select(explode_rows(report_rows)),
        ],
        fill_missing=True,
    )


def _check_both_tables(
    spark: SparkSession,
    data_dir: str,
    check: Callable[..., DataFrame],
    **read_options: bool,
) -> DataFrame:
    results = {}
    for profile in KEYED_TABLES:
        raw, stored = (
            reader(spark, data_dir, profile, **read_options)
            for reader in (read_raw, read_stored)
        )
        results[profile.name] = check(raw, stored, profile)
    return union_with_table_name(results)


@job
def quality_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and flags for both tables using the legacy log conventions."""
    return _check_both_tables(spark, data_dir, legacy_report).drop("verdict")


@job
def quality_verdicts_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three verdicts per table using the legacy log conventions, to compare with ``quality_verdicts``."""
    checks = _check_both_tables(spark, data_dir, legacy_checks, actual_schema=True)
    return summarize_verdicts(
        checks.withColumn("status", F.when(F.col("flag") == 1, "alert").otherwise("ok"))
    )
