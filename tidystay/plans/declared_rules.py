"""Evaluation of user-defined data quality rules from a rules table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.offences import KINDS_WITH_ARGUMENT, VIOLATION_CHECKS
from tidystay.functions.text import as_text
from tidystay.operators.reshape import (
    explode_rows,
    union_with_table_name,
    union_all,
    value_counts,
)
from tidystay.operators.skew import join_summary
from tidystay.profiles import KEYED_TABLES
from tidystay.registry import job
from tidystay.sources.inputs import read_raw, read_rules, read_stored
from tidystay.sources.literals import create_literal_df
from tidystay.sources.scratch import materialize

# Up to this many rules are compiled to expressions and run in one scan per table. Larger rule sets use joins.
MAX_COMPILED_RULES = 200

COLUMN = ["table_name", "column_name"]
CHECK = [*COLUMN, "kind", "argument"]


def build_rules_report(
    rules: DataFrame, raw: Mapping[str, DataFrame], treated: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each rule's violations in the raw and treated tables. Malformed rules are marked ``invalid``."""
    is_valid = _is_valid_rule(raw)
    valid_rules_df = rules.filter(is_valid)
    collected_rules = valid_rules_df.head(MAX_COMPILED_RULES + 1)
    report_df = rules
    for metric_name, tables in {"raw_value": raw, "treated_value": treated}.items():
        if len(collected_rules) <= MAX_COMPILED_RULES:
            counts_df = _count_violations_compiled(
                rules.sparkSession, collected_rules, tables
            )
        else:
            counts_df = _count_violations_joined(valid_rules_df, tables)
        report_df = report_df.join(
            counts_df.toDF("rule_id", metric_name), "rule_id", "left"
        )
        report_df = report_df.withColumn(
            metric_name, F.when(is_valid, F.zeroifnull(metric_name))
        )

    status = (
        F.when(~is_valid, "invalid")
        .when(F.col("treated_value") > 0, "alert")
        .otherwise("ok")
    )
    is_blocking = (status == "alert") & F.col("gate").eqNullSafe(True)
    return report_df.select(
        "rule_id",
        "raw_value",
        "treated_value",
        status.alias("status"),
        is_blocking.alias("blocking"),
    )


def _is_valid_rule(raw: Mapping[str, DataFrame]) -> Column:
    column_exists = F.lit(False)
    for name, df in raw.items():
        column_exists |= (F.col("table_name") == name) & F.col("column_name").isin(
            df.columns
        )
    kind = F.col("kind")
    has_required_argument = ~kind.isin(*KINDS_WITH_ARGUMENT) | (F.col("argument") != "")
    return (
        column_exists & kind.isin(*VIOLATION_CHECKS) & has_required_argument
    ).eqNullSafe(True)


def _count_violations_compiled(
    spark: SparkSession, rules: Sequence[Row], tables: Mapping[str, DataFrame]
) -> DataFrame:
    result_dfs = [create_literal_df(spark, [], "rule_id bigint, offending bigint")]
    for name, df in tables.items():
        table_rules = [rule for rule in rules if rule.table_name == name]
        if table_rules:
            rule_ids = F.lit([rule.rule_id for rule in table_rules]).cast(
                "array<bigint>"
            )
            conditions = (
                VIOLATION_CHECKS[rule.kind](
                    as_text(rule.column_name), F.lit(rule.argument)
                )
                for rule in table_rules
            )
            counts_df = df.agg(
                F.map_from_arrays(
                    rule_ids, F.array(*map(F.count_if, conditions))
                ).alias("counts")
            )
            result_dfs.append(
                counts_df.select(F.explode("counts").alias("rule_id", "offending"))
            )
    return union_all(result_dfs)


def _count_violations_joined(
    rules: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Evaluate each distinct check once on its column's distinct values, without cross joining values and rules."""
    argument = F.when(
        F.col("kind").isin(*KINDS_WITH_ARGUMENT), F.col("argument")
    ).otherwise("")
    normalized_rules_df = rules.withColumn("argument", argument)
    checks_df = normalized_rules_df.select(*CHECK).distinct()
    # Valid rules only reference schema columns, so the result is small enough to collect.
    columns_by_table = dict(
        checks_df.groupBy("table_name").agg(F.collect_set("column_name")).collect()
    )
    text_tables = {
        name: tables[name].select(
            *(as_text(column).alias(column) for column in columns_by_table[name])
        )
        for name in columns_by_table
    }
    value_counts_df = materialize(
        union_with_table_name(
            {name: value_counts(df, df.columns) for name, df in text_tables.items()}
        )
    )

    allowlist_checks_df, substring_checks_df = (
        checks_df.filter(F.col("kind") == kind) for kind in ("not_in", "contains")
    )
    counts_df = union_all(
        [
            _count_parameterless_violations(value_counts_df),
            _count_allowlist_violations(value_counts_df, allowlist_checks_df),
            _count_substring_violations(value_counts_df, substring_checks_df),
        ]
    )
    return join_summary(normalized_rules_df, counts_df, CHECK).select(
        "rule_id", "offending"
    )


def _count_parameterless_violations(value_counts_df: DataFrame) -> DataFrame:
    """Count violations of the checks that take no argument. There are only a few per column."""
    check_rows = (
        {"kind": kind, "argument": "", "offends": predicate(F.col("value"), F.lit(""))}
        for kind, predicate in VIOLATION_CHECKS.items()
        if kind not in KINDS_WITH_ARGUMENT
    )
    evaluated_df = value_counts_df.select(
        *COLUMN, "row_count", explode_rows(check_rows)
    )
    return (
        evaluated_df.filter("offends")
        .groupBy(*CHECK)
        .agg(F.sum("row_count").alias("offending"))
    )


def _count_allowlist_violations(
    value_counts_df: DataFrame, checks_df: DataFrame
) -> DataFrame:
    """Count ``not_in`` violations as the total row count minus the rows that match an allowed value."""
    allowed_values_df = checks_df.withColumn(
        "value", F.explode(F.array_distinct(F.split("argument", r"\|")))
    )
    allowed_counts_df = (
        allowed_values_df.join(value_counts_df, [*COLUMN, "value"], "left")
        .groupBy(*CHECK)
        .agg(F.sum("row_count").alias("allowed"))
    )
    totals_df = value_counts_df.groupBy(*COLUMN).agg(F.sum("row_count").alias("total"))
    violation_count = (F.col("total") - F.zeroifnull("allowed")).alias("offending")
    return join_summary(allowed_counts_df, totals_df, COLUMN).select(
        *CHECK, violation_count
    )


def _count_substring_violations(
    value_counts_df: DataFrame, checks_df: DataFrame
) -> DataFrame:
    """Count ``contains`` violations by joining search terms to each value's distinct n-grams of the same length.

    The comparison uses bytes, which gives the same matches as comparing text.
    """
    search_terms_df = checks_df.withColumn("piece", F.col("argument").cast("binary"))
    lengths_df = search_terms_df.groupBy(*COLUMN).agg(
        F.collect_set(F.length("piece")).alias("lengths")
    )
    content = F.col("content")
    length = F.col("length")
    start_positions = F.sequence(F.lit(1), F.length(content) - length + 1)
    ngrams = F.array_distinct(
        F.transform(
            start_positions,
            lambda start: F.substring(content, start, length).cast("string"),
        )
    )
    ngram_counts_df = (
        join_summary(
            value_counts_df.withColumn("content", F.col("value").cast("binary")),
            lengths_df,
            COLUMN,
        )
        .withColumn(
            "length",
            F.explode(F.filter("lengths", lambda size: size <= F.length(content))),
        )
        .select(*COLUMN, "row_count", F.explode(ngrams).alias("piece"))
        .groupBy(*COLUMN, F.col("piece").cast("binary").alias("piece"))
        .agg(F.sum("row_count").alias("offending"))
    )
    return search_terms_df.join(ngram_counts_df, [*COLUMN, "piece"]).select(
        *CHECK, "offending"
    )


@job
def declared_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each declared rule on the raw and stored tables. An alert is blocking if the rule's ``gate`` is true.

    Returns one row per rule, with its violation counts in both tables. A rule with an unknown table, column or kind,
    or a missing required argument, is marked ``invalid`` and does not prevent the other rules from running.
    """
    raw_tables = {
        profile.name: read_raw(spark, data_dir, profile) for profile in KEYED_TABLES
    }
    stored_tables = {
        profile.name: read_stored(spark, data_dir, profile).select(*profile.columns)
        for profile in KEYED_TABLES
    }
    return build_rules_report(read_rules(spark, data_dir), raw_tables, stored_tables)
