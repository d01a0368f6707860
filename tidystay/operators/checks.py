"""Compare data quality metrics between a raw and a treated table, scanning each only once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.text import (
    as_text,
    has_capital,
    has_currency_sign,
    has_special,
    is_blank,
)
from tidystay.operators.reshape import explode_rows, combine_totals
from tidystay.profiles import METADATA_PREFIX, TableProfile

NamedType = tuple[str, str] | tuple[None, None]


@dataclass(frozen=True)
class RowRule:
    """A row-level quality rule for a treated column. Rules without a ``verdict`` are informational only."""

    name: str
    column: str
    offends: Callable[[str], Column]
    verdict: str | None

    @property
    def measure(self) -> str:
        return f"{self.name}_{self.column}"


def build_row_rules(profile: TableProfile) -> list[RowRule]:
    """Derive row-level rules from a table's cleaning profile."""
    return [
        RowRule("blank_key", profile.id_column, is_blank, "cleaning"),
        *(
            RowRule("special", name, has_special, "cleaning")
            for name in profile.text_columns
        ),
        *(RowRule("upper", name, has_capital, None) for name in profile.text_columns),
        *(
            RowRule("currency", name, has_currency_sign, "cleaning")
            for name in profile.price_columns
        ),
        *(RowRule("blank_value", name, is_blank, None) for name in profile.defaults),
    ]


def measure(
    df: DataFrame, conditions: Mapping[str, Column], keys: Sequence[Column] = ()
) -> DataFrame:
    """Return a single row with the total count (``rows``) and the count of rows matching each condition.

    If ``keys`` is given, also return ``duplicate_keys``, the number of keys with multiple rows, and
    ``<name>_keys`` for each condition, the number of keys with at least one matching row.
    """
    counts = [
        F.count("*").alias("rows"),
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    ]
    if not keys:
        return df.agg(*counts)
    return (
        df.groupBy(*keys)
        .agg(*counts)
        .agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in ("rows", *conditions)),
            *(F.count_if(F.col(name) > 0).alias(f"{name}_keys") for name in conditions),
            F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
        )
    )


def build_check_row(
    rule_name: str,
    column: str,
    raw_value: Column,
    treated_value: Column,
    is_alert: Column,
    verdict: str | None,
) -> dict:
    """Build the columns for one row of a check report."""
    return {
        "rule": rule_name,
        "column_name": column,
        "raw_value": raw_value.cast("bigint"),
        "treated_value": treated_value.cast("bigint"),
        "status": F.when(is_alert, "alert").otherwise("ok"),
        "verdict": F.lit(verdict).cast("string"),
    }


def run_count_checks(
    raw_df: DataFrame, treated_df: DataFrame, profile: TableProfile
) -> DataFrame:
    """Run the row rules, duplicate key check and row count check, returning one ``build_check_row`` row for each.

    The treated table is expected to have one row per distinct raw key with a non-blank ID.
    """
    rules = build_row_rules(profile)
    conditions = {rule.measure: rule.offends(rule.column) for rule in rules}
    keys = [as_text(name) for name in profile.identity]
    metric_names = [*conditions, "rows", "duplicate_keys"]
    metrics_df = combine_totals(
        raw=measure(
            raw_df, {**conditions, "identified": ~is_blank(profile.id_column)}, keys
        ).select(*metric_names, "identified_keys"),
        treated=measure(treated_df, conditions, keys).select(*metric_names),
    )

    def check_metric(
        rule_name: str,
        column: str,
        metric: str,
        verdict: str | None,
        expected: Column | int = 0,
    ) -> dict:
        actual = F.col(f"treated.{metric}")
        return build_check_row(
            rule_name,
            column,
            F.col(f"raw.{metric}"),
            actual,
            actual != expected,
            verdict,
        )

    check_rows = [
        *(
            check_metric(rule.name, rule.column, rule.measure, rule.verdict)
            for rule in rules
        ),
        check_metric(
            "duplicate_keys", ",".join(profile.identity), "duplicate_keys", "quality"
        ),
        check_metric("row_count", "*", "rows", "quality", F.col("raw.identified_keys")),
    ]
    return metrics_df.select(explode_rows(check_rows))


def align_columns(
    raw_df: DataFrame, treated_df: DataFrame
) -> list[tuple[NamedType, NamedType]]:
    """Pair the names and types of both tables' data columns by position, padding the shorter with ``(None, None)``."""
    schemas = (
        [field for field in df.dtypes if not field[0].startswith(METADATA_PREFIX)]
        for df in (raw_df, treated_df)
    )
    return list(zip_longest(*schemas, fillvalue=(None, None)))


def count_changed_columns(raw_df: DataFrame, treated_df: DataFrame) -> int:
    """Count the raw columns that have a different name or type in the treated table, or are missing from it."""
    return sum(
        before != after
        for before, after in align_columns(raw_df, treated_df)
        if before[0] is not None
    )
