"""Helpers for reshaping and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidystay.sources.literals import create_literal_df


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def union_with_table_name(dfs_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table DataFrames, prepending a ``table_name`` column."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def union_with_indicators(dfs_by_source: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding an indicator column per source that is 1 for its rows and 0 otherwise."""
    return union_all(
        df.select(
            "*", *alias_columns({name: int(name == source) for name in dfs_by_source})
        )
        for source, df in dfs_by_source.items()
    )


def combine_totals(**totals: DataFrame) -> DataFrame:
    """Combine single-row DataFrames into one row, with a struct column for each input."""
    unioned_df = union_all(
        (df.select(F.struct("*").alias(name)) for name, df in totals.items()),
        fill_missing=True,
    )
    return unioned_df.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in totals)
    )


def alias_columns(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal with its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator expression that explodes each input row into one row per name-to-value mapping."""
    return F.inline(F.array(*(F.struct(*alias_columns(row)) for row in rows)))


def with_computed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add new columns with expensive expressions, evaluating each only once per row.

    Predicate pushdown inlines a plain projection into every filter that references it. A generator prevents this.
    """
    return df.select("*", explode_rows([columns]))


def value_counts(
    df: DataFrame, columns: Sequence[str], keep_empty: bool = False
) -> DataFrame:
    """Return ``column_name``, ``value`` and ``row_count`` for multiple string columns in a single scan.

    This lets callers process each distinct value once instead of once per row. ``keep_empty`` adds a null
    value with a count of 0 for each column, so a report on an empty table still lists its columns.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    counts_df = unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )
    if not keep_empty:
        return counts_df
    placeholders = [(name, None, 0) for name in columns]
    return counts_df.unionByName(
        create_literal_df(df.sparkSession, placeholders, counts_df.schema.toNullable())
    )


def with_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a typed null column for each field of ``schema`` that is missing from ``df``."""
    existing_columns = set(df.columns)
    missing_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in schema
        if field.name not in existing_columns
    ]
    return df.select("*", *missing_columns)
