"""Deduplication by key and upserts of incoming rows into a stored table."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidystay.operators.lots import reduce_by_key
from tidystay.operators.reshape import union_all, with_missing_columns
from tidystay.profiles import COMMIT_SEQNO, COMMIT_TIME, FILE_NAME, TableProfile

# Set by ``union_merge_candidates``: true for incoming rows, false for stored rows.
IS_DELIVERED_COLUMN = "_delivered"


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, with the 1-based row number in ``place``.

    Spark applies a row number limit of up to 1000 both before and after the shuffle, so each input partition
    sends at most ``n`` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order``."""
    return top_n_per_key(rows, keys, order, 1).drop("place")


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing the ``order`` columns left to right with nulls lowest."""
    return reduce_by_key(
        rows,
        keys,
        partial(first_per_key, order=[F.desc_nulls_last(name) for name in order]),
    )


def last_written(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently written row for each key of a stored table."""
    return greatest_per_key(stored, keys, (COMMIT_TIME, FILE_NAME, COMMIT_SEQNO))


def filter_mergeable_rows(stored: DataFrame, profile: TableProfile) -> DataFrame:
    """Keep the stored rows that a merge can match: those with a non-blank id and record key."""
    return stored.filter((F.col(profile.id_column) != "") & (F.col(profile.key) != ""))


def union_merge_candidates(
    stored: DataFrame, incoming: DataFrame, profile: TableProfile
) -> DataFrame:
    """Union the mergeable stored rows with the formatted incoming rows, for ranking by ``get_precedence_columns``."""
    mergeable = with_missing_columns(
        filter_mergeable_rows(stored, profile), profile.stored_schema
    )
    candidate_dfs = (
        incoming.withColumn(IS_DELIVERED_COLUMN, F.lit(True)),
        mergeable.select(
            *profile.treated_columns,
            COMMIT_TIME,
            F.lit(False).alias(IS_DELIVERED_COLUMN),
        ),
    )
    return union_all(candidate_dfs, fill_missing=True)


def get_precedence_columns(profile: TableProfile) -> tuple[str, ...]:
    """Return the merge ranking columns: incoming over stored, then latest commit, then the values as tiebreakers."""
    return (IS_DELIVERED_COLUMN, COMMIT_TIME, *profile.columns)


def with_commit_time(rows: DataFrame, commit_time: str | None = None) -> DataFrame:
    """Add the load's commit time, formatted as yyyyMMddHHmmssSSS. Defaults to the current UTC time."""
    if commit_time is None:
        commit_time = f"{datetime.now(UTC):%Y%m%d%H%M%S%f}"[:17]
    if not re.fullmatch("[0-9]{17}", commit_time):
        raise ValueError(
            f"a commit time is written yyyyMMddHHmmssSSS, not {commit_time!r}"
        )
    return rows.withColumn(COMMIT_TIME, F.lit(commit_time))


def upsert(
    stored: DataFrame,
    incoming: DataFrame,
    profile: TableProfile,
    commit_time: str | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored`` in one shuffle, returning one row per record key.

    The result is independent of row order. Incoming keys get this load's commit time, and other keys keep their own.
    """
    candidates = union_merge_candidates(
        stored, with_commit_time(incoming, commit_time), profile
    )
    return greatest_per_key(
        candidates, [profile.key], get_precedence_columns(profile)
    ).select(*profile.loaded_schema.names)


def pair_old_and_new(
    stored: DataFrame, incoming: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return each record key's top-ranked stored row as ``old`` and incoming row as ``new``, or null if absent."""
    row_struct = F.struct(*get_precedence_columns(profile))
    return (
        union_merge_candidates(stored, incoming, profile)
        .groupBy(profile.key)
        .agg(
            F.max(F.when(~F.col(IS_DELIVERED_COLUMN), row_struct))
            .dropFields(IS_DELIVERED_COLUMN, COMMIT_TIME)
            .alias("old"),
            F.max(F.when(F.col(IS_DELIVERED_COLUMN), row_struct))
            .dropFields(IS_DELIVERED_COLUMN, COMMIT_TIME)
            .alias("new"),
        )
    )
