"""Verify a load by reconciling the written files with its inputs.

The checks in ``quality`` assess a table and can fail for reasons outside a load's control, such as rows left by
earlier deliveries. The checks here validate the load itself, so a correct load always passes them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.functions.text import (
    has_unclean_text,
    within_key_comparison_columns,
    has_currency_sign,
    is_blank,
    record_key,
    row_hash,
)
from tidystay.operators.checks import count_changed_columns, measure
from tidystay.operators.lots import reduce_by_key
from tidystay.operators.reshape import (
    union_with_table_name,
    alias_columns,
    combine_totals,
    union_with_indicators,
)
from tidystay.operators.stages import prepare_for_merge
from tidystay.operators.upsert import upsert, filter_mergeable_rows
from tidystay.plans.load import load_table
from tidystay.profiles import KEYED_TABLES, RUN_ORDER, TableProfile
from tidystay.registry import job
from tidystay.sources.inputs import read_copy_on_write_table, read_raw
from tidystay.sources.warehouse import Warehouse


def _is_defective(profile: TableProfile) -> Column:
    """Return a predicate that matches rows with a defect that cleaning should have removed."""
    has_defect = is_blank(profile.id_column) | has_unclean_text(profile.text_columns)
    for name in profile.price_columns:
        has_defect |= has_currency_sign(name)
    for name in profile.defaults:
        has_defect |= is_blank(name)
    return has_defect


def summarize_first_load(
    raw: DataFrame, written: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return a single row comparing the row, duplicate key and defect counts of a delivery and its written table."""
    conditions = {
        "defects": _is_defective(profile),
        "identified": ~is_blank(profile.id_column),
    }
    key_columns = [record_key(profile.identity)]
    metrics = ("rows", "duplicate_keys", "defects")
    metrics_df = combine_totals(
        raw=measure(raw, conditions, key_columns).select(*metrics, "identified_keys"),
        treated=measure(written, conditions, key_columns).select(*metrics),
    )
    changed_type_count = count_changed_columns(raw, written)
    passed = (
        (F.col("treated.defects") == 0)
        & (F.col("treated.duplicate_keys") == 0)
        & (F.col("treated.rows") == F.col("raw.identified_keys"))
        & F.lit(changed_type_count == len(profile.price_columns))
    )
    return metrics_df.select(
        *(
            F.col(f"{source}.{metric}").alias(f"{source}_{metric}")
            for metric in metrics
            for source in ("raw", "treated")
        ),
        F.lit(changed_type_count).alias("changed_types"),
        passed.alias("passed"),
    )


@job
def verify_first_load(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Verify that the data files of the tables in ``output_dir`` contain one clean row per delivered key."""
    warehouse = Warehouse(spark, output_dir)
    summaries = {}
    for profile in KEYED_TABLES:
        written_df = warehouse.table(profile.treated_name).read()
        summaries[profile.name] = summarize_first_load(
            read_raw(spark, data_dir, profile), written_df, profile
        )
    return union_with_table_name(summaries)


@job
def load_then_verify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run an initial load of both deliveries into empty tables, publish them and verify the output."""
    warehouse = Warehouse(spark, output_dir, database)
    run_concurrently(
        spark,
        (
            partial(load_table, warehouse, data_dir, profile, adopt_stored=False)
            for profile in KEYED_TABLES
        ),
    )
    return verify_first_load(spark, data_dir, warehouse.root)


def summarize_upsert(
    stored: DataFrame, raw: DataFrame, written: DataFrame, profile: TableProfile
) -> DataFrame:
    """Check per key that ``written`` is the result of upserting ``raw`` into ``stored``, and return a summary row.

    A delivered key must match one of its delivered rows, and a stored-only key one of its stored rows. Otherwise it
    counts as ``lost`` (missing) or ``wrong`` (mismatched). No key may be ``repeated`` (duplicated) or ``stray``
    (in neither input). Only keys and hashes are shuffled.
    """
    sources = {
        "stored": filter_mergeable_rows(stored, profile),
        "delivered": prepare_for_merge(raw, profile),
        "written": written,
    }
    content_hash = row_hash(
        within_key_comparison_columns(profile.columns, profile.key, profile.identity)
    ).alias("content")
    was_stored, was_delivered, was_written = (F.col(source) > 0 for source in sources)
    source_counts = [F.sum(source).alias(source) for source in sources]

    def compare_hashes(df: DataFrame, key_columns: list[str]) -> DataFrame:
        hash_counts_df = df.groupBy(*key_columns, "content").agg(*source_counts)
        return hash_counts_df.groupBy(*key_columns).agg(
            F.bool_or(was_written & was_delivered).alias("as_delivered"),
            F.bool_or(was_written & was_stored).alias("as_stored"),
            *source_counts,
        )

    hashes_df = union_with_indicators(
        {source: df.select(profile.key, content_hash) for source, df in sources.items()}
    )
    comparison_df = reduce_by_key(hashes_df, [profile.key], compare_hashes)
    is_expected = was_stored | was_delivered
    matches_source = F.when(was_delivered, F.col("as_delivered")).otherwise(
        F.col("as_stored")
    )
    error_counts = {
        "lost_keys": F.count_if(is_expected & ~was_written),
        "wrong_keys": F.count_if(is_expected & was_written & ~matches_source),
        "repeated_keys": F.count_if(F.col("written") > 1),
        "stray_keys": F.count_if(~is_expected),
    }
    return comparison_df.agg(
        F.count_if(was_delivered).alias("delivered_keys"),
        F.count_if(was_stored & ~was_delivered).alias("carried_keys"),
        F.zeroifnull(F.sum("written")).alias("written_rows"),
        *alias_columns(error_counts),
    ).withColumn("passed", F.greatest(*error_counts) == 0)


@job
def verify_upsert(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Verify that each table in ``output_dir`` equals its previous version with the delivery upserted.

    A table's first version is compared against the legacy files in ``data_dir``.
    """
    warehouse = Warehouse(spark, output_dir)
    summaries = {}
    for profile in KEYED_TABLES:
        table = warehouse.table(profile.treated_name)
        written_df = table.read()
        parent_version = table.current().parent
        stored_df = (
            table.read_version(table.version(parent_version))
            if parent_version
            else read_copy_on_write_table(spark, data_dir, profile)
        )
        summaries[profile.name] = summarize_upsert(
            stored_df, read_raw(spark, data_dir, profile), written_df, profile
        )
    return union_with_table_name(summaries)


@job
def upsert_then_verify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert both deliveries, verify every key, and publish the tables only if both pass (write-audit-publish).

    The metrics are written to the ``upsert_checks`` table whether or not verification passes.
    """
    warehouse = Warehouse(spark, output_dir, database)

    def stage_upsert(profile: TableProfile) -> tuple[str, DataFrame]:
        stored_df = warehouse.treated(profile, data_dir)
        raw_df = warehouse.receive(profile, data_dir)
        table = warehouse.table(profile.treated_name)
        folder = table.stage(
            upsert(stored_df, prepare_for_merge(raw_df, profile), profile)
        )
        return folder, summarize_upsert(
            stored_df, raw_df, table.scan([folder], profile.treated_schema), profile
        )

    folders, summaries = zip(
        *run_concurrently(
            spark, (partial(stage_upsert, profile) for profile in KEYED_TABLES)
        ),
        strict=True,
    )
    report_df = warehouse.write(
        "upsert_checks",
        union_with_table_name(dict(zip(RUN_ORDER, summaries, strict=True))),
    )
    if report_df.filter(~F.col("passed")).isEmpty():
        for profile, folder in zip(KEYED_TABLES, folders, strict=True):
            warehouse.table(profile.treated_name).commit(
                [folder], profile.loaded_schema
            )
            warehouse.publish(profile.treated_name)
    return report_df
