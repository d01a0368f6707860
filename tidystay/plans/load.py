"""Load full deliveries: clean, upsert, write and publish."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.concurrency import run_concurrently
from tidystay.functions.text import within_key_comparison_columns, is_blank, record_key
from tidystay.operators.lots import reduce_by_key
from tidystay.operators.reshape import alias_columns, union_with_indicators
from tidystay.operators.stages import build_cleaning_pipeline, prepare_for_merge
from tidystay.operators.upsert import with_commit_time, upsert, filter_mergeable_rows
from tidystay.profiles import (
    CALENDAR,
    LISTINGS,
    REVIEWS,
    RUN_ORDER,
    TableProfile,
    get_profiles,
)
from tidystay.registry import job
from tidystay.sources.inputs import compute_delivery_fingerprint
from tidystay.sources.literals import create_literal_df
from tidystay.sources.tables import Version, VersionedTable
from tidystay.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LOAD_METRICS = (
    "rows_read",
    "repeated_rows",
    "blank_rows",
    "collapsed_rows",
    "inserted",
    "updated",
    "rows_after",
)
LOAD_METRICS_SCHEMA = ", ".join(
    ["table_name string", *(f"{name} bigint" for name in LOAD_METRICS)]
)


def load_table(
    warehouse: Warehouse,
    data_dir: str,
    profile: TableProfile,
    adopt_stored: bool = True,
    commit_time: str | None = None,
) -> DataFrame:
    """Load one delivery and return the published table. Reloading the same delivery yields the same rows.

    A table not yet in the warehouse is bootstrapped from the one stored in ``data_dir``, or starts empty if
    ``adopt_stored`` is false. Its files also record the ``commit_time`` of the load that last delivered each row.
    """
    raw = warehouse.receive(profile, data_dir)
    table = warehouse.table(profile.treated_name, profile.loaded_schema)
    if profile.identity:
        stored = warehouse.treated(profile, data_dir) if adopt_stored else table.read()
        table.replace(
            upsert(stored, prepare_for_merge(raw, profile), profile, commit_time)
        )
    else:
        table.replace(
            with_commit_time(
                build_cleaning_pipeline(profile).transform(raw), commit_time
            )
        )
    return warehouse.publish(profile.treated_name)


@job
def load_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Clean the listings delivery, upsert it by id into the treated table and publish the result.

    Returns the published table. Stored listings missing from the delivery are left unchanged; ``purge_delisted``
    removes them.
    """
    return load_table(Warehouse(spark, output_dir, database), data_dir, LISTINGS)


@job
def load_calendar(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    keep_thousands: bool = False,
) -> DataFrame:
    """Clean the calendar delivery, upsert it by listing and date into the treated table and publish the result.

    A price such as $1,250.00 becomes null, consistent with the stored rows, unless ``keep_thousands`` is set.
    """
    profile = replace(CALENDAR, keep_thousands=keep_thousands)
    return load_table(Warehouse(spark, output_dir, database), data_dir, profile)


@job
def load_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Overwrite the published reviews with the delivered rows that have a listing id, including duplicates.

    Reviews have no merge key and no format rules. Overwriting the table keeps the load idempotent.
    """
    return load_table(Warehouse(spark, output_dir, database), data_dir, REVIEWS)


@job
def load_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    job_name: str = "load",
    tables: Sequence[str] = RUN_ORDER,
) -> DataFrame:
    """Load the tables in order, counting every input row as an exact duplicate, blank id, duplicate key or upsert.

    A table's metrics are committed together with its rows. A rerun with the same ``job_name`` and the same
    delivery files skips the tables that are already loaded and reports their recorded metrics.
    """
    profiles = get_profiles(tables)
    warehouse = Warehouse(spark, output_dir, database)
    report_rows = []
    for profile in profiles:
        metrics = _load_once(warehouse, data_dir, profile, job_name).notes["figures"]
        warehouse.publish(profile.treated_name)
        report_rows.append((profile.name, *(metrics[name] for name in LOAD_METRICS)))
    return create_literal_df(spark, report_rows, LOAD_METRICS_SCHEMA)


def _load_once(
    warehouse: Warehouse, data_dir: str, profile: TableProfile, job_name: str
) -> Version:
    """Load the delivery unless this job has already done so, and return the table version that load committed."""
    table = warehouse.table(profile.treated_name)
    run_key = {
        "job_name": job_name,
        "delivery": compute_delivery_fingerprint(warehouse.spark, data_dir, profile),
    }
    for version in table.lineage():
        if version.notes.get("run") == run_key:
            log.info("%s: %s is already loaded", job_name, profile.name)
            return version

    raw = warehouse.receive(profile, data_dir)
    if profile.identity:
        staged_dir, metrics = _stage_upsert(
            table, warehouse.treated(profile, data_dir), raw, profile
        )
    else:
        staged_dir, metrics = _stage_overwrite(table, raw, profile)
    return table.commit(
        [staged_dir], profile.loaded_schema, run=run_key, figures=metrics
    )


def _stage_upsert(
    table: VersionedTable, stored: DataFrame, raw: DataFrame, profile: TableProfile
) -> tuple[str, dict[str, int]]:
    """Stage the merged table and compute the load metrics concurrently."""
    merged = upsert(stored, prepare_for_merge(raw, profile), profile)
    staged_dir, metrics = run_concurrently(
        table.spark,
        [
            lambda: table.stage(merged),
            _compute_load_metrics(stored, raw, profile).first,
        ],
    )
    return staged_dir, metrics.asDict()


def _compute_load_metrics(
    stored: DataFrame, raw: DataFrame, profile: TableProfile
) -> DataFrame:
    """Return one row of ``LOAD_METRICS``. Only keys and 96-bit row hashes are shuffled; blank ids get a null key."""
    key = F.when(F.col(profile.id_column) != "", record_key(profile.identity))
    hash_columns = within_key_comparison_columns(raw.columns, key, profile.identity)
    sources = {
        "delivered": raw.na.fill("").select(
            key, F.xxhash64(*hash_columns), F.hash(*hash_columns)
        ),
        "stored": filter_mergeable_rows(stored, profile).select(
            profile.key, F.lit(0).cast("long"), F.lit(0)
        ),
    }
    delivered_count = F.col("delivered")
    stored_count = F.col("stored")
    distinct_count = F.col("variants")
    totals = [F.sum(source).alias(source) for source in sources]
    has_id = F.col("key").isNotNull()

    def count_rows_per_key(df: DataFrame, group_columns: list[str]) -> DataFrame:
        distinct_rows = df.groupBy(*group_columns, "long_hash", "short_hash").agg(
            *totals
        )
        return distinct_rows.groupBy(*group_columns).agg(
            *totals, F.count_if(delivered_count > 0).alias("variants")
        )

    row_hashes = union_with_indicators(
        {
            source: df.toDF("key", "long_hash", "short_hash")
            for source, df in sources.items()
        }
    )
    key_counts = reduce_by_key(row_hashes, ["key"], count_rows_per_key)
    metrics = {
        "rows_read": F.sum(delivered_count),
        "repeated_rows": F.sum(delivered_count - distinct_count),
        "blank_rows": F.sum(F.when(~has_id, distinct_count)),
        "collapsed_rows": F.sum(
            F.when(has_id & (distinct_count > 0), distinct_count - 1)
        ),
        "inserted": F.count_if(has_id & (stored_count == 0)),
        "updated": F.count_if((stored_count > 0) & (distinct_count > 0)),
        "rows_after": F.count_if(has_id),
    }
    return key_counts.agg(*alias_columns(metrics)).na.fill(0)


def _stage_overwrite(
    table: VersionedTable, raw: DataFrame, profile: TableProfile
) -> tuple[str, dict[str, int]]:
    """Stage a table that has no merge key and compute its load metrics. Every written row counts as inserted."""
    staged_dir = table.stage(
        with_commit_time(build_cleaning_pipeline(profile).transform(raw))
    )
    written_count = table.scan([staged_dir], profile.treated_schema).count()
    raw_count, blank_count = raw.agg(
        F.count("*"), F.count_if(is_blank(profile.id_column))
    ).first()
    metrics = {
        "rows_read": raw_count,
        "repeated_rows": raw_count - blank_count - written_count,
        "blank_rows": blank_count,
    }
    return staged_dir, {
        **metrics,
        "collapsed_rows": 0,
        "inserted": written_count,
        "updated": 0,
        "rows_after": written_count,
    }
