"""Inspect a table's version history and roll back loads."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tidystay.profiles import get_profiles
from tidystay.registry import job
from tidystay.sources.literals import create_literal_df
from tidystay.sources.warehouse import Warehouse


@job
def table_versions(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """List the versions of table ``name``, newest first, with their commit metadata.

    ``in_effect`` is true for the current version and its ancestors. A restore creates a new version that replaces
    the restored one in the lineage.
    """
    table = Warehouse(spark, output_dir).table(name)
    active_versions = {version.number for version in table.lineage()}
    history_rows = [
        (
            version.number,
            version.parent,
            version.number in active_versions,
            version.folders,
            json.dumps(version.notes),
        )
        for version in table.history()
    ]
    return create_literal_df(
        spark,
        history_rows,
        "version int, builds_on int, in_effect boolean, folders array<string>, notes string",
    )


@job
def restore_treated(
    spark: SparkSession,
    output_dir: str,
    table: str,
    version: int,
    database: str | None = None,
) -> DataFrame:
    """Restore a treated table to an earlier version and publish it, rolling back later loads and repairs.

    No rows are copied, and the rolled-back versions remain readable. A rolled-back delivery can be loaded again.
    """
    (profile,) = get_profiles([table])
    warehouse = Warehouse(spark, output_dir, database)
    treated_table = warehouse.table(profile.treated_name)
    treated_table.restore(treated_table.version(version))
    return warehouse.publish(profile.treated_name)
