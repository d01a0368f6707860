"""Manage a job's output folder and catalog database."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidystay.concurrency import run_concurrently
from tidystay.profiles import FEED_ORDER, METADATA_PREFIX, TableProfile
from tidystay.sources import catalog, csv_files, files
from tidystay.sources.inputs import get_delivery_path, read_raw, read_stored
from tidystay.sources.scratch import new_scratch_path
from tidystay.sources.tables import VersionedTable

log = logging.getLogger(__name__)

DATABASE = "rentals"
TRIAL_DATABASE = "rentals_trial"

# Trial runs in different threads publish under the same names; the lock ensures each reads back its own table.
_publish_lock = Lock()


class Warehouse:
    """A collection of tables under one root folder.

    Omitting ``root`` makes this a trial run: it writes to a new folder under ``spark.checkpoint.dir`` and
    publishes to a separate database, so production tables are not affected.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root or new_scratch_path(spark))
        self.database = catalog.validate_identifier(
            database or (DATABASE if root else TRIAL_DATABASE)
        )

    def path(self, name: str) -> str:
        """Return the path of the named table, model or streaming checkpoint."""
        return f"{self.root}/{name}"

    def table(
        self,
        name: str,
        schema: StructType | str | None = None,
        key: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> VersionedTable:
        """Return a handle to a table, which need not exist yet. Only ``name`` is required to read an existing one."""
        return VersionedTable(self.spark, self.path(name), schema, key, order)

    def parted_table(
        self, name: str, schema: StructType | str, partition_expr: Column
    ) -> VersionedTable:
        """Return a partitioned table, for data that grows indefinitely but is accessed a few partitions at a time."""
        return VersionedTable(self.spark, self.path(name), schema, part=partition_expr)

    def feed_table(self, name: str, profile: TableProfile) -> VersionedTable:
        """Return a treated table for feed upserts, keeping the last scraped row per key regardless of arrival order."""
        schema = profile.treated_schema.add("scraped_at", "timestamp_ntz").add(
            "arrival_id", "long"
        )
        return self.table(name, schema, [profile.key], FEED_ORDER)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table's contents with ``df`` and read back the committed version."""
        table = self.table(name)
        return table.read_version(table.replace(df))

    def write_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Call ``write`` for several tables concurrently."""
        return run_concurrently(
            self.spark, (partial(self.write, name, df) for name, df in tables.items())
        )

    def publish(self, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Register a table in the catalog and read it from there. Its current version must have exactly one folder.

        Metadata columns are excluded, so the catalog schema stays the same regardless of which job wrote last.
        """
        table = self.table(name)
        version = table.current()
        (folder,) = version.folders
        fields = [
            field
            for field in StructType.fromDDL(version.schema)
            if not field.name.startswith(METADATA_PREFIX)
        ]
        schema = StructType(fields).toDDL()
        location = table.location(folder)
        with _publish_lock:
            catalog.create_database(self.spark, self.database, self.root)
            return self.spark.table(
                catalog.register_table(
                    self.spark, self.database, name, location, schema, partition_by
                )
            )

    def receive(self, profile: TableProfile, data_dir: str) -> DataFrame:
        """Read a delivery for loading, routing CSV records with too many fields to a quarantine table."""
        path = get_delivery_path(self.spark, data_dir, profile)
        if not path.endswith(".csv"):
            return read_raw(self.spark, data_dir, profile)
        records_df = csv_files.read_records(self.spark, path, profile.columns)
        quarantine_name = f"{profile.name}_delivery_quarantine"
        if rejected_count := self.write(
            quarantine_name,
            csv_files.find_overlong_records(records_df, profile.columns),
        ).count():
            log.warning(
                "%d records of %s have too many fields; see the table %s",
                rejected_count,
                path,
                quarantine_name,
            )
        return csv_files.parse_records(records_df, profile.columns)

    def treated(self, profile: TableProfile, data_dir: str) -> DataFrame:
        """Read the latest version of a treated table, falling back to the table stored in ``data_dir``."""
        table = self.table(profile.treated_name)
        version = table.current()
        if version is None:
            return read_stored(self.spark, data_dir, profile, actual_schema=True)
        return table.read_version(version)
