"""Versioned Parquet tables with atomic commits.

Each write is staged in a new folder under ``<table>/data`` and becomes visible once a numbered manifest under
``<table>/versions`` references it. Nothing is overwritten or deleted, so an interrupted run leaves the latest
version intact and all earlier versions stay readable. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import logging
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidystay.operators.upsert import greatest_per_key
from tidystay.sources import files
from tidystay.sources.literals import create_literal_df

log = logging.getLogger(__name__)

# A table or partition is compacted before it exceeds this many folders.
MAX_FOLDERS = 16


class VerificationError(RuntimeError):
    """Raised when written data fails validation and is not published."""


@dataclasses.dataclass(frozen=True)
class Version:
    """A table snapshot: everything needed to read it, plus the job's commit metadata in ``notes``.

    ``parent`` is the parent version's number, or 0 if there is none.
    """

    number: int
    parent: int
    folders: list[str]
    schema: str
    key: list[str]
    order: list[str]
    notes: dict[str, Any]


@dataclasses.dataclass(frozen=True)
class VersionedTable:
    """A versioned table at ``path``. If ``schema`` is set, it reads as empty until the first commit.

    If ``key`` is set, the table has one row per key: the greatest by ``order`` of all rows ever added. ``add`` is then
    a merge-on-read upsert. It writes only the new rows, so its cost scales with the batch rather than the table,
    and reads deduplicate across folders.

    If ``part`` is set to an integer partition expression, such as a row's day, each partition is added in separate
    folders and can be read or replaced independently.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    part: Column | None = None

    def version(self, number: int) -> Version:
        """Load the version with the given number. Version numbers start at 1."""
        if not files.exists(self.spark, self._note_path(number)):
            raise LookupError(f"{self.path} has no version {number}")
        return Version(
            **json.loads(files.read_text(self.spark, self._note_path(number)))
        )

    def history(self) -> Iterator[Version]:
        """Iterate over all versions, newest first."""
        return map(self.version, range(self._last_number(), 0, -1))

    def lineage(self) -> Iterator[Version]:
        """Yield the current version and its ancestors, newest first, skipping versions rolled back by a restore."""
        number = self._last_number()
        while number:
            version = self.version(number)
            yield version
            number = version.parent

    def current(self) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.history(), None)

    def notes(self) -> dict[str, Any]:
        """Return the current version's commit metadata."""
        version = self.current()
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.read_version(self.current())

    def parts_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition values in ``df``."""
        return set(df.agg(F.collect_set(self.part)).first()[0])

    def read_version(
        self, version: Version | None, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read a version, optionally pruned to ``partitions``. A ``None`` version is the initial empty table."""
        if version is None:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been written to {self.path}")
            return self.scan([], self.schema)
        folders = [
            folder
            for folder in version.folders
            if partitions is None or _parse_part_number(folder) in partitions
        ]
        df = self.scan(folders, version.schema)
        if version.key and len(folders) > 1:
            return greatest_per_key(df, version.key, version.order)
        return df

    def scan(self, folders: Sequence[str], schema: StructType | str) -> DataFrame:
        """Read all rows in the given data folders, committed or not."""
        if not folders:
            return create_literal_df(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*map(self.location, folders))

    def location(self, folder: str) -> str:
        """Return the full path of a data folder."""
        return f"{self.path}/data/{folder}"

    def stage(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a new, uncommitted data folder and return the folder name.

        For a keyed table, rows are first deduplicated by key within each partition.
        """
        if self.key:
            df = greatest_per_key(df, [*self.key, *partition_by], self.order)
        folder = uuid.uuid4().hex
        df.write.parquet(self.location(folder), partitionBy=list(partition_by))
        return folder

    def commit(
        self, folders: Sequence[str], schema: StructType | str, **notes: Any
    ) -> Version:
        """Commit a new version consisting of the given data folders."""
        ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
        parent = self._last_number()
        return self._record(
            Version(
                parent + 1,
                parent,
                list(folders),
                ddl,
                list(self.key),
                list(self.order),
                notes,
            )
        )

    def replace(self, df: DataFrame, **notes: Any) -> Version:
        """Commit a new version that replaces the table's contents with ``df``."""
        return self.commit([self.stage(df)], df.schema, **notes)

    def add(
        self, df: DataFrame, replacing: Collection[int] = (), **notes: Any
    ) -> Version:
        """Drop the partitions in ``replacing`` and append ``df`` (or upsert it, if keyed) in a single commit."""
        return self.commit(
            [*self.folders_to_keep(replacing), *self._stage_parts(df)],
            df.schema,
            **notes,
        )

    def folders_to_keep(self, dropped_partitions: Collection[int] = ()) -> list[str]:
        """Return the folders to retain in the next version, compacting any partition that reached ``MAX_FOLDERS``."""
        version = self.current()
        if version is None:
            return []
        partition_by_folder = {
            folder: _parse_part_number(folder)
            for folder in version.folders
            if _parse_part_number(folder) not in dropped_partitions
        }
        folder_counts = Counter(partition_by_folder.values())
        folders_to_compact = [
            folder
            for folder, part in partition_by_folder.items()
            if folder_counts[part] >= MAX_FOLDERS
        ]
        compacted = (
            self._stage_parts(self.scan(folders_to_compact, version.schema))
            if folders_to_compact
            else []
        )
        return [
            *compacted,
            *(
                folder
                for folder, part in partition_by_folder.items()
                if folder_counts[part] < MAX_FOLDERS
            ),
        ]

    def restore(self, version: Version) -> Version:
        """Roll back to an earlier version without copying its data."""
        return self._record(
            dataclasses.replace(version, number=self._last_number() + 1)
        )

    def _stage_parts(self, df: DataFrame) -> list[str]:
        if self.part is None:
            return [self.stage(df)]
        folder = self.stage(
            df.withColumn("part", self.part).hint("rebalance", "part"), ["part"]
        )
        return [
            f"{folder}/{name}"
            for name in files.glob_names(self.spark, f"{self.location(folder)}/part=*")
        ]

    def _record(self, version: Version) -> Version:
        files.create_text(
            self.spark,
            self._note_path(version.number),
            json.dumps(dataclasses.asdict(version)),
        )
        log.info("committed version %d of %s", version.number, self.path)
        return version

    def _note_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _last_number(self) -> int:
        """Find the latest version number by exponential search. Numbers have no gaps, so no file listing is needed."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._note_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


def _parse_part_number(folder: str) -> int | None:
    number = folder.partition("/part=")[2]
    return int(number) if number else None
