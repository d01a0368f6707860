"""Apply numbered batches to a table idempotently, committing one version per batch."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.operators.reshape import union_all
from tidystay.sources import files
from tidystay.sources.tables import Version, VersionedTable


def get_applied_batches(table: VersionedTable) -> list[int]:
    """Return the batch numbers in the current version, in the order they were applied."""
    return table.notes().get("batches", [])


def apply_batches(table: VersionedTable, df: DataFrame, batches: Iterable[int]) -> None:
    """Apply ``batches`` in ascending ``batch_no`` order, skipping any that were already applied.

    A backlog takes a single scan: all pending batches are staged in one write, partitioned by batch, then committed
    one at a time. Applied batch numbers are stored in each version's metadata, so they always match the data.
    """
    applied_batches = get_applied_batches(table)
    pending_batches = sorted(set(batches) - set(applied_batches))
    if not pending_batches:
        return
    pending_df = df.filter(F.col("batch_no").isin(pending_batches))
    staged_folder = table.stage(
        pending_df.select(*table.schema.names, F.col("batch_no").alias("batch")),
        ["batch"],
    )

    folders = table.folders_to_keep()
    for batch in pending_batches:
        folder = f"{staged_folder}/batch={batch}"
        if files.exists(table.spark, table.location(folder)):
            folders.append(folder)
        applied_batches.append(batch)
        table.commit(folders, table.schema, batches=applied_batches)


def get_batch_version(table: VersionedTable, batch: int) -> Version:
    """Return the table version committed for the given batch."""
    for version in table.history():
        if version.notes["batches"][-1] == batch:
            return version
    raise LookupError(f"batch {batch} has not been applied to {table.path}")


def count_rows_after_batches(table: VersionedTable) -> dict[int, int]:
    """Return the table's row count after each batch, computed from the data files.

    Successive versions share folders, so a single scan that finds the first folder containing each key gives
    the row counts for all of them. Only one count per folder is collected to the driver.
    """
    counts_by_folders: dict[tuple[str, ...], int] = {(): 0}
    counts_by_batch: dict[int, int] = {}
    for version in table.lineage():
        folders = tuple(version.folders)
        if folders not in counts_by_folders:
            keys_df = union_all(
                table.scan([folder], version.schema).select(
                    *table.key, F.lit(folder_index).alias("place")
                )
                for folder_index, folder in enumerate(folders)
            )
            first_seen_df = keys_df.groupBy(*table.key).agg(
                F.min("place").alias("place")
            )
            new_key_counts = dict(first_seen_df.groupBy("place").count().collect())
            running_totals = accumulate(
                new_key_counts.get(folder_index, 0)
                for folder_index in range(len(folders))
            )
            counts_by_folders.update(
                (folders[:length], total)
                for length, total in enumerate(running_totals, start=1)
            )
        counts_by_batch[version.notes["batches"][-1]] = counts_by_folders[folders]
    return counts_by_batch
