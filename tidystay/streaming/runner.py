"""Run streaming queries over all available data, with exactly-once writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidystay.sources import files
from tidystay.sources.tables import Version, VersionedTable
from tidystay.sources.warehouse import Warehouse


class CheckpointMismatchError(RuntimeError):
    """A stream's saved progress does not belong to what it has written, so going on would lose or repeat rows."""


class MicroBatch:
    """Idempotent table reads and writes for a single micro-batch.

    Spark replays a micro-batch that did not finish. Each commit stores the stream ID and batch ID in ``notes``, so a
    replay skips writes that were already committed and still reads the tables as they were before the batch.
    """

    def __init__(self, stream_id: str, number: int):
        self.number = number
        self.notes = {"stream": stream_id, "step": number}

    def is_due(self, table: VersionedTable) -> bool:
        """Return whether this batch has yet to commit to the table. Raise if another writer or a later batch did."""
        last_commit = table.notes()
        if last_commit and (
            last_commit.get("stream") != self.notes["stream"]
            or last_commit["step"] > self.number
        ):
            raise CheckpointMismatchError(
                f"{table.path} was not written with this stream's saved progress"
            )
        return last_commit != self.notes

    def before(self, table: VersionedTable) -> Version | None:
        """Return the latest table version committed before this batch, if any."""
        versions = table.history()
        if not self.is_due(table):
            next(versions)
        return next(versions, None)

    def read(
        self, table: VersionedTable, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Read the table as it was before this batch, optionally limited to the given partitions."""
        return table.read_version(self.before(table), partitions)

    def add(
        self, table: VersionedTable, df: DataFrame, replacing: Collection[int] = ()
    ) -> None:
        """Append the rows, or upsert them if the table has a key. Partitions in ``replacing`` are overwritten."""
        if self.is_due(table):
            table.add(df, replacing, **self.notes)


def run_micro_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` on each unprocessed micro-batch of the stream ``name``."""

    def process_batch(batch_df: DataFrame, number: int) -> None:
        metadata = json.loads(
            files.read_text(
                warehouse.spark, f"{_get_checkpoint_path(warehouse, name)}/metadata"
            )
        )
        batch_handler(batch_df, MicroBatch(metadata["id"], number))

    _process_available_data(
        warehouse,
        name,
        stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
    )


def append_to_files(warehouse: Warehouse, name: str, stream: DataFrame) -> DataFrame:
    """Append the stream's new rows to a Parquet file sink using Spark's commit log, and return the full output."""
    spark = warehouse.spark
    path = warehouse.path(name)
    if files.any_match(spark, f"{path}/_spark_metadata/*") and not files.exists(
        spark, _get_checkpoint_path(warehouse, name)
    ):
        raise CheckpointMismatchError(
            f"{path} was not written with this stream's saved progress"
        )
    _process_available_data(
        warehouse, name, stream.writeStream.format("parquet").option("path", path)
    )
    return spark.read.schema(stream.schema).parquet(path)


def _get_checkpoint_path(warehouse: Warehouse, name: str) -> str:
    return warehouse.path(f"progress/{name}")


def _process_available_data(
    warehouse: Warehouse, name: str, writer: DataStreamWriter
) -> None:
    query = (
        writer.option("checkpointLocation", _get_checkpoint_path(warehouse, name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
