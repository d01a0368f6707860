"""Distribute this library to the executors for the few jobs that run Python inside tasks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tidystay.sources import files
from tidystay.sources.scratch import create_temp_folder

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip and ship this library so executors can import it without installing it. Runs once per application."""
    if spark.sparkContext in _shipped_contexts:
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for name, source in _iter_source_files(resources.files("tidystay"), "tidystay"):
            archive.writestr(name, source)
    folder = create_temp_folder(spark)
    zip_path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.create_file_atomically(spark, zip_path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, zip_path))
    _shipped_contexts.add(spark.sparkContext)


def _iter_source_files(
    package: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
