"""Shared utilities for operators that run NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import gc
from collections.abc import Callable, Hashable, Iterator
from functools import wraps
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidystay.shipping import ship_library

BATCH_BYTES = 4 * 2**20

Model = TypeVar("Model")

# Per-worker model cache. Each entry also records the id of the stage that built the model.
_model_cache: dict[Hashable, tuple[int | None, object]] = {}


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and cap Arrow batches at ``BATCH_BYTES``, unless a limit is already set.

    The cap matters because several copies of each batch are held outside the executor's heap.
    """
    ship_library(spark)
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, str(BATCH_BYTES))


def make_batch_udf(
    function: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as an Arrow UDF. ``return_type`` is a DDL type string."""

    def process_batch(*columns: pa.Array) -> pa.Array:
        return function(*columns)

    prepare_workers(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)


def make_document_udf(
    function: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Like ``make_batch_udf``, but for a function that takes one document at a time and is vectorised internally."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns, strict=True))
        return pa.array([function(*row) for row in rows], arrow_type)

    return make_batch_udf(process_batch, return_type)


def kept_by_worker(build: Callable[..., Model]) -> Callable[..., Model]:
    """Cache a large model on the worker across tasks, evicting it when a later stage builds another.

    Workers outlive jobs, so without eviction each would accumulate the models of every operator it has run.
    """

    @wraps(build)
    def get_or_build(*args: Hashable) -> Model:
        if (key := (build, args)) not in _model_cache:
            stage_id = (
                task_context.stageId() if (task_context := TaskContext.get()) else None
            )
            for stale_key in [
                k
                for k, (cached_stage_id, _) in _model_cache.items()
                if cached_stage_id != stage_id
            ]:
                del _model_cache[stale_key]
            gc.collect()
            release_memory()
            _model_cache[key] = stage_id, build(*args)
        return _model_cache[key][1]

    return get_or_build


def release_memory() -> None:
    """Release unused memory to the OS. Arrow and NumPy use separate allocators and cannot reuse each other's memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous chunks. A chunk may exceed ``target_size``, but by less than its last item's size."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    chunk_starts = np.flatnonzero(np.diff(offsets // target_size, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
