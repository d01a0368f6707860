"""Test worker-side caching across tasks and cache eviction."""

import weakref
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tidystay.llm import pieces, tasks


def test_model_is_cached_until_later_stage_builds_new_model(monkeypatch):
    def mock_stage(stage_id):
        monkeypatch.setattr(
            tasks.TaskContext, "get", lambda: SimpleNamespace(stageId=lambda: stage_id)
        )

    cached_zeros = tasks.kept_by_worker(np.zeros)
    cached_ones = tasks.kept_by_worker(np.ones)
    mock_stage(1)
    zeros_ref = weakref.ref(cached_zeros(3))
    ones_ref = weakref.ref(cached_ones(3))
    mock_stage(2)
    assert cached_zeros(3) is zeros_ref() and cached_ones(3) is ones_ref()
    assert cached_ones(4).tolist() == [1] * 4
    assert zeros_ref() is None and ones_ref() is None


@pytest.mark.parametrize(
    "cache_bytes, cache_chunks", [(2**20, 128), (2**20, 2), (60, 128)]
)
def test_piece_cache_results_are_independent_of_capacity(
    monkeypatch, cache_bytes, cache_chunks
):
    monkeypatch.setattr(pieces, "CACHE_BYTES", cache_bytes)
    monkeypatch.setattr(pieces, "CACHE_CHUNKS", cache_chunks)
    cache_misses = []

    def encode_code_points(uncached):
        cache_misses.extend(uncached)
        return [list(map(ord, piece)) for piece in uncached]

    cache = pieces.PieceCache(encode_code_points)
    for texts in [
        [""],
        ["a b c", "", "c b"],
        ["a b c"],
        ["d c é, a"],
        [""],
        ["e f", "a é f b, d"],
        ["d c"],
    ]:
        assert cache(pa.array(texts).cast(pa.binary())).to_pylist() == [
            list(map(ord, text)) for text in texts
        ]
    assert (len(cache_misses) == len(set(cache_misses))) == (cache_bytes == 2**20)
