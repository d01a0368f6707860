"""Word shingles and their circulant MinHash signatures (Li and Li, "C-MinHash", 2022)."""

from __future__ import annotations

import math

import numpy as np
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from tidystay.llm.tasks import kept_by_worker, run_start_mask, mix_uint64

# Size of the hash space that shingles are mapped into and that both permutations operate on.
HASH_UNIVERSE_SIZE = 2**22
ROWS_PER_BAND = 5

# Maximum probability that a pair exactly at the threshold collides in no band. Determines the band count.
FALSE_NEGATIVE_RATE = 1e-7

SHINGLES_PER_STEP = 2048


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def build_shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words. Shorter input yields one shingle, and empty input none."""
    return set(
        zip(*(words[offset:] for offset in range(min(width, len(words)))), strict=False)
    )


def hash_shingles(words: list[bytes], width: int) -> np.ndarray:
    """Return a 64-bit hash of each distinct shingle, as defined by ``build_shingles``."""
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    shingle_hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        shingle_hashes = mix_uint64(shingle_hashes[:-1]) + word_hashes[offset:]
    shingle_hashes = np.sort(shingle_hashes)
    return shingle_hashes[run_start_mask(shingle_hashes)]


def required_band_count(threshold: float) -> int:
    """Return the number of LSH bands needed to meet ``FALSE_NEGATIVE_RATE`` at this similarity threshold."""
    return (
        1
        if threshold == 1
        else math.ceil(
            math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**ROWS_PER_BAND))
        )
    )


@kept_by_worker
def permutations(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and a view whose column k is the second permutation circularly shifted by k."""
    rng = np.random.default_rng(0)
    initial_perm, circulant_perm = (
        rng.permutation(np.arange(HASH_UNIVERSE_SIZE, dtype=np.uint32))
        for _ in range(2)
    )
    return initial_perm, sliding_window_view(
        np.concatenate([circulant_perm, circulant_perm[: length - 1]]), length
    )


def compute_signature(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute the C-MinHash signature of a non-empty set of shingle hashes.

    Element k is the set's minimum under the initial permutation followed by the k-th shift of the second.
    A shingle's values for all shifts are contiguous in memory, so they cost one read instead of many hashes.
    """
    initial_perm, shifts = permutations(length)
    positions = initial_perm[hashes % HASH_UNIVERSE_SIZE]
    batch_starts = range(0, len(positions), SHINGLES_PER_STEP)
    return np.min(
        [
            shifts[positions[start : start + SHINGLES_PER_STEP]].min(axis=0)
            for start in batch_starts
        ],
        axis=0,
    )


def compute_lsh_buckets(hashes: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH bucket per band of the set's signature, or no buckets for an empty set."""
    if not len(hashes):
        return np.empty(0, np.int64)
    length = num_bands * ROWS_PER_BAND
    indexed_signature = np.arange(
        length, dtype=np.uint64
    ) * HASH_UNIVERSE_SIZE + compute_signature(hashes, length)
    return (
        mix_uint64(indexed_signature)
        .reshape(num_bands, ROWS_PER_BAND)
        .sum(axis=1)
        .view(np.int64)
    )
