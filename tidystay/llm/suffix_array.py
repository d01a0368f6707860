"""Suffix array construction for a bounded set of strings, using bucket-pointer refinement.

Follows Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction" (2007).
Suffixes are first bucketed by their leading symbols, and each has a pointer to its bucket. Suffixes in a bucket share
a prefix up to some offset, so sorting them by the pointers of the suffixes at that offset refines the bucket. Pointers
are updated in place, which lets later refinements distinguish longer prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tidystay.llm.tasks import run_start_mask

# A symbol is a byte value plus 1, or 0 for the end-of-string sentinel. Seven symbols pack into a 63-bit q-gram.
SYMBOL_BITS = 9
GRAM = 7

# Buckets are refined in slabs (batches) of about this many suffixes, sized to fit in the CPU cache.
SLAB = 2**14


class SuffixArray:
    """Generalised suffix array over concatenated, sentinel-terminated strings. ``order`` holds the sorted suffixes."""

    def __init__(self, strings: Sequence[bytes]) -> None:
        sizes = np.array([len(string) + 1 for string in strings])
        sentinel_positions = np.cumsum(sizes) - 1
        self.string_starts = sentinel_positions + 1 - sizes
        self._ends = np.repeat(sentinel_positions, sizes)
        self._symbols = (
            np.frombuffer(b"\0".join([*strings, bytes(GRAM)]), np.uint8).astype(
                np.int16
            )
            + 1
        )
        self._symbols[sentinel_positions] = 0
        self._grams = self._leading_grams()

        self.order = np.argsort(self._grams)
        self._pointers = np.empty_like(self.order)
        unsorted = self._split(
            np.arange(len(self.order)), self.order, self._grams[self.order]
        )
        offset = GRAM
        while len(unsorted):
            unsorted = np.concatenate(
                [self._refine(slab, offset) for slab in self._slabs(unsorted)]
            )
            offset *= 2

    def _leading_grams(self) -> np.ndarray:
        """Pack each suffix's leading q-gram into an integer. Sentinels get unique values that sort first."""
        positions = np.arange(len(self._ends))
        grams = np.zeros(len(positions), np.int64)
        for shift in range(GRAM):
            grams <<= SYMBOL_BITS
            grams |= self._symbols[shift : shift + len(positions)]
        grams &= -1 << SYMBOL_BITS * np.maximum(positions + GRAM - self._ends, 0)
        return np.where(positions == self._ends, positions - len(positions), grams)

    def _slabs(self, indices: np.ndarray) -> list[np.ndarray]:
        """Split ascending ``order`` indices into slabs of whole buckets. A pointer is its bucket's first index."""
        starts = np.searchsorted(indices, self._pointers[self.order[indices[::SLAB]]])
        return [
            indices[start:stop]
            for start, stop in pairwise([*starts, len(indices)])
            if start < stop
        ]

    def _refine(self, indices: np.ndarray, offset: int) -> np.ndarray:
        suffixes = self.order[indices]
        shifted_suffixes = np.minimum(suffixes + offset, self._ends[suffixes])
        keys = (
            self._pointers[suffixes] * len(self.order)
            + self._pointers[shifted_suffixes]
        )
        sort_order = np.argsort(keys, kind="stable")
        return self._split(indices, suffixes[sort_order], keys[sort_order])

    def _split(
        self, indices: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Store suffixes at ``indices`` with one bucket per key, and return the indices that still share a bucket."""
        is_bucket_start = run_start_mask(keys)
        self.order[indices] = suffixes
        self._pointers[suffixes] = np.maximum.accumulate(indices * is_bucket_start)
        return indices[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    def longest_repeats(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each position."""
        lcp = self._shared_with_previous()[self.order]
        repeat_lengths = np.empty_like(lcp)
        repeat_lengths[self.order] = np.maximum(lcp, np.append(lcp[1:], 0))
        return repeat_lengths

    def _shared_with_previous(self) -> np.ndarray:
        """Return the permuted LCP array: each suffix's common prefix length with its predecessor in sorted order.

        If both are preceded by the same byte, their match ends where the previous position's does. Only the remaining
        pairs are compared (Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array", 2009).
        """
        positions = np.arange(len(self.order))
        predecessors = np.empty_like(self.order)
        predecessors[self.order] = np.roll(self.order, 1)
        preceding_symbols = np.roll(self._symbols[: len(positions)], 1)
        irreducible = np.flatnonzero(
            (preceding_symbols != preceding_symbols[predecessors])
            | (preceding_symbols == 0)
        )
        match_ends = np.zeros_like(positions)
        match_ends[irreducible] = irreducible + self._match_lengths(
            irreducible, predecessors[irreducible]
        )
        return np.maximum(np.maximum.accumulate(match_ends) - positions, 0)

    def _match_lengths(self, suffixes: np.ndarray, other: np.ndarray) -> np.ndarray:
        max_lengths = np.minimum(
            self._ends[suffixes] - suffixes, self._ends[other] - other
        )
        lengths = np.zeros_like(max_lengths)
        active = np.flatnonzero(max_lengths)
        symbol_weights = 1 << SYMBOL_BITS * np.arange(GRAM)
        while len(active):
            difference = (
                self._grams[suffixes[active] + lengths[active]]
                ^ self._grams[other[active] + lengths[active]]
            )
            lengths[active] += GRAM - np.searchsorted(
                symbol_weights, difference, "right"
            )
            active = active[(difference == 0) & (lengths[active] < max_lengths[active])]
        return np.minimum(lengths, max_lengths)
