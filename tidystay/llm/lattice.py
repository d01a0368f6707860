"""Locality-sensitive hashing (LSH) on the E8 lattice (decoding as in Conway and Sloane, "Fast Quantizing", 1982)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cache, lru_cache
from itertools import product

import numpy as np

from tidystay.llm.tasks import mix_uint64

# Projections are L2-normalised, so the nearest lattice point is one of the origin's 240 neighbours.
CELLS_PER_LATTICE = 240

# Number of random vector pairs used to estimate the per-table collision probability.
TRIAL_PAIRS = 5000

_VECTORS_PER_STEP = 256


def nearest_e8_points(vectors: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each vector: all-integer or all-half-integer coordinates with an even sum."""
    integer = _nearest_even_sum(vectors)
    half_integer = _nearest_even_sum(vectors - 0.5) + 0.5
    is_integer_nearest = np.square(vectors - integer).sum(axis=-1) <= np.square(
        vectors - half_integer
    ).sum(axis=-1)
    return np.where(is_integer_nearest[..., None], integer, half_integer)


def _nearest_even_sum(vectors: np.ndarray) -> np.ndarray:
    """Round to integers. If the sum is odd, round the coordinate with the largest error the other way."""
    rounded = np.rint(vectors)
    errors = vectors - rounded
    is_max_error = np.arange(8) == np.abs(errors).argmax(axis=-1)[..., None]
    return rounded + np.copysign(is_max_error, errors) * (
        rounded.sum(axis=-1, keepdims=True) % 2
    )


@cache
def neighbour_steps() -> np.ndarray:
    """Return the offsets from a lattice point to its 240 nearest neighbours."""
    offsets = np.array(
        [*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)]
    )
    return offsets[
        (np.square(offsets).sum(axis=1) == 2) & (offsets.sum(axis=1) % 2 == 0)
    ]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length in double precision."""
    doubles = vectors.astype(np.float64)
    return doubles / np.linalg.norm(doubles, axis=-1, keepdims=True)


@lru_cache(maxsize=4)
def projection(dimensions: int, outputs: int, seed: int) -> np.ndarray:
    """Return a seeded Gaussian random projection matrix that is identical in every task."""
    return np.random.default_rng([dimensions, seed]).standard_normal(
        (dimensions, outputs)
    )


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with several hash tables. Each cell (bucket) combines one point from each of several lattices."""

    tables: int
    lattices: int

    @classmethod
    def tuned(cls, min_cells: float, cosine: float, recall: float) -> LatticeHash:
        """Choose at least ``min_cells`` cells per table and enough tables to reach ``recall`` at similarity ``cosine``.

        Under Gaussian projections, collision probability depends only on a pair's angle, so tuning needs no data.
        """
        single_table = cls(
            1, max(1, math.ceil(math.log(max(min_cells, 1), CELLS_PER_LATTICE)))
        )
        samples, noise = np.random.default_rng(0).standard_normal(
            (2, TRIAL_PAIRS, 8 * single_table.lattices)
        )
        left_cells = single_table._decode(samples)[:, 0]
        right_cells = single_table._decode(
            cosine * samples + math.sqrt(1 - cosine**2) * noise
        )[:, 0]
        collisions = (
            ((left_cells == right_cells[:, :1]) | (right_cells == left_cells[:, :1]))
            .any(axis=1)
            .sum()
        )
        return replace(
            single_table,
            tables=math.ceil(
                math.log1p(-recall) / math.log1p(-(collisions + 1) / (TRIAL_PAIRS + 2))
            ),
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return cell ids by vector and table: the home cell, then one probe per lattice for the nearest adjacent cell.

        Vectors of different dimensions hash to different cells.
        """
        num_vectors, dimensions = vectors.shape
        matrix = projection(dimensions, 8 * self.tables * self.lattices, seed=0)
        chunks = np.array_split(vectors, num_vectors // _VECTORS_PER_STEP + 1)
        return (
            np.concatenate([self._decode(chunk @ matrix) for chunk in chunks])
            ^ dimensions
        )

    def _decode(self, projected: np.ndarray) -> np.ndarray:
        unit_vectors = l2_normalise(
            projected.reshape(len(projected), self.tables, self.lattices, 8)
        )
        points = nearest_e8_points(unit_vectors)
        neighbour_indices = (
            (unit_vectors - points).reshape(-1, 8) @ neighbour_steps().T
        ).argmax(axis=1)
        home_keys = self._keys(points)
        neighbour_keys = self._keys(
            points + neighbour_steps()[neighbour_indices].reshape(points.shape)
        )
        home_cell = home_keys.sum(axis=-1, keepdims=True)
        return np.concatenate(
            [home_cell, home_cell - home_keys + neighbour_keys], axis=-1
        ).view(np.int64)

    def _keys(self, points: np.ndarray) -> np.ndarray:
        """Hash each point together with its lattice id. Doubled coordinates are integers that fit in one byte each."""
        packed = np.ascontiguousarray(2 * points, np.int8).view(np.uint64)[..., 0]
        lattice_ids = np.arange(self.tables * self.lattices, dtype=np.uint64).reshape(
            self.tables, self.lattices
        )
        return mix_uint64(mix_uint64(packed) + lattice_ids)
