"""Cluster near-duplicate embeddings, using E8 lattice LSH to find candidates and float64 cosine to verify them.

Pairs are never materialized. Tasks process bounded tiles of a cell and return edge counts and connectivity:

1. Deduplicate identical vectors. Extract the dense cores of hot cells and treat each as a clique.
2. Shuffle a random-projection signature of each remaining vector to its home and probe cells. Most match nothing.
3. Shuffle full vectors only for the candidates that pass this prefilter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidystay.llm.corpus import deduplicate_by_key
from tidystay.llm.floods import DenseCores, find_dense_cores
from tidystay.llm.lattice import LatticeHash, projection, l2_normalise
from tidystay.llm.tiles import with_tiles
from tidystay.operators.components import component_roots, with_group_id
from tidystay.operators.reshape import union_all
from tidystay.operators.skew import join_with_size_check, join_summary
from tidystay.shipping import ship_library
from tidystay.sources.scratch import materialize

# Vectors per tile block. The number of cells is chosen so that the average cell fits in one block.
BLOCK_VECTORS = 1024

SIGN_BITS = 256

# Fraction of the false-negative budget allocated to the signature prefilter.
SIGN_MISSES = 0.1

# A vector's partial edge count, its initial cluster (``side``), and a cluster those edges connect it to (``root``).
_LINKS_SCHEMA = "vec_id long, links long, side long, root long"


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.999
) -> DataFrame:
    """Cluster near-duplicate embeddings and return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``embeddings`` has columns ``vec_id`` and ``embedding``. Two vectors share an edge if their cosine similarity is at
    least ``threshold``. There are no false positives. Pairs at the threshold are found with a probability of about
    ``recall``, and more similar pairs with a higher one. ``n_links`` counts direct neighbours. ``component_id`` is the
    minimum id in the connected component, and ``kept`` is true only for that vector.

    Null, empty and zero vectors have no edges, nor do vectors with a null or non-finite element. Vectors of different
    dimensions never match. Rows with a null id are dropped, and duplicate ids keep the greatest vector. Empty input
    returns no rows.
    """
    if not 0.5 <= threshold <= 1 or not 0 < recall < 1:
        raise ValueError(
            "the threshold must lie between 0.5 and 1, and the recall between 0 and 1"
        )
    ship_library(embeddings.sparkSession)
    vector_type = (
        "array<float>"
        if embeddings.select("embedding").dtypes[0][1] == "array<float>"
        else "array<double>"
    )
    typed = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    deduplicated = deduplicate_by_key(typed, "vec_id", "vector")
    search = _SimilaritySearch.tuned(deduplicated.count(), threshold, recall)

    hashed_schema = f"vec_id long, vector {vector_type}, digest binary, signs binary, cells array<long>"
    vectors = materialize(deduplicated.mapInArrow(search.describe, hashed_schema))
    digest_counts = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")
    )
    distinct_vectors = materialize(
        digest_counts.join(vectors.select("vec_id", "signs", "cells"), "vec_id")
    )
    cores = find_dense_cores(distinct_vectors, vectors, threshold, BLOCK_VECTORS)
    nodes = _assign_initial_clusters(distinct_vectors, cores)

    cell_edges = _find_edges_in_cells(nodes.filter(~F.col("in_core")), vectors, search)
    core_edges = (
        _find_core_edges(cores, cores.visitors(nodes, vectors, threshold), search)
        if cores
        else []
    )
    edges = materialize(union_all([cell_edges, *core_edges]))

    edge_counts = nodes.join(
        edges.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left"
    )
    components = with_group_id(
        edge_counts, "side", component_roots(edges.select("side", "root"))
    )
    by_digest = components.select(
        "digest",
        "group_id",
        (F.col("side_size") - 1 + F.zeroifnull("links")).alias("n_links"),
    )
    component_id = F.coalesce("group_id", "vec_id")
    return deduplicated.join(
        join_summary(vectors, by_digest, ["digest"]), "vec_id", "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _assign_initial_clusters(
    distinct_vectors: DataFrame, cores: DenseCores | None
) -> DataFrame:
    """Assign each vector to a clique, adding the clique's minimum id as ``side`` and its size as ``side_size``.

    Each dense core is one clique. A vector that is not ``in_core`` forms a clique with its exact duplicates.
    """
    if cores is None:
        return distinct_vectors.withColumns(
            {
                "side": F.col("vec_id"),
                "side_size": F.col("copies"),
                "in_core": F.lit(False),
            }
        )
    core_members = join_summary(cores.members, cores.shapes, ["core"]).select(
        "vec_id", "core", "core_size"
    )
    cluster_columns = {
        "side": F.coalesce("core", "vec_id"),
        "side_size": F.coalesce("core_size", "copies"),
        "in_core": F.col("core").isNotNull(),
    }
    return materialize(
        distinct_vectors.join(core_members, "vec_id", "left")
        .withColumns(cluster_columns)
        .drop("core", "core_size")
    )


def _find_edges_in_cells(
    nodes: DataFrame, vectors: DataFrame, search: _SimilaritySearch
) -> DataFrame:
    """Find edges between vectors that hash to the same cell."""
    cell = F.explode("cells").alias("cell")
    signature_tiles = _group_into_tiles(
        nodes.select(cell, "vec_id", "side", "signs"), "cell"
    )
    candidate_ids = signature_tiles.applyInArrow(
        lambda tile: search.suspects(tile), "vec_id long"
    ).distinct()
    metadata = nodes.join(candidate_ids, "vec_id").select(
        "vec_id", "side", "copies", "cells"
    )
    candidates = materialize(
        join_with_size_check(vectors.select("vec_id", "vector"), metadata, ["vec_id"])
    )
    vector_tiles = _group_into_tiles(
        candidates.select(cell, "vec_id", "side", "copies", "vector"), "cell"
    )
    return vector_tiles.applyInArrow(
        lambda tile: search.cell_links(tile), _LINKS_SCHEMA
    )


def _find_core_edges(
    cores: DenseCores, candidates: DataFrame, search: _SimilaritySearch
) -> list[DataFrame]:
    """Find edges between cores and outside candidates. Whole-core matches are summed without pairwise comparison."""
    members = cores.members.withColumn("side", F.col("core"))
    full_matches = candidates.filter("links_all")
    full_match_counts = full_matches.groupBy("core").agg(F.sum("copies").alias("links"))
    aggregated_edges = [
        full_matches.withColumnRenamed("core_size", "links"),
        join_summary(members, full_match_counts, ["core"]),
    ]

    borderline = candidates.filter(~F.col("links_all"))
    members_to_compare = join_summary(
        members, borderline.select("core").distinct(), ["core"]
    )
    pairwise_input = union_all(
        df.select("core", "vec_id", "side", "copies", "vector")
        for df in (members_to_compare, borderline)
    )
    pairwise_edges = _group_into_tiles(
        materialize(pairwise_input), "core"
    ).applyInArrow(lambda tile: search.core_links(tile), _LINKS_SCHEMA)
    return [
        pairwise_edges,
        *(
            df.select("vec_id", "links", "side", F.col("core").alias("root"))
            for df in aggregated_edges
        ),
    ]


def _group_into_tiles(members: DataFrame, group_key: str) -> GroupedData:
    """Split each group's vectors into bounded tiles and group by tile."""
    tiled = with_tiles(
        members.withColumn("load", F.lit(1)), group_key, "vec_id", BLOCK_VECTORS
    )
    return tiled.drop(group_key, "load").groupBy("tile")


@dataclass(frozen=True)
class _SimilaritySearch:
    """Executor-side steps of the similarity search."""

    hashing: LatticeHash
    threshold: float
    most_differing_signs: int

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> _SimilaritySearch:
        """Choose the LSH parameters and maximum Hamming distance for the target recall.

        The probability that a random hyperplane separates two vectors is proportional to the angle between them.
        """
        miss_rate = 1 - recall
        flip_prob = math.acos(threshold) / math.pi
        distance_pmf = (
            math.comb(SIGN_BITS, n) * flip_prob**n * (1 - flip_prob) ** (SIGN_BITS - n)
            for n in range(SIGN_BITS)
        )
        max_distance = sum(
            cdf < 1 - SIGN_MISSES * miss_rate for cdf in accumulate(distance_pmf)
        )
        hashing = LatticeHash.tuned(
            2 * num_vectors / BLOCK_VECTORS, threshold, recall + SIGN_MISSES * miss_rate
        )
        return cls(hashing, threshold, max_distance)

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the valid vectors with their digests, sign-bit signatures and LSH cells."""
        for batch in batches:
            lengths = pc.list_value_length(batch["vector"])
            for length in set(lengths.to_pylist()) - {None, 0}:
                rows = batch.filter(pc.equal(lengths, length))
                matrix = _to_matrix(rows["vector"])
                is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
                if is_valid.any():
                    yield self._described(
                        rows["vec_id"].filter(is_valid), matrix[is_valid]
                    )

    def _described(self, ids: pa.Array, matrix: np.ndarray) -> pa.RecordBatch:
        # Scaling by a power of 2 is exact and avoids overflow and underflow when squaring extreme values.
        scaled = np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )
        unit_vectors = l2_normalise(scaled)
        signs = np.packbits(
            unit_vectors @ projection(matrix.shape[1], SIGN_BITS, seed=1) > 0, axis=1
        )
        return pa.record_batch(
            {
                "vec_id": ids,
                "vector": list(scaled),
                "digest": [xxhash.xxh3_128_digest(row.tobytes()) for row in scaled],
                "signs": [row.tobytes() for row in signs],
                "cells": list(self.hashing.cells(unit_vectors).reshape(len(ids), -1)),
            }
        )

    def suspects(self, tile: pa.Table) -> pa.Table:
        """Return the ids of vectors whose signature is within the maximum Hamming distance of another in the tile."""
        bits = np.unpackbits(
            np.frombuffer(b"".join(tile["signs"].to_pylist()), np.uint8)
        ).reshape(len(tile), -1)
        signs = 1 - 2 * bits.astype(np.float32)
        is_similar = signs @ signs.T >= SIGN_BITS - 2 * self.most_differing_signs
        return tile.select(["vec_id"]).filter(
            (is_similar & _candidate_pair_mask(tile)).any(axis=1)
        )

    def cell_links(self, tile: pa.Table) -> pa.Table:
        """Find the edges within one tile of a cell."""
        unit_vectors = l2_normalise(_to_matrix(tile["vector"].combine_chunks()))
        cell = tile["tile"][0]["cell"].as_py()
        cells = self.hashing.cells(unit_vectors)
        is_home_cell = (cells[:, :, 0] == cell).any(axis=1)
        adjacency = (
            self._close(unit_vectors)
            & _candidate_pair_mask(tile)
            & (is_home_cell | is_home_cell[:, None])
        )

        # A pair can collide in any home cell of either vector. Count it only in the lowest to avoid double counting.
        already_counted = np.zeros_like(adjacency)
        for table in cells.transpose(1, 2, 0):
            lower_cell_rows = np.flatnonzero(table[0] < cell)
            for probed_cells in table:
                already_counted[lower_cell_rows] |= (
                    table[0, lower_cell_rows, None] == probed_cells
                )
        return _summarise_tile_edges(
            tile, adjacency, adjacency & ~already_counted & ~already_counted.T
        )

    def core_links(self, tile: pa.Table) -> pa.Table:
        """Find the edges between core members and outside candidates within one tile."""
        is_member = tile["side"].to_numpy() == tile["tile"][0]["core"].as_py()
        is_similar = self._close(
            l2_normalise(_to_matrix(tile["vector"].combine_chunks()))
        )
        adjacency = (
            is_similar & _candidate_pair_mask(tile) & (is_member != is_member[:, None])
        )
        return _summarise_tile_edges(tile, adjacency, adjacency)

    def _close(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return a mask of pairs that meet the threshold, mirroring one triangle so rounding cannot break symmetry."""
        is_similar = np.triu(unit_vectors @ unit_vectors.T >= self.threshold)
        return is_similar | is_similar.T


def _summarise_tile_edges(
    tile: pa.Table, adjacency: np.ndarray, count_mask: np.ndarray
) -> pa.Table:
    """Return the edge count under ``count_mask`` and the minimum reachable cluster id for each vector with an edge."""
    edge_counts = np.einsum("ij,j->i", count_mask, tile["copies"].to_numpy())
    roots = _min_component_labels(adjacency, tile["side"].to_numpy())
    summary = pa.table(
        {
            "vec_id": tile["vec_id"],
            "links": edge_counts,
            "side": tile["side"],
            "root": roots,
        }
    )
    return summary.filter(adjacency.any(axis=1))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert equal-length vectors to a matrix with one row per vector. Null elements become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _candidate_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of pairs to compare: those from different clusters and, in a two-block tile, different blocks."""
    cluster_ids = tile["side"].to_numpy()
    blocks = tile["block"].to_numpy()
    tile_key = tile["tile"][0].as_py()
    return (cluster_ids != cluster_ids[:, None]) & (
        (blocks != blocks[:, None]) | (tile_key["low"] == tile_key["high"])
    )


def _min_component_labels(adjacency: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum label in each node's connected component, given an adjacency matrix."""
    roots = labels.copy()
    unvisited = adjacency.any(axis=1)
    for seed in np.argsort(labels):
        frontier = np.array([seed] if unvisited[seed] else [])
        while len(frontier):
            roots[frontier], unvisited[frontier] = labels[seed], False
            frontier = np.flatnonzero(unvisited & adjacency[frontier].any(axis=0))
    return roots
