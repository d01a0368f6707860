"""Test lattice decoding against neighbouring points, and embedding clusters against an all-pairs comparison."""

import math

import numpy as np
import pytest

from tests.llm.samples import create_test_df, reference_components, write_tables
from tests.support import (
    compare_with_sql,
    collect_dicts,
    sort_rows,
    collect_sorted_tuples,
)
from tidystay.llm import embedding_duplicates
from tidystay.llm.embedding_duplicates import cluster_embeddings
from tidystay.llm.lattice import (
    LatticeHash,
    nearest_e8_points,
    neighbour_steps,
    l2_normalise,
)
from tidystay.llm.queries import near_duplicate_embeddings


def random_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalise(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def edge_case_embeddings():
    rng = np.random.default_rng(1)
    centres = l2_normalise(rng.standard_normal((60, 64)))
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * centres[3] + np.sin(angles) * random_vectors_at_cosine(
        centres[3:4], 0, rng
    )
    dense_cluster = random_vectors_at_cosine(centres[[0] * 150], 0.99, rng)
    neighbours = random_vectors_at_cosine(centres[[0] * 8], 0.96, rng)
    matches = random_vectors_at_cosine(centres[10:20], 0.96, rng)
    non_matches = random_vectors_at_cosine(centres[20:30], 0.899, rng)
    vectors = np.vstack(
        [
            centres,
            chain,
            dense_cluster,
            dense_cluster[:5],
            neighbours,
            matches,
            non_matches,
            [centres[1]] * 90,
            [3 * centres[1]],
        ]
    )
    valid = rng.permutation(vectors).tolist()
    invalid = [
        None,
        [],
        [0.0] * 64,
        [0.0] * 64,
        *([value, *valid[0][1:]] for value in (None, math.nan, math.inf)),
    ]
    return list(enumerate([*valid, *invalid, [1.0, 2.0], [1.0, 2.1], [1.0, 2.0, 0.0]]))


def brute_force_clusters(vectors):
    adjacency = l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.9
    roots = reference_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return sort_rows(
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    )


def compute_cluster_rows(spark, vectors):
    return collect_sorted_tuples(
        cluster_embeddings(
            create_test_df(
                spark,
                enumerate(vectors.tolist()),
                "vec_id long, embedding array<double>",
            )
        )
    )


def test_e8_decoding_returns_nearest_lattice_point():
    samples = np.random.default_rng(1).normal(0, 2, (500, 8))
    points = nearest_e8_points(samples)
    assert len(neighbour_steps()) == 240
    assert (points.sum(axis=1) % 2 == 0).all() and np.isin(points % 1, (0, 0.5)).all()
    assert (points % 1 == points[:, :1] % 1).all()
    neighbour_distances = np.linalg.norm(
        (samples - points)[:, None] - neighbour_steps(), axis=2
    )
    assert (
        np.linalg.norm(samples - points, axis=1) <= neighbour_distances.min(axis=1)
    ).all()


@pytest.mark.parametrize("cells", [100, 10**4, 10**7])
def test_tuned_lsh_meets_target_recall_across_cell_counts(cells):
    rng = np.random.default_rng(2)
    lsh = LatticeHash.tuned(cells, 0.9, 0.95)
    vectors = l2_normalise(rng.standard_normal((1000, 64)))
    left_cells = lsh.cells(vectors)
    right_cells = lsh.cells(random_vectors_at_cosine(vectors, 0.9, rng))
    collisions = (left_cells == right_cells[:, :, :1]) | (
        right_cells == left_cells[:, :, :1]
    )
    assert collisions.any(axis=(1, 2)).mean() == pytest.approx(0.95, abs=0.03)


@pytest.mark.parametrize(
    "block_vectors", [1024, 24], ids=["whole cells", "crowded cells"]
)
def test_clusters_match_brute_force(spark, tmp_path, monkeypatch, block_vectors):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", block_vectors)
    embeddings = create_test_df(
        spark, edge_case_embeddings(), "vec_id long, embedding array<float>"
    )
    compare_with_sql(
        spark, near_duplicate_embeddings, write_tables(tmp_path, embeddings=embeddings)
    )


def test_prunes_comparisons_between_dense_clusters_sharing_cells(
    spark, monkeypatch, tiled_rows
):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 24)
    rng = np.random.default_rng(4)
    base_vector = l2_normalise(rng.standard_normal((1, 64)))
    centres = np.vstack([base_vector, random_vectors_at_cosine(base_vector, 0.8, rng)])
    dense_clusters = random_vectors_at_cosine(centres[[0, 1] * 200], 0.999, rng)
    neighbours = random_vectors_at_cosine(centres[[0, 1] * 3], 0.96, rng)
    vectors = np.vstack(
        [dense_clusters, dense_clusters[:3], neighbours, neighbours[:1]]
    )
    assert compute_cluster_rows(spark, vectors) == brute_force_clusters(vectors)
    assert sum(tiled_rows) <= 3 * len(vectors)


def test_counts_each_link_once_in_partially_connected_dense_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(embedding_duplicates, "BLOCK_VECTORS", 24)
    rng = np.random.default_rng(5)
    base_vector = l2_normalise(rng.standard_normal((1, 64)))
    centres = np.vstack(
        [base_vector, random_vectors_at_cosine(base_vector, 0.905, rng)]
    )
    dense_clusters = random_vectors_at_cosine(centres[[0, 1] * 70], 0.995, rng)
    border_points = random_vectors_at_cosine(centres[[0, 1] * 4], 0.905, rng)
    vectors = rng.permutation(
        np.vstack(
            [dense_clusters, dense_clusters[:3], border_points, border_points[:2]]
        )
    )
    assert compute_cluster_rows(spark, vectors) == brute_force_clusters(vectors)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(3)
    above, below = l2_normalise(rng.standard_normal((2, 1000, 64)))
    vectors = np.vstack(
        [
            above,
            random_vectors_at_cosine(above, 0.9 + 1e-9, rng),
            below,
            random_vectors_at_cosine(below, 0.9 - 1e-9, rng),
        ]
    )
    embeddings = create_test_df(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<double>"
    )
    link_counts = [
        row["n_links"]
        for row in collect_dicts(cluster_embeddings(embeddings).orderBy("vec_id"))
    ]
    assert (
        0.99 <= np.mean(link_counts[:2000])
        and max(link_counts) == 1
        and not any(link_counts[2000:])
    )


def test_handles_null_ids_duplicate_ids_and_extreme_magnitudes(spark):
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (2, [1e-300, 1e-300]),
        (2, None),
        (None, [1.0, 1.0]),
    ]
    embeddings = create_test_df(
        spark,
        [*rows, (3, [1.0, 1.0]), (3, [2.0, -2.0])],
        "vec_id long, embedding array<double>",
    )
    assert collect_sorted_tuples(cluster_embeddings(embeddings)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]
