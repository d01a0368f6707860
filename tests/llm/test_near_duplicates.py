"""Test near-duplicate clusters against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import (
    max_text_by_id,
    create_test_df,
    edge_case_rows,
    random_text,
    reference_components,
    words,
)
from tests.support import sort_rows, collect_sorted_tuples
from tidystay.llm import minhash, near_duplicates
from tidystay.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tidystay.llm.tiles import with_tiles


def brute_force_clusters(rows, threshold_percent):
    shingles = {}
    for doc_id, text in max_text_by_id(rows).items():
        tokens = re.findall(
            r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        shingles[doc_id] = {
            tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
        } - {()}
    edges = [
        (left_id, right_id)
        for left_id, right_id in combinations(shingles, 2)
        if (overlap := len(shingles[left_id] & shingles[right_id]))
        and 100 * overlap
        >= threshold_percent
        * (len(shingles[left_id]) + len(shingles[right_id]) - overlap)
    ]
    roots = reference_components(shingles, edges)
    return sort_rows(
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def apply_random_edits(original_words, n_edits, seed):
    rng = random.Random(seed)
    result = list(original_words)
    for replacement in words(n_edits, seed):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice([[], [replacement]])
    return " ".join(result)


def edge_case_documents():
    base_words = words(150, 1)
    chain_words = words(400, 2)
    shared_prefix = random_text(120, 3)
    boundary_words = words(24, 4)
    texts = [
        apply_random_edits(base_words, index % 5, 100 + index) for index in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{shared_prefix} {random_text(30, 500 + index)}" for index in range(60)]
    texts += [random_text(40, 5)] * 150 + [
        random_text(40, 5).upper().replace(" ", "\n\t ")
    ]
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:21]),
        " ".join(boundary_words[4:]),
    ]
    texts += [
        "one",
        "two words",
        "Two  WORDS",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a a",
        "a a a a",
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "block_bytes", [2**20, 2**13], ids=["whole pools", "crowded pools"]
)
def test_clusters_match_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    rows = edge_case_documents()
    assert collect_sorted_tuples(
        cluster_near_duplicates(create_test_df(spark, rows), 0.85)
    ) == brute_force_clusters(rows, 85)


def test_prunes_comparisons_between_dense_clusters_just_below_threshold(
    spark, monkeypatch, tiled_rows
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 2**14)
    variants = [f"{random_text(130, 1)} {random_text(15, seed)}" for seed in (2, 3)]
    rows = [(doc_id, f"{variants[doc_id % 2]} {doc_id}") for doc_id in range(400)] + [
        (400, random_text(100, 1))
    ]
    assert collect_sorted_tuples(
        cluster_near_duplicates(create_test_df(spark, rows), 0.85)
    ) == brute_force_clusters(rows, 85)
    assert sum(tiled_rows) <= len(rows)


def test_splitting_candidate_pool_of_templated_documents_preserves_clusters(
    spark, monkeypatch, tiled_rows
):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 2**13)
    rng = random.Random(1)
    template_words = words(120, 1)
    rows = []
    for doc_id in range(300):
        template_words[10:100:20] = [f"choice{rng.randrange(7)}" for _ in range(5)]
        rows.append((doc_id, " ".join(template_words[: rng.randint(108, 120)])))
    expected = brute_force_clusters(rows, 85)
    assert 50 < sum(is_kept for *_, is_kept in expected) < len(rows) - 50
    assert (
        collect_sorted_tuples(
            cluster_near_duplicates(create_test_df(spark, rows), 0.85)
        )
        == expected
    )
    # Without splitting, tiling these candidate pools produces about 43,000 rows.
    assert sum(tiled_rows) < 15_000


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (1, random_text(100, 1)),
        (2, apply_random_edits(words(100, 1), 2, 2)),
        (3, apply_random_edits(words(100, 1), 9, 3)),
        *edge_case_rows(),
    ]
    documents = create_test_df(spark, rows)
    result = drop_near_duplicates(documents)
    assert result.columns == documents.columns
    expected = [
        (doc_id, "extra")
        for doc_id, _, _, is_kept in brute_force_clusters(rows, 80)
        if is_kept
    ]
    assert collect_sorted_tuples(result.select("doc_id", "kept")) == sort_rows(expected)
    assert (2, "extra") not in expected and (3, "extra") in expected


def test_signature_holds_minimum_hash_for_each_circular_shift():
    hashes = minhash.hash_shingles(random_text(3000, 1).encode().split(), 5)
    first_permutation, shifted_permutations = minhash.permutations(20)
    second_permutation = shifted_permutations[:, 0]
    assert (
        np.bincount(first_permutation).max()
        == np.bincount(second_permutation).max()
        == 1
    )
    positions = first_permutation[hashes % minhash.HASH_UNIVERSE_SIZE]
    expected = [
        second_permutation[(positions + shift) % minhash.HASH_UNIVERSE_SIZE].min()
        for shift in range(20)
    ]
    assert minhash.compute_signature(hashes, 20).tolist() == expected


def test_signature_agreement_estimates_jaccard_similarity():
    tokens = random_text(1004, 1).encode().split()
    left, right = (
        minhash.compute_signature(minhash.hash_shingles(part, 5), 2000)
        for part in (tokens[:804], tokens[200:])
    )
    assert np.mean(left == right) == pytest.approx(0.6, abs=0.04)


def test_tiling_is_bounded_and_linear_for_dense_cluster_with_few_outliers(spark):
    side = F.when(F.col("id") < 10, F.col("id")).otherwise(10).alias("side")
    members = spark.range(3000).select(
        "id", F.lit(0).alias("pool"), side, F.lit(1).alias("load")
    )
    tiles = (
        with_tiles(members, "pool", "id", 100)
        .groupBy("tile")
        .agg(F.collect_list("id").alias("ids"))
        .collect()
    )
    assert all(
        len(tile.ids) < 200 and set(range(10)) <= set(tile.ids) for tile in tiles
    )
    assert sorted(
        member for tile in tiles for member in tile.ids if member >= 10
    ) == list(range(10, 3000))
