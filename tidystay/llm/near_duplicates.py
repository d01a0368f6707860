"""Near-duplicate clustering: circulant MinHash LSH generates candidates and exact Jaccard similarity verifies them.

Candidate pairs are never materialized. LSH buckets with the same minimum document id are merged into a candidate pool.
Each task receives a size-bounded block of a pool's texts and returns only their connected components:

1. Exact duplicates are collapsed into one representative each.
2. Each text is compared within blocks of its largest pool. This connects almost all near duplicates in linear time.
3. Oversized pools are pruned and split, using overlap bounds that introduce no false negatives.
4. Pools that still contain texts that are neither connected nor already compared are checked exhaustively, by tile.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidystay.llm.corpus import deduplicate_by_key
from tidystay.llm.minhash import (
    compute_lsh_buckets,
    required_band_count,
    hash_shingles,
    build_shingles,
    split_words,
)
from tidystay.llm.tasks import make_document_udf
from tidystay.llm.tiles import compute_group_loads, estimate_tiled_load, with_tiles
from tidystay.llm.words import as_bytes
from tidystay.operators.components import component_roots, with_group_id
from tidystay.operators.skew import filter_by_keys, join_with_size_check, join_summary
from tidystay.sources.scratch import materialize

# Target bytes of text per block. Regardless of text length, a block's capacity is between 4 and 2048 texts.
BLOCK_BYTES = 2**20
FEWEST_TEXTS, MOST_TEXTS = 4, 2048

# A pool with more than this many blocks outside its largest component is worth splitting before tiling.
CONTESTED_BLOCKS = 4


@dataclass(frozen=True)
class _JaccardMatcher:
    """The Jaccard match criterion and the matching steps that run on executors."""

    threshold: Fraction
    width: int

    def reached(self, intersection, union):
        """Check whether ``intersection / union`` meets the threshold, without rounding. Accepts arrays or columns."""
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the text's shingle hashes."""
        return hash_shingles(split_words(text), self.width).view(np.int64)

    def sketch(self, text: bytes) -> tuple[int, bytes, np.ndarray]:
        """Return the text's shingle count, a digest of its words, and its LSH buckets."""
        words = split_words(text)
        hashes = hash_shingles(words, self.width)
        buckets = compute_lsh_buckets(
            hashes, required_band_count(float(self.threshold))
        )
        return len(hashes), xxhash.xxh3_128_digest(b" ".join(words)), buckets

    def connect(self, block: pa.Table) -> pa.Table:
        """Map each component id (``side``) to the smallest one connected to it in the block, using exact shingles."""
        shingle_ids: dict[tuple[bytes, ...], int] = {}
        shingle_sets = [
            np.array(
                [
                    shingle_ids.setdefault(shingle, len(shingle_ids))
                    for shingle in build_shingles(split_words(text), self.width)
                ]
            )
            for text in block["text"].to_pylist()
        ]
        labels = block["side"].to_numpy()
        roots = self._flood(shingle_sets, labels)
        return pa.table(
            {"side": labels[roots != labels], "root": roots[roots != labels]}
        )

    def _flood(self, shingle_sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
        """Find connected components by flood fill, comparing each visited set only with unvisited sets."""
        sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
        shingle_ids = np.concatenate(shingle_sets)
        doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
        doc_frequency = np.bincount(shingle_ids)
        is_shared = doc_frequency[shingle_ids] > 1
        shingle_ids = shingle_ids[is_shared]
        doc_indices = doc_indices[is_shared]
        unvisited = self.reached(
            np.bincount(doc_indices, minlength=len(shingle_sets)), sizes
        )

        roots = labels.copy()
        in_current_set = np.zeros(len(doc_frequency), bool)
        for root in np.unique(labels[unvisited]):
            discovered = unvisited & (labels == root)
            stack = []
            while discovered.any() or (stack and len(doc_indices)):
                if discovered.any():
                    roots[discovered], unvisited[discovered] = root, False
                    stack.extend(np.flatnonzero(discovered))
                    shingle_ids = shingle_ids[unvisited[doc_indices]]
                    doc_indices = doc_indices[unvisited[doc_indices]]
                current = stack.pop()
                in_current_set[shingle_sets[current]] = True
                overlap = np.bincount(
                    doc_indices[in_current_set[shingle_ids]],
                    minlength=len(shingle_sets),
                )
                in_current_set[shingle_sets[current]] = False
                discovered = unvisited & np.isin(
                    labels,
                    labels[self.reached(overlap, sizes + sizes[current] - overlap)],
                )
        return roots


def cluster_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Two documents match if the Jaccard similarity of their word shingle sets is at least ``threshold``. Every match
    is verified on the full sets, and the probability of missing one is below ``minhash.FALSE_NEGATIVE_RATE``.
    ``component_id`` is the smallest id in the connected component, and ``kept`` is true only for that document.

    Null, empty or blank texts have no shingles and match nothing. A text with fewer than ``shingle_words`` words
    forms a single shingle; long texts are not truncated. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text. Empty input returns no rows.
    """
    return _cluster_documents(
        deduplicate_by_key(documents.select("doc_id", "text")), threshold, shingle_words
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return one row per document that ``cluster_near_duplicates`` keeps, preserving all columns."""
    unique_documents = deduplicate_by_key(documents)
    duplicates = _cluster_documents(unique_documents, threshold, shingle_words).filter(
        ~F.col("kept")
    )
    return filter_by_keys(unique_documents, duplicates.select("doc_id"), "left_anti")


def _cluster_documents(
    documents: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    if not 0.5 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must lie between 0.5 and 1, and a shingle needs at least one word"
        )
    matcher = _JaccardMatcher(
        Fraction(threshold).limit_denominator(10**6), shingle_words
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), as_bytes("text").alias("text")
    )

    sketch_udf = make_document_udf(
        matcher.sketch, "n_shingles long, digest binary, buckets array<long>"
    )
    load = F.least(
        F.length("text") + BLOCK_BYTES // MOST_TEXTS, F.lit(BLOCK_BYTES // FEWEST_TEXTS)
    )
    sketched = texts.select(
        "doc_id", load.alias("load"), sketch_udf("text").alias("sketch")
    )
    sketches = materialize(sketched.select("doc_id", "load", "sketch.*"))
    non_empty = sketches.filter("n_shingles > 0")

    members = materialize(_build_candidate_pools(non_empty))
    candidates = materialize(
        join_with_size_check(texts, _assign_initial_blocks(members), ["doc_id"])
    )
    assignments = candidates.select(
        F.explode("blocks").alias("tile"), F.col("doc_id").alias("side"), "text"
    )
    first_blocks = candidates.select("doc_id", F.col("blocks")[0].alias("visited"))
    grouped = with_group_id(
        first_blocks, "doc_id", _find_components(assignments, matcher)
    )
    initial_components = materialize(grouped.withColumnRenamed("group_id", "side"))

    unresolved = materialize(
        _get_unresolved_members(members.join(initial_components, "doc_id"))
    )
    if not unresolved.filter("crowded").isEmpty():
        unresolved = _split_mixed_pools(
            _prune_unmatchable_members(unresolved, candidates, matcher),
            candidates,
            matcher,
        )
    tiled = with_tiles(unresolved, "pool", "doc_id", BLOCK_BYTES)
    final_roots = _find_components(
        join_with_size_check(
            candidates, tiled.select("doc_id", "side", "tile"), ["doc_id"]
        ),
        matcher,
    )
    clusters = with_group_id(initial_components, "side", final_roots).select(
        F.col("doc_id").alias("original"), "group_id"
    )

    representatives = (
        non_empty.groupBy("digest")
        .agg(F.min("doc_id").alias("original"))
        .join(clusters, "original", "left")
    )
    component_id = F.coalesce("group_id", "original", "doc_id")
    return join_summary(sketches, representatives, ["digest"], "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def _build_candidate_pools(sketches: DataFrame) -> DataFrame:
    """Return the lowest-id document of each distinct text, once per ``pool`` in which it shares an LSH bucket."""
    representative = F.min_by(
        F.struct("doc_id", "n_shingles", "load", "buckets"), "doc_id"
    )
    representatives = (
        sketches.groupBy("digest").agg(representative.alias("first")).select("first.*")
    )
    bucketed = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    buckets = bucketed.groupBy("bucket").agg(
        F.min("doc_id").alias("pool"), F.count("*").alias("size")
    )
    pooled = join_summary(bucketed, buckets.filter("size > 1").drop("size"), ["bucket"])
    pools = pooled.groupBy("doc_id").agg(F.collect_set("pool").alias("pools"))
    return sketches.join(pools, "doc_id").select(
        "doc_id", "n_shingles", "load", F.explode("pools").alias("pool")
    )


def _assign_initial_blocks(members: DataFrame) -> DataFrame:
    """Assign each document to up to two pseudo-random ``blocks`` of its largest pool, so that the blocks overlap."""
    pool_loads = members.groupBy("pool").agg(F.sum("load").alias("pool_load"))
    largest_pool = F.max(F.struct("pool_load", "pool")).alias("largest")
    primary_pools = (
        join_summary(members, pool_loads, ["pool"]).groupBy("doc_id").agg(largest_pool)
    )
    block_count = F.ceil(F.col("largest.pool_load") / BLOCK_BYTES)
    blocks = [
        F.xxhash64(
            "largest.pool", F.pmod(F.xxhash64("doc_id", F.lit(salt)), block_count)
        )
        for salt in range(2)
    ]
    return primary_pools.select(
        "doc_id", F.array_distinct(F.array(*blocks)).alias("blocks")
    )


def _find_components(assignments: DataFrame, matcher: _JaccardMatcher) -> DataFrame:
    """Compare the texts within each ``tile`` and return the connected components of their ``side`` ids."""
    tiles = assignments.select("tile", "side", "text").groupBy("tile")
    return component_roots(
        tiles.applyInArrow(lambda block: matcher.connect(block), "side long, root long")
    )


def _get_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of pools that span multiple components and were not compared in a single block."""
    pools = members.groupBy("pool").agg(
        (
            (F.min("side") != F.max("side")) & (F.min("visited") != F.max("visited"))
        ).alias("unsettled"),
        (F.sum("load") > 2 * BLOCK_BYTES).alias("crowded"),
        F.min("n_shingles").alias("fewest_shingles"),
    )
    return join_summary(members, pools.filter("unsettled"), ["pool"])


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Rid crowded pools of the texts that have too many shingles of their own to be linked with any other member.

    Unrelated texts that quote one passage crowd a pool. This clears them in linear time and loses no link.
    """
    occurrences = _explode_shingles(members.filter("crowded"), texts, matcher)
    shingle_stats = occurrences.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("texts")
    )
    unique_counts = (
        shingle_stats.filter("texts = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )

    size = F.col("n_shingles")
    num_unique = F.zeroifnull("own")
    can_match = matcher.reached(
        size - num_unique, F.greatest(size, F.col("fewest_shingles") + num_unique)
    )
    return materialize(
        members.join(unique_counts, "doc_id", "left").filter(
            ~F.col("crowded") | can_match
        )
    )


def _split_mixed_pools(
    members: DataFrame, texts: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Regroup pools with no dominant component, such as those with many near copies of two versions of a page.

    Tiling such pools is quadratic in their size. Both groupings preserve every match, so the cheaper one is used.
    """
    mixed_pools = (
        compute_group_loads(members, "pool")
        .filter(F.col("stray_load") > CONTESTED_BLOCKS * BLOCK_BYTES)
        .select("pool")
    )
    if mixed_pools.isEmpty():
        return members
    mixed_members = materialize(join_summary(members, mixed_pools, ["pool"]))
    regrouped = materialize(_build_prefix_pools(mixed_members, texts, matcher))
    if estimate_tiled_load(regrouped, "pool", BLOCK_BYTES) >= estimate_tiled_load(
        mixed_members, "pool", BLOCK_BYTES
    ):
        return members
    return (
        join_summary(members, mixed_pools, ["pool"], "left_anti")
        .select(*regrouped.columns)
        .unionByName(regrouped)
    )


def _build_prefix_pools(
    members: DataFrame, texts: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Build pools by prefix filtering, grouping matches from different components by their rarest shared shingle.

    A pair's overlap is limited to that shingle and more frequent ones, and each text's ``rarer`` shingles are absent
    from the other. So only a text's few rarest shingles can produce a match, and only with a text of similar size.
    """
    doc_stats = members.select("doc_id", "side", "n_shingles", "load").distinct()
    occurrences = materialize(_explode_shingles(doc_stats, texts, matcher))
    spans_components = (F.min("side") != F.max("side")).alias("has_two_sides")
    shared_shingles = (
        occurrences.groupBy("shingle")
        .agg(F.count("*").alias("texts"), spans_components)
        .filter("has_two_sides")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("texts"), "shingle")
    ranked = join_summary(occurrences, shared_shingles, ["shingle"]).select(
        "doc_id", "shingle", F.row_number().over(frequency_window).alias("most_common")
    )

    # The sizes of two matching texts fall in the same or adjacent logarithmic bins.
    size = F.col("n_shingles")
    max_overlap = F.col("most_common")
    size_bin = F.floor(F.log(1.01 / float(matcher.threshold), size))
    bucket = F.explode(
        F.array(F.xxhash64("shingle", size_bin), F.xxhash64("shingle", size_bin + 1))
    ).alias("bucket")
    prefix_shingles = ranked.join(doc_stats, "doc_id").filter(
        matcher.reached(max_overlap, size)
    )
    prefixes = materialize(
        prefix_shingles.select(
            *doc_stats.columns, (size - max_overlap).alias("rarer"), bucket
        )
    )

    bounds = prefixes.groupBy("bucket").agg(
        F.min(size).alias("least_size"), F.min("rarer").alias("least_rarer")
    )
    min_union = F.greatest(
        size + F.col("least_rarer"), F.col("least_size") + F.col("rarer")
    )
    candidates = join_summary(prefixes, bounds, ["bucket"]).filter(
        matcher.reached(size - F.col("rarer"), min_union)
    )
    pools = candidates.groupBy("bucket").agg(
        F.xxhash64(F.min("doc_id")).alias("pool"), spans_components
    )
    return (
        join_summary(candidates, pools.filter("has_two_sides"), ["bucket"])
        .select("pool", *doc_stats.columns)
        .distinct()
    )


def _explode_shingles(
    members: DataFrame, texts: DataFrame, matcher: _JaccardMatcher
) -> DataFrame:
    """Explode the members' texts into one row per ``shingle`` hash, with ``doc_id`` and ``side``."""
    shingle = F.explode_outer(
        make_document_udf(matcher.hashes, "array<long>")("text")
    ).alias("shingle")
    member_texts = join_with_size_check(
        texts, members.select("doc_id", "side").distinct(), ["doc_id"]
    )
    return member_texts.select("doc_id", "side", shingle)
