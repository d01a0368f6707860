"""Detect and remove benchmark contamination in training documents using only built-in Spark functions."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.llm.corpus import deduplicate_by_key
from tidystay.llm.words import extract_normalised_words
from tidystay.operators.reshape import union_all, with_computed
from tidystay.operators.skew import filter_by_keys, join_with_size_check, join_summary
from tidystay.sources.scratch import materialize

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

# Maximum number of window hashes per broadcast. Larger benchmarks are matched in multiple scans.
MAX_BROADCAST_HASHES = 4_000_000

# Word separators in text that has not been lowercased: all non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def compute_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated`` for each document.

    ``benchmark`` has columns ``item_id`` and ``text``. A window is an n-gram of ``window_words`` words from an item,
    or the whole item if it is shorter. Matching ignores ASCII case and punctuation. ``n_hit`` counts the words covered
    by a matching window, and ``spans`` lists their contiguous ranges as ``start`` (zero-based) and ``end`` (exclusive).
    ``item_ids`` lists the matched items, sorted as strings. A document is contaminated if it has a match and at least
    ``percent`` percent of its words are covered.

    Null or empty text has zero words, and long text is not truncated. Documents with a null id are dropped, and
    duplicate ids keep the greatest text. Items with a null id still match but are omitted from ``item_ids``, and
    duplicate items are listed once. An empty benchmark matches nothing, and empty ``documents`` returns no rows.
    """
    return _compute_overlap(
        deduplicate_by_key(documents.select("doc_id", "text")),
        benchmark,
        window_words,
        percent,
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Deduplicate documents by id and drop those flagged by ``compute_benchmark_overlap``, keeping all columns."""
    deduplicated = deduplicate_by_key(documents)
    contaminated = _compute_overlap(
        deduplicated, benchmark, window_words, percent
    ).filter("contaminated")
    return filter_by_keys(deduplicated, contaminated.select("doc_id"), "left_anti")


def remove_benchmark_spans(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words matched by ``compute_benchmark_overlap`` from ``text``, keeping all columns.

    Documents are deduplicated by id. Each matched word is removed with its trailing whitespace and punctuation.
    Null text and text without matches are left unchanged.
    """
    deduplicated = deduplicate_by_key(documents)
    matches = (
        _compute_overlap(deduplicated, benchmark, window_words, 0)
        .filter("contaminated")
        .select("doc_id", "n_words", "spans")
    )
    joined = join_with_size_check(
        deduplicated.select("doc_id", "text", F.struct("*").alias("row")),
        matches,
        ["doc_id"],
        "left",
    )
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    tokenised = with_computed(joined, pieces=F.when(F.col("spans").isNotNull(), tokens))

    unmatched_segments = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.col("n_words").cast("int")),
        lambda start, end: F.array_join(F.slice("pieces", start + 1, end - start), ""),
    )
    cleaned_text = F.concat(
        F.regexp_extract("text", rf"\A[{_SEPARATORS}]*", 0),
        F.array_join(unmatched_segments, ""),
    )
    return tokenised.select(
        F.col("row").withField("text", F.coalesce(cleaned_text, "text")).alias("row")
    ).select("row.*")


def _compute_overlap(
    documents: DataFrame, benchmark: DataFrame, window_words: int, percent: int
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, window_words))
    num_windows, window_lengths = windows.agg(
        F.count("*"), F.collect_set(F.size("window"))
    ).first()
    num_scans = max(1, math.ceil(num_windows / MAX_BROADCAST_HASHES))
    hashes = windows.select(F.xxhash64(_hash_words("window")).alias("hash"))
    scan_results = [
        materialize(
            _find_candidate_windows(
                documents,
                hashes.filter(F.pmod("hash", F.lit(num_scans)) == scan),
                window_lengths or [window_words],
            )
        )
        for scan in range(num_scans)
    ]

    candidates = union_all(scan_results).filter(F.col("window").isNotNull())
    positions = F.sequence("start", F.col("start") + F.size("window") - 1)
    matches = (
        join_summary(candidates, windows, ["window"])
        .groupBy("doc_id")
        .agg(
            _sorted_array_union(F.collect_list(positions)).alias("places"),
            _sorted_array_union(F.collect_set("item_ids")).alias("item_ids"),
        )
    )
    word_counts = (
        scan_results[0]
        .filter("start = 0")
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"))
    )
    coalesced_arrays = {
        name: F.coalesce(name, F.array()) for name in ("places", "item_ids")
    }
    n_hit = F.size("places").cast("long")
    return (
        word_counts.join(matches, "doc_id", "left")
        .withColumns(coalesced_arrays)
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            _positions_to_spans(F.col("places")).alias("spans"),
            "item_ids",
            ((n_hit > 0) & (100 * n_hit >= percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct benchmark ``window`` with the ``item_ids`` that contain it."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = with_computed(
        benchmark.select("item_id", "text"), words=extract_normalised_words("text")
    ).filter("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window_words))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    window = F.explode(
        F.transform(starts, lambda start: F.slice("words", start, length))
    ).alias("window")
    item_ids = F.collect_set(F.col("item_id").cast("string")).alias("item_ids")
    return items.select("item_id", window).groupBy("window").agg(item_ids)


def _find_candidate_windows(
    documents: DataFrame, hashes: DataFrame, window_lengths: list[int]
) -> DataFrame:
    """Return each ``window`` whose hash is in ``hashes`` with its ``start``, and always a row at 0 per document.

    All steps after word hashing compile into a single codegen loop, so the other windows are never materialized.
    """
    tokenised = documents.select(
        "doc_id", extract_normalised_words("text").alias("words")
    ).withColumn("hashes", _hash_words("words"))
    last_start = F.greatest(F.size("words") - min(window_lengths), F.lit(0))
    start = F.col("start")
    is_hash_match = F.col("hash").isNotNull()
    return (
        tokenised.withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .withColumn("length", F.explode(F.lit(sorted(window_lengths))))
        .join(
            F.broadcast(hashes),
            F.xxhash64(F.slice("hashes", start + 1, "length")) == F.col("hash"),
            "left",
        )
        .filter(is_hash_match | (start == 0))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            "start",
            F.when(is_hash_match, F.slice("words", start + 1, "length")).alias(
                "window"
            ),
        )
    )


def _hash_words(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _sorted_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into spans with a ``start`` and an exclusive ``end``."""
    first_positions = F.filter(
        positions, lambda pos, index: ~F.get(positions, index - 1).eqNullSafe(pos - 1)
    )
    last_positions = F.filter(
        positions, lambda pos, index: ~F.get(positions, index + 1).eqNullSafe(pos + 1)
    )
    return F.zip_with(
        first_positions,
        last_positions,
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
