"""Exact substring deduplication across a corpus, using bucketed suffix arrays.

A global suffix array would shuffle eight bytes per corpus byte. Instead, each sliding window is bucketed by its
minimiser (the q-gram with the smallest hash), so identical windows share a bucket. Adjacent windows usually do too,
and are shuffled together as one segment. Segments in singleton buckets are not shuffled. The rest are suffix-sorted
by bucket-pointer refinement, a few buckets at a time, so their repeats are found by exact byte comparison.
Oversized buckets are deduplicated and re-segmented with longer q-grams, up to the full window length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.text import digest
from tidystay.llm.corpus import deduplicate_by_key
from tidystay.llm.suffix_array import SuffixArray
from tidystay.llm.tasks import make_document_udf, run_start_mask, mix_uint64
from tidystay.llm.words import as_bytes
from tidystay.operators.reshape import union_all
from tidystay.operators.skew import join_with_size_check, join_summary
from tidystay.sources.scratch import materialize

# Target size of a chunk of segments sorted together, and maximum size of a single bucket.
CHUNK_BYTES = 2**17
BUCKET_BYTES = 2**20

# Re-segmenting an oversized bucket divides the number of q-grams per window by this factor.
NARROWING = 8

_MULTIPLIERS = mix_uint64(np.arange(1, 33, dtype=np.uint64)) | 1


def remove_repeats(documents: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere, in the same or
    another document. All occurrences are removed, including overlapping ones; matches never cross document boundaries.
    ``spans`` are the maximal removed byte ranges, as ``start`` (zero-based) and ``end`` (exclusive). A span can split
    a multi-byte character, so ``kept`` is binary; use ``make_valid_utf8`` to convert it back to text.

    Null text is treated as empty, and long texts are not truncated. Rows with null ids are dropped, and duplicate ids
    resolve to the maximum text. Empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    deduplicated = deduplicate_by_key(documents.select("doc_id", "text"))
    texts = deduplicated.select(
        F.col("doc_id").cast("long"), as_bytes("text").alias("data")
    )

    repeated_spans = union_all(_find_repeated_spans(texts, min_bytes))
    bounds = (
        F.sort_array(F.collect_list(name)).alias(f"{name}s")
        for name in ("start", "end")
    )
    spans = (
        repeated_spans.groupBy("doc_id")
        .agg(*bounds)
        .select("doc_id", _merge_intervals("starts", "ends").alias("spans"))
    )
    with_spans = texts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    n_bytes = F.length("data").cast("long").alias("n_bytes")
    return with_spans.select(
        "doc_id", n_bytes, "spans", _bind_data(_remove_spans).alias("kept")
    )


def _find_repeated_spans(texts: DataFrame, window: int) -> Iterator[DataFrame]:
    """Yield DataFrames of ``doc_id``, ``start`` and ``end`` whose union covers exactly the repeated bytes."""
    grams = math.ceil(window * 2 / 3)
    document_spans = texts.filter(F.length("data") >= window).withColumn(
        "start", F.lit(0)
    )
    segmented = materialize(_with_segments(document_spans, window, grams).drop("data"))
    yield _find_duplicate_spans(segmented)

    candidates = materialize(
        _find_candidate_segments(
            _deduplicate_spans(segmented).select("doc_id", F.inline_outer("segments"))
        )
    )
    total_bytes, has_oversized = candidates.agg(
        F.sum("length"), F.bool_or("crowded")
    ).first()
    sortable = [
        _explode_segments(
            texts.join(
                _group_segments_by_document(candidates.filter(~F.col("crowded"))),
                "doc_id",
            )
        )
    ]
    if has_oversized:
        oversized = _explode_segments(
            join_with_size_check(
                texts,
                _group_segments_by_document(candidates.filter("crowded")),
                ["doc_id"],
            )
        )
    while has_oversized:
        # With one q-gram per window, each segment is a single window, so exact duplicate detection finds every repeat.
        is_last_pass = grams == 1
        grams = math.ceil(grams / NARROWING)
        segmented = materialize(_with_segments(oversized, window, grams))
        yield _find_duplicate_spans(segmented)
        if is_last_pass:
            break
        candidates = materialize(
            _find_candidate_segments(_explode_segments(_deduplicate_spans(segmented)))
        )
        candidate_bytes, has_oversized = candidates.agg(
            F.sum("length"), F.bool_or("crowded")
        ).first()
        total_bytes += candidate_bytes or 0
        sortable.append(candidates.filter(~F.col("crowded")).drop("crowded"))
        oversized = candidates.filter("crowded")

    chunk_id = F.pmod(
        F.xxhash64("bucket"), F.lit((total_bytes or 0) // CHUNK_BYTES + 1)
    )
    chunks = (
        union_all(sortable)
        .select(chunk_id.alias("chunk"), "doc_id", "start", "data")
        .groupBy("chunk")
    )
    yield chunks.applyInArrow(
        lambda segments: _find_repeats_by_sorting(segments, window),
        "doc_id long, start int, end int",
    )


def window_segments(data: bytes, window: int, grams: int) -> tuple[np.ndarray, ...]:
    """Group consecutive windows that share a minimiser into segments.

    ``grams`` is both the number of q-grams per window and the maximum number of windows per segment.

    Returns each segment's minimiser hash, start offset, byte length to the end of its last window, and whether its
    minimiser occurs more than once in the text. A segment can only contain an internal repeat in that case.
    """
    hashes = np.frombuffer(data, np.uint8).astype(np.uint64)
    for shift, multiplier in zip(
        _doubling_shifts(window - grams + 1), _MULTIPLIERS, strict=False
    ):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    minimisers = hashes = hashes * _MULTIPLIERS[-1]
    for shift in _doubling_shifts(grams):
        minimisers = np.minimum(minimisers[:-shift], minimisers[shift:])

    runs = pairwise(
        [*np.flatnonzero(run_start_mask(minimisers)).tolist(), len(minimisers)]
    )
    starts = np.array(
        [
            start
            for run_start, run_end in runs
            for start in range(run_start, run_end, grams)
        ],
        np.int32,
    )
    lengths = np.diff(starts, append=np.int32(len(minimisers))) + (window - 1)
    buckets = minimisers[starts]
    sorted_hashes = np.sort(hashes[hashes <= buckets.max(initial=0)])
    is_repeated = (
        np.searchsorted(sorted_hashes, buckets, "right")
        - np.searchsorted(sorted_hashes, buckets)
        > 1
    )
    return buckets.view(np.int64), starts, lengths, is_repeated


def _doubling_shifts(length: int) -> Iterator[int]:
    """Yield the shifts needed to compute a rolling aggregate over ``length`` items by repeated doubling."""
    width = 1
    while width < length:
        yield min(width, length - width)
        width *= 2


def _with_segments(spans: DataFrame, window: int, grams: int) -> DataFrame:
    """Add ``end``, ``digest`` and ``segments`` columns to text spans."""
    schema = "bucket array<long>, offset array<int>, length array<int>, recurs array<boolean>"
    segments_udf = make_document_udf(
        partial(window_segments, window=window, grams=grams), schema
    )
    segmented = spans.select(
        "doc_id", "start", "data", segments_udf("data").alias("found")
    )
    return segmented.select("doc_id", "start", "data", "found.*").select(
        "doc_id",
        "start",
        (F.col("start") + F.length("data")).alias("end"),
        "data",
        digest("data").alias("digest"),
        F.arrays_zip("bucket", "offset", "length", "recurs").alias("segments"),
    )


def _find_duplicate_spans(spans: DataFrame) -> DataFrame:
    """Return the spans whose content digest occurs more than once."""
    duplicate_digests = spans.groupBy("digest").count().filter("count > 1")
    return join_summary(spans, duplicate_digests, ["digest"]).select(
        "doc_id", "start", "end"
    )


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Keep one span per digest to represent its duplicates when searching for further repeats."""
    first_span = F.min_by(
        F.struct(*spans.drop("digest", "end").columns), F.struct("doc_id", "start")
    )
    return spans.groupBy("digest").agg(first_span.alias("first")).select("first.*")


def _find_candidate_segments(segments: DataFrame) -> DataFrame:
    """Return segments that may contain a repeat, flagged as ``crowded`` if their bucket is too large to sort."""
    buckets = segments.groupBy("bucket").agg(
        ((F.count("*") > 1) | F.bool_or("recurs")).alias("shared"),
        (F.sum("length") > BUCKET_BYTES).alias("crowded"),
    )
    return join_summary(segments, buckets.filter("shared").drop("shared"), ["bucket"])


def _group_segments_by_document(segments: DataFrame) -> DataFrame:
    segment_list = F.collect_list(F.struct("bucket", "offset", "length", "recurs"))
    return segments.groupBy("doc_id").agg(
        F.lit(0).alias("start"), segment_list.alias("segments")
    )


def _explode_segments(spans: DataFrame) -> DataFrame:
    """Explode ``segments`` into one row per segment, each with its slice of ``data``."""

    def extract_segment(data: Column, segment: Column) -> Column:
        with_start = segment.withField(
            "start", F.col("start") + segment["offset"]
        ).dropFields("offset")
        return with_start.withField(
            "data", F.substring(data, segment["offset"] + 1, segment["length"])
        )

    segments = _bind_data(
        lambda data: F.transform(
            "segments", lambda segment: extract_segment(data, segment)
        )
    )
    return spans.select("doc_id", F.inline(segments))


def _bind_data(expression: Callable[[Column], Column]) -> Column:
    """Bind ``data`` to a lambda variable to avoid copying a long text from its row on every iteration."""
    return F.transform(F.array("data"), expression)[0]


def _find_repeats_by_sorting(segments: pa.Table, window: int) -> pa.Table:
    """Return each segment's repeated span, if any. All windows in a segment overlap, so there is at most one."""
    suffix_array = SuffixArray(segments["data"].to_pylist())
    positions = np.flatnonzero(suffix_array.longest_repeats() >= window)
    segment_ids = np.searchsorted(suffix_array.string_starts, positions, "right") - 1
    starts = (
        positions
        + (segments["start"].to_numpy() - suffix_array.string_starts)[segment_ids]
    ).astype(np.int32)
    is_first = run_start_mask(segment_ids)
    doc_ids = segments["doc_id"].take(segment_ids[is_first])
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts[is_first],
            "end": starts[np.roll(is_first, -1)] + window,
        }
    )


def _merge_intervals(starts: str, ends: str) -> Column:
    """Merge intervals given their sorted starts and sorted ends. A gap occurs where all earlier ones have ended."""
    merged_starts = F.filter(
        starts, lambda start, index: (index == 0) | (F.get(ends, index - 1) < start)
    )
    merged_ends = F.filter(
        ends,
        lambda end, index: (index == F.size(ends) - 1)
        | (end < F.get(starts, index + 1)),
    )
    return F.zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def _remove_spans(data: Column) -> Column:
    """Return ``data`` with the ``spans`` removed. Casts between binary and string are lossless."""
    retained_parts = F.zip_with(
        F.array_prepend("spans.end", 0),
        F.array_append("spans.start", F.length(data)),
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.array_join(retained_parts, "").cast("binary")
