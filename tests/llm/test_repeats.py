"""Test the suffix array against a naive sort and repeat removal against brute-force window counts."""

import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    max_text_by_id,
    create_test_df,
    edge_case_rows,
    random_text,
    flags_to_spans,
)
from tests.support import collect_dicts
from tidystay.llm import repeats, suffix_array
from tidystay.llm.repeats import remove_repeats
from tidystay.llm.suffix_array import SuffixArray

BYTE_STRINGS = st.lists(
    st.sampled_from([b"a", b"\0", b"\xff", b"ab" * 9, b"a" * 20]), max_size=8
).map(b"".join)


def reference_remove_repeats(rows, window):
    texts = {doc_id: text.encode() for doc_id, text in max_text_by_id(rows).items()}
    counts = Counter(
        data[start : start + window]
        for data in texts.values()
        for start in range(len(data) - window + 1)
    )
    for doc_id, data in texts.items():
        removal_mask = [False] * len(data)
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = [True] * window
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield {
            "doc_id": doc_id,
            "n_bytes": len(data),
            "spans": flags_to_spans(removal_mask),
            "kept": retained_bytes,
        }


def edge_case_documents():
    at_threshold, below_threshold, split_text, quoted_text = (
        random_text(200, seed) for seed in range(4)
    )
    texts = [
        f"1{at_threshold[:400]}2",
        f"3{at_threshold[:400]}4",
        f"5{below_threshold[:399]}6",
        f"7{below_threshold[:399]}8",
    ]
    texts += [
        split_text[:300],
        split_text[300:600],
        split_text[:600],
        f"{random_text(90, 5)} | {random_text(90, 5)}",
    ]
    texts += [
        "x" * 400,
        "y" * 401,
        "<" + "abc" * 150 + ">",
        "z" * 5000,
        random_text(25, 6) * 4,
        "short copy",
        "short copy",
    ]
    texts += [
        f"é{random_text(80, 7)}é",
        f"ĩ{random_text(80, 7)}è",
        at_threshold[:400] + quoted_text[:400],
    ]
    texts += [random_text(100, 8)] * 30 + [
        f"It says {random_text(100, 8)[50:]}, and more."
    ]
    texts += [
        random_text(n, 100 + n)
        + quoted_text[n : 380 + 3 * n]
        + random_text(60, 200 + n)
        for n in range(60)
    ]
    return [*enumerate(texts), *edge_case_rows()]


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=4), st.sampled_from([1, 5, 1000]))
def test_suffix_order_and_longest_repeats_match_naive_sort(strings, chunk_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "SLAB", chunk_size)
        result = SuffixArray(strings)
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    assert result.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    sorted_suffixes = [b"", *sorted(suffixes), b""]
    expected_lengths = [
        max(
            len(os.path.commonprefix([suffix, neighbour]))
            for neighbour in (prev_suffix, next_suffix)
        )
        for prev_suffix, suffix, next_suffix in zip(
            sorted_suffixes, sorted_suffixes[1:], sorted_suffixes[2:], strict=False
        )
    ]
    assert result.longest_repeats()[result.order].tolist() == expected_lengths


@pytest.mark.parametrize(
    "bucket_bytes", [2**20, 2000], ids=["small buckets", "crowded buckets"]
)
def test_removes_exactly_the_repeated_windows(spark, monkeypatch, bucket_bytes):
    monkeypatch.setattr(repeats, "BUCKET_BYTES", bucket_bytes)
    rows = edge_case_documents()
    assert collect_dicts(
        remove_repeats(create_test_df(spark, rows)).orderBy("doc_id")
    ) == list(reference_remove_repeats(rows, 400))


def test_short_windows_match_reference_on_two_letter_alphabet(spark):
    rng = random.Random(1)
    rows = [(i, "".join(rng.choices("ab", k=i))) for i in range(80)]
    assert collect_dicts(
        remove_repeats(create_test_df(spark, rows), 15).orderBy("doc_id")
    ) == list(reference_remove_repeats(rows, 15))
