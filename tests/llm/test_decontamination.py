"""Test benchmark overlap detection against a brute-force n-gram search."""

import re

import pytest

from tests.llm.samples import (
    max_text_by_id,
    create_test_df,
    edge_case_rows,
    random_text,
    flags_to_spans,
    words,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tidystay.llm import decontamination
from tidystay.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    remove_benchmark_spans,
)

BENCHMARK_WORDS = words(30, 1)
BENCHMARK_ITEMS = [
    (9, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS)),
    (10, ", ".join(BENCHMARK_WORDS[10:25]).upper()),
    (11, "Short item?"),
    (12, "école"),
    (13, "..."),
    (14, None),
    (None, "nameless"),
]
DOCUMENTS = [
    (
        1,
        f"{random_text(20, 2)} {' '.join(BENCHMARK_WORDS)} {random_text(5, 3)} short ITEM",
    ),
    (2, " ".join(BENCHMARK_WORDS[:12])),
    (3, f"{'-'.join(BENCHMARK_WORDS[:13])} {random_text(247, 4)}"),
    (4, f"{'-'.join(BENCHMARK_WORDS[:13])} {random_text(248, 4)}"),
    (5, "(Short item), then more; short\nitem short"),
    (6, "Nameless"),
    *edge_case_rows(),
]


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_overlap(doc_id, text):
    doc_words, matched_item_ids = split(text), set()
    match_mask = [False] * len(doc_words)
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = split(item_text)
        size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in range(len(doc_words)):
            if tuple(doc_words[start : start + size]) in ngrams:
                match_mask[start : start + size] = [True] * size
                matched_item_ids.add(item_id)
    return {
        "doc_id": doc_id,
        "n_words": len(doc_words),
        "n_hit": sum(match_mask),
        "spans": flags_to_spans(match_mask),
        "item_ids": sorted(map(str, matched_item_ids - {None})),
        "contaminated": any(match_mask) and 20 * sum(match_mask) >= len(doc_words),
    }


@pytest.fixture
def benchmark(spark):
    return create_test_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("most_hashes", [1000, 12], ids=["one scan", "two scans"])
def test_overlap_matches_brute_force(spark, benchmark, monkeypatch, most_hashes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_HASHES", most_hashes)
    result = compute_benchmark_overlap(
        create_test_df(spark, DOCUMENTS), benchmark
    ).orderBy("doc_id")
    assert collect_dicts(result) == [
        reference_overlap(*document) for document in max_text_by_id(DOCUMENTS).items()
    ]


def test_drops_only_documents_with_at_least_five_percent_overlap(spark, benchmark):
    documents = create_test_df(spark, DOCUMENTS)
    result = drop_contaminated(documents, benchmark)
    assert result.columns == documents.columns
    assert sorted(row.doc_id for row in result.collect()) == sorted(
        set(max_text_by_id(DOCUMENTS)) - {1, 3, 5, 6, 9004}
    )


def test_span_removal_preserves_remaining_text(spark, benchmark):
    documents = create_test_df(spark, DOCUMENTS)
    result = remove_benchmark_spans(documents, benchmark)
    assert result.columns == documents.columns
    texts = dict(collect_sorted_tuples(result.select("doc_id", "text")))
    assert texts[1] == f"{random_text(20, 2)} {random_text(5, 3)} "
    assert (texts[2], texts[5], texts[6], texts[9000]) == (
        " ".join(BENCHMARK_WORDS[:12]),
        "(then more; short",
        "",
        None,
    )


def test_empty_benchmark_yields_no_overlap(spark, benchmark):
    result = compute_benchmark_overlap(
        create_test_df(spark, [(1, "some words")]), benchmark.limit(0)
    )
    assert collect_sorted_tuples(result) == [(1, 2, 0, [], [], False)]
