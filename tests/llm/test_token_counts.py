"""Test prefix token counts against encoding each prefix separately."""

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.samples import create_test_df, edge_case_rows
from tests.support import sort_rows, collect_sorted_tuples
from tidystay.llm import pieces
from tidystay.llm.pieces import PieceCache, read_tokenizer_definition
from tidystay.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    prefix_token_counts,
    truncate_to_tokens,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,!a1é東😀<|\x1c\x85\xa0　 ᠎«",
    " ",
    "'re",
    "'ll",
    "'s",
    "the",
    "aaaa",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=16
).map("".join)
SENTENCE = "They're  unbelievably\n\n naïve 😀, aren't they?<|endoftext|>Yes."


@pytest.fixture(scope="module")
def counter(tokenizer_dir):
    return PrefixCounter(
        read_tokenizer_definition(str(tokenizer_dir / "byte_bpe_50k.json"))
    )


def reference_max_prefix_length(text, max_tokens, encode):
    return max(
        length
        for length in range(len(text) + 1)
        if len(encode(text[:length])) <= max_tokens
    )


@settings(deadline=None, max_examples=600)
@given(TEXTS)
@example(SENTENCE)
@example("a" * 70 + "-" * 140 + "0" * 40 + "\n" * 9)
def test_prefix_counts_match_encoding_each_prefix(counter, encode, text):
    assert counter.counts(text) == [
        len(encode(text[:length])) for length in range(len(text) + 1)
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_piece_cache_matches_full_text_encoding(encode, texts):
    cache = PieceCache(lambda uncached: list(map(encode, uncached)))
    for _ in range(2):
        assert cache(pa.array([text.encode() for text in texts])).to_pylist() == list(
            map(encode, texts)
        )


def test_piece_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_BYTES", 1)
    cache_misses = []
    cache = PieceCache(
        lambda uncached: cache_misses.extend(uncached)
        or [[len(piece)] for piece in uncached]
    )
    assert [cache(pa.array([b"a bc bc"])).to_pylist() for _ in range(2)] == [
        [[1, 3, 3]]
    ] * 2
    assert cache_misses == ["a", " bc"] * 2


def test_counts_tokens_for_every_row(spark, encode):
    rows = [(1, "a b c"), (2, "a b c d"), *edge_case_rows()]
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n_tokens := len(encode(text)),
            n_tokens > 3,
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_tuples(
        count_tokens(create_test_df(spark, rows), limit=3).drop("chars_within_limit")
    ) == sort_rows(expected)


def test_truncation_keeps_longest_prefix_within_limit(spark, encode):
    documents_df = create_test_df(
        spark, [(1, SENTENCE), (2, None), (3, ""), (4, "Short")]
    )
    truncated_df = truncate_to_tokens(documents_df, limit=4)
    assert truncated_df.columns == documents_df.columns
    prefix = SENTENCE[: reference_max_prefix_length(SENTENCE, 4, encode)]
    assert collect_sorted_tuples(truncated_df.select("doc_id", "text")) == [
        (1, prefix),
        (2, None),
        (3, ""),
        (4, "Short"),
    ]


def test_precomputed_counts_support_any_token_limit(spark, encode):
    counts_df = create_test_df(spark, [(1, SENTENCE)]).select(
        prefix_token_counts("text").alias("counts")
    )
    prefix_lengths = counts_df.select(
        *(longest_prefix_within("counts", max_tokens) for max_tokens in range(20))
    ).first()
    assert list(prefix_lengths) == [
        reference_max_prefix_length(SENTENCE, max_tokens, encode)
        for max_tokens in range(20)
    ]


def test_rejects_non_byte_level_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_test_df(spark, []), 10, str(tokenizer_dir / "word_bpe_49k.json")
        )
