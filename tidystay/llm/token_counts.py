"""Exact token counts for every prefix of a text, computed in one pass without re-encoding each prefix.

Splitting a BPE encoding at a token boundary yields the encodings of the two substrings. A prefix is therefore encoded
as a shorter prefix plus one final token, and exactly one of the tokens ending at that position is valid: the one that
does not merge with the last token of the shorter prefix. Dynamic programming finds it for each prefix in turn.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from operator import sub

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.text import ColumnOrName
from tidystay.llm.pieces import (
    WHITE_SPACE,
    PieceCache,
    iter_text_batches,
    load_tokenizer,
    read_tokenizer_definition,
    is_plain_byte_level_bpe,
)
from tidystay.llm.tasks import kept_by_worker, make_batch_udf
from tidystay.llm.words import as_bytes

PAIR_CACHE_SIZE = 2**18

# The pre-tokenizer pattern matches these as one piece only when they are complete.
_LONG_CONTRACTIONS = frozenset({"'re", "'ve", "'ll"})


def count_tokens(
    documents: DataFrame, limit: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and ``chars_within_limit`` for every row.

    ``chars_within_limit`` is the length of the longest prefix that encodes to at most ``limit`` tokens on its own.
    The tokenizer must be byte-level BPE. No special tokens are added; each one already in a text counts as one token.

    Null and empty texts have zero bytes and tokens, and long texts are not truncated. Ids are passed through, so rows
    with null or duplicate ids each get a result. Empty input returns an empty DataFrame. No shuffle is required.
    """
    stats_df = documents.select(
        "doc_id", "text", _compute_token_stats(limit, tokenizer_file).alias("counts")
    )
    return stats_df.select(
        "doc_id",
        F.length(as_bytes("text")).cast("long").alias("n_bytes"),
        "counts.n_tokens",
        (F.col("counts.n_tokens") > limit).alias("over_limit"),
        "counts.chars_within_limit",
    )


def truncate_to_tokens(
    documents: DataFrame, limit: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Truncate ``text`` to its longest prefix of at most ``limit`` tokens, preserving all rows, columns and nulls."""
    return documents.withColumn(
        "text",
        F.left(
            "text", _compute_token_stats(limit, tokenizer_file)["chars_within_limit"]
        ),
    )


def prefix_token_counts(
    text: ColumnOrName, tokenizer_file: str | None = None
) -> Column:
    """Return an array whose element n (zero-based) is the token count of the first n characters.

    Null is treated as empty. Store the result to query any token budget later with ``longest_prefix_within``,
    without a tokenizer.
    """
    iter_counts = partial(
        _iter_prefix_counts, _read_validated_definition(tokenizer_file)
    )
    return make_batch_udf(
        lambda texts: pa.array(list(iter_counts(texts)), pa.list_(pa.int32())),
        "array<int>",
    )(as_bytes(text))


def longest_prefix_within(counts: ColumnOrName, budget: Column | int) -> Column:
    """Return the character length of the longest prefix within a token budget.

    Counts are not monotonic: adding a character can reduce the number of tokens.
    """
    within_budget = F.transform(counts, lambda count: count <= budget)
    return (
        F.size(counts) - F.nullifzero(F.array_position(F.reverse(within_budget), True))
    ).cast("int")


def _read_validated_definition(tokenizer_file: str | None) -> str:
    definition = read_tokenizer_definition(tokenizer_file)
    if not is_plain_byte_level_bpe(definition):
        raise ValueError("counts by prefix need a plain byte-level BPE tokenizer")
    return definition


def _compute_token_stats(limit: int, tokenizer_file: str | None) -> Column:
    if limit < 0:
        raise ValueError("the limit cannot be negative")
    definition = _read_validated_definition(tokenizer_file)

    def compute_batch_stats(texts: pa.Array) -> pa.Array:
        stats = [
            (counts[-1], np.flatnonzero(counts <= limit)[-1])
            for counts in _iter_prefix_counts(definition, texts)
        ]
        return pa.array(
            stats, pa.struct({"n_tokens": pa.int64(), "chars_within_limit": pa.int32()})
        )

    return make_batch_udf(compute_batch_stats, "n_tokens long, chars_within_limit int")(
        as_bytes("text")
    )


def _iter_prefix_counts(definition: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield each text's prefix token counts, as the cumulative sum of the per-character deltas of its pieces."""
    delta_cache = _build_count_delta_cache(definition)
    for batch_slice in iter_text_batches(texts):
        for deltas in delta_cache(texts[batch_slice]):
            counts = np.zeros(len(deltas) + 1, np.int32)
            np.cumsum(deltas.values.to_numpy(), out=counts[1:])
            yield counts


@kept_by_worker
def _build_count_delta_cache(definition: str) -> PieceCache:
    counter = PrefixCounter(definition)
    return PieceCache(
        lambda pieces: [
            list(map(sub, counts[1:], counts)) for counts in map(counter.counts, pieces)
        ]
    )


class PrefixCounter:
    """Computes prefix token counts for a byte-level BPE tokenizer using dynamic programming."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        pre_tokenizer = load_tokenizer(definition).pre_tokenizer
        added_tokens = sorted(
            (token["content"] for token in spec.get("added_tokens", [])),
            key=len,
            reverse=True,
        )
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        self._split = pre_tokenizer.pre_tokenize_str
        self._may_follow = lru_cache(PAIR_CACHE_SIZE)(self._fits_after)

        pairs = (
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in spec["model"]["merges"]
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._origins = {symbol: (-1, "", "") for symbol in pre_tokenizer.alphabet()}
        for (left, right), rank in self._ranks.items():
            if (
                left in self._origins
                and right in self._origins
                and self._stay_apart(left, right, rank)
            ):
                self._origins[left + right] = rank, left, right

    def counts(self, text: str) -> list[int]:
        """Return a list whose element n is the token count of the first n characters."""
        counts, start = [0], 0
        for match in self._added.finditer(text):
            base_count = counts[-1]
            counts += [
                base_count + count
                for count in self.counts(text[start : match.end() - 1])[1:]
            ]
            counts.append(counts[match.start()] + 1)
            start = match.end()
        return counts + self._ordinary_counts(text[start:], counts[-1])

    def _ordinary_counts(self, text: str, base_count: int) -> list[int]:
        """Return the token count after each character of a text without added tokens, offset by ``base_count``.

        A prefix is pre-tokenised like the full text, with two exceptions: trailing whitespace stays in one piece,
        and an incomplete contraction splits into two tokens.
        """
        counts = []
        prev_word = ""
        prev_base_count = base_count
        for word, (start, end) in self._split(text):
            counts_by_byte = self._word_counts(word, base_count)
            if len(word) == end - start:
                counts += counts_by_byte[1:]
            else:
                counts += [
                    counts_by_byte[size]
                    for size in accumulate(
                        len(char.encode()) for char in text[start:end]
                    )
                ]
            if start and text[start] in WHITE_SPACE and text[start - 1] in WHITE_SPACE:
                counts[start] = self._word_counts(
                    prev_word + word[: len(text[start].encode())], prev_base_count
                )[-1]
            elif word in _LONG_CONTRACTIONS:
                counts[start + 1] = base_count + 2
            prev_word = word
            prev_base_count = base_count
            base_count = counts_by_byte[-1]
        return counts

    def _word_counts(self, word: str, base_count: int) -> list[int]:
        """Return ``base_count`` plus the token count of each prefix of ``word``, which has one symbol per byte."""
        last_tokens = [""]
        counts = [base_count]
        start = 0
        is_valid_pair = self._may_follow
        for end in range(1, len(word) + 1):
            # In the common case, the last token is simply extended by one byte.
            if not is_valid_pair(last_tokens[start], token := word[start:end]):
                start = end - 1
                while not is_valid_pair(last_tokens[start], token := word[start:end]):
                    start -= 1
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def _fits_after(self, left: str, token: str) -> bool:
        return token in self._origins and (
            not left or self._stay_apart(left, token, math.inf)
        )

    def _stay_apart(self, left: str, right: str, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the boundary while the two tokens are built.

        Their merges are undone in reverse order. When two merges have equal rank, BPE applies the left one first.
        """
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origins[left],
                self._origins[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False
