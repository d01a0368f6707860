"""Tokenizer loading, and a cache that tokenises each distinct piece of a corpus only once.

A byte-level BPE tokenizer pre-tokenises text with a fixed regex and never merges across those boundaries. Splitting at
a subset of them yields pieces that can be tokenised independently, and nearly all of those pieces are cache hits.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidystay.llm.tasks import chunk_by_size

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Bytes of text to split per batch, and the size above which a worker clears its piece cache.
STEP_BYTES = 4 * 2**20
CACHE_BYTES = 64 * 2**20
PIECES_PER_CALL = 4096

# Each batch appends an Arrow chunk to the cache. Above this count, the chunks are compacted into one.
CACHE_CHUNKS = 128

_LISTS = pa.list_(pa.int32())

# Whitespace as defined by the pre-tokenizer regex: Python's set, excluding the four ASCII separators.
WHITE_SPACE = frozenset(filter(str.isspace, map(chr, range(0x3001)))) - set(
    "\x1c\x1d\x1e\x1f"
)

# Bytes that determine split points: ASCII alphanumerics, punctuation, and the penultimate byte of multi-byte spaces.
_ALPHANUMERICS = (string.ascii_letters + string.digits).encode()
_STOPS = b".,;:!?"
_WIDE_SPACE_BYTES = bytes(
    space.encode()[-2] for space in WHITE_SPACE if not space.isascii()
)


def read_tokenizer_definition(tokenizer_file: str | None = None) -> str:
    """The content of a local tokenizer file: by default ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``."""
    if tokenizer_file is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    return Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding. Parallelism defaults to off, leaving cores for other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def is_plain_byte_level_bpe(definition: str) -> bool:
    """Check whether a tokenizer is plain byte-level BPE, so that tokenising piece by piece gives the same tokens."""
    spec = json.loads(definition)
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not spec.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(map(_is_added_token_unsplit, spec.get("added_tokens", [])))
    )


def _is_added_token_unsplit(added: dict) -> bool:
    is_context_sensitive = any(map(added.get, ("lstrip", "rstrip", "single_word")))
    return (
        not is_context_sensitive
        and not _safe_split_mask(added["content"].encode()).any()
    )


def _safe_split_mask(content: bytes) -> np.ndarray:
    """Return a mask of safe split points over all byte offsets, including the end offset.

    A split is safe where a whitespace run definitely starts, or where punctuation follows a letter or digit.
    """

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            content.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_space = match_bytes(string.whitespace.encode())
    may_end_space = is_space.copy()
    may_end_space[1:] |= match_bytes(_WIDE_SPACE_BYTES)[:-1]
    split_mask = np.zeros(len(content) + 1, bool)
    split_mask[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        match_bytes(_STOPS)[1:] & match_bytes(_ALPHANUMERICS)[:-1]
    )
    return split_mask


def iter_text_batches(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that group whole texts into batches of about ``STEP_BYTES``."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), STEP_BYTES)


class PieceCache:
    """Maps each text to the concatenated integer lists of its pieces, calling ``compute`` only on cache misses."""

    def __init__(self, compute: Callable[[list[str]], list[list[int]]]) -> None:
        self._compute = compute
        self._forget()

    def _forget(self) -> None:
        self._known = pa.table(
            {"piece": pa.array([], pa.large_binary()), "list": pa.array([], _LISTS)}
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return one list per text. Texts must be non-null UTF-8."""
        content = b"".join(texts.to_pylist())
        text_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy())]
        )
        split_mask = _safe_split_mask(content)
        split_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(split_mask)
        buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(content)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(piece_offsets) - 1, buffers
        ).dictionary_encode()
        results = self._look_up(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            results.offsets.take(np.searchsorted(piece_offsets, text_offsets)),
            results.values,
        )

    def _look_up(self, unique_pieces: pa.Array) -> pa.ListArray:
        """Return each piece's list. The hash table is built on ``unique_pieces``, which is far smaller than the cache."""
        match_indices = pc.index_in(self._known["piece"], unique_pieces)
        hit_indices = match_indices.drop_null().to_numpy()
        chunks = self._known["list"].filter(match_indices.is_valid()).chunks
        miss_indices = np.delete(np.arange(len(unique_pieces)), hit_indices)
        chunks.append(self._learn(unique_pieces.take(miss_indices)))
        positions = np.empty(len(unique_pieces), np.int64)
        positions[np.concatenate([hit_indices, miss_indices])] = np.arange(
            len(unique_pieces)
        )
        return pa.concat_arrays(chunks).take(positions)

    def _learn(self, new: pa.Array) -> pa.ListArray:
        """Compute and cache the lists for new pieces, appending a separate chunk to avoid copying existing entries."""
        chunks = [pa.array([], _LISTS)]
        for start in range(0, len(new), PIECES_PER_CALL):
            batch = new.slice(start, PIECES_PER_CALL).to_numpy(zero_copy_only=False)
            chunks.append(
                pa.array(
                    self._compute([piece.decode(errors="replace") for piece in batch]),
                    _LISTS,
                )
            )
        results = pa.concat_arrays(chunks)
        self._known = pa.concat_tables(
            [self._known, pa.table({"piece": new, "list": results})]
        )
        if self._known.nbytes > CACHE_BYTES:
            self._forget()
        elif self._known["piece"].num_chunks > CACHE_CHUNKS:
            self._known = self._known.combine_chunks()
        return results
