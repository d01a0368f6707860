"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by permuting its letter vectors by
position and multiplying them element-wise (binding). A text vector is the sum of its trigram vectors (bundling),
weighted by log frequency so that a heavily repeated word cannot dominate. A language prototype is the sum of its text
vectors. Letter vectors are bit-packed, with a set bit representing -1, so binding is an XOR.
"""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidystay.llm.tasks import make_document_udf, chunk_by_size, mix_uint64
from tidystay.llm.words import as_bytes
from tidystay.shipping import ship_library

UNDETERMINED = "und"
DIMENSIONS = 4096

# Prototypes are sent to every task, so reject label sets larger than any realistic list of languages.
MAX_LANGUAGES = 2000

# Chunk sizes: bytes of text when counting trigrams, and number of trigrams when bundling.
COUNTING_STEP = 2**20
BUNDLING_STEP = 1024

_GRAM = 3
_LETTER_BITS = 21
_WORDS = DIMENSIONS // 64
_GAP = ord(" ")


def build_language_prototypes(labelled: DataFrame) -> DataFrame:
    """Return each ``lang`` with its ``prototype``, the sum of its text vectors. Save the result as a table for reuse.

    Texts are pre-aggregated per partition, so even a heavily skewed language shuffles only one vector per task. Rows
    with a null ``lang`` or no letters are ignored, duplicate rows count each time, and empty input returns no rows.
    """
    ship_library(labelled.sparkSession)
    texts = labelled.select(
        F.col("lang").cast("string"), as_bytes("text").alias("text")
    ).filter("lang IS NOT NULL")
    partial_sums = texts.mapInArrow(
        _sum_vectors_by_language, "lang string, vector array<long>"
    )
    elements = partial_sums.select(
        "lang", F.posexplode("vector").alias("dimension", "value")
    )
    sums = elements.groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
    prototype = F.sort_array(F.collect_list(F.struct("dimension", "value")))["value"]
    return sums.groupBy("lang").agg(prototype.alias("prototype"))


def identify_language(documents: DataFrame, prototypes: DataFrame) -> DataFrame:
    """Predict each document's language from the nearest prototype, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the cosine similarity, clipped to [0, 1]. Predictions depend only on the text, which is not truncated.
    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no letters,
    or if there are no prototypes. Ids are passed through, so rows with null or duplicate ids are all scored. Empty
    input returns no rows. Documents are not shuffled.
    """
    predict = make_document_udf(
        _LanguageProfiles.of(prototypes).nearest, "lang_pred string, score double"
    )
    return documents.select(
        "doc_id", predict(as_bytes("text")).alias("nearest")
    ).select("doc_id", "nearest.*")


@dataclass(frozen=True)
class _LanguageProfiles:
    """Sorted language labels and their L2-normalised prototypes."""

    languages: list[str]
    directions: np.ndarray

    @classmethod
    def of(cls, prototypes: DataFrame) -> _LanguageProfiles:
        rows = sorted(prototypes.select("lang", "prototype").take(MAX_LANGUAGES + 1))
        if len(rows) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        vectors = np.array([row.prototype for row in rows], np.float64).reshape(
            len(rows), DIMENSIONS
        )
        return cls(
            [row.lang for row in rows],
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
        )

    def nearest(self, content: bytes) -> tuple[str, float]:
        text = content.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = text_vector(text).astype(np.float64)
        similarities = (self.directions * vector).sum(axis=1) / np.linalg.norm(vector)
        return self.languages[similarities.argmax()], min(
            max(float(similarities.max()), 0.0), 1.0
        )


def text_vector(text: str) -> np.ndarray:
    """Encode a text as the weighted sum of its trigram vectors."""
    return _sum_trigram_vectors(*_weighted_trigrams(text))


def _weighted_trigrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct trigrams and the bit lengths of their counts. Words are lowercased and padded with spaces."""
    symbols = _symbols()[np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")].astype(
        np.uint64
    )
    codes = (
        symbols[:-2] << 2 * _LETTER_BITS | symbols[1:-1] << _LETTER_BITS | symbols[2:]
    )
    trigrams, counts = np.unique(codes[symbols[1:-1] != _GAP], return_counts=True)
    return trigrams, np.frexp(counts)[1]


def encode_letters(letters: np.ndarray) -> np.ndarray:
    """Return each letter's vector packed into 64-bit words. Vectors are hashed from code points, so any script works."""
    return mix_uint64(
        mix_uint64(letters.astype(np.uint64))[:, None]
        + np.arange(_WORDS, dtype=np.uint64)
    )


def _sum_trigram_vectors(trigrams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted sum of trigram vectors, rotating each letter vector one 64-bit word per following letter."""
    by_position = [
        trigrams >> pos * _LETTER_BITS & (2**_LETTER_BITS - 1) for pos in range(_GRAM)
    ]
    alphabet = np.union1d(by_position[1], np.uint64(_GAP))
    unrotated = encode_letters(alphabet)
    rotated = [np.roll(unrotated, pos, axis=1) for pos in range(_GRAM)]
    vector = np.full(DIMENSIONS, weights.sum(), np.int64)
    for start in range(0, len(trigrams), BUNDLING_STEP):
        chunk = slice(start, start + BUNDLING_STEP)
        letter_vectors = (
            rotated[pos][np.searchsorted(alphabet, by_position[pos][chunk])]
            for pos in range(_GRAM)
        )
        bits = np.unpackbits(
            reduce(np.bitwise_xor, letter_vectors).view(np.uint8), axis=1
        )
        downcast_weights = weights[chunk].astype(
            np.min_scalar_type(weights[chunk].sum())
        )
        vector -= 2 * np.einsum("i,ij->j", downcast_weights, bits).astype(np.int64)
    return vector


@cache
def _symbols() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and combining marks and maps the rest to a space."""
    chars = map(chr, range(sys.maxunicode + 1))
    symbols = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else _GAP
        for char in chars
    )
    return np.fromiter(symbols, np.uint32)


def _sum_vectors_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's text vectors by language.

    Bundling is linear, so weights are aggregated first and each distinct trigram is encoded once per chunk of texts.
    """
    sums: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(DIMENSIONS, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_by_size(
                pc.binary_length(texts).to_numpy(), COUNTING_STEP
            ):
                trigrams_per_text = (
                    _weighted_trigrams(text.decode(errors="replace"))
                    for text in texts[chunk].to_pylist()
                )
                trigrams, weights = map(
                    np.concatenate, zip(*trigrams_per_text, strict=True)
                )
                distinct, inverse_indices = np.unique(trigrams, return_inverse=True)
                sums[lang] += _sum_trigram_vectors(
                    distinct, np.bincount(inverse_indices, weights).astype(np.int64)
                )
    for lang, vector in sums.items():
        if vector.any():
            yield pa.record_batch({"lang": [lang], "vector": [vector]})
