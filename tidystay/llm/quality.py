"""Document quality classifier: a factorisation machine over hashed words, text statistics and metadata."""

from __future__ import annotations

import string
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.llm.corpus import deduplicate_by_key
from tidystay.llm.factorisation import FactorisationMachine, Features
from tidystay.llm.tasks import make_document_udf
from tidystay.llm.words import as_bytes
from tidystay.sources.literals import create_literal_df

# Default metadata, as SQL expressions: the log2 length bucket and whether the text is pure ASCII. Each distinct value
# is hashed to a feature. The defaults only need the text column; callers may reference other columns.
METADATA_EXPRESSIONS = (
    "floor(log2(1 + length(coalesce(text, ''))))",
    "length(text) <=> octet_length(text)",
)

NUM_WORD_FEATURES = 2**16
NUM_METADATA_FEATURES = 2**10

# Each statistic is in [0, 1] and is piecewise-linear encoded over several bins, so its effect can be non-linear.
NUM_STATISTICS = 12
BINS_PER_STATISTIC = 8

_STATISTICS_OFFSET = NUM_WORD_FEATURES + NUM_METADATA_FEATURES
NUM_FEATURES = _STATISTICS_OFFSET + NUM_STATISTICS * BINS_PER_STATISTIC

# Character classes used for frequency statistics: uppercase, digits, whitespace, prose punctuation, other punctuation.
_PROSE_PUNCTUATION = ".,;:?'\"()-"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PROSE_PUNCTUATION,
    set(string.punctuation) - set(_PROSE_PUNCTUATION),
)
_CHARACTER_CLASS_MASKS = np.array(
    [
        [chr(byte) in char_class for byte in range(256)]
        for char_class in _CHARACTER_CLASSES
    ],
    np.float64,
)

_MODEL_SCHEMA = (
    "metadata array<string>, bias double, weights array<float>, factors array<float>"
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier and the metadata expressions it was trained with."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is high quality. Null text is scored as empty."""
        machine = self.machine
        probability_udf = make_document_udf(
            lambda text, facts: machine.chance(*features_of(text, facts)), "double"
        )
        return probability_udf(as_bytes("text"), _metadata_features(self.metadata))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new Parquet folder."""
        row = (
            list(self.metadata),
            self.machine.bias,
            self.machine.weights,
            self.machine.factors.ravel(),
        )
        create_literal_df(spark, [row], _MODEL_SCHEMA).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityModel:
        """Load a model written by ``save``."""
        metadata, bias, weights, factors = (
            spark.read.schema(_MODEL_SCHEMA).parquet(folder).first()
        )
        factor_matrix = np.array(factors, np.float32).reshape(len(weights), -1)
        return cls(
            FactorisationMachine(bias, np.array(weights, np.float32), factor_matrix),
            metadata,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    metadata: Sequence[str] = METADATA_EXPRESSIONS,
) -> QualityModel:
    """Train a quality classifier on ``labels`` (``doc_id`` and ``quality``, where 1 is good and 0 is bad).

    Samples at most ``max_rows`` labelled documents by id hash. Features are extracted on the executors and collected
    to the driver; each document has at most ``NUM_FEATURES`` features, regardless of its length.

    Null labels, null ids and labels without a matching document are ignored. Duplicate ids resolve to the minimum
    label and the maximum text. With no training data, every score is 0.5.
    """
    binary_labels = (
        labels.groupBy("doc_id")
        .agg((F.min(F.col("quality").cast("int")) > 0).alias("is_good"))
        .dropna()
    )
    matched_labels = binary_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )

    with_metadata = documents.select(
        "doc_id", "text", _metadata_features(metadata).alias("facts")
    )
    features_udf = make_document_udf(
        features_of, "features array<int>, values array<float>"
    )
    training_df = deduplicate_by_key(with_metadata).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    training_df = training_df.select(
        "doc_id", "is_good", features_udf(as_bytes("text"), "facts").alias("row")
    )
    sample = (
        training_df.select("doc_id", "is_good", "row.*").toArrow().sort_by("doc_id")
    )

    pairs = zip(sample["features"], sample["values"], strict=True)
    rows = [
        (features.values.to_numpy(), values.values.to_numpy())
        for features, values in pairs
    ]
    return QualityModel(
        FactorisationMachine.fit(rows, sample["is_good"].to_pylist(), NUM_FEATURES),
        metadata,
    )


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and the quality ``score`` for every row.

    Null and empty texts get the same score, and long texts are not truncated. Ids are passed through, so rows with
    null or duplicate ids are scored too. Empty input gives empty output. Requires no shuffle.
    """
    return documents.select("doc_id", model.score().alias("score"))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Filter to rows whose quality score is at least ``min_score``, preserving all columns."""
    return documents.filter(model.score() >= min_score)


def _metadata_features(metadata: Sequence[str]) -> Column:
    hashes = (
        F.xxhash64(F.lit(expression), F.expr(expression).cast("string"))
        for expression in metadata
    )
    return F.array(
        *(
            NUM_WORD_FEATURES + F.pmod(value, F.lit(NUM_METADATA_FEATURES))
            for value in hashes
        )
    ).cast("array<int>")


def features_of(text: bytes, facts: list[int]) -> Features:
    """Build a sparse feature vector from hashed words, metadata feature indices (``facts``) and text statistics.

    The word features are L2-normalised.
    """
    word_hashes = np.fromiter(map(zlib.crc32, text.lower().split()), np.uint32)
    word_features, counts = np.unique(
        word_hashes % NUM_WORD_FEATURES, return_counts=True
    )
    bin_values = np.clip(
        np.sqrt(_compute_text_statistics(text, word_hashes, counts))[:, None]
        * BINS_PER_STATISTIC
        - np.arange(BINS_PER_STATISTIC),
        0,
        1,
    ).ravel()
    active_bins = np.flatnonzero(bin_values)
    features = np.concatenate(
        [word_features, np.array(facts, np.int64), _STATISTICS_OFFSET + active_bins]
    )
    values = np.concatenate(
        [
            np.sqrt(counts / max(len(word_hashes), 1)),
            np.ones(len(facts)),
            bin_values[active_bins],
        ]
    )
    return features.astype(np.int32), values.astype(np.float32)


def _compute_text_statistics(
    text: bytes, word_hashes: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Compute character class frequencies, word density and repetition ratios, and line-level statistics."""
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_bytes = max(len(text), 1)
    n_words = max(len(word_hashes), 1)
    n_lines = max(len(lines), 1)
    return [
        *_CHARACTER_CLASS_MASKS
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
        len(word_hashes) / n_bytes,
        (len(word_hashes) - len(counts)) / n_words,
        (counts.max(initial=1) - 1) / n_words,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / n_words,
        len(lines) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(not line.endswith((b".", b"?", b"!", b'"')) for line in lines) / n_lines,
    ]
