"""Test text vectors against a reference implementation, and language predictions against held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np

from tests.llm.samples import create_test_df, edge_case_rows
from tests.support import collect_dicts, read_input_rows, collect_sorted_tuples
from tidystay.llm import language
from tidystay.llm.language import (
    identify_language,
    build_language_prototypes,
    encode_letters,
    text_vector,
)
from tidystay.llm.queries import document_languages

LABELLED_SCHEMA = "lang string, text string"


def test_text_vector_is_weighted_sum_of_bound_trigrams(monkeypatch):
    monkeypatch.setattr(language, "BUNDLING_STEP", 5)

    def encode_and_permute(letter, shift):
        bits = np.unpackbits(encode_letters(np.array([ord(letter)])).view(np.uint8))
        return np.roll(1 - 2 * bits.astype(int), 64 * shift)

    text = "Über 12 Brücken, a 東京! " + "again " * 300
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    trigram_counts = Counter(
        word[start : start + 3]
        for word in padded_words
        for start in range(len(word) - 2)
    )
    expected = sum(
        count.bit_length()
        * encode_and_permute(first, 2)
        * encode_and_permute(second, 1)
        * encode_and_permute(third, 0)
        for (first, second, third), count in trigram_counts.items()
    )
    assert text_vector(text).tolist() == expected.tolist()


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = {
        row["doc_id"]: row["lang"] for row in read_input_rows(medium_data, "documents")
    }
    result = collect_dicts(document_languages(spark, medium_data))
    assert len(result) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in result
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in result
                if row["held_out"]
            ]
        )
        > 0.98
    )


def test_handles_edge_case_rows_and_ties(spark):
    english = "the cat and the other cat"
    russian = "кошка и другая кошка"
    labelled = [
        ("en", english),
        ("twin", english),
        ("ru", russian),
        ("ru", None),
        (None, "other"),
        ("none", "123"),
    ]
    prototypes = build_language_prototypes(
        create_test_df(spark, labelled, LABELLED_SCHEMA)
    )
    rows = [(1, "THE OTHER"), (2, "the " + "кошка " * 5000), *edge_case_rows()]
    result = collect_dicts(identify_language(create_test_df(spark, rows), prototypes))
    assert len(result) == len(rows) and all(0 <= row["score"] <= 1 for row in result)
    predictions = {row["doc_id"]: row["lang_pred"] for row in result}
    assert (predictions[1], predictions[2]) == ("en", "ru")
    assert {predictions[doc_id] for doc_id in (9000, 9001, 9002, -(2**63))} == {"und"}
    assert {predictions[doc_id] for doc_id in (9003, 9004, 9005)} <= {"en", "ru"}


def test_prototype_sums_text_vectors_and_is_robust_to_repetitive_text(spark):
    english = ["the cat and the other cat"] * 10 + ["a" * 100_000]
    labelled = [*(("en", text) for text in english), ("fr", "le chat et un autre chat")]
    prototypes = build_language_prototypes(
        create_test_df(spark, labelled, LABELLED_SCHEMA)
    )
    assert (
        dict(collect_sorted_tuples(prototypes))["en"]
        == sum(map(text_vector, english)).tolist()
    )
    assert (
        identify_language(create_test_df(spark, [(1, "that other cat")]), prototypes)
        .first()
        .lang_pred
        == "en"
    )


def test_language_is_undetermined_without_prototypes(spark):
    prototypes = build_language_prototypes(create_test_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identify_language(create_test_df(spark, [(1, "words")]), prototypes)
    ) == [(1, "und", 0.0)]
