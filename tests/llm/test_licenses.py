"""Test the license scan's filtered join against a brute-force comparison of every block with every template."""

import random
import re

import pytest

from tests.llm.samples import (
    max_text_by_id,
    create_test_df,
    edge_case_rows,
    random_text,
    words,
    write_tables,
)
from tests.support import collect_dicts, collect_sorted_tuples
from tidystay.llm import licenses
from tidystay.llm.licenses import scan_licenses
from tidystay.llm.queries import document_licenses
from tidystay.sources.literals import create_literal_df

TEMPLATE_SCHEMA = "label string, text string, is_phrase boolean"


def split(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def reference_license_matches(doc_id, text, templates, threshold_tenths):
    doc_words, matches = split(text), []
    stride = max(len(split(template_text)) for _, template_text, _ in templates)
    for label, template_text, is_phrase in templates:
        template_words = split(template_text)
        if is_phrase:
            offsets = (
                i
                for i in range(len(doc_words))
                if doc_words[i : i + len(template_words)] == template_words
            )
            matches += [(start, label, True, 1.0) for start in offsets]
            continue
        for start in range(0, len(doc_words), stride):
            overlap = len(
                set(template_words) & set(doc_words[start : start + 2 * stride])
            )
            if 10 * overlap >= threshold_tenths * len(set(template_words)):
                matches.append(
                    (start, label, False, overlap / len(set(template_words)))
                )
    fields = ("start", "label", "is_phrase", "containment")
    match_dicts = [dict(zip(fields, match, strict=True)) for match in sorted(matches)]
    return {"doc_id": doc_id, "n_words": len(doc_words), "matches": match_dicts}


@pytest.mark.parametrize("tenths", [5, 7])
def test_filtered_join_matches_brute_force(spark, tenths):
    rng = random.Random(tenths)
    vocabulary = words(30, 1)

    def sample_text(count):
        return " ".join(rng.choices(vocabulary, range(30, 0, -1), k=count))

    templates = [(f"notice {size}", sample_text(size), False) for size in range(1, 14)]
    templates += [
        ("pair", sample_text(2), True),
        ("twice", f"{vocabulary[0]} {vocabulary[0]}", True),
    ]
    edge_case_templates = [
        templates[5],
        (*templates[6][:2], None),
        (None, sample_text(2), True),
        ("empty", None, False),
    ]
    rows = [
        *((doc_id, sample_text(doc_id)) for doc_id in range(120)),
        *edge_case_rows(),
    ]
    templates_df = create_literal_df(
        spark, templates + edge_case_templates, TEMPLATE_SCHEMA
    )
    result = scan_licenses(
        create_test_df(spark, rows), templates_df, tenths / 10
    ).orderBy("doc_id")
    assert collect_dicts(result) == [
        reference_license_matches(*document, templates, tenths)
        for document in max_text_by_id(rows).items()
    ]


def test_counts_license_names_and_adds_labels_from_notices(spark, tmp_path):
    texts = [
        f"MIT License. {random_text(40, 1)} the GNU General\nPublic License, or the mit-license",
        "Licensed under CC BY-NC 4.0.",
        "Permission is hereby granted, free of charge, to\n * anybody or any person getting a copy of this software",
        "A license from MIT, by CC.",
        None,
    ]
    data_dir = write_tables(tmp_path, documents=create_test_df(spark, enumerate(texts)))
    assert collect_sorted_tuples(document_licenses(spark, data_dir)) == [
        (0, 51, 3, 0, 49, "gpl,mit", "gpl,mit", 1.0),
        (1, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1.0),
        (2, 18, 0, None, None, "", "mit", 14 / 15),
        (3, 6, 0, None, None, "", "", 0.0),
        (4, 0, 0, None, None, "", "", 0.0),
    ]


def test_empty_template_table_matches_nothing_and_oversized_template_raises(spark):
    documents = create_test_df(spark, [(1, "MIT License")])
    assert collect_sorted_tuples(
        scan_licenses(documents, create_literal_df(spark, [], TEMPLATE_SCHEMA))
    ) == [(1, 2, [])]
    with pytest.raises(ValueError, match="words each"):
        scan_licenses(
            documents,
            create_literal_df(
                spark, [("long", random_text(501, 1), False)], TEMPLATE_SCHEMA
            ),
        )


def test_generates_blocks_only_around_join_key_words(spark, monkeypatch):
    original_blocks, block_dfs = licenses._blocks, []

    def blocks_spy(*args):
        block_dfs.append(original_blocks(*args))
        return block_dfs[-1]

    monkeypatch.setattr(licenses, "_blocks", blocks_spy)
    rows = [
        (1, random_text(500, 1)),
        (2, f"{random_text(101, 2)} MIT License {random_text(100, 3)} license"),
        (3, None),
    ]
    templates = create_literal_df(
        spark, [("mit", "mit license", True)], TEMPLATE_SCHEMA
    )
    result = scan_licenses(create_test_df(spark, rows), templates)
    assert collect_sorted_tuples(
        result.select("doc_id", "n_words", "matches.start")
    ) == [(1, 500, []), (2, 204, [101]), (3, 0, [])]
    assert collect_sorted_tuples(block_dfs[0].select("doc_id", "block_start")) == [
        (1, 0),
        (2, 0),
        (2, 100),
        (2, 98),
        (3, 0),
    ]
