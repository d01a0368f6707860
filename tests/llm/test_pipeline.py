"""Test that each pipeline stage drops the injected documents it targets and keeps clean documents."""

import zlib
from collections import Counter

import numpy as np

import corpus_pipeline
from tests.llm.samples import create_test_df, edge_case_rows, write_tables
from tests.support import collect_dicts, read_input_rows
from tidystay.llm.corpus import read_table
from tidystay.llm.token_files import read_token_files
from tidystay.sources.scratch import materialize


def test_each_stage_produces_expected_output(spark, medium_data, encode):
    high_quality_ids = {
        row["doc_id"]
        for row in read_input_rows(medium_data, "labels")
        if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_input_rows(medium_data, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    # Reverse the word order so the texts still pass the quality filter but no longer overlap the benchmark.
    reversed_texts = [
        "\n".join(" ".join(line.split()[-2::-1]) + "." for line in text.splitlines())
        for text in texts
    ]
    clean = [text for text in reversed_texts if 1500 < len(text) < 2500][:12]
    item_text = max(
        (row["text"] for row in read_input_rows(medium_data, "benchmark")), key=len
    )
    # Synthetic bad documents: spam, an exact duplicate, a near duplicate, and a text that quotes the benchmark.
    injected = {
        100: "BUY!! NOW!! " * 80,
        101: clean[0],
        102: f"{clean[1]} One more.",
        103: f"{clean.pop()}\n{item_text}",
    }
    rows = [
        (doc_id, text, f"source {doc_id % 2}")
        for doc_id, text in [*enumerate(clean), *injected.items()]
    ]
    rows += [(doc_id, text, None) for doc_id, text in edge_case_rows()]

    docs = create_test_df(spark, rows, "doc_id long, text string, source string")
    input_columns, stage_outputs = docs.columns, []
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, medium_data))
        stage_outputs.append(collect_dicts(docs))

    *filter_outputs, mixed_rows, packed_rows = stage_outputs
    for result, expected_remaining_ids in zip(
        filter_outputs, [{101, 102, 103}, {103}, set()], strict=True
    ):
        ids = {row["doc_id"] for row in result}
        assert ids & set(injected) == expected_remaining_ids and ids >= set(
            range(len(clean))
        )
    assert 1 < max(Counter(row["doc_id"] for row in mixed_rows).values()) <= 3
    expected = [
        (row["doc_id"], zlib.crc32(np.array([*encode(row["text"]), 2], "<u4")))
        for row in mixed_rows
    ]
    rows_in_file_order = sorted(packed_rows, key=lambda row: row["start"])
    assert [(row["doc_id"], row["ids_crc32"]) for row in rows_in_file_order] == sorted(
        expected
    )


def test_empty_input_writes_empty_corpus(spark, small_data, tmp_path, out):
    table_names = ("documents", "benchmark", "labels")
    data_dir = write_tables(
        tmp_path,
        **{name: read_table(spark, small_data, name).limit(0) for name in table_names},
    )
    assert (
        corpus_pipeline.run(spark, data_dir, out).collect()
        == read_token_files(spark, out).collect()
        == []
    )
