"""Test that token IDs round-trip through token files unchanged."""

import json
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import create_test_df, edge_case_rows, random_text
from tidystay.llm import pfor
from tidystay.llm.token_files import (
    MANIFEST,
    TokenFile,
    read_token_files,
    write_token_files,
)


def read_token_ids(spark, folder):
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )[:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None)
@given(
    st.integers(1, 700),
    st.integers(0, 32),
    st.floats(0, 0.3),
    st.integers(0, 2**32 - 1),
)
def test_pfor_round_trips_arbitrary_values(count, bit_width, outlier_fraction, seed):
    rng = np.random.default_rng(seed)
    inliers = (seed + rng.integers(0, 2**bit_width, count)) % 2**32
    values = np.where(
        rng.random(count) < outlier_fraction, rng.integers(0, 2**32, count), inliers
    )
    packed, block_sizes = pfor.pack(values)
    assert (
        pfor.unpack(packed, np.cumsum(block_sizes) - block_sizes)[:count].tolist()
        == values.tolist()
    )


def test_pfor_stores_outlier_as_exception_without_increasing_bit_width():
    values = np.array([1000, 1001] * 64)
    values[4] = 1000 + 2 * 0x1234
    packed, _ = pfor.pack(values)
    assert packed == (1000).to_bytes(4, "little") + bytes(
        [1, 1, 2]
    ) + b"\xaa" * 16 + bytes([4, 0x34, 0x12])


def test_rows_with_non_null_id_round_trip_in_order(spark, tmp_path, encode):
    rows = [
        *((i, random_text(i, i)) for i in range(50)),
        (50, "a  <|endoftext|> b"),
        *edge_case_rows(),
    ]
    output_dir = str(tmp_path / "with space & 100%")
    write_token_files(create_test_df(spark, rows), output_dir, end_id=2, file_count=4)
    documents = read_token_ids(spark, output_dir)
    expected = sorted(
        (doc_id, [*encode(text), 2]) for doc_id, text in rows if doc_id is not None
    )
    assert sorted(documents) == expected
    assert [doc_id for doc_id, _ in documents] == [doc_id for doc_id, _ in expected]


def test_reads_ranges_by_index_and_ignores_files_not_in_manifest(spark, out, encode):
    write_token_files(
        create_test_df(spark, [(1, random_text(500, 1))]), out, end_id=2**32 - 1
    )
    ids = [*encode(random_text(500, 1)), 2**32 - 1]
    (manifest_entry,) = json.loads(Path(out, MANIFEST).read_text())["files"]
    content = Path(out, manifest_entry["name"]).read_bytes()
    token_file = TokenFile(pa.BufferReader(content))
    for start, stop in [(0, 1), (127, 129), (128, 256), (256, 256), (300, len(ids))]:
        assert token_file.ids(start, stop).tolist() == ids[start:stop]

    # Simulate a truncated file left by a task attempt on a lost executor.
    Path(out, "tokens-000000-lost.pfor").write_bytes(content[:100])
    assert read_token_ids(spark, out) == [(1, ids)]
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:100]))
    with pytest.raises(FileExistsError):
        write_token_files(create_test_df(spark, []), out, end_id=2)


def test_non_byte_level_tokenizer_encodes_full_texts(spark, out, tokenizer_dir):
    path = str(tokenizer_dir / "word_bpe_49k.json")
    text = "It's  SOME text, 12."
    write_token_files(
        create_test_df(spark, [(1, text), (2, None)]),
        out,
        end_id=7,
        tokenizer_file=path,
    )
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert read_token_ids(spark, out) == [(1, [*ids, 7]), (2, [7])]
