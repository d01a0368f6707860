"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tidystay.llm import embedding_duplicates, near_duplicates
from tidystay.llm.tiles import with_tiles


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def encode(tokenizer_dir):
    """Return a reference encoder that maps a whole text to token ids using ``tokenizers`` directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def tiled_rows(monkeypatch) -> list[int]:
    """Record the output row count of each ``with_tiles`` call during the test."""
    row_counts = []

    def with_tiles_spy(*args):
        tiled_df = with_tiles(*args)
        row_counts.append(tiled_df.count())
        return tiled_df

    for module in (embedding_duplicates, near_duplicates):
        monkeypatch.setattr(module, "with_tiles", with_tiles_spy)
    return row_counts
