"""Helpers for building small synthetic test corpora from random letters."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Sequence
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.sources.literals import create_literal_df

# Column names the operators use internally, added to test inputs to catch name collisions.
CLASHING_NAMES = (
    "block bucket budget copies count counts data digest draw hash kept label load n_words part row score side size "
    "source_key spans start target threshold tile vector weight window words"
).split()


def words(count: int, seed: int) -> list[str]:
    """Generate random words, nearly all distinct."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def random_text(count: int, seed: int) -> str:
    """Generate a line of space-separated random words."""
    return " ".join(words(count, seed))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows every operator must handle: null, empty, blank, short, non-ASCII, long and duplicate."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "ÉCOLE école İ ǅ 東京　都 😀\x00 a b \x1c!"),
        (9005, random_text(60_000, seed=9005)),
        (9006, random_text(90, seed=9006)),
        (9006, random_text(90, seed=9006)),
        (9007, "a lesser text"),
        (9007, "the greater text"),
        (9007, None),
        (None, random_text(90, seed=9008)),
        (None, None),
        (-(2**63), "12345 !!!"),
    ]


def max_text_by_id(rows: Iterable[tuple[int | None, str | None]]) -> dict[int, str]:
    """Return the lexicographically largest text for each non-null id, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def create_test_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each name in ``CLASHING_NAMES``."""
    extra_columns = (F.lit("extra").alias(name) for name in CLASHING_NAMES)
    return (
        create_literal_df(spark, rows, schema)
        .repartition(3)
        .select("*", *extra_columns)
    )


def write_tables(data_dir: Path, **tables: DataFrame) -> str:
    """Write each table to ``data_dir`` as a Parquet file and return the directory path."""
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = parents[src] = parents[dst] = min_root
    return {node: find_root(node) for node in parents}


def flags_to_spans(flags: Sequence[bool]) -> list[dict[str, int]]:
    """Return the ``start`` and exclusive ``end`` of each run of true flags."""
    boundaries = [
        index
        for index, (prev, curr) in enumerate(pairwise([False, *flags, False]))
        if prev != curr
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    ]
