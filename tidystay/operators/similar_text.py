"""Exact search for texts within edit distance two, without pairwise comparison.

Two texts are within that distance if and only if both match a pattern ``head ? middle ? tail``, where each ``?``
matches zero or one character. All texts that share a pattern are therefore similar, so grouping or joining on the
pattern replaces the comparison.

Only a few of a text's patterns need to be generated. For any two texts, the head can be their longest common
prefix and the tail their longest common suffix, so a text only needs to be split at its branch points in the
prefix trie and the suffix trie. At a branch point, at least one of the two texts leaves the heavy edge (the one most
texts follow) for a light edge, which a text can do only a logarithmic number of times. A text therefore pairs a
prefix split with a suffix split only if it takes a light edge at one of them. If it does so at both, it also
constructs the texts that would follow the heavy edges and emits the pattern for them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystay.functions.text import digest
from tidystay.operators.reshape import explode_rows
from tidystay.operators.running import RunningAggregate, with_running_aggregates
from tidystay.operators.skew import join_summary, repartition_for_fanout
from tidystay.sources.scratch import materialize

# Not configurable: the patterns and blocking substrings are designed for this edit distance.
MAX_EDITS = 2


def extract_blocking_substrings(text_column: str) -> Column:
    """Return up to ten substrings to use as cheap blocking keys. Texts within two edits share at least one.

    Two edits leave the first, middle or last third of the shorter text intact. If only the middle third is
    intact, one edit precedes it, so it has shifted by at most one position.
    """
    substrings = []
    for length_diff in (0, MAX_EDITS):
        segment_length = F.floor(
            F.greatest(F.length(text_column) - length_diff, F.lit(0)) / 3
        ).cast("int")
        middle_segments = (
            F.substring(text_column, segment_length + 1 + shift, segment_length)
            for shift in (-1, 0, 1)
        )
        substrings += [
            F.left(text_column, segment_length),
            *middle_segments,
            F.right(text_column, segment_length),
        ]
    return F.array_distinct(F.array(*substrings))


def text_id(text: Column, block_keys: Sequence[str]) -> Column:
    """Hash a text and its blocking keys into a fixed-size id."""
    return digest(
        F.concat_ws(":", *(F.hex(name) for name in block_keys), text.cast("string"))
    )


def generate_edit_patterns(
    texts: DataFrame, text_column: str, block_keys: Sequence[str] = ()
) -> DataFrame:
    """Generate several (``pattern``, ``text_id``) rows per distinct row of ``block_keys`` and ASCII ``text_column``.

    Two texts share a pattern if and only if they are in the same block and at most two insertions, deletions or
    substitutions turn one into the other. The cost per text is its length times its number of splits.
    """
    # Slicing bytes is a plain copy, whereas slicing text counts characters from the start each time.
    text_bytes = F.col(text_column).cast("binary")
    keyed_texts = materialize(
        texts.select(
            *block_keys,
            text_id(text_bytes, block_keys).alias("text_id"),
            text_bytes.alias("bytes"),
        )
    )
    branch_points = (
        _find_branch_points(keyed_texts, block_keys)
        .groupBy("text_id")
        .agg(
            *(
                F.collect_list(
                    F.when(
                        F.col("forward") == forward,
                        F.struct("offset", "turns", "main_step"),
                    )
                ).alias(name)
                for name, forward in (("starts", True), ("ends", False))
            )
        )
    )

    start = F.col("start.offset")
    end = F.col("end.offset")
    first_width = F.col("first")
    second_width = F.col("second")
    # When the common prefix and suffix overlap, the two wildcards are adjacent.
    adjacent_ends = (
        F.col("start").withField("offset", start + gap).withField("turns", F.lit(False))
        for gap in range(3)
    )
    ends = F.concat(
        F.filter("ends", lambda branch: F.col("start.turns") | branch["turns"]),
        F.array(*adjacent_ends),
    )
    middle_length = end - start - first_width - second_width
    head = F.substr("bytes", F.lit(1), start)
    tail = F.substr("bytes", end + 1)
    middle = F.substr("bytes", start + first_width + 1, middle_length)
    pattern = text_id(
        F.concat_ws(
            ":", start, middle_length, F.concat(head, middle, tail).cast("string")
        ),
        block_keys,
    )

    wildcard_values = [
        (F.lit(b""), F.col(f"{fork}.main_step")) for fork in ("start", "end")
    ]
    heavy_path_ids = (
        text_id(F.concat(head, left, middle, right, tail), block_keys)
        for left, right in product(*wildcard_values)
    )
    candidate_ids = F.when(
        F.col("start.turns") & F.col("end.turns"), F.array("text_id", *heavy_path_ids)
    )
    return (
        repartition_for_fanout(keyed_texts.join(branch_points, "text_id"))
        .withColumn("start", F.explode("starts"))
        .withColumn("end", F.explode(ends))
        .select(
            "*",
            explode_rows(
                {"first": first_width, "second": second_width}
                for first_width in (0, 1)
                for second_width in (0, 1)
            ),
        )
        .filter((end <= F.length("bytes")) & (middle_length >= 0))
        .select(
            pattern.alias("pattern"),
            candidate_ids.otherwise(F.array("text_id")).alias("holders"),
        )
        .select("pattern", F.explode_outer("holders").alias("text_id"))
        .transform(
            join_summary, keyed_texts.select("text_id"), ["text_id"], "left_semi"
        )
    )


def _find_branch_points(keyed_texts: DataFrame, block_keys: Sequence[str]) -> DataFrame:
    """Find each ``offset`` at which a text diverges from another, scanning both ``forward`` and backward.

    ``main_step`` is the heavy edge: the most common next character, or empty for the end of the text. ``turns`` marks
    texts that take another edge. Only the common prefix lengths of neighbours in sort order can be branch depths.
    """
    scan_bytes = F.col("reading")
    trie_keys = [*block_keys, "forward"]
    directions = [
        {"forward": True, "reading": F.col("bytes")},
        {
            "forward": False,
            "reading": F.reverse(F.col("bytes").cast("string")).cast("binary"),
        },
    ]
    scans = keyed_texts.select(*block_keys, "text_id", explode_rows(directions))
    neighbours = with_running_aggregates(
        scans, trie_keys, ["reading"], previous=RunningAggregate("max", "reading")
    ).dropna(subset="previous")
    depths = neighbours.groupBy(*trie_keys).agg(
        F.collect_set(_common_prefix_length(scan_bytes, F.col("previous"))).alias(
            "depths"
        )
    )

    depth = F.col("depth")
    length = F.length(scan_bytes)
    edges = materialize(
        repartition_for_fanout(join_summary(scans, depths, trie_keys))
        .withColumn("depth", F.explode("depths"))
        .filter(depth <= length)
        .select(
            "text_id",
            "forward",
            F.when(F.col("forward"), depth).otherwise(length - depth).alias("offset"),
            text_id(F.substr(scan_bytes, F.lit(1), depth), block_keys).alias("path"),
            F.substr(scan_bytes, depth + 1, F.lit(1)).alias("step"),
        )
    )
    edge_counts = edges.groupBy("forward", "path", "step").count()
    heavy_edge = F.max(F.struct("count", "step"))["step"].alias("main_step")
    branch_points = (
        edge_counts.groupBy("forward", "path")
        .agg(heavy_edge, F.count("*").alias("ways"))
        .filter("ways > 1")
    )
    return join_summary(edges, branch_points, ["forward", "path"]).withColumn(
        "turns", F.col("step") != F.col("main_step")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length in bytes of two different values, using binary search."""

    def extend_prefix(prefix_length: Column, bit: Column) -> Column:
        candidate = prefix_length + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            F.substr(left, F.lit(1), candidate) == F.substr(right, F.lit(1), candidate),
            candidate,
        ).otherwise(prefix_length)

    bits = F.sequence(F.log2(F.length(left) + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.aggregate(bits, F.lit(0), extend_prefix)
