"""Read and write CSV deliveries as DataFrames of string columns.

Spark's CSV reader either ignores quoted line breaks or reads each file in a single task, and it drops extra fields.
This module reads files as lines instead. One scan computes each split's final quote state for both possible initial
states (inside or outside quotes). Chaining these small summaries gives each split's actual initial state, so every
task can find the exact record boundaries in its own split. Only records that span splits are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidystay.functions.csv_text import ends_inside_quotes, split_fields
from tidystay.operators.reshape import with_computed
from tidystay.shipping import ship_library

# RFC 4180: header row, quotes escaped by doubling, whitespace preserved.
DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps each (file, split) that starts inside quotes to the split where the open record started.
SplitOrigins = Mapping[tuple[int, int], int]


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header."""
    df.write.csv(path, emptyValue="", **DIALECT)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a CSV file or folder with the expected header and parse it with ``parse_records``."""
    return parse_records(read_records(spark, path, columns), columns)


def parse_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse records into columns, dropping those with too many fields. Blank or missing fields become empty strings."""
    valid_df = with_computed(records_df, fields=split_fields("text")).filter(
        F.size("fields") <= len(columns)
    )
    return valid_df.select(
        *(F.get("fields", index).alias(name) for index, name in enumerate(columns))
    ).na.fill("")


def find_overlong_records(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return records with more fields than columns, tagged with a ``reason``. None of their fields are reliable."""
    has_extra_commas = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit(","))
    ) >= len(columns)
    rejected_df = records_df.filter(
        has_extra_commas & (F.size(split_fields("text")) > len(columns))
    )
    return rejected_df.select(F.lit("too_many_fields").alias("reason"), "text")


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the raw ``text`` of each data record. Raise ``ValueError`` on a header mismatch or an unclosed quote."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
    )
    summaries = sorted(_summarize_splits(lines_df, columns).collect())
    for summary in summaries:
        if not summary.starts_well:
            raise ValueError(f"the header of {summary.path} is not {','.join(columns)}")
    assembled_df = (
        _assemble_records(lines_df, _origins(summaries))
        if any(summary.opens for summary in summaries)
        else lines_df
    )

    text = F.col("text")
    trimmed_text = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    records_df = assembled_df.filter(~_is_empty() & ~_is_header(columns)).select(
        trimmed_text.alias("text")
    )
    if all(summary.like_header <= (summary.split == 0) for summary in summaries):
        return records_df
    # Later records that match the header are data. Their values are identical, so rebuild them from a count.
    repeat_counts_df = (
        assembled_df.filter(_is_header(columns))
        .groupBy("file")
        .agg((F.count("*") - 1).cast("int").alias("copies"))
    )
    return records_df.union(
        repeat_counts_df.select(
            F.explode(F.array_repeat(F.lit(",".join(columns)), "copies"))
        )
    )


def _is_empty() -> Column:
    return F.col("text").isin("", "\r")


def _is_header(columns: Sequence[str]) -> Column:
    header_pattern = ",".join(rf'(?:\Q{name}\E|"\Q{name}\E")' for name in columns)
    return F.col("text").contains(columns[-1]) & F.col("text").rlike(
        rf"\A{header_pattern}\r?\z"
    )


def _quote_state_transitions() -> dict[str, Column]:
    """Build flags for whether a line ends inside quotes when it starts outside (``opens``) or inside (``stays``)."""
    text = F.col("text")
    stays_quoted = ~text.contains('"') | ends_inside_quotes(F.concat(F.lit('"'), text))
    return {"opens": ends_inside_quotes(text), "stays": stays_quoted}


def _summarize_splits(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one summary row per split, used to validate the header and determine the split's final quote state.

    Each line preserves the quote state, toggles it, or resets it to a fixed value. A split's final state is the one set
    by its last reset (``settled``), or else its initial state, inverted if an odd number of toggles follow (``flipped``).
    """
    line_id = F.col("line")
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    header_candidate_id = F.when((F.col("split") == 0) & ~_is_empty(), line_id)
    toggles_after_reset = F.filter(
        "flips", lambda toggle_id: toggle_id > F.coalesce("last_settling", F.lit(-1))
    )
    return (
        lines_df.withColumns(
            {"line": F.monotonically_increasing_id(), "is_header": _is_header(columns)}
            | _quote_state_transitions()
        )
        .groupBy("file", "split", "path")
        .agg(
            F.min(F.when(F.col("is_header"), header_candidate_id))
            .eqNullSafe(F.min(header_candidate_id))
            .alias("starts_well"),
            F.count_if("is_header").alias("like_header"),
            F.bool_or(opens_quote).alias("opens"),
            F.bool_or(~stays_quoted).alias("closes"),
            F.max(F.when(opens_quote == stays_quoted, line_id)).alias("last_settling"),
            F.max_by(opens_quote, F.when(opens_quote == stays_quoted, line_id)).alias(
                "settled"
            ),
            F.collect_list(F.when(opens_quote & ~stays_quoted, line_id)).alias("flips"),
        )
        .withColumn("flipped", F.size(toggles_after_reset) % 2 == 1)
        .drop("flips", "last_settling")
    )


def _origins(summaries: Sequence[Row]) -> SplitOrigins:
    """Propagate the quote state through each file's splits, in order, to find where cross-split records start."""
    origins = {}
    for path, file_summaries in groupby(summaries, attrgetter("path")):
        origin = None
        for summary in file_summaries:
            if origin is not None:
                origins[summary.file, summary.split] = origin
            ends_in_quotes = (
                origin is not None if summary.settled is None else summary.settled
            ) != summary.flipped
            record_continues = origin is not None and not summary.closes
            origin = (
                origin
                if record_continues
                else summary.split if ends_in_quotes else None
            )
        if origin is not None:
            raise ValueError(f"a quote after byte {origin} of {path} is never closed")
    return origins


def _assemble_records(lines_df: DataFrame, origins: SplitOrigins) -> DataFrame:
    """Reassemble multiline records and return the ``file`` and ``text`` of every record."""
    ship_library(lines_df.sparkSession)
    flagged_df = lines_df.drop("path").withColumns(_quote_state_transitions())
    fragments_df = flagged_df.mapInArrow(
        partial(_parse_splits, origins),
        "file long, split long, origin long, text string",
    )
    if not origins:
        return fragments_df
    sorted_fragments = F.sort_array(F.collect_list(F.struct("split", "text")))["text"]
    cross_split_df = (
        fragments_df.filter("origin >= 0")
        .groupBy("file", "origin")
        .agg(F.array_join(sorted_fragments, "\n").alias("text"))
    )
    return fragments_df.filter("origin < 0").unionByName(
        cross_split_df, allowMissingColumns=True
    )


def _parse_splits(
    origins: SplitOrigins, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield complete records (``origin`` is -1) and cross-split fragments (``origin`` is the record's first split)."""
    chunks = (chunk for batch in batches for chunk in _slice_by_split(batch))
    for (file, split), split_chunks in groupby(
        chunks, lambda chunk: (chunk["file"][0].as_py(), chunk["split"][0].as_py())
    ):
        for origin, texts in _parse_split(
            split_chunks, split, origins.get((file, split))
        ):
            metadata = {"file": file, "split": split, "origin": origin}
            yield pa.record_batch(
                {name: np.full(len(texts), value) for name, value in metadata.items()}
                | {"text": texts}
            )


def _slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    boundaries = (
        np.flatnonzero(
            np.diff(batch["file"].to_numpy()) | np.diff(batch["split"].to_numpy())
        )
        + 1
    )
    return (
        batch[start:stop]
        for start, stop in pairwise([0, *boundaries, len(batch)])
        if start < stop
    )


def _parse_split(
    chunks: Iterator[pa.RecordBatch], split: int, origin: int | None
) -> Iterator[tuple[int, pa.Array]]:
    in_quotes, line_buffer = origin is not None, []
    for chunk in chunks:
        ends_in_quotes = _compute_quote_states(
            np.asarray(chunk["opens"]), np.asarray(chunk["stays"]), in_quotes
        )
        end_offsets = sum(map(len, line_buffer)) + np.flatnonzero(~ends_in_quotes) + 1
        in_quotes = ends_in_quotes[-1]
        line_buffer = [*line_buffer, chunk["text"]]
        if len(end_offsets):
            lines = pa.concat_arrays(line_buffer)
            records = _join_lines(lines, end_offsets)
            line_buffer = [lines[end_offsets[-1] :]]
            if origin is not None:
                yield origin, records[:1]
                records, origin = records[1:], None
            yield -1, records
    if in_quotes:
        lines = pa.concat_arrays(line_buffer)
        yield split if origin is None else origin, _join_lines(lines, [len(lines)])


def _compute_quote_states(
    opens_quote: np.ndarray, stays_quoted: np.ndarray, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether each line ends inside quotes, based on the last state reset and the number of toggles since."""
    toggle_counts = np.cumsum(np.append(False, opens_quote & ~stays_quoted))
    last_reset = np.maximum.accumulate(
        np.arange(len(toggle_counts)) * np.append(True, opens_quote == stays_quoted)
    )
    return (
        (
            np.append(starts_in_quotes, opens_quote)[last_reset]
            + toggle_counts
            - toggle_counts[last_reset]
        )
        % 2
        == 1
    )[1:]


def _join_lines(lines: pa.Array, end_offsets: Sequence[int]) -> pa.Array:
    records = pa.LargeListArray.from_arrays(np.append(0, end_offsets), lines)
    return pc.binary_join(records, pa.scalar("\n", lines.type))
