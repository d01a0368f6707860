"""Store a corpus as a single stream of token ids, in compact files that give training jobs random access.

A folder holds ``.pfor`` files and ``manifest.json``, which lists them in order. Each file consists of:

    blocks    the token ids, in patched frame-of-reference blocks (see ``pfor``)
    index     the byte offset of each block, followed by the end offset of the last
    doc_ids   the id of each document
    lengths   the token count of each document
    trailer   the number of blocks, the number of documents, and ``MAGIC``

All numbers after the blocks are little-endian 64-bit integers.
"""

from __future__ import annotations

import json
import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidystay.llm import pfor
from tidystay.llm.pieces import (
    PieceCache,
    iter_text_batches,
    load_tokenizer,
    read_tokenizer_definition,
    is_plain_byte_level_bpe,
)
from tidystay.llm.tasks import (
    kept_by_worker,
    prepare_workers,
    release_memory,
    chunk_by_size,
)
from tidystay.llm.words import as_bytes
from tidystay.operators.skew import get_shuffle_partitions
from tidystay.sources import files

MAGIC = b"TOKPFOR1"
MANIFEST = "manifest.json"

# Number of token ids packed or unpacked at a time.
IDS_PER_STEP = 2048 * pfor.BLOCK_VALUES

_TRAILER = struct.Struct("<qq8s")


def write_token_files(
    documents: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    file_count: int | None = None,
) -> None:
    """Tokenise every text, append ``end_id``, and write the ids to ``folder`` in ascending order of ``doc_id``.

    Up to ``file_count`` tasks (by default one per shuffle partition) each stream a ``doc_id`` range into one file.
    Every task attempt uses a unique file name, and the manifest is written last and lists only successful attempts,
    so a lost executor or an aborted run never exposes partial output. Raises ``FileExistsError`` if the folder already
    has a manifest. Executors open ``folder`` with Arrow, so it can be on a shared mount, HDFS, S3, GCS or Azure.

    A null or empty text is written as just ``end_id``, and long texts are not truncated. Rows with a null ``doc_id``
    are dropped. Rows with a duplicate ``doc_id``, such as those upsampled in a data mix, are all written, ordered by
    a hash of their text. Empty input produces a manifest with no files.
    """
    spark = documents.sparkSession
    if not 0 <= end_id < 2**32:
        raise ValueError("end_id must fit 32 bits")
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder}/{MANIFEST}")
    file_system, folder_path = files.resolve_path(spark, folder)
    file_system.mkdirs(folder_path)
    prepare_workers(spark)

    sort_keys = ["doc_id", F.xxhash64("text")]
    write_partition = partial(
        _write_partition,
        _to_arrow_uri(spark, folder),
        read_tokenizer_definition(tokenizer_file),
        end_id,
    )
    written_files = sorted(
        documents.select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange(file_count or get_shuffle_partitions(documents), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition, "part long, name string, n_documents long, n_tokens long"
        )
        .collect()
    )
    start_offsets = accumulate((row.n_tokens for row in written_files), initial=0)
    entries = [
        row.asDict() | {"start": start}
        for row, start in zip(written_files, start_offsets, strict=False)
    ]
    files.create_text(
        spark,
        f"{folder}/{MANIFEST}",
        json.dumps({"end_id": end_id, "files": entries}, indent=1),
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for every document in a folder, using one task per file.

    ``start`` is the document's offset in the token stream. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    entries = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))["files"]
    prepare_workers(spark)
    read_partition = partial(_read_files, _to_arrow_uri(spark, folder), entries)
    file_indices = spark.range(0, len(entries), numPartitions=max(1, len(entries)))
    return file_indices.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Reader for an open ``.pfor`` file, exposing the ``doc_ids`` and ``lengths`` of its documents."""

    def __init__(self, source: pa.NativeFile) -> None:
        trailer_start = source.size() - _TRAILER.size
        trailer = source.read_at(_TRAILER.size, max(trailer_start, 0))
        if trailer_start < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = _TRAILER.unpack(trailer)
        footer_size = 8 * (n_blocks + 1 + 2 * n_documents)
        footer = np.frombuffer(
            source.read_at(footer_size, trailer_start - footer_size), "<i8"
        )
        self._source = source
        self._index, self.doc_ids, self.lengths = np.split(
            footer, [n_blocks + 1, n_blocks + 1 + n_documents]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in the file-relative range ``[start, stop)``, reading only the blocks that hold them."""
        first_block, offset_in_block = divmod(start, pfor.BLOCK_VALUES)
        byte_offsets = self._index[first_block : (stop - 1) // pfor.BLOCK_VALUES + 2]
        packed = self._source.read_at(
            int(byte_offsets[-1] - byte_offsets[0]), int(byte_offsets[0])
        )
        return pfor.unpack(packed, byte_offsets[:-1] - byte_offsets[0])[
            offset_in_block : offset_in_block + stop - start
        ]


class _TokenWriter:
    """Appends documents to a file, buffering token ids until they fill a block."""

    def __init__(self, sink: pa.NativeFile) -> None:
        self._sink = sink
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes = [np.zeros(1, np.int64)]
        self._doc_ids = []
        self._lengths = []

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        self._doc_ids.append(doc_ids.copy())
        self._lengths.append(lengths)
        ids = np.concatenate([self._waiting, ids])
        full_block_ids, self._waiting = np.split(
            ids, [len(ids) - len(ids) % pfor.BLOCK_VALUES]
        )
        self._write_blocks(full_block_ids)

    def finish(self) -> dict[str, int]:
        self._write_blocks(self._waiting)
        index = np.cumsum(np.concatenate(self._block_sizes))
        lengths = np.concatenate(self._lengths)
        self._sink.write(
            np.concatenate([index, *self._doc_ids, lengths], dtype="<i8").tobytes()
        )
        self._sink.write(_TRAILER.pack(len(index) - 1, len(lengths), MAGIC))
        return {"n_documents": len(lengths), "n_tokens": int(lengths.sum())}

    def _write_blocks(self, ids: np.ndarray) -> None:
        for start in range(0, len(ids), IDS_PER_STEP):
            packed, sizes = pfor.pack(ids[start : start + IDS_PER_STEP])
            self._sink.write(packed)
            self._block_sizes.append(sizes)


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    scheme, _, path = files.qualify_path(spark, folder).partition(":")
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"


@kept_by_worker
def _get_encoder(definition: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts to token ids. Each worker reuses the encoder and its cache across tasks."""
    tokenizer = load_tokenizer(definition)

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_uncached(texts: pa.Array) -> pa.ListArray:
        return pa.array(
            encode([text.decode(errors="replace") for text in texts.to_pylist()]),
            pa.list_(pa.int32()),
        )

    return (
        PieceCache(encode) if is_plain_byte_level_bpe(definition) else encode_uncached
    )


def _write_partition(
    folder_uri: str, definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_batches(batch["text"])
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex}.pfor"
    file_system, folder = FileSystem.from_uri(folder_uri)
    encode = _get_encoder(definition)
    with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
        writer = _TokenWriter(sink)
        for chunk in chain([first_chunk], chunks):
            encoded = encode(chunk["text"])
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().view(np.uint32), offsets[1:], end_id
            )
            writer.add(chunk["doc_id"].to_numpy(), np.diff(offsets) + 1, ids)
        totals = writer.finish()
    release_memory()
    yield pa.RecordBatch.from_pylist(
        [{"part": partition_id, "name": file_name} | totals]
    )


def _read_files(
    folder_uri: str, listed: list[dict], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = FileSystem.from_uri(folder_uri)
    for entry in (
        listed[file_index]
        for batch in batches
        for file_index in batch["id"].to_pylist()
    ):
        with file_system.open_input_file(f"{folder}/{entry['name']}") as source:
            yield from _iter_document_batches(TokenFile(source), entry["start"])


def _iter_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_offsets = np.concatenate([[0], np.cumsum(file.lengths)])
    for doc_slice in chunk_by_size(file.lengths, IDS_PER_STEP):
        offsets = doc_offsets[doc_slice.start : doc_slice.stop + 1]
        byte_offsets = (4 * (offsets - offsets[0])).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(file.ids(offsets[0], offsets[-1])),
        ]
        ids = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[doc_slice],
                "start": file_start + offsets[:-1],
                "n_tokens": file.lengths[doc_slice],
                "ids": ids,
            }
        )
