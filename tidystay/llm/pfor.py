"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., "Super-Scalar RAM-CPU Cache Compression", 2006).

A block holds 128 unsigned 32-bit values. All numbers are little-endian:

    base        4 bytes            the minimum value, subtracted from every value to give its delta
    width       1 byte             the bit width of the 90th percentile delta
    count       1 byte             the number of exceptions: deltas that do not fit in ``width`` bits
    high_bytes  1 byte             the bytes needed for the high bits of the largest exception
    packed      16 * width bytes   the low ``width`` bits of every delta
    exceptions  ``count`` entries  the index within the block (1 byte) and the high bits (``high_bytes`` bytes)

To vectorise across blocks, each is laid out as a maximum-size record, and a mask selects the bytes in use.
"""

from __future__ import annotations

import math

import numpy as np

BLOCK_VALUES = 128
PERCENTILE = 90

_MIN_PACKED_VALUES = math.ceil(BLOCK_VALUES * PERCENTILE / 100)
_MAX_EXCEPTIONS = BLOCK_VALUES - _MIN_PACKED_VALUES
_BYTES_PER_BIT = BLOCK_VALUES // 8

_HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("count", "u1"), ("high_bytes", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("place", "u1"), ("high", "<u4")])
_RECORD_DTYPE = np.dtype(
    [
        ("header", _HEADER_DTYPE),
        ("packed", "u1", 32 * _BYTES_PER_BIT),
        ("exceptions", _EXCEPTION_DTYPE, _MAX_EXCEPTIONS),
    ]
)


def pack(values: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Encode values and return the blocks and their sizes in bytes. The last block is padded with its last value."""
    blocks = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    records = np.zeros(len(blocks), _RECORD_DTYPE)
    header = records["header"]
    header["base"] = blocks.min(axis=1)
    deltas = blocks - header["base"][:, None]
    header["width"] = _bit_length(
        np.partition(deltas, _MIN_PACKED_VALUES - 1, axis=1)[:, _MIN_PACKED_VALUES - 1]
    )

    for width in _nonzero_bit_widths(header):
        width_mask = header["width"] == width
        bits = np.unpackbits(
            deltas[width_mask].view(np.uint8), bitorder="little"
        ).reshape(-1, 32)[:, :width]
        packed = np.packbits(bits, bitorder="little").reshape(
            -1, width * _BYTES_PER_BIT
        )
        records["packed"][width_mask, : width * _BYTES_PER_BIT] = packed

    high_bits = deltas >> header["width"][:, None]
    block_indices, positions = np.nonzero(high_bits)
    header["count"] = np.bincount(block_indices, minlength=len(blocks))
    header["high_bytes"] = (_bit_length(high_bits.max(axis=1)) + 7) // 8
    exception_mask = _prefix_mask(header["count"], _MAX_EXCEPTIONS)
    records["exceptions"]["place"][exception_mask] = positions
    records["exceptions"]["high"][exception_mask] = high_bits[block_indices, positions]

    used_mask = _used_bytes_mask(header)
    return records.view(np.uint8)[used_mask.ravel()].tobytes(), np.count_nonzero(
        used_mask, axis=1
    )


def unpack(content: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode consecutive complete blocks, given the byte offset of each in ``content``."""
    data = np.frombuffer(content, np.uint8)
    header = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .view(_HEADER_DTYPE)
        .ravel()
    )
    records = np.zeros(len(block_offsets), _RECORD_DTYPE)
    records.view(np.uint8)[_used_bytes_mask(header).ravel()] = data

    deltas = np.zeros((len(block_offsets), BLOCK_VALUES), "<u4")
    for width in _nonzero_bit_widths(header):
        width_mask = header["width"] == width
        low_bits = np.unpackbits(
            records["packed"][width_mask, : width * _BYTES_PER_BIT], bitorder="little"
        )
        bits = np.zeros((len(low_bits) // width, 32), np.uint8)
        bits[:, :width] = low_bits.reshape(-1, width)
        deltas[width_mask] = (
            np.packbits(bits, bitorder="little").view("<u4").reshape(-1, BLOCK_VALUES)
        )

    exceptions = records["exceptions"][_prefix_mask(header["count"], _MAX_EXCEPTIONS)]
    block_indices = np.repeat(np.arange(len(block_offsets)), header["count"])
    deltas[block_indices, exceptions["place"]] |= (
        exceptions["high"] << header["width"][block_indices]
    )
    return (deltas + header["base"][:, None]).ravel()


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1]


def _nonzero_bit_widths(header: np.ndarray) -> set[int]:
    return set(header["width"].tolist()) - {0}


def _prefix_mask(counts: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask with ``length`` columns, where row i has its first ``counts[i]`` entries set."""
    return np.arange(length, dtype=np.uint8) < counts[:, None]


def _used_bytes_mask(header: np.ndarray) -> np.ndarray:
    packed_mask = np.repeat(_prefix_mask(header["width"], 32), _BYTES_PER_BIT, axis=1)
    exception_mask = np.repeat(
        _prefix_mask(header["count"], _MAX_EXCEPTIONS),
        _EXCEPTION_DTYPE.itemsize,
        axis=1,
    )
    entry_bytes_mask = np.tile(
        _prefix_mask(header["high_bytes"] + 1, _EXCEPTION_DTYPE.itemsize),
        _MAX_EXCEPTIONS,
    )
    return np.hstack(
        [
            np.ones((len(header), _HEADER_DTYPE.itemsize), bool),
            packed_mask,
            exception_mask & entry_bytes_mask,
        ]
    )
