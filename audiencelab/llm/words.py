"""Vectorized words, hashes and windows over whole Arrow batches of texts.

A batch's texts lie in one byte buffer.  Words are found with masks over that
buffer and hashed with a polynomial whose prefix sums give the hash of any span
in constant time, so no Python code runs per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BYTE_BASE = 0x9E3779B97F4A7C15 | 1
WORD_BASE = 0xC2B2AE3D27D4EB4F
#: Bytes hashed at a time, and texts handled at a time; both bound memory only.
HASH_BYTES = 1 << 20
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about ``size`` bytes of text (one row at least)."""
    if batch.num_rows == 0:
        return
    _, offsets = buffer_of(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string or binary column and the offsets of its rows; a null is an empty row."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i from 0 to n - 1."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes, none of which crosses a row's edge."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    after = np.concatenate((inside[1:], [False]))
    return (
        np.flatnonzero(inside & (~before | edge[:-1])),
        np.flatnonzero(inside & (~after | edge[1:])) + 1,
    )


def word_bytes(data: np.ndarray) -> np.ndarray:
    """True for bytes of words, which space, tab, line breaks and form feeds part."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    up = powers(BYTE_BASE, HASH_BYTES)
    down = powers(pow(BYTE_BASE, -1, 1 << 64), HASH_BYTES)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = int(np.searchsorted(ends, low + HASH_BYTES, side="right"))
        if j <= i:  # one span longer than the tables of powers
            digest = hashlib.blake2b(data[low : ends[i]].tobytes(), digest_size=8).digest()
            out[i] = int.from_bytes(digest, "little")
            i += 1
            continue
        part = data[low : ends[j - 1]].astype(np.uint64) + np.uint64(1)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(part * up[: len(part)], dtype=np.uint64)))
        at = starts[i:j] - low
        out[i:j] = mixed((sums[ends[i:j] - low] - sums[at]) * down[at])
        i = j
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each ``size`` consecutive values, by first position."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(words * powers(WORD_BASE, len(words)), dtype=np.uint64)))
    return mixed((sums[size:] - sums[:n]) * powers(pow(WORD_BASE, -1, 1 << 64), n))


def per_row(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the first span of each row, and the number of spans at the end."""
    return np.searchsorted(starts, offsets)
