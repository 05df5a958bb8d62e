"""Hashed character n-grams of many texts at once, and samples to learn from."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.words import slices


#: Bytes of text whose n-grams are held at a time; it bounds memory only.
SLICE_BYTES = 1 << 18


@cache
def letter_bits() -> np.ndarray:
    """One bit for each code point, set if the character is a letter: small enough to travel with a task."""
    return np.packbits([chr(i).isalpha() for i in range(0x110000)])


def letters_only(bits: np.ndarray) -> np.ndarray:
    """Table by code point: the character's own code if its bit is set, else that of a space."""
    return np.where(np.unpackbits(bits), np.arange(8 * len(bits), dtype=np.uint32), np.uint32(32))


def hashed(batch: pa.RecordBatch, sizes: tuple[int, ...], bits: int, table: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per slice of a batch: its rows, then row and bucket of every n-gram in the whole texts.

    Texts are lower-cased and what isn't a letter becomes a space; each text is
    taken as if it stood between spaces.
    """
    for part in slices(batch, size=SLICE_BYTES):
        texts = [f" {(t.as_py() or '').lower()} " for t in part["text"]]
        codes = table[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.uint64)
        row = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in texts])
        for size in sizes:
            n = len(codes) - size + 1
            if n <= 0:
                yield part, row[:0], np.zeros(0, np.int32)
                continue
            value = np.full(n, size, np.uint64)
            for k in range(size):
                value = value * np.uint64(0x100000001B3) + codes[k : k + n]
            value *= np.uint64(0x9E3779B97F4A7C15)
            bucket = (value >> np.uint64(64 - bits)).astype(np.int32)
            inside = row[:n] == row[size - 1 :]
            yield part, row[:n][inside], bucket[inside]


def sample_by_class(rows: DataFrame, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each label, drawn by a hash of doc_id; all where there are fewer.

    Only doc_id and the label are read to draw.
    """
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    # One entry per label.
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_class / n)).otherwise(share)
    drawn: Column = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / F.lit(float(1 << 53))
    return rows.where(drawn < share)
