"""Align the tokens of two tokenizers that read the same text.

Both cut a text's bytes into tokens.  Where a token of each ends at the same
byte, the text can be cut for both at once; between two such cuts lies a group
of tokens that cover the same bytes.  Groups are found by divide and conquer: a
shared end near the middle of an interval cuts it in two, and an interval
without one is a group.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.byte_bpe import SPLIT_PATTERN
from audiencelab.llm.words import slices

#: Bytes of text whose tokens are held at a time.
SLICE_BYTES = 1 << 19


def byte_level_tokens(definition: str) -> dict[bytes, int]:
    """Bytes and id of every token of a byte-level BPE definition, special tokens left out.

    Its vocabulary writes each byte as one character: printable ones of Latin-1
    as themselves, the others, in order, as the characters from U+0100 on.
    """
    parts = json.loads(definition)
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    special = {added["content"] for added in parts["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in special}


def piece_tokens(model: bytes) -> list[bytes]:
    """Bytes of every piece of a sentencepiece model, by id."""
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    return [
        bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
        else pieces.id_to_piece(i).replace("▁", " ").encode()
        for i in range(pieces.get_piece_size())
    ]


def shared_ends(a: np.ndarray, b: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of all values that ``b`` holds too, ascending.

    Both rise strictly.  ``last`` names positions already known to be shared,
    such as the ends of texts, the last of ``a`` among them.  They bound the first
    intervals; each shared value found near the middle of an interval splits it.
    All intervals of one depth are searched at once.
    """
    low, high = np.concatenate(([0], last[:-1] + 1)), last
    found = [last]
    while True:
        some = low < high
        low, high = low[some], high[some]
        if not len(low):
            return np.sort(np.concatenate(found))
        cut = near_middle(a, b, low, high)
        hit = cut >= 0
        found.append(cut[hit])
        low, high = np.concatenate((low[hit], cut[hit] + 1)), np.concatenate((cut[hit], high[hit]))


def near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A position from ``low`` to before ``high`` whose value ``b`` shares, or -1, per interval.

    Starts in the middle and leaps by bisection to the next value that could be
    shared: upwards first, then downwards.
    """
    cut = np.full(len(low), -1)
    middle = (low + high) // 2
    for side, step in (("left", 0), ("right", 1)):
        open_ = np.flatnonzero(cut < 0)
        at = middle[open_] - step
        while len(open_):
            inside = (at >= low[open_]) & (at < high[open_])
            open_, at = open_[inside], at[inside]
            other = np.searchsorted(b, a[at], side) - step
            value = np.where(other < 0, -1, b[other])
            same = value == a[at]
            cut[open_[same]] = at[same]
            open_ = open_[~same]
            at = np.searchsorted(a, value[~same], side) - step
    return cut


def align(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, a, b) of every row's whole text.

    Tokenizer A is a byte-level BPE definition (JSON) whose ids follow the order
    of its merges; B is a sentencepiece model that puts a space before a text.  A
    gets the text with that space, so both see the same bytes, and special tokens'
    strings are ordinary text to both.  ``a`` and ``b`` hold the ids in order, 32-bit
    little-endian; the last id of a group, ``i``, stands there as ``~i``, which is
    negative.  A null or empty text, and one whose tokens don't give its bytes back,
    has no tokens and no groups.  Rows that repeat an id or a text are aligned
    each on their own; other columns aren't read.
    """
    ranks = byte_level_tokens(Path(byte_level_file).read_text(encoding="utf-8"))
    model = Path(piece_file).read_bytes()
    pieces = piece_tokens(model)
    long_a, long_b = np.zeros(max(ranks.values()) + 1, np.int64), np.array([len(t) for t in pieces])
    long_a[list(ranks.values())] = [len(t) for t in ranks]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        encode_a = Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        encode_b = SentencePieceProcessor(model_proto=model).encode
        bytes_a = {i: token for token, i in ranks.items()}
        for batch in batches:
            for part in slices(batch, size=SLICE_BYTES):
                ids_a, ids_b, counts = [], [], np.zeros((part.num_rows, 2), np.int64)
                for row, text in enumerate(part["text"].to_pylist()):
                    if not text:
                        continue
                    one, two = encode_a(" " + text), encode_b(text)
                    whole = (" " + text).encode()
                    if b"".join([bytes_a[i] for i in one]) == whole == b"".join([pieces[i] for i in two]):
                        ids_a += one
                        ids_b += two
                        counts[row] = len(one), len(two)
                one, two = np.array(ids_a, "<i4"), np.array(ids_b, "<i4")
                groups = mark_groups(one, two, counts)
                columns = [pa.array(counts[:, 0]), pa.array(counts[:, 1]), pa.array(groups)]
                columns += [parted(ids, n) for ids, n in ((one, counts[:, 0]), (two, counts[:, 1]))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names)

    def mark_groups(a: np.ndarray, b: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Invert the last id of each group; returns the groups of each text."""
        ends_a, ends_b = np.cumsum(long_a[a]), np.cumsum(long_b[b])
        stops = np.cumsum(counts[:, 0])
        last = stops[counts[:, 0] > 0] - 1
        cut = shared_ends(ends_a, ends_b, last) if len(last) else last
        for ids, at in ((a, cut), (b, np.searchsorted(ends_b, ends_a[cut]))):
            ids[at] = ~ids[at]
        return np.diff(np.searchsorted(cut, stops), prepend=0)

    names = ["doc_id", "n_a", "n_b", "n_groups", "a", "b"]
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, n_a long, n_b long, n_groups long, a binary, b binary")


def parted(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Binary column whose rows take ``counts`` ids each."""
    offsets = pa.array(np.append(0, 4 * np.cumsum(counts)), pa.int32())
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, offsets.buffers()[1], pa.py_buffer(ids)])


def ids_of(column: pa.Array) -> np.ndarray:
    """All ids of a binary column."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4")


def links_of(part: pa.RecordBatch) -> np.ndarray:
    """The last ids of A and B of each group, as one number."""
    one, two = (~ids[ids < 0].astype(np.int64) for ids in (ids_of(part["a"]), ids_of(part["b"])))
    return one << 32 | two


def link_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, links): how often two tokens end a group together, over all rows.

    The shorter token's bytes end the longer one, so there are no more such pairs
    than bytes in both vocabularies, however large the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "a", 4 * SLICE_BYTES):
                pair, n = np.unique(links_of(part), return_counts=True)
                columns = [pa.array(x.astype(t)) for x, t in ((pair >> 32, "i4"), (pair & 0xFFFFFFFF, "i4"), (n, "i8"))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "links"])

    pairs = aligned.select("a", "b").mapInArrow(count, "a int, b int, links long")
    return pairs.groupBy("a", "b").agg(F.sum("links").alias("links"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_best, count_sum, groups): how common a row's links are.

    ``count_sum`` adds up the corpus-wide count of each link's pair, and ``n_best``
    counts the links whose pair is the most frequent one of its B token, ties
    included.  ``groups`` lists the ids, as ``1,2|3;4|5,6`` for two groups.  Rows
    without groups get zeros and an empty list.
    """
    # As many rows as link_counts gives: bounded by the vocabularies.
    known = counts.toArrow()
    a, b, links = (known[c].to_numpy().astype(np.int64) for c in ("a", "b", "links"))
    order = np.argsort(a << 32 | b)
    keys, links, b = (a << 32 | b)[order], links[order], b[order]
    most = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(most, b, links)
    best = links == most[b]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "a", 2 * SLICE_BYTES):
                ends = np.append(0, np.cumsum(part["n_groups"].to_numpy()))
                at = np.searchsorted(keys, links_of(part))
                sums = [np.append(0, np.cumsum(x[at], dtype=np.int64)) for x in (best, links)]
                columns = [pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in same), *columns, pa.array(listed(part, ends), pa.string())],
                    [*same, "n_best", "count_sum", "groups"],
                )

    def listed(part: pa.RecordBatch, ends: np.ndarray) -> list[str]:
        sides = []
        for ids in (ids_of(part["a"]), ids_of(part["b"])):
            stops = (np.flatnonzero(ids < 0) + 1).tolist()
            names = list(map(str, np.where(ids < 0, ~ids, ids).tolist()))
            sides.append([",".join(names[i:j]) for i, j in zip([0, *stops], stops)])
        groups = [f"{one}|{two}" for one, two in zip(*sides)]
        return [";".join(groups[i:j]) for i, j in zip(ends[:-1], ends[1:])]

    same = ["doc_id", "n_a", "n_b", "n_groups"]
    schema = ", ".join(f"{name} long" for name in [*same, "n_best", "count_sum"]) + ", groups string"
    return aligned.mapInArrow(rate, schema)
