"""Cut documents into token pieces and pack the pieces into full training sequences.

Packing places pieces best-fit first and then improves the underfull sequences
by local search: pieces are moved, or exchanged one for one or two for one,
whenever that raises the sum of squared fills, until sequences run empty.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.keys import free_names
from audiencelab.session import materialize

#: Bytes of words and ids that a task remembers; beyond it, the memory starts anew.
WORD_CACHE = 32 << 20
#: Words looked up at once, and bytes of ids handed on at once; both bound memory only.
LOOKUP_WORDS = 1000
OUTPUT_BYTES = 2 << 20
#: Letters that are composed already and have one lower-case form, and punctuation
#: that starts no contraction: what most words consist of.
LETTERS = "".join(map(chr, [*range(65, 91), *range(97, 123), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
PLAIN_WORD = re.compile(rf"([{LETTERS}]+)([!-&(-/:-@\[-`{{-~]*)")
#: Pieces packed together in one task. Each such group can leave one sequence underfull.
GROUP_PIECES = 50_000


class Memory:
    """Ids of words, forgotten all at once when they take more than ``WORD_CACHE`` bytes."""

    def __init__(self) -> None:
        self.known, self.size = {"": b""}, 0

    def missing(self, words: set[str]) -> set[str]:
        """Words to be looked up anew so that all of ``words`` are known."""
        if self.size > WORD_CACHE:
            self.known, self.size = {"": b""}, 0
        return {word for word in words if word not in self.known}

    def add(self, words: list[str], ids: list[bytes]) -> None:
        self.known.update(zip(words, ids))
        # Python keeps about 150 bytes beside the text and ids of an entry.
        self.size += 150 * len(words) + sum(map(len, words)) + sum(map(len, ids))


def word_encoder(definition: str) -> Callable[[list[str]], list[bytes]]:
    """Function from words without spaces to their ids, by the tokenizer of this definition.

    Words of plain letters, with or without punctuation behind, skip the
    tokenizer's normaliser and splitter, which take most of its time: what these
    make of each letter is looked up once.  Such words are merged together, and
    parted again where a token ends a word.
    """
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import WhitespaceSplit

    whole = Tokenizer.from_str(definition)
    split, normal = whole.pre_tokenizer, whole.normalizer
    letters = str.maketrans({c: split.pre_tokenize_str(normal.normalize_str(c))[0][0] for c in LETTERS})
    merging = Tokenizer(whole.model)
    merging.pre_tokenizer = WhitespaceSplit()
    suffix, vocabulary = whole.model.end_of_word_suffix, merging.get_vocab()
    is_end = np.zeros(max(vocabulary.values()) + 1, bool)
    is_end[[number for token, number in vocabulary.items() if token.endswith(suffix)]] = True

    def encode(words: list[str]) -> list[bytes]:
        plain = [PLAIN_WORD.fullmatch(word) for word in words]
        pieces = " ".join([f"{m[1]} {m[2]}" for m in plain if m]).translate(letters)
        ids = np.array(merging.encode_batch_fast([pieces], add_special_tokens=False)[0].ids, "<u4")
        ends = (4 * np.flatnonzero(is_end[ids]) + 4).tolist()
        merged, begin, piece = ids.tobytes(), 0, -1
        others = iter(whole.encode_batch_fast([w for w, m in zip(words, plain) if not m], add_special_tokens=False))
        out = []
        for m in plain:
            if m:
                piece += 2 if m[2] else 1
                out.append(merged[begin : ends[piece]])
                begin = ends[piece]
            else:
                out.append(np.array(next(others).ids, "<u4").tobytes())
        return out

    return encode


def token_pieces(docs: DataFrame, tokenizer_file: str, *, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize ``text`` and cut what is longer than ``capacity`` into pieces.

    Returns doc_id, piece (from 0), start (ids of the document before the
    piece), length, and ids: unsigned little-endian 32-bit token ids.  A
    document's ids end with ``end_id``; a null or empty text has that id
    alone.  Rows that repeat an id are separate documents.  The tokenizer must
    have a normaliser, a splitter and a suffix for the ends of words, drop white
    space, and keep runs of letters and runs of punctuation whole.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.uint32(end_id).tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(definition)
        memory = Memory()
        for batch in batches:
            rows: tuple[list, ...] = ([], [], [], [], [])
            held = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or "").replace("\n", " ").split(" ")
                new = list(memory.missing(set(words)))
                for first in range(0, len(new), LOOKUP_WORDS):
                    some = new[first : first + LOOKUP_WORDS]
                    memory.add(some, encode(some))
                known = memory.known
                ids = b"".join([known[w] for w in words]) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    for column, value in zip(rows, (doc_id, piece, at // 4, len(part) // 4, part)):
                        column.append(value)
                    held += len(part)
                if held > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, kinds)], names)
                    rows, held = ([], [], [], [], []), 0
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, kinds)], names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Bins of piece numbers: longest first, each into the fullest bin with room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a bin has exactly r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b = capacity, len(bins)
            bins.append([])
        bins[b].append(i)
        left = room - size
        by_room[left].append(b)
        rooms |= 1 << left
    return bins


def exchange(bins: list[list[int]], lengths: np.ndarray, capacity: int, rounds: int = 20) -> list[list[int]]:
    """Empty bins by moving and swapping pieces between underfull bins.

    Each step raises the sum of squared fills: the fuller bin of a pair gets
    fuller by a move, a one-for-one or a two-for-one exchange.  Full bins are
    left alone.  It ends when a round changes nothing, or after ``rounds``.
    """
    size = lengths.tolist()
    fill = [sum(size[i] for i in b) for b in bins]
    order = random.Random(7)
    for _ in range(rounds):
        open_bins = [b for b in range(len(bins)) if 0 < fill[b] < capacity]
        if sum(capacity - fill[b] for b in open_bins) < capacity:
            break  # not even perfect packing would empty another bin
        order.shuffle(open_bins)
        open_bins.sort(key=lambda b: -fill[b])
        changed = False
        donors = open_bins[len(open_bins) // 2 :]
        for k, a in enumerate(open_bins):
            room = capacity - fill[a]
            # Each bin tries a bounded number of emptier partners per round.
            for b in order.sample(donors, min(len(donors), 24)):
                if room == 0:
                    break
                if a == b or not bins[b] or fill[b] > fill[a]:
                    continue
                gain, out, into = step(bins[a], bins[b], size, room)
                if gain <= 0:
                    continue
                for i in out:
                    bins[a].remove(i)
                for i in into:
                    bins[b].remove(i)
                bins[a] += into
                bins[b] += out
                fill[a] += gain
                fill[b] -= gain
                room -= gain
                changed = True
        if not changed:
            break
    return [b for b in bins if b]


def step(a: list[int], b: list[int], size: list[int], room: int) -> tuple[int, list[int], list[int]]:
    """The exchange that fills most of ``room`` in ``a``: (gain, out of a, into a)."""
    best: tuple[int, list[int], list[int]] = (0, [], [])
    into = [([i], size[i]) for i in b]
    into += [([i, j], size[i] + size[j]) for n, i in enumerate(b[:40]) for j in b[n + 1 : 40]]
    for out, gone in [([], 0), *(([i], size[i]) for i in a)]:
        for group, come in into:
            if best[0] < come - gone <= room:
                best = (come - gone, out, group)
    return best


def pack(pieces: DataFrame, *, capacity: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to rows with a ``length`` from 1 to ``capacity``.

    Every column of ``pieces`` is kept (an earlier sequence_id or offset is
    replaced); rows of one sequence fill it from offset 0 without gaps.  Rows
    are dealt evenly into groups of about ``group_pieces`` and each group is
    packed on its own, so the work spreads over the cluster and a group's
    memory stays bounded.  An empty table gives no sequences.
    """
    # Written once: the count below and the packing would each tokenize again.
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    keys = [F.col(c) for c, kind in pieces.dtypes if not kind.startswith("map")]
    [group] = free_names(pieces, "_group")
    dealt = pieces.withColumn(group, F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))

    def fill(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        bins = exchange(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        first = table[group][0].as_py() << 32
        for number, members in enumerate(bins):
            sequence[members] = first + number
            offset[members] = np.cumsum(lengths[members]) - lengths[members]
        table = table.drop_columns(group)
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.groupBy(group).applyInArrow(fill, schema)
