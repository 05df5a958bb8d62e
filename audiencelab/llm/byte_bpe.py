"""Byte-level BPE token ids of documents, and back.

A corpus repeats its words, so merging runs once per distinct word of the whole
corpus.  Each task turns its texts into blocks: the distinct words of some
megabytes of text, and the texts as numbers of these words.  The words are shuffled
to where each is encoded, and their ids return to the block, whose numbers they
replace.  Words travel in lists, one per block and destination, since a row of its
own would cost more than most words.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.keys import document_key, real_id

#: How published rank files of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text, and distinct words that are no tokens, after which a block ends. Larger blocks repeat fewer words.
BLOCK_TEXT = 12 << 20
BLOCK_WORDS = 1 << 18
#: Characters of words whose ids a task remembers; beyond them it starts anew, and may merge a word again.
WORD_MEMORY = 2 << 20
#: Words of a block that are replaced by their ids at a time.
STEP = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: a base64 token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}


def encode(docs: DataFrame, ranks_file: str, *, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """(doc_id, token_ids) of every row's whole text; a null or empty text has none.

    Special tokens' strings are ordinary text.  Rows that repeat an id are
    encoded each on their own.  Where Spark can't reuse the shuffled blocks, it reads
    ``docs`` twice, which must then give the same order, as files do.
    """
    ranks = read_ranks(ranks_file)
    # Words that are tokens have their id as number, others a number from here on.
    free = max(ranks.values()) + 1
    keyed = docs.select(document_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    groups = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    columns = pa.schema({
        "home": pa.int64(), "block": pa.int64(), "words": pa.string(), "keys": longs, "lengths": ints, "numbers": pa.binary(),
    })

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Blocks: lists of words, at home where they are encoded, and numbered texts, at home where their block is."""
        import regex

        split = regex.compile(pattern).findall
        tokens = {token.decode(): rank for token, rank in ranks.items() if whole(token)}
        task, blocks = TaskContext.get().partitionId(), count()

        def rows() -> Iterator[pa.RecordBatch]:
            words = list(islice(known, len(tokens), None))
            name = hashlib.blake2b(f"{task} {next(blocks)} {''.join(words)}".encode(), digest_size=8).digest()
            block = int.from_bytes(name) >> 1
            group = np.array([zlib.crc32(word.encode()) % groups for word in words], np.int64)
            # Words are numbered anew in the order in which their groups return.
            order = np.argsort(group, kind="stable")
            place = np.empty(len(words), np.int32)
            place[order] = np.arange(len(words), dtype=np.int32)
            dealt = defaultdict(list)
            for i in order.tolist():
                dealt[int(group[i])].append(words[i])
            out = [(-1 - g, block, "".join(w), None, list(map(len, w)), None) for g, w in dealt.items()]
            flat = np.frombuffer(numbers, np.int32).copy()
            new = flat >= free
            flat[new] = free + place[flat[new] - free]
            out.append((block, block, None, keys, lengths, squeeze(flat)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), columns.types)], schema=columns)

        known, numbers, keys, lengths, size = defaultdict(count(free).__next__, tokens), array("i"), [], [], 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                found = split(text := text.as_py())
                size += len(text)
                numbers.extend(map(known.__getitem__, found))
                keys.append(key)
                lengths.append(len(found))
                if size > BLOCK_TEXT or len(known) - len(tokens) > BLOCK_WORDS:
                    yield from rows()
                    known, numbers, keys, lengths, size = defaultdict(count(free).__next__, tokens), array("i"), [], [], 0
        if keys:
            yield from rows()

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """All lists with a word come to one task, which merges it once."""
        from tiktoken import Encoding

        merge = Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        merged, held = {}, 0
        for batch in batches:
            out = []
            for home, block, words, lengths in zip(*(batch[c] for c in ("home", "block", "words", "lengths"))):
                if not words.is_valid:
                    continue
                found = []
                for word in cut(words.as_py(), lengths.as_py()):
                    if word not in merged:
                        if held > WORD_MEMORY:
                            merged, held = {}, 0
                        merged[word] = array("i", merge(word)).tobytes()
                        held += len(word)
                    found.append(merged[word])
                ids = np.frombuffer(b"".join(found), np.int32)
                out.append((block.as_py(), -1 - home.as_py(), squeeze(ids), [len(x) // 4 for x in found]))
            if out:
                kinds = (pa.int64(), pa.int64(), pa.binary(), ints)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["block", "group", "ids", "counts"]
                )

    def assemble(encoded: pa.Table, texts: pa.Table) -> pa.Table:
        """Replace the numbers of a block's texts by the ids of its words."""
        result = pa.schema({"key": pa.int64(), "token_ids": ints})
        texts = texts.filter(texts["numbers"].is_valid())
        if not texts.num_rows:
            return result.empty_table()
        sizes, ids = [np.ones(free, np.int64)], [np.arange(free, dtype=np.int32)]
        for row in encoded.sort_by("group").to_batches():
            for packed, counts in zip(row["ids"], row["counts"]):
                sizes.append(counts.values.to_numpy().astype(np.int64))
                ids.append(unsqueeze(packed.as_py(), int(sizes[-1].sum())))
        sizes, ids = np.concatenate(sizes), np.concatenate(ids)
        starts = np.cumsum(sizes) - sizes
        lengths = texts["lengths"][0].values.to_numpy()
        numbers = unsqueeze(texts["numbers"][0].as_py(), int(lengths.sum()))
        parts = [numbers[i : i + STEP] for i in range(0, len(numbers), STEP)]
        found = [ids[places(starts[part], sizes[part])] for part in parts]
        before = np.concatenate(([0], np.cumsum(sizes[numbers])))
        ends = before[np.concatenate(([0], np.cumsum(lengths)))]
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*found, ids[:0]])))
        return pa.Table.from_arrays([texts["keys"][0].values, lists], schema=result)

    # Both uses read the same shuffled rows, so texts are split and sent once.
    blocks = keyed.mapInArrow(
        number_words, "home long, block long, words string, keys array<long>, lengths array<int>, numbers binary"
    ).repartition("home")
    encoded = blocks.mapInArrow(encode_words, "block long, group long, ids binary, counts array<int>")
    ids = encoded.groupBy("block").cogroup(blocks.groupBy("home")).applyInArrow(assemble, "key long, token_ids array<int>")
    return ids.select(real_id("key").alias("doc_id"), "token_ids")


def places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of consecutive runs with the given starts and sizes."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


def squeeze(values: np.ndarray) -> bytes:
    """32-bit numbers compressed; the bytes of equal weight lie together, as the high ones are mostly alike."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 4).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(packed: bytes, size: int) -> np.ndarray:
    """The ``size`` numbers that were compressed."""
    planes = np.frombuffer(pa.decompress(packed, 4 * size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, -1).T).view(np.int32).ravel()


def cut(joined: str | bytes, lengths: list[int]) -> list[str] | list[bytes]:
    """Consecutive parts of the given lengths."""
    return [joined[a:b] for a, b in pairwise(accumulate(lengths, initial=0))]


def whole(token: bytes) -> bool:
    """True if the token's bytes are a text of their own, not a part of a character."""
    try:
        token.decode()
    except UnicodeDecodeError:
        return False
    return True


def decode(encoded: DataFrame, ranks_file: str, *, column: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes that a row's token ids stand for (null ids: null), by the token table."""
    table = {rank: token for token, rank in read_ranks(ranks_file).items()}

    @F.arrow_udf("binary")
    def join_bytes(ids: pa.Array) -> pa.Array:
        # A row at a time: a batch's token ids would be large as Python objects.
        rows = (b"".join([table[i] for i in row.values.to_numpy().tolist()]) if row.is_valid else None for row in ids)
        return pa.array(rows, pa.binary())

    return encoded.withColumn(out, join_bytes(column))
