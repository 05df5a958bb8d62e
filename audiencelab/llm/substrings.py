"""Remove long word sequences that already occur earlier in the corpus.

Every window of ``size`` words is compared with all others by a 64-bit hash.
To keep most windows out of the shuffle, each window is first represented by
its seed: the smallest hash among its short word runs.  Equal windows have equal
seeds, and neighbouring windows mostly share one, so only windows whose seed
occurs twice in the corpus need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.llm.keys import document_key
from audiencelab.llm.words import buffer_of, per_row, slices, span_hashes, spans, window_hashes, word_bytes

#: Words in the runs from which seeds are chosen.
SEED_WORDS = 8
#: What tells documents apart: ids may repeat with different texts.
DOCUMENT = ["key", "text_hash"]


def window_seeds(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """For each window inside a row: its row, first word, hash, seed and place of the seed."""
    data, offsets = buffer_of(batch.column("text"))
    starts, ends = spans(word_bytes(data), offsets)
    first = per_row(starts, offsets)
    words = span_hashes(data, starts, ends)
    windows = window_hashes(words, size)
    row = np.repeat(np.arange(batch.num_rows), np.diff(first))[: len(windows)]
    at = np.flatnonzero(np.arange(len(windows)) + size <= first[row + 1])
    short = min(SEED_WORDS, size)
    runs = window_hashes(words, short)
    seed, place = runs[: len(windows)].copy(), np.arange(len(windows))
    for step in range(1, size - short + 1):
        other = runs[step : step + len(windows)]
        less = other < seed
        seed[less] = other[less]
        place[less] = np.flatnonzero(less) + step
    row = row[at]
    return row, at - first[row], windows[at], seed[at], place[at]


def seeds(texts: DataFrame, size: int) -> DataFrame:
    """(key, text_hash, seed) for each place in a document that is the seed of some window."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, _, _, seed, place = window_seeds(part, size)
                new = np.flatnonzero(np.diff(place, prepend=-1))
                ids = [pa.array(part[c].to_numpy()[row[new]]) for c in DOCUMENT]
                yield pa.RecordBatch.from_arrays([*ids, pa.array(seed[new].view(np.int64))], [*DOCUMENT, "seed"])

    return texts.mapInArrow(scan, "key long, text_hash long, seed long")


def candidate_windows(texts: DataFrame, size: int) -> DataFrame:
    """(window, key, text_hash, start) of the windows whose seed is in the row's ``repeated``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                row, start, window, seed, _ = window_seeds(part, size)
                lists = part["repeated"]
                known = lists.flatten().to_numpy().view(np.uint64)
                known_row = np.repeat(np.arange(part.num_rows), lists.value_lengths().fill_null(0).to_numpy())
                # Row and seed are compared as one value; a chance match only adds a window to compare.
                mix = np.uint64(0x9E3779B97F4A7C15)
                hit = np.isin(seed + row.astype(np.uint64) * mix, known + known_row.astype(np.uint64) * mix)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(window[hit].view(np.int64)),
                        *[pa.array(part[c].to_numpy()[row[hit]]) for c in DOCUMENT],
                        pa.array(start[hit].astype(np.int32)),
                    ],
                    ["window", *DOCUMENT, "start"],
                )

    return texts.mapInArrow(scan, "window long, key long, text_hash long, start int")


def whole_copies(texts: DataFrame) -> DataFrame:
    """(key, text_hash) of texts that equal one with a smaller key: their windows need no comparing."""
    same = texts.select(*DOCUMENT, F.crc32(F.col("text").cast("binary")).alias("check"))
    first = same.groupBy("text_hash", "check").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    return same.join(first, ["text_hash", "check"]).where("key != first").select(*DOCUMENT).distinct()


def later_windows(texts: DataFrame, size: int) -> DataFrame:
    """(key, text_hash, starts): first words of windows whose sequence starts earlier too.

    ``texts`` is used at several steps, always whole and by the same two
    columns, so that its rows are shuffled once for all of them.
    """
    found = seeds(texts, size)
    repeated = found.groupBy("seed").count().where("count > 1").select("seed")
    by_text = found.join(repeated, "seed").groupBy(*DOCUMENT).agg(F.collect_set("seed").alias("repeated"))
    windows = candidate_windows(texts.join(by_text, DOCUMENT), size)
    # Rows that repeat a document have its first place too, hence ranks instead of row numbers.
    order = F.rank().over(Window.partitionBy("window").orderBy(*DOCUMENT, "start"))
    later = windows.withColumn("place", order).where("place > 1")
    return later.groupBy(*DOCUMENT).agg(F.collect_set("start").alias("starts"))


def remove_repeats(docs: DataFrame, *, size: int = 20) -> DataFrame:
    """Replace ``text`` by what is left without repeated passages; add two counts.

    A window is ``size`` consecutive words, parted by ASCII white space, of one
    document.  Words are removed where a window covers them whose words also
    start earlier: in a document with a smaller doc_id, or before in the same
    one.  Windows are judged on the texts as given.  A removed word takes the
    white space behind it along.

    ``n_words`` counts the words of the given text, ``n_removed`` those removed
    (columns of these names are replaced).  A null text stays null and has no
    words.  Rows without a doc_id come last in order.  Rows that repeat both id
    and text count as one document: what only they share stays.  Different texts
    with one id are documents of their own, in the order of their hashes.
    """
    rest = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    ids = [document_key().alias("key"), F.xxhash64("text").alias("text_hash")]
    texts = docs.select(*ids, "text", *[F.col(f"`{c}`").alias(f"_{c}") for c in rest])
    copies = whole_copies(texts)

    result = pa.struct({"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()})

    @F.arrow_udf("struct<text string, n_words long, n_removed long>")
    def cut(text: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
        parts = [pa.array([], result)]
        for part in slices(pa.RecordBatch.from_arrays([text, starts, copy], ["text", "starts", "copy"])):
            kept, counts = [], []
            for value, found, whole in zip(part["text"], part["starts"], part["copy"].to_pylist()):
                raw = (value.as_py() or "").encode()
                data = np.frombuffer(raw, np.uint8)
                begin, _ = spans(word_bytes(data), np.array([0, len(data)]))
                n = len(begin)
                at = found.values.to_numpy() if found.is_valid else np.zeros(0, int)
                if whole and n >= size:
                    at = np.arange(n - size + 1)
                if not len(at):
                    kept.append(raw if value.is_valid else None)
                    counts.append((n, 0))
                    continue
                at = at[at + size <= n]
                change = np.bincount(at, minlength=n + 1) - np.bincount(at + size, minlength=n + 1)
                gone = np.cumsum(change)[:n] > 0
                bounds = np.append(begin, len(data))
                drop = np.repeat(gone, np.diff(bounds))
                kept.append(raw[: bounds[0]] + data[bounds[0] :][~drop].tobytes())
                counts.append((n, int(gone.sum())))
            columns = [pa.array(kept, pa.binary()).cast(pa.string()), *map(pa.array, zip(*counts))]
            parts.append(pa.StructArray.from_arrays(columns, fields=list(result)))
        return pa.concat_arrays(parts)

    compared = texts.join(copies, DOCUMENT, "left_anti")
    later = later_windows(compared, size)
    gone = later.withColumn("copy", F.lit(False)).unionByName(
        copies.select(*DOCUMENT, F.lit(None).cast("array<int>").alias("starts"), F.lit(True).alias("copy"))
    )
    joined = texts.join(gone, DOCUMENT, "left").withColumn("_cut", cut("text", "starts", F.coalesce("copy", F.lit(False))))
    return joined.select(*[F.col(f"`_{c}`").alias(c) for c in rest], "_cut.*")
