"""Text quality rules, with lines that recur across a host's documents taken out first.

Menus, notices and other boilerplate recur line by line over many documents of
one host.  Lines are normalised and hashed, each line's distinct documents per
host are counted, and a document is rejected when too little of it remains
without the frequent lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.words import buffer_of, mixed, per_row, slices, span_hashes, spans, window_hashes, word_bytes
from audiencelab.session import materialize

#: Bytes of words as compared across documents: A-Z lower-cased, digits alike.
NORMAL = np.arange(256, dtype=np.uint8)
NORMAL[65:91] += 32
NORMAL[48:58] = 48
SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of the values in each [bounds[i], bounds[i + 1])."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[bounds[1:]] - total[bounds[:-1]]


def repeats(values: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each value occurs again in its row: (all but the first, all of them)."""
    mix = values + mixed(row.astype(np.uint64) + np.uint64(1))
    order = np.argsort(mix, kind="stable")
    same = mix[order][1:] == mix[order][:-1]
    later, any_ = np.zeros(len(mix), bool), np.zeros(len(mix), bool)
    later[order[1:]] = same
    any_[order[1:]] |= same
    any_[order[:-1]] |= same
    return later, any_


def lines_and_counts(batch: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Counts per text, and hash, words and row of each line with a word."""
    data, offsets = buffer_of(batch.column("text"))
    rows = np.arange(batch.num_rows)
    inside = word_bytes(data)
    starts, ends = spans(inside, offsets)
    first = per_row(starts, offsets)
    words = span_hashes(data, starts, ends)
    row = np.repeat(rows, np.diff(first))

    runs = window_hashes(words, window)
    at = np.flatnonzero(np.arange(len(runs)) + window <= first[row[: len(runs)] + 1])
    _, again = repeats(runs[at], row[at])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + window, -1)

    line_start, line_end = spans(data != 10, offsets)
    has = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[has], line_end[has]
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    exact, _ = repeats(span_hashes(data, line_start, line_end), line_row)

    # A line's normal form is the sum of its words' hashes, each spread by its place in the line.
    word_line = np.searchsorted(line_end, starts, side="right")
    line_first = np.searchsorted(starts, line_start)
    place = (np.arange(len(starts)) - line_first[word_line] if len(starts) else starts).astype(np.uint64)
    plain = mixed(span_hashes(NORMAL[data], starts, ends) + mixed(place + np.uint64(1)))
    total = np.concatenate(([np.uint64(0)], np.cumsum(plain, dtype=np.uint64)))
    line_last = np.append(line_first[1:], len(starts)) if len(line_first) else line_first
    normal = total[line_last] - total[line_first]

    place = (np.arange(len(words)) - first[row]).astype(np.uint64)
    whole = np.concatenate(([np.uint64(0)], np.cumsum(mixed(words + mixed(place + np.uint64(1))), dtype=np.uint64)))
    by_line = np.searchsorted(line_start, offsets)
    return {
        "n_words": np.diff(first),
        "word_chars": sums(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": sums(SYMBOLS[data], offsets),
        "n_dup_lines": sums(exact, by_line),
        "n_repeat_words": sums(np.cumsum(cover)[:-1] > 0, first),
        "document": whole[first[1:]] - whole[first[:-1]],
        "line_row": line_row,
        "line": normal,
        "line_words": line_last - line_first,
    }


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(
    docs: DataFrame,
    *,
    host: str = "source",
    most_share: float = 0.01,
    least_documents: int = 20,
    least_left: float = 0.5,
    least_words: int = 10,
    most_repeated_pct: int = 20,
) -> DataFrame:
    """Quality counts and a verdict for each row of ``docs``.

    Returns doc_id, the counts below, left_words, base_failed and kept.

    * n_words: words between ASCII white space; word_chars: code points in them;
      n_symbols: characters of ``#*$%&|<>``.
    * n_dup_lines: lines with a word that equal an earlier line of the text.
    * n_repeat_words: words in 5-word windows that the text holds twice or more.
    * left_words: words outside frequent lines.  A line is frequent if more than
      ``most_share`` of the different documents of its ``host`` contain it, and more
      than ``least_documents`` of them; so a host's growth alone changes no verdict.
      Lines count as equal if their words are, whatever the case, digits and white
      space; exact copies of a document count once, as a copied text is not
      boilerplate.

    ``base_failed``: fewer than ``least_words`` words, or over
    ``most_repeated_pct`` percent of them repeated.  ``kept``: not failed, and at
    least ``least_left`` of the words are left.  Null and empty texts fail.  Rows
    with a null host share one.  Every row is judged, repeated ones alike.
    """
    source = docs.select(
        F.monotonically_increasing_id().alias("file"),
        F.col("doc_id").cast("long"),
        F.xxhash64(host).alias("host"),
        "text",
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = lines_and_counts(part, 5)
                ends = np.searchsorted(found["line_row"], np.arange(part.num_rows + 1))
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
                    for values in (found["line"].view(np.int64), found["line_words"].astype(np.int32))
                ]
                columns = [pa.array(found[c].astype(np.int64)) for c in COUNTS]
                columns += [pa.array(found["document"].view(np.int64)), *lists]
                names = ["file", "doc_id", "host", *COUNTS, "document", "lines", "line_words"]
                yield pa.RecordBatch.from_arrays([part["file"], part["doc_id"], part["host"], *columns], names)

    counts = ", ".join(f"{c} long" for c in COUNTS)
    # Written once: texts are read a single time, and row numbers must not change.
    files = materialize(
        source.mapInArrow(
            scan, f"file long, doc_id long, host long, {counts}, document long, lines array<long>, line_words array<int>"
        ),
        "lines",
    )
    each = files.select("file", "host", "document", F.explode(F.arrays_zip("lines", "line_words")).alias("l"))
    each = each.select("file", "host", "document", F.col("l.lines").alias("line"), F.col("l.line_words").alias("words"))
    hosts = files.select("host", "document").distinct().groupBy("host").agg(F.count("*").alias("documents"))
    frequent = (
        each.select("host", "line", "document")
        .distinct()
        .groupBy("host", "line")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") > least_documents)
        .join(hosts, "host")
        .where(F.col("n") > most_share * F.col("documents"))
        .select("host", "line")
    )
    removed = each.join(frequent, ["host", "line"]).groupBy("file").agg(F.sum("words").alias("removed"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_pct * F.col("n_words"))
    left = F.col("n_words") - F.coalesce("removed", F.lit(0))
    return files.join(removed, "file", "left").select(
        "doc_id",
        *COUNTS,
        left.alias("left_words"),
        failed.alias("base_failed"),
        (~failed & (left >= least_left * F.col("n_words"))).alias("kept"),
    )
