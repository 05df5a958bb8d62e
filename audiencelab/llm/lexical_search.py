"""The documents that match each of a set of items best, by the terms they share.

Documents are reduced to the items' vocabulary.  Those left with the same term
frequencies and the same length measure score alike for every item, so each such
class is scored once and its members are put in its place at the end.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.llm.keys import document_key, real_id
from audiencelab.session import materialize

#: Items searched in one pass over the documents; their terms travel to every task.
ITEMS_AT_ONCE = 5000
#: Scores (classes times items) and shares of scores held at a time.
CELLS = 1 << 21
#: Bytes of terms: ASCII letters, lower-cased, digits, and all bytes of other characters.
TERM_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """Maximal runs of ASCII letters, digits and non-ASCII characters; only A-Z are lower-cased."""
    return (text or "").encode().translate(TERM_BYTES).split()


def search(docs: DataFrame, items: DataFrame, *, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text.  With N documents
    that have a term, L terms in all of them and ``df`` documents that hold a term,
    the term weighs ``floor(1000 ln((2N+2)/(2df+1)))``.  A document of n terms has
    the length measure ``m = 10 + 90nN div L`` and adds, for each term of the item
    that it holds ``tf`` times, the weight times ``10^9 tf div (1000 tf + 8m)``.

    Equal scores go by ascending doc_id, documents without an id last.  Only
    scores above 0 count, so an item without known terms has no row.  Rows that
    repeat a doc_id are documents of their own; rows that repeat an item_id are one
    item.  Null texts have no terms.  Other columns aren't read.
    """
    blocks = max(1, math.ceil(items.count() / ITEMS_AT_ONCE))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    parts = [search_block(docs, items.where(block == i), k) for i in range(blocks)]
    return reduce(DataFrame.unionByName, parts)


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(key, n, bag): all terms of a document, and those of the vocabulary with their counts.

    A bag lists term number and count, ascending by term, as 32-bit integers.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.get
        for batch in batches:
            n, found = [], []
            for text in batch["text"]:
                words = terms(text.as_py())
                n.append(len(words))
                counts = Counter(map(known, words))
                counts.pop(None, None)
                found.append(np.array(sorted(counts.items()), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(n, pa.int64()), pa.array(found, pa.binary())], ["key", "n", "bag"])

    return docs.select(document_key().alias("key"), "text").mapInArrow(scan, "key long, n long, bag binary")


def document_frequencies(found: DataFrame, terms_known: int) -> np.ndarray:
    """Number of bags that hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms_known, np.int64)
        for batch in batches:
            for bag in batch["bag"]:
                total[np.frombuffer(bag.as_buffer(), "<u4")[::2]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["term", "df"])

    rows = found.select("bag").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    total = np.zeros(terms_known, np.int64)
    total[rows["term"].to_numpy()] = rows["df"].to_numpy()
    return total


def search_block(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """``search`` for as many items as one task can hold."""
    held: dict[int | None, set[bytes]] = defaultdict(set)
    for row in items.select("item_id", "text").collect():
        held[row["item_id"]].update(terms(row["text"]))
    ids = sorted(held, key=lambda i: (i is None, i or 0))
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*held.values())))}

    found = materialize(bags(docs, vocabulary), "bags")
    n_docs, n_terms = found.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = document_frequencies(found, len(vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)

    # The items that hold each term, term by term.
    pairs = np.array([(vocabulary[t], i) for i, item in enumerate(ids) for t in held[item]], np.int64).reshape(-1, 2)
    pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
    holders = pairs[:, 1]
    first_holder = np.searchsorted(pairs[:, 0], np.arange(len(vocabulary) + 1))

    measure = F.lit(10) + F.expr(f"(90 * n * {n_docs}L) div {max(n_terms, 1)}L")
    measured = found.where(F.length("bag") > 0).select("key", measure.cast("long").alias("m"), "bag")
    # Grouping hashes the bags and compares them whole.
    classes = measured.groupBy("m", "bag").agg(F.min("key").alias("first"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The k best classes of each item in this task, ties by their first member."""
        best = None
        for batch in batches:
            for at in range(0, batch.num_rows, max(1, CELLS // len(ids))):
                part = batch.slice(at, max(1, CELLS // len(ids)))
                row, item, points = above(totals(part), k)
                taken = pa.Table.from_batches([part]).take(pa.array(row))
                new = pa.table({"item": item, "score": points, **{c: taken[c] for c in ("first", "m", "bag")}})
                best = top(new if best is None else pa.concat_tables([best, new]))
        if best is not None:
            yield from best.combine_chunks().to_batches(max_chunksize=10_000)

    def totals(part: pa.RecordBatch) -> np.ndarray:
        """Score of each class for each item."""
        out = np.zeros(part.num_rows * len(ids), np.int64)
        sizes = [len(b.as_buffer()) // 8 for b in part["bag"]]
        flat = np.frombuffer(b"".join(part["bag"].to_pylist()), "<u4").astype(np.int64)
        term, tf = flat[::2], flat[1::2]
        row = np.repeat(np.arange(part.num_rows), sizes)
        share = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * part["m"].to_numpy()[row]))
        times = first_holder[term + 1] - first_holder[term]
        ends = np.cumsum(times)
        start = 0
        while start < len(term):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + CELLS, "right")))
            n = times[start:stop]
            place = np.arange(n.sum()) - np.repeat(ends[start:stop] - n - done, n) + np.repeat(first_holder[term[start:stop]], n)
            np.add.at(out, np.repeat(row[start:stop] * len(ids), n) + holders[place], np.repeat(share[start:stop], n))
            start = stop
        return out.reshape(part.num_rows, len(ids))

    def top(table: pa.Table) -> pa.Table:
        item, points, first = (table[c].to_numpy() for c in ("item", "score", "first"))
        order = np.lexsort((first, -points, item))
        place = np.arange(len(order)) - np.searchsorted(item[order], item[order])
        return table.take(pa.array(order[place < k])).combine_chunks()

    best = classes.mapInArrow(score, "item long, score long, first long, m long, bag binary")
    by_class = Window.partitionBy("item").orderBy(F.desc("score"), "first")
    # No document outside an item's k best classes can be among its k best documents.
    best = best.withColumn("place", F.row_number().over(by_class)).where(F.col("place") <= k)
    best = materialize(best.select("item", "score", "m", "bag"), "best_classes")
    member = Window.partitionBy("m", "bag").orderBy("key")
    members = measured.join(best.select("m", "bag").distinct(), ["m", "bag"])
    members = members.withColumn("place", F.row_number().over(member)).where(F.col("place") <= k)
    ranked = Window.partitionBy("item").orderBy(F.desc("score"), "key")
    names = items.sparkSession.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return (
        best.join(members, ["m", "bag"])
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .join(names, "item")
        .select("item_id", "rank", real_id("key").alias("doc_id"), "score")
    )


def above(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the scores above 0 that are among the k highest of their column, ties included."""
    edge = np.partition(scores, -k, axis=0)[-k] if k < len(scores) else np.zeros(scores.shape[1], np.int64)
    row, column = np.nonzero((scores >= edge) & (scores > 0))
    return row, column, scores[row, column]
