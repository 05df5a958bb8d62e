"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are split into blocks.  Two fingerprints that differ in at most
``max_bits`` bits agree on all but ``max_bits`` blocks, so they meet under at
least one choice of agreeing blocks; the Hamming distance is then verified
among the few fingerprints that meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.graph import components
from audiencelab.llm.keys import document_key, free_names, real_id
from audiencelab.session import materialize


def fingerprints(docs: DataFrame, *, shingle: int = 3, text_hash: bool = False) -> DataFrame:
    """``key`` (see keys) and ``fingerprint`` (signed 64-bit) of every row's whole text.

    With ``text_hash``, a column of this name tells texts with one key apart.

    A-Z are lower-cased; words are parted by ASCII white space.  A bit is set
    if it is set in over half of the XXH64 hashes (seed 42) of all
    ``shingle``-word runs, repeats included.  Fewer words form one run; no
    words, or a null text, give fingerprint zero.
    """

    ids = {"key": document_key()} | ({"text_hash": F.xxhash64("text")} if text_hash else {})
    names = [*ids, "fingerprint"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in batches:
            out = np.zeros(batch.num_rows, np.uint64)
            for row, text in enumerate(batch["text"]):
                words = (text.as_py() or "").encode().lower().split()
                votes, total = np.zeros(64, np.int64), 0
                for at in range(0, max(1, len(words) - shingle + 1) if words else 0, 1 << 16):
                    part = words[at : at + (1 << 16) + shingle - 1]
                    runs = zip(*(part[k:] for k in range(min(shingle, len(part)))))
                    hashes = np.array([xxh64_intdigest(b" ".join(run), 42) for run in runs], ">u8")
                    votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                    total += len(hashes)
                if total:
                    out[row] = np.packbits(2 * votes > total).view(">u8")[0]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names[:-1]], pa.array(out.view(np.int64))], names)

    rows = docs.select(*[column.alias(name) for name, column in ids.items()], "text")
    return rows.mapInArrow(scan, ", ".join(f"{name} long" for name in names))


def spanning_links(fingerprint: np.ndarray, node: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints connected by distances up to ``max_bits``.

    Each fingerprint is compared with those not yet reached, so a dense group
    yields one link a member, not one a pair.
    """
    links = []
    rest_f, rest_n = fingerprint, node
    while len(rest_f):
        frontier = [(rest_f[0], rest_n[0])]
        rest_f, rest_n = rest_f[1:], rest_n[1:]
        while frontier and len(rest_f):
            f, n = frontier.pop()
            near = np.bitwise_count(rest_f ^ f) <= max_bits
            if near.any():
                found = list(zip(rest_f[near], rest_n[near]))
                links += [(int(n), int(m)) for _, m in found]
                frontier += found
                rest_f, rest_n = rest_f[~near], rest_n[~near]
    return links


def near_links(nodes: DataFrame, *, max_bits: int = 3, blocks: int = 6) -> DataFrame:
    """Links (a, b) connecting distinct fingerprints ``max_bits`` bits apart or less.

    ``nodes`` has a row (node, fingerprint) per distinct fingerprint.
    """
    edges = [64 * b // blocks for b in range(blocks + 1)]
    masks = [
        sum(((1 << edges[b + 1]) - (1 << edges[b])) for b in chosen)
        for chosen in combinations(range(blocks), blocks - max_bits)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = nodes.select(
        "node",
        "fingerprint",
        F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "shared"),
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by (choice, shared); the last group waits for the next batch."""
        waiting: list[pa.RecordBatch] = []

        def links(table: pa.Table) -> pa.RecordBatch:
            choice, shared, node, prints = (
                table[c].to_numpy() for c in ("choice", "shared", "node", "fingerprint")
            )
            new = np.flatnonzero((choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1])) + 1
            starts, ends = np.append(0, new), np.append(new, len(choice))
            found: list[tuple[int, int]] = []
            for s, e in zip(starts, ends):
                if e - s > 1:
                    found += spanning_links(prints[s:e].view(np.uint64), node[s:e], max_bits)
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            if batch.num_rows == 0:
                continue
            choice, shared = batch["choice"].to_numpy(), batch["shared"].to_numpy()
            last = int(np.flatnonzero((choice != choice[-1]) | (shared != shared[-1]))[-1:].sum())
            cut = last + 1 if choice[0] != choice[-1] or shared[0] != shared[-1] else 0
            first = waiting[0] if waiting else None
            if first is not None and (
                first["choice"][0].as_py() != choice[0] or first["shared"][0].as_py() != shared[0]
            ):
                yield links(pa.Table.from_batches(waiting))
                waiting = []
            if cut:
                yield links(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield links(pa.Table.from_batches(waiting))

    # The salt-free key is safe here: a group holds distinct fingerprints, 16 bytes each, never texts.
    return (
        keyed.repartition("choice", "shared")
        .sortWithinPartitions("choice", "shared")
        .mapInArrow(verify, "a long, b long")
    )


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fingerprint, component_id.

    Documents whose fingerprints differ in ``max_bits`` bits or less are
    linked; ``component_id`` is the smallest doc_id reachable over links.
    Equal texts always share a component, and so do all texts without words.
    A row without a doc_id is a document too, but names no component:
    ``component_id`` is null where no member has an id.
    """
    return classes(docs, shingle, max_bits).select(
        real_id("key").alias("doc_id"), "fingerprint", real_id("component").alias("component_id")
    )


def classes(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """(key, fingerprint, component) per row of ``docs``, by document key; a component is its smallest key."""
    prints = materialize(fingerprints(docs, shingle=shingle), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    grouped = materialize(group_fingerprints(firsts, max_bits), "groups")
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component"))
    named = grouped.join(smallest, "group").select("fingerprint", "component")
    return prints.join(named, "fingerprint").select("key", "fingerprint", "component")


def group_fingerprints(firsts: DataFrame, max_bits: int) -> DataFrame:
    """Add each fingerprint's ``group``, the smallest fingerprint reachable over links.

    Fingerprints are their own nodes, as one id may have texts in several groups.
    """
    links = near_links(firsts.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits=max_bits)
    roots = components(links).withColumnRenamed("node", "fingerprint")
    return firsts.join(roots, "fingerprint", "left").select(
        *firsts.columns, F.coalesce("component", "fingerprint").alias("group")
    )


def keep_one(docs: DataFrame, *, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group is kept.

    The document with the smallest doc_id stays; one without an id stays only
    where no member has one.  Of rows that repeat both id and text, one stays.
    Different texts with one id are documents of their own: each group keeps one.
    """
    prints = materialize(fingerprints(docs, shingle=shingle, text_hash=True), "fingerprints")
    firsts = prints.groupBy("fingerprint").agg(F.min(F.struct("key", "text_hash")).alias("first"))
    kept = group_fingerprints(firsts, max_bits).groupBy("group").agg(F.min("first").alias("first"))
    document = key, text_hash = free_names(docs, "_key", "_text_hash")
    kept = kept.select(F.col("first.key").alias(key), F.col("first.text_hash").alias(text_hash))
    keyed = docs.withColumn(key, document_key()).withColumn(text_hash, F.xxhash64("text"))
    return keyed.join(kept, document, "left_semi").dropDuplicates(document).drop(*document)
