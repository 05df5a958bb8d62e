"""Near copies, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import subprocess
import sys

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from audiencelab.llm import fingerprints, graph, packing, simhash, substrings
from audiencelab.llm.words import buffer_of, span_hashes, spans, window_hashes, word_bytes


def simhash_of(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(odd_docs):
    rows = odd_docs.collect()
    prints = [simhash_of(r.text) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    ids = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = sorted((str(r.doc_id), p, str(ids[g])) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(odd_docs).collect()
    assert sorted((str(r.doc_id), r.fingerprint % (1 << 64), str(r.component_id)) for r in found) == want


def test_one_of_each_group_stays(odd_docs):
    kept = simhash.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert 50 in ids and not {51, 52, 53, 54} & set(ids)
    # Of the texts without words the first stays; the row without an id and a copy elsewhere goes.
    assert 70 in ids and not {71, 72} & set(ids) and ids.count(None) == 1


def test_each_group_keeps_one_where_texts_share_an_id(spark):
    # Made-up texts: id 5 has a copy of document 1 and two texts of its own, one of which document 9 repeats.
    copied, own, other = (" ".join(f"{name}{i}" for i in range(30)) for name in "abc")
    rows = [(1, copied), (5, copied), (5, own), (5, own), (5, other), (9, own)]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept)) == [(1, copied), (5, own), (5, other)]


def test_texts_that_share_an_id_link_no_groups(spark):
    one, other = ("first text about ships and the sea", "second text on trees in a wood")
    rows = [(3, one), (5, one), (5, other), (8, other)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 5), (8, 5)]


def test_columns_named_like_helpers_are_kept(spark):
    rows = [(1, "same text", "a", 7, 1, 5), (2, "same text", "b", 8, 2, 6), (3, "another one here", "c", 9, 3, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _key string, _TEXT_HASH int, _group int, length int")
    assert sorted(map(tuple, simhash.keep_one(docs).collect())) == [rows[0], rows[2]]
    packed = packing.pack(docs, capacity=20)
    assert packed.columns == [*docs.columns, "sequence_id", "offset"]
    assert sorted(tuple(r)[:6] for r in packed.collect()) == rows


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(159, 200), (7, 7)]
    found = {r.node: r.component for r in graph.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {n for n, c in found.items() if c == 0} == set(range(1, 31))
    assert {n for n, c in found.items() if c == 100} == {*range(101, 160), 200}


def cut(rows, size):
    """What should be left of each text, by comparing every window with all before it."""
    seen, left = {}, {}
    order = sorted((r for r in rows if r.doc_id is not None), key=lambda r: r.doc_id)
    for r in order:
        words = (r.text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), (r.doc_id, i)) != (r.doc_id, i):
                gone[i : i + size] = [True] * size
        left[r.doc_id] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return left


def test_repeated_passages_equal_brute_force(odd_docs):
    found = substrings.remove_repeats(odd_docs, size=20)
    assert found.columns == ["doc_id", "lang", "source", "length", "text", "n_words", "n_removed"]
    want = cut(odd_docs.collect(), 20)
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        if r.doc_id is not None:
            assert (r.n_words, r.n_removed, b" ".join((r.text or "").encode().split()).decode()) == want[r.doc_id]
    # Rows without an id come last: the copy among them is empty now, the other text whole.
    assert sorted(r.n_removed == r.n_words for r in rows if r.doc_id is None) == [False, True]


def test_passages_of_texts_that_share_an_id(spark):
    # Made-up texts: id 5 has a copy of document 1 and a text of its own, which document 9 repeats.
    copied, own = (" ".join(f"{name}{i}" for i in range(30)) for name in "ab")
    rows = spark.createDataFrame([(1, copied), (5, copied), (5, own), (9, own)], "doc_id long, text string")
    found = {(r.doc_id, r.n_removed, r.text) for r in substrings.remove_repeats(rows, size=20).collect()}
    assert found == {(1, 0, copied), (5, 30, ""), (5, 0, own), (9, 30, "")}


def test_equal_words_have_equal_hashes():
    import pyarrow as pa

    texts = ["one two one", None, "", "two é one\ttwo", "x" * (3 << 20) + " y " + "x" * (3 << 20)]
    data, offsets = buffer_of(pa.array(["skipped", *texts]).slice(1))
    starts, ends = spans(word_bytes(data), offsets)
    words = [data[s:e].tobytes() for s, e in zip(starts, ends)]
    assert words == b" ".join((t or "").encode() for t in texts).split()
    hashes = span_hashes(data, starts, ends)
    assert len(set(hashes)) == len(set(words))
    assert all((hashes[i] == hashes[j]) == (words[i] == words[j]) for i in range(len(words)) for j in range(len(words)))
    pairs = window_hashes(hashes, 2)
    assert pairs[0] != pairs[1] and len(pairs) == len(words) - 1


def test_fingerprints_ignore_order_and_can_be_updated(spark):
    text = F.col("text")
    rows = spark.createDataFrame([("A b.\nC d.\nE.",), ("E.\nA b.\nC d.",), ("A b.\nE.",), ("C d.",), (None,)], "text string")
    a, moved, less, part, none = (r.p for r in rows.select(fingerprints.fingerprint(text).alias("p")).collect())
    assert a == moved != less and set(none) == {0}
    pair = spark.createDataFrame([(a, less, part)], "a array<long>, b array<long>, c array<long>")
    r = pair.select(
        fingerprints.insert(F.col("b"), F.col("c")).alias("joined"),
        fingerprints.delete(F.col("a"), F.col("c")).alias("without"),
        fingerprints.likeness(F.col("a"), F.col("b")).alias("near"),
        fingerprints.likeness(F.col("a"), F.col("a")).alias("same"),
    ).first()
    assert r.joined == a and r.without == less and 0.4 < r.near < 1 and r.same == 1


def test_likeness_of_texts_with_many_paragraphs(spark):
    def numbered(name: str, n: int):
        return F.concat_ws("\n", F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(F.lit(name), i.cast("string"))))

    texts = {"a": numbered("a", 70_000), "half": numbered("a", 35_000), "b": numbered("b", 70_000)}
    texts |= {"line": F.repeat(F.lit("same\n"), 40_000), "less": F.repeat(F.lit("same\n"), 20_000)}
    prints = spark.range(1).select(*[fingerprints.fingerprint(text).alias(name) for name, text in texts.items()])
    pairs = [("a", "b"), ("a", "half"), ("line", "less"), ("line", "b")]
    other, half, line, apart = spark.createDataFrame(prints.collect()).select(
        *[fingerprints.likeness(F.col(x), F.col(y)).alias(x + y) for x, y in pairs]
    ).first()
    # Sharing half of one's paragraphs gives 2 * 1/2 / (1 + 1/2) or, for one repeated line, 2 * 1/2 / (1 + 1/4).
    assert other < 0.4 and 0.5 < half < 0.85 and abs(line - 0.8) < 0.01 and apart < 0.4


def test_next_document_across_blocks(odd_docs, no_docs):
    rows = fingerprints.with_next(odd_docs.where("doc_id != 1"), block=8).collect()
    texts = {r.doc_id: r.text for r in rows if r.doc_id is not None}
    ids = sorted(texts)
    after = {r.doc_id: r.next_text for r in rows}
    assert len(ids) == len(rows) and all(after[i] == texts[j] for i, j in zip(ids, ids[1:] + ids[:1]))
    assert fingerprints.with_next(no_docs).count() == 0


def test_no_documents(no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.keep_one(no_docs).count() == 0
    assert substrings.remove_repeats(no_docs).count() == 0


def test_windows_are_made_and_compared_once(odd_docs):
    texts = odd_docs.selectExpr("doc_id as key", "xxhash64(text) as text_hash", "text")
    plan = substrings.later_windows(texts, 20)._jdf.queryExecution().optimizedPlan().toString()
    # Seeds are counted and looked up; windows are ordered in the rows that are sent.
    assert plan.count("MapInArrow") == 3


def test_tasks_load_no_pandas():
    # Each Python worker would hold it, about 45 MB, through all stages.
    code = "import sys, corpus_pipeline; sys.exit('pandas' in sys.modules)"
    assert subprocess.run([sys.executable, "-c", code]).returncode == 0
