"""Token alignment, ranked lexical search and web archives, held against plain versions."""

from __future__ import annotations

import base64
import hashlib
import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencelab.llm import alignment, jobs, lexical_search, warc


def tokenizer_files() -> list[str]:
    return [jobs.tokenizer_path(name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@cache
def loaded_tokenizers() -> tuple:
    """Both tokenizers and the bytes of their tokens."""
    import sentencepiece
    from tokenizers import Tokenizer

    files = tokenizer_files()
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    bytes_a = {i: t for t, i in alignment.byte_level_tokens(open(files[0], encoding="utf-8").read()).items()}
    return a, b, bytes_a, alignment.piece_tokens(open(files[1], "rb").read())


def plain_groups(text: str | None) -> tuple:
    """Token groups of a text, by looking up every end of A among those of B."""
    if not text:
        return ()
    tokenizer_a, tokenizer_b, bytes_a, bytes_b = loaded_tokenizers()
    a, b = tokenizer_a.encode(" " + text, add_special_tokens=False), tokenizer_b.encode(text)
    ends = []
    for ids, table in ((a.ids, bytes_a), (b, bytes_b)):
        if b"".join(table[i] for i in ids) != (" " + text).encode():
            return ()
        ends.append({int(e): n + 1 for n, e in enumerate(np.cumsum([len(table[i]) for i in ids]))})
    groups, last = [], (0, 0)
    for end in sorted(ends[0].keys() & ends[1].keys()):
        cut = ends[0][end], ends[1][end]
        groups.append((tuple(a.ids[last[0] : cut[0]]), tuple(b[last[1] : cut[1]])))
        last = cut
    return tuple(groups)


def test_token_groups_and_link_counts(spark, odd_docs, no_docs):
    files = tokenizer_files()
    extra = spark.createDataFrame(
        [(900, "<|endoftext|> naïve 中文字符, 😀😀 x\u0000y  \n"), (901, "don't"), (901, "don't")], "doc_id long, text string"
    )
    docs = odd_docs.select("doc_id", "text").unionByName(extra)
    docs = docs.select("*", F.lit("taken").alias("groups"), F.lit("taken").alias("n_a"), F.lit("taken").alias("a"))
    aligned = alignment.align(docs, *files).cache()
    rows = alignment.rate_links(aligned, alignment.link_counts(aligned)).collect()
    want = [(r.doc_id, plain_groups(r.text)) for r in docs.collect()]

    def read(listed: str) -> tuple:
        return tuple(tuple(tuple(map(int, ids.split(","))) for ids in g.split("|")) for g in listed.split(";") if g)

    found = [(r.doc_id, read(r.groups)) for r in rows]
    assert Counter(found) == Counter(want)
    links = Counter((a[-1], b[-1]) for _, groups in want for a, b in groups)
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    for r, (_, groups) in zip(rows, found):
        pairs = [(a[-1], b[-1]) for a, b in groups]
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert r.count_sum == sum(links[p] for p in pairs)
        assert r.n_best == sum(links[p] == most[p[1]] for p in pairs)
    empty = alignment.align(no_docs, *files)
    assert alignment.rate_links(empty, alignment.link_counts(empty)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_shared_ends_equal_the_intersection(seed):
    rng = np.random.default_rng(seed)
    top = int(rng.integers(2, 400))
    a, b = (np.append(np.flatnonzero(rng.random(top) < p), top) for p in rng.random(2))
    found = alignment.shared_ends(a, b, np.array([len(a) - 1]))
    assert a[found].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def plain_search(docs: list, items: dict[int, str], k: int) -> list[tuple]:
    """Scores every document for every item."""
    upper = {i: i + 32 for i in range(65, 91)}
    found = [re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(upper)) for _, t in docs]
    n_docs, n_terms = sum(map(bool, found)), sum(map(len, found))
    df = Counter(t for words in found for t in set(words))
    out = []
    for item, text in items.items():
        wanted = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(upper)))
        scores = []
        for (doc_id, _), words in zip(docs, found):
            m, tf = 10 + 90 * len(words) * n_docs // max(1, n_terms), Counter(words)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * tf[t] // (1000 * tf[t] + 8 * m))
                for t in wanted
                if t in tf
            )
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        out += [(item, n + 1, None if gone else i, -s) for n, (s, gone, i) in enumerate(sorted(scores)[:k])]
    return sorted(out, key=lambda r: r[:2])


def test_search_equals_scoring_everything(spark, odd_docs, no_docs, monkeypatch):
    docs = odd_docs.select("doc_id", "text", F.lit(1).alias("key"), F.lit("x").alias("bag"), F.lit(2).alias("m"))
    texts = [(r.doc_id, r.text) for r in docs.collect()]
    items = {i: " ".join(texts[i][1].split()[:9]) if texts[i][1] else None for i in range(0, 40, 3)}
    items |= {100: None, 101: "-- !", 102: "A b, C", 103: "nowhere999"}
    asked = spark.createDataFrame(list(items.items()), "item_id long, text string").withColumn("score", F.lit("x"))
    want = plain_search(texts, items, 7)

    def found():
        return sorted((tuple(r) for r in lexical_search.search(docs, asked, k=7).collect()), key=lambda r: r[:2])

    assert found() == want
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 6)
    monkeypatch.setattr(lexical_search, "CELLS", 40)
    assert found() == want
    assert lexical_search.search(no_docs, asked).count() == 0
    assert lexical_search.search(docs, asked.limit(0)).count() == 0


def test_archives_give_every_page_back(spark, scratch_dir):
    long = "é中😀x" * 5000
    rows = [(5, "http://a/1", "same"), (3, None, "same"), (9, "http://a/\r\n2", "same"), (1, "u", long), (2, "u", long)]
    rows += [(7, "u", None), (8, "u", ""), (None, "u", "own"), (None, "u", "same"), (10, "u", "0\r\n\r\nWARC/1.1\r\n"), (11, "u", "é" * 70)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("taken"))
    warc.write_archives(pages, scratch_dir + "/pages", segment=1000)
    found = warc.read_archives(spark, scratch_dir + "/pages").collect()
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))

    def expected(page_id, html):
        payload = (html or "").encode()
        original = first.get(html or "", page_id)
        kept = original == page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return str(page_id), "response" if kept else "revisit", len(payload), digest, payload if kept else None, None if kept else str(original)

    got = [
        (str(r.fields.get("page-id")), r.record_type, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) if r.payload != b"" else b"", r.fields.get("refers-to-page-id"))
        for r in found
    ]
    assert Counter(got) == Counter(expected(i, html) for i, _, html in rows)
    assert all(r.complete for r in found)
    warc.write_archives(pages.limit(0), scratch_dir + "/none")
    assert warc.read_archives(spark, scratch_dir + "/none").count() == 0


def test_damaged_series_have_no_payload(spark, scratch_dir):
    """Segments made up for the test: complete, one missing in the middle, one of another length."""
    def series(name: str, parts: dict[int, bytes], total: int) -> list[bytes]:
        out = [warc.record("response", parts[1], {"WARC-Record-ID": name, "WARC-Segment-Number": 1})]
        for number, part in list(parts.items())[1:]:
            fields = {"WARC-Record-ID": f"{name}{number}", "WARC-Segment-Origin-ID": name, "WARC-Segment-Number": number}
            out.append(warc.record("continuation", part, fields | {"WARC-Segment-Total-Length": total}))
        return out

    records = series("right", {1: b"ab", 2: b"cd", 3: b"e"}, 5) + series("gap", {1: b"ab", 3: b"e"}, 3) + series("short", {1: b"ab", 2: b"c"}, 5)
    records.append(warc.record("metadata", b"note", {"WARC-Record-ID": "m"}))
    with open(f"{scratch_dir}/made-up.warc", "wb") as out:
        out.write(b"".join(r + warc.END for r in reversed(records)))
    found = {r.record_id: (r.complete, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, scratch_dir).collect()}
    assert found == {"right": (True, b"abcde"), "gap": (False, None), "short": (False, None), "m": (True, b"note")}
