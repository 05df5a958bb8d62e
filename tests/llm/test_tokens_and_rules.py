"""Packing, byte-level BPE, shards, licence notices and quality rules."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from audiencelab.llm import byte_bpe, jobs, licenses, line_quality, packing, sharding


def test_pieces_hold_all_tokens_and_fill_sequences(odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path("word_bpe_49k.json")
    packed = packing.pack(packing.token_pieces(odd_docs, path, capacity=256), capacity=256).collect()
    tokenizer = Tokenizer.from_file(path)
    want = Counter()
    for r in odd_docs.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
        want.update((r.doc_id, n, at, tuple(ids[at : at + 256])) for n, at in enumerate(range(0, len(ids), 256)))
    assert Counter((r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4"))) for r in packed) == want
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        ends = [0, *(o + n for o, n in sorted(members))]
        assert [o for o, _ in sorted(members)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack(packing.token_pieces(no_docs, path)).count() == 0


def test_words_have_the_ids_of_the_tokenizer():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_path("word_bpe_49k.json")
    words = "don't It's, 's x' naïve ÅNGSTRÖM... ΑΣ İx ß. É_ _É a_b 1a !a x\u0301 a!\u0301 ½ µm × a× K ﬁ 中文, 😀".split()
    words += ["<|endoftext|>", "a<|endoftext|>b", "a~`\\]^[", "a\xa0b", "a\tb.", "x" * 5000]
    tokenizer = Tokenizer.from_file(path)
    found = packing.word_encoder(tokenizer.to_str())(words)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        tokenizer.encode(w, add_special_tokens=False).ids for w in words
    ]


def test_exchanges_empty_bins_and_lose_nothing():
    lengths = np.array([6, 5, 5, 4, 4, 3, 3])
    bins = packing.exchange([[0, 5], [1, 3], [2, 4], [6]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(7))
    assert all(lengths[b].sum() <= 10 for b in bins)


def test_encoding_equals_the_library_and_decodes(odd_docs, no_docs):
    import tiktoken

    path = jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    own = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    docs = odd_docs.where("length(text) < 50000 or text is null").union(
        odd_docs.limit(1).withColumn("text", F.lit("I'll  pay   12€ <|endoftext|> 日本語🙂 'sup \r\n\n"))
    )
    found = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    want = Counter((r.doc_id, tuple(own.encode_ordinary(r.text or "")), (r.text or "").encode()) for r in docs.collect())
    assert Counter((r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in found) == want
    assert byte_bpe.encode(no_docs, path).count() == 0


def test_texts_are_sent_once_and_in_blocks(odd_docs, monkeypatch, scratch_dir, spark):
    odd_docs.write.parquet(f"{scratch_dir}/docs")
    docs = spark.read.parquet(f"{scratch_dir}/docs")
    path = jobs.tokenizer_path("byte_bpe_multi_50k.tiktoken")
    want = Counter((r.doc_id, tuple(r.token_ids)) for r in byte_bpe.encode(docs, path).collect())
    monkeypatch.setattr(byte_bpe, "BLOCK_WORDS", 20)
    monkeypatch.setattr(byte_bpe, "STEP", 7)
    encoded = byte_bpe.encode(docs, path)
    assert Counter((r.doc_id, tuple(r.token_ids)) for r in encoded.collect()) == want
    # Words are encoded from the same shuffled rows that hold the texts.
    frame = encoded.groupBy().count()
    frame.collect()
    assert "ReusedExchange" in frame._jdf.queryExecution().executedPlan().toString()


def test_shards_hold_the_mixture(odd_docs, no_docs, scratch_dir, spark):
    rows = sharding.interleave(odd_docs, shards=4).collect()
    assert len(rows) == odd_docs.count()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for source in {r.source for r in rows}:
        own = Counter(r.shard for r in rows if r.source == source)
        assert max(own[s] for s in range(4)) - min(own[s] for s in range(4)) <= 2
    sharding.write_shards(sharding.interleave(odd_docs, shards=4), f"{scratch_dir}/shards")
    assert spark.read.parquet(f"{scratch_dir}/shards").count() == len(rows)
    assert sorted(os.listdir(f"{scratch_dir}/shards"))[-1] == "shard=3"
    assert sharding.interleave(no_docs).count() == 0


def test_licence_notices(spark, no_docs):
    # Made-up files around public licence names.
    texts = [
        "Foo bar.\nReleased under the MIT License. All rights reserved! all  RIGHTS-reserved",
        "licensed under CC BY-NC 4.0",
        "by cc license mit general license public",
        "GNU Lesser General Public License",
        None,
        "",
    ]
    docs = spark.createDataFrame([(i % 5, t) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = licenses.scan(docs, phrases=jobs.LICENCE_PHRASES).collect()
    found = Counter()
    for r in rows:
        base = tuple(sorted((m.start, m.label) for m in r.phrase_matches or []))
        found[r.doc_id, r.n_words, base, tuple(sorted(m.label for m in r.notice_matches or []))] += 1
    assert found == Counter(
        [
            (0, 13, ((7, "reserved"), (10, "reserved")), ("mit",)),
            (1, 7, ((2, "cc-by"),), ("cc-by-nc",)),
            (2, 7, (), ()),
            (3, 5, ((2, "gpl"),), ("lgpl",)),
            (4, 0, (), ()),
            (0, 0, (), ()),
        ]
    )
    assert licenses.scan(no_docs, phrases=jobs.LICENCE_PHRASES).count() == 0


def test_quality_counts_equal_brute_force(odd_docs, no_docs):
    want = Counter()
    for r in odd_docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        again = {i + k for i, run in enumerate(runs) if count[run] > 1 for k in range(5)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        want[r.doc_id, *counts, len(words) < 10 or 100 * len(again) > 20 * len(words)] += 1
    rows = line_quality.judge(odd_docs).collect()
    assert Counter((r.doc_id, *(r[c] for c in line_quality.COUNTS), r.base_failed) for r in rows) == want
    assert line_quality.judge(no_docs).count() == 0


@pytest.mark.parametrize("host, kept", [("same", [False] * 6), ("own", [True] * 6)])
def test_documents_of_frequent_lines_go(spark, host, kept):
    menu = "Home news  sport\nRead more about us here\nTerms of use apply to 12 pages"
    rows = [(i, f"{menu.upper() if i % 2 else menu}\nonly{i} here", "h" if host == "same" else f"h{i}") for i in range(6)]
    rows.append((6, " ".join(f"w{i}" for i in range(30)) + f"\n{menu}", "h"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.kept for r in line_quality.judge(docs, least_documents=3).collect()}
    assert [found[i] for i in range(6)] == kept and found[6]


@pytest.mark.parametrize("others, kept", [(20, False), (700, True)])
def test_a_line_is_frequent_by_its_share_of_the_host(spark, others, kept):
    """Six short documents share a menu; the host's other documents don't."""
    menu = "Home news sport weather and more from all of our many pages"
    rows = [(i, f"{menu}\nonly{i} here", "h") for i in range(6)]
    # Digits are alike in compared lines, so the other documents' words are told apart by letters.
    letters = str.maketrans("0123456789", "abcdefghij")
    rows += [(i, " ".join(f"w{i}x{n}" for n in range(12)).translate(letters), "h") for i in range(6, 6 + others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.kept for r in line_quality.judge(docs, least_documents=3).collect()}
    assert [found[i] for i in range(6)] == [kept] * 6 and all(found[i] for i in range(6, 6 + others))
