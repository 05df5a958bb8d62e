"""Language and toxicity models on texts not learned from, and the whole pipeline."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from audiencelab.llm import jobs, language_id, toxicity


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts of two invented languages; every fourth holds an invented insult."""
    rng = random.Random(9)
    parts = {"aa": ["ba", "lo", "mi", "re", "su"], "bb": ["tch", "ürk", "ozz", "enf", "ägl"]}
    rows = []
    for i in range(240):
        lang = ("aa", "bb")[i % 2]
        words = ["".join(rng.choices(parts[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(5, 80))]
        toxic = int(i % 4 < 2)
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(["Grumpfel", "grumpfels"]))
        rows.append((i, " ".join(words), lang, toxic))
    rows += [(900, None, "aa", 0), (901, "some text", None, None), (902, "", "bb", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_languages_of_held_out_texts(labelled):
    model = language_id.fit(labelled.where("doc_id % 3 != 0"))
    odd = labelled.withColumn("lang_pred", F.lit("old")).union(
        labelled.limit(1).select(F.lit(903), F.lit("12 ... 34"), F.lit(None), F.lit(None), F.lit("old"))
    )
    rows = {r.doc_id: r for r in language_id.predict(odd, model).collect()}
    held = [r for r in rows.values() if r.doc_id < 900 and r.doc_id % 3 == 0]
    assert sum(r.lang_pred == r.lang for r in held) >= 0.97 * len(held)
    assert all(0 <= r.lang_score <= 1 for r in rows.values())
    assert {rows[i].lang_pred for i in (900, 902, 903)} == {"und"} and rows[901].lang_pred in ("aa", "bb")


def test_toxicity_of_held_out_texts(labelled):
    model = toxicity.fit(labelled, labelled.where("doc_id % 3 != 0"))
    rows = toxicity.score(labelled, model).collect()
    held = [r for r in rows if r.doc_id < 900 and r.doc_id % 3 == 0]
    assert len(rows) == 243 and all(0 <= r.toxicity <= 1 for r in rows)
    assert sum((r.toxicity >= 0.5) == r.toxic for r in held) >= 0.97 * len(held)


def test_nothing_to_learn_from(labelled):
    none = labelled.where("false")
    assert language_id.fit(none) is None and toxicity.fit(none, none) is None
    assert toxicity.fit(labelled, labelled.where("toxic = 0")) is None
    assert {r.lang_pred for r in language_id.predict(labelled, None).collect()} == {"und"}
    assert {r.toxicity for r in toxicity.score(labelled, None).collect()} == {0.0}
    assert language_id.predict(none, language_id.fit(labelled)).count() == 0


def test_pipeline_stages_on_odd_documents(spark, odd_docs, small_dir):
    import corpus_pipeline

    docs = odd_docs.withColumnRenamed("length", "n_chars").where("text is null or length(text) < 50000")
    for _, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, before, small_dir)
        assert docs.count() > 0
        if stage is not corpus_pipeline.pack_into_sequences:
            assert docs.columns == before.columns
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(docs.columns)


def test_jobs_cover_every_document(spark, data_root):
    folder = f"{data_root}/sf0.001"
    total = jobs.documents(spark, folder).count()
    for job in (jobs.license_scan, jobs.shard_documents, jobs.fingerprint_documents, jobs.judge_quality, jobs.encode_documents):
        assert job(spark, folder).select("doc_id").distinct().count() == total
