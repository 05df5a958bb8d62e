"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and works on all that the stage before
kept.  Every stage's result is written and read back, so a lost executor costs
at most the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm import jobs, language_id, packing, simhash, substrings, toxicity
from audiencelab.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half."""
    scored = toxicity.score(docs, jobs.learn_toxicity(spark, data_dir))
    return scored.where("toxicity < 0.5").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that get a language label; null texts and texts without letters go.

    A text in a language that was not learned gets the nearest learned label and stays.
    """
    model = language_id.fit(jobs.documents(spark, data_dir).where(jobs.fold(4) != 2))
    return language_id.predict(docs, model).where("lang_pred != 'und'").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one(docs, shingle=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that stand in an earlier one; emptied documents go."""
    left = substrings.remove_repeats(docs, size=20).where("n_removed = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces with their ids and their place in sequences of up to 2048 tokens."""
    return packing.pack(packing.token_pieces(docs, jobs.tokenizer_path("word_bpe_49k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
