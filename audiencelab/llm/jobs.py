"""Jobs over the ``documents`` table of a data folder, one per operation.

Each takes (spark, data_dir), reads every document whole and returns one row per
document or piece.  Long results such as texts and token ids are returned as
checksums, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.llm import (
    alignment,
    byte_bpe,
    fingerprints,
    language_id,
    lexical_search,
    licenses,
    line_quality,
    packing,
    sharding,
    simhash,
    substrings,
    toxicity,
    warc,
)
from audiencelab.session import materialize, scratch_folder

#: Phrases that alone give a licence label.
LICENCE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """Part of a document in a split by its id: crc32 of the id's digits, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document: where they stand, their labels and the best match."""
    found = licenses.scan(documents(spark, data_dir), phrases=LICENCE_PHRASES)
    phrases, notices = F.col("phrase_matches"), F.col("notice_matches")
    none = F.array().cast("array<string>")
    labels = F.coalesce(phrases["label"], none)
    every = F.concat(labels, F.coalesce(notices["label"], none))

    def joined(names: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(names)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size(phrases), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).alias("first_word"),
        F.array_max(phrases["start"]).alias("last_word"),
        joined(labels).alias("base_labels"),
        joined(every).alias("labels"),
        F.coalesce(F.array_max(F.concat(phrases["score"], notices["score"])), F.lit(0.0)).alias("score"),
    )


def pack_sequences(spark: SparkSession, data_dir: str, *, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into sequences of up to 2048 tokens."""
    pieces = packing.token_pieces(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json", tokenizers))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; learned from three of four parts of them."""
    docs = documents(spark, data_dir)
    model = language_id.fit(docs.where(fold(4) != 2))
    return language_id.predict(docs, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16 and place in it; shards hold equal counts of each source."""
    text = F.col("text")
    rows = documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return sharding.interleave(rows, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, and how many went as part of a passage found earlier."""
    left = substrings.remove_repeats(documents(spark, data_dir).select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def encode_documents(spark: SparkSession, data_dir: str, *, tokenizers: str | None = None) -> DataFrame:
    """Every document as byte-level BPE ids, and decoded again."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode(documents(spark, data_dir), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.translate(F.col("token_ids").cast("string"), "[] ", ""), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it belongs to."""
    found = simhash.near_duplicates(documents(spark, data_dir), shingle=3, max_bits=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, and of an edit that puts the next document's start in place of its end."""
    rows = fingerprints.with_next(documents(spark, data_dir))
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    )
    rows = rows.withColumn("edited", edited)
    rows = rows.withColumn("edited_print", fingerprints.fingerprint(F.col("edited")))
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("print")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        fingerprints.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        fingerprints.likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    return line_quality.judge(documents(spark, data_dir)).drop("left_words")


def learn_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel | None:
    """The toxicity model of a data folder, learned from four of five parts of its labels."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold(5) != 0)
    return toxicity.fit(documents(spark, data_dir), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    scored = toxicity.score(documents(spark, data_dir).select("doc_id", "text"), learn_toxicity(spark, data_dir))
    return scored.select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def align_tokenizers(spark: SparkSession, data_dir: str, *, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual their links are."""
    files = (tokenizer_path(name, tokenizers) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    aligned = materialize(alignment.align(documents(spark, data_dir), *files), "aligned")
    rated = alignment.rate_links(aligned, alignment.link_counts(aligned))
    return rated.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        # Each group ends with one link.
        F.col("n_groups").alias("n_links"),
        "n_best",
        "count_sum",
        F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"),
    )


def search_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return lexical_search.search(documents(spark, data_dir), items, k=10)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in a web archive tells it, after writing and reading the archives."""
    folder = scratch_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    return warc.read_archives(spark, folder).select(
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("fields")["refers-to-page-id"].cast("long").alias("refers_to"),
    )
