"""Find licence notices in texts with a positional index of rare licence words.

The notices below are the templates.  Each has a key phrase that must stand in
the file word for word.  The index holds, for every template word, its place in
the template.  Only files with the rarest word of some key phrase are looked up
further: where a file's licence words and a template's postings agree on the
template's start, the share of its words found there is the match's score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.session import materialize

#: (label, notice, key phrase): lower-case words parted by one space.
TEMPLATES = (
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms", "use in source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    ("cc-by-nd", "licensed under cc by nd", "cc by nd"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    ("cc0", "creative commons zero", "commons zero"),
    ("creative-commons", "licensed under a creative commons attribution", "creative commons attribution"),
    ("isc", "permission to use copy modify and or distribute this software", "use copy modify and or distribute"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge", "hereby granted free of charge"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("public-domain", "released into the public domain", "into the public domain"),
)
#: Characters between words: ASCII other than digits and letters, after lower-casing.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; a null text has none."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), NOT_WORD), "")


def scan(docs: DataFrame, *, phrases: dict[str, str]) -> DataFrame:
    """One row per document with its licence notices, in places counted in words from 0.

    ``phrases`` maps phrases, each a template of its own, to their labels.
    Returns doc_id, n_words, matches of ``phrases`` and of the notices above:
    arrays of (label, start, score), null where there are none.  A score is the
    share of the template's words found in place; a phrase always has 1.  Every
    row gets its own result, whether its id is null, repeated or unique.
    """
    spark = docs.sparkSession
    templates = [(label, phrase, phrase, True) for phrase, label in phrases.items()]
    templates += [(*t, False) for t in TEMPLATES]
    postings = []
    for number, (label, notice, key, own) in enumerate(templates):
        words, wanted = notice.split(), key.split()
        first = next(i for i in range(len(words)) if words[i : i + len(wanted)] == wanted)
        for place, word in enumerate(words):
            in_key = first <= place < first + len(wanted)
            postings.append((number, label, own, word, place, in_key, first, len(words), len(wanted)))
    # As many rows as the templates have words.
    index = F.broadcast(
        spark.createDataFrame(
            postings,
            "template int, label string, own boolean, word string, place int, in_key boolean, first int, length int, key_length int",
        )
    )

    vocabulary = sorted({p[3] for p in postings})
    placed = F.transform(words_of(F.col("text")), lambda word, at: F.struct(word.alias("word"), at.alias("at")))
    files = docs.select(
        F.monotonically_increasing_id().alias("file"),
        F.col("doc_id").cast("long"),
        placed.alias("placed"),
    ).select(
        "file",
        "doc_id",
        F.size("placed").cast("long").alias("n_words"),
        F.filter("placed", lambda p: p["word"].isin(vocabulary)).alias("found"),
    )
    # Written once: the row numbers must not change, and the word counts need all files first.
    files = materialize(files, "licence-words")

    counts = files.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").count()
    keyed = index.where("in_key").join(F.broadcast(counts), "word", "left")
    rarest = keyed.groupBy("template").agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    # At most one word per template.
    rare = F.broadcast(rarest.select("word").distinct())
    words = files.select("file", F.explode(F.array_distinct("found.word")).alias("word"))
    looked_up = files.join(words.join(rare, "word").select("file").distinct(), "file", "left_semi")

    agreed = (
        looked_up.select("file", F.explode("found").alias("hit"))
        .select("file", "hit.word", "hit.at")
        .join(index, "word")
        .groupBy("file", "template", "label", "own", "first", "length", "key_length", (F.col("at") - F.col("place")).alias("begin"))
        .agg(F.count("*").alias("n"), F.count_if("in_key").alias("n_key"))
        .where("n_key = key_length")
    )
    match = F.struct(
        "label",
        (F.col("begin") + F.col("first")).cast("long").alias("start"),
        (F.col("n") / F.col("length")).alias("score"),
    )
    matches = agreed.groupBy("file").agg(
        F.collect_list(F.when(F.col("own"), match)).alias("phrase_matches"),
        F.collect_list(F.when(~F.col("own"), match)).alias("notice_matches"),
    )
    return files.select("file", "doc_id", "n_words").join(matches, "file", "left").drop("file")
