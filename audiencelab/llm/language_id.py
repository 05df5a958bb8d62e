"""Language of documents by sparse logistic regression on character n-grams.

Features are the TF-IDF weights of hashed n-grams.  The weights are learned with
follow-the-regularised-leader and elastic-net penalties, which leave most of
them at zero; a temperature fitted on texts held back makes scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.ngrams import hashed, letter_bits, letters_only, sample_by_class

SIZES = (1, 2, 3)
BITS = 16
#: Term frequencies are shares of a text; this brings typical features near 1.
SCALE = 100.0


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (languages, buckets), IDF and scale included
    bias: np.ndarray
    temperature: float


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def document_frequencies(texts: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and of texts with each n-gram bucket, over all rows."""
    bits = letter_bits()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters_only(bits)
        found = np.zeros((1 << BITS) + 1, np.int64)
        for batch in batches:
            found[-1] += batch.num_rows
            seen, last = None, None
            for part, row, bucket in hashed(batch, SIZES, BITS, table):
                if part is not last:
                    if seen is not None:
                        found[:-1] += seen
                    seen, last = np.zeros(1 << BITS, np.int64), part
                    marks: dict[int, np.ndarray] = {}
                starts = np.searchsorted(row, np.arange(part.num_rows + 1))
                for r in range(part.num_rows):
                    mine = np.unique(bucket[starts[r] : starts[r + 1]])
                    # Sizes share buckets: count a text once.
                    old = marks.get(r)
                    mine = mine if old is None else np.setdiff1d(mine, old, assume_unique=True)
                    marks[r] = mine if old is None else np.concatenate((old, mine))
                    seen[mine] += 1
            if seen is not None:
                found[:-1] += seen
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(found[used])], ["bucket", "n"])

    total = texts.mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    counts = np.zeros((1 << BITS) + 1, np.int64)
    counts[total["bucket"].to_numpy(np.int64)] = total["n"].to_numpy(np.int64)
    return int(counts[-1]), counts[:-1]


def fit(docs: DataFrame, *, per_language: int = 500, epochs: int = 4, l1: float = 0.05, l2: float = 0.01) -> LanguageModel | None:
    """Learn from rows (doc_id, text, lang) whose text and lang aren't null.

    IDF counts all of these texts.  The weights are fitted on about
    ``per_language`` texts of each language, the bound of what reaches one
    process; one in five of them only sets the temperature.  None without rows.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    n, counts = document_frequencies(labelled.select("text"))
    if n == 0:
        return None
    idf = np.log((1 + n) / (1 + counts)) + 1
    bits = letter_bits()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters_only(bits)
        for batch in batches:
            parts: dict[int, tuple] = {}
            for part, row, bucket in hashed(batch, SIZES, BITS, table):
                parts.setdefault(id(part), (part, []))[1].append((row, bucket))
            for part, found in parts.values():
                row, bucket = (np.concatenate(x) for x in zip(*found))
                cell, times = np.unique(row.astype(np.int64) << BITS | bucket, return_counts=True)
                ends = np.searchsorted(cell >> BITS, np.arange(part.num_rows + 1))
                share = times / np.maximum(1, np.bincount(row, minlength=part.num_rows))[cell >> BITS]
                lists = [
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v))
                    for v in ((cell & ((1 << BITS) - 1)).astype(np.int32), share.astype(np.float32))
                ]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["lang"], *lists], ["doc_id", "lang", "bucket", "share"])

    drawn = sample_by_class(labelled, "lang", per_language)
    rows = drawn.mapInArrow(features, "doc_id long, lang string, bucket array<int>, share array<float>").toArrow().to_pandas()
    # Rows arrive in any order; texts that repeat an id are told apart by their n-grams.
    rows["size"] = rows["bucket"].map(len)
    rows = rows.sort_values(["doc_id", "lang", "size"]).iloc[np.random.default_rng(5).permutation(len(rows))]
    languages = sorted(set(rows["lang"]))
    target = np.array([languages.index(lang) for lang in rows["lang"]])
    texts = [(b, SCALE * s * idf[b]) for b, s in zip(rows["bucket"], rows["share"])]
    held = np.arange(len(texts)) % 5 == 0 if len(texts) >= 5 * len(languages) else np.zeros(len(texts), bool)

    # The last feature is always 1.
    size, k, alpha, beta = (1 << BITS) + 1, len(languages), 0.1, 1.0
    z, squares = np.zeros((size, k)), np.zeros((size, k))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(0, np.abs(z[at]) - l1)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(epochs):
        for i in np.flatnonzero(~held):
            at, x = np.append(texts[i][0], size - 1), np.append(texts[i][1], 1.0)
            w = weights(at)
            error = softmax(x @ w)
            error[target[i]] -= 1
            gradient = np.outer(x, error)
            grown = squares[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * w
            squares[at] = grown
    w = weights(slice(None))
    temperature = 1.0
    if held.any():
        scores = np.array([texts[i][1] @ w[texts[i][0]] + w[-1] for i in np.flatnonzero(held)])
        right = target[held]

        def loss(t: float) -> float:
            return -np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean()

        temperature = min(np.geomspace(0.2, 20, 60), key=loss)
    return LanguageModel(languages, (SCALE * idf[:, None] * w[:-1]).T.astype(np.float32), w[-1], float(temperature))


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and lang_score (0 to 1) to ``docs``, from the whole text alone.

    A null text, or one without a letter, is ``und`` with score 0, as is every
    text without a model.  Rows that repeat an id or a text are labelled alike, each on
    its own.  Earlier columns of these names are replaced.
    """
    bits = letter_bits()

    @F.arrow_udf("struct<lang_pred: string, lang_score: double>")
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = letters_only(bits)
        for texts in batches:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            names, best, last = [], [], None
            sums = letters = total = None

            def close() -> None:
                score = softmax((sums / np.maximum(1, total)[:, None] + model.bias) / model.temperature)
                top = score.argmax(axis=1)
                names.extend(model.languages[t] if n else "und" for t, n in zip(top, letters))
                best.extend(np.where(letters > 0, score[np.arange(len(top)), top], 0.0))

            for part, row, bucket in hashed(batch, SIZES, BITS, table) if model else ():
                if part is not last:
                    if last is not None:
                        close()
                    last, n = part, part.num_rows
                    sums, total = np.zeros((n, len(model.languages))), np.zeros(n)
                    letters = np.array([any(c.isalpha() for c in t.as_py() or "") for t in part["text"]])
                bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
                total += np.diff(bounds)
                for k, w in enumerate(model.weights):
                    running = np.concatenate(([0.0], np.cumsum(w[bucket], dtype=np.float64)))
                    sums[:, k] += running[bounds[1:]] - running[bounds[:-1]]
            if last is not None:
                close()
            if model is None:
                names, best = ["und"] * len(texts), [0.0] * len(texts)
            columns = [pa.array(names, pa.string()), pa.array(best, pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "lang_score"])

    # The struct stands in one of the result columns until it is taken apart.
    found = docs.drop("lang_score").withColumn("lang_pred", classify("text"))
    return found.withColumns({"lang_score": F.col("lang_pred.lang_score"), "lang_pred": F.col("lang_pred.lang_pred")})
