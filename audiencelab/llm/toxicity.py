"""Toxicity of documents: a linear classifier on character n-grams.

Each n-gram a text contains weighs as much as its naive Bayes log-count ratio,
the logarithm of how much more often toxic texts contain it; logistic regression
on these features learns how far to trust each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.llm.ngrams import hashed, letter_bits, letters_only, sample_by_class
from audiencelab.session import materialize

SIZES = (4, 5, 6)
BITS = 20


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by n-gram bucket, log-count ratios included
    bias: float


def present(batch: pa.RecordBatch, table: np.ndarray, wanted: np.ndarray | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Per slice of a batch: row and bucket of each distinct (wanted) n-gram of a text."""
    held: list[np.ndarray] = []
    last = None

    def distinct() -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        cells = np.unique(np.concatenate(held))
        return last, cells >> BITS, cells & ((1 << BITS) - 1)

    for part, row, bucket in hashed(batch, SIZES, BITS, table):
        if last is not None and part is not last:
            yield distinct()
            held = []
        if wanted is not None:
            hit = wanted[bucket]
            row, bucket = row[hit], bucket[hit]
        held.append(np.unique(row.astype(np.int64) << BITS | bucket))
        last = part
    if last is not None:
        yield distinct()


def fit(
    docs: DataFrame, labels: DataFrame, *, per_class: int = 4000, features: int = 20_000, least_clear: float = 3.0,
    steps: int = 300, l2: float = 1e-3,
) -> ToxicityModel | None:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) marks.

    About ``per_class`` labels of each class are drawn, which bounds what is
    learned from; only their texts are then looked up.  Null labels and null texts
    are left out.  The n-grams used are the ``features`` with the clearest
    log-count ratios, at least ``least_clear`` standard errors from none.  None
    unless both classes occur.
    """
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    # At most a few thousand ids per class, so every task can hold them.
    chosen = F.broadcast(sample_by_class(known, "toxic", per_class))
    drawn = materialize(docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id"), "labelled_texts")
    bits = letter_bits()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, found = letters_only(bits), np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            np.add.at(found[:, -1], batch["toxic"].to_numpy(), 1)
            for part, row, bucket in present(batch, table):
                toxic = part["toxic"].to_numpy()[row]
                for label in (0, 1):
                    found[label, :-1] += np.bincount(bucket[toxic == label], minlength=1 << BITS)
        used = np.flatnonzero(found.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(found[0, used]), pa.array(found[1, used])], ["bucket", "clean", "toxic"]
        )

    counts = drawn.mapInArrow(count, "bucket int, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    totals = counts.where(F.col("bucket") == 1 << BITS).first()
    if totals is None or not totals["clean"] or not totals["toxic"]:
        return None
    ratio = F.log((F.col("toxic") + 1) / (totals["toxic"] + 2)) - F.log((F.col("clean") + 1) / (totals["clean"] + 2))
    # The ratio's standard errors from 0: common n-grams with a chance surplus stay out.
    clear = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    best = (
        counts.where(F.col("bucket") < 1 << BITS)
        .select("bucket", ratio.alias("ratio"), "toxic", "clean")
        .withColumn("clear", clear)
        .where(F.col("clear") >= least_clear)
        .orderBy(F.desc("clear"), "bucket")
        .limit(features)
        .select("bucket", "ratio")
        .toArrow()
        .to_pandas()
    )
    ratios = np.zeros(1 << BITS)
    ratios[best["bucket"].to_numpy()] = best["ratio"].to_numpy()
    wanted = ratios != 0

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters_only(bits)
        for batch in batches:
            for part, row, bucket in present(batch, table, wanted):
                ends = np.searchsorted(row, np.arange(part.num_rows + 1))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bucket, pa.int32()))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["toxic"], lists], ["doc_id", "toxic", "buckets"])

    rows = drawn.mapInArrow(pick, "doc_id long, toxic int, buckets array<int>").toArrow().to_pandas().sort_values("doc_id")
    learned = regress(list(rows["buckets"]), rows["toxic"].to_numpy(float), ratios, steps, l2)
    return ToxicityModel((learned[0] * ratios).astype(np.float32), learned[1])


def regress(buckets: list[np.ndarray], target: np.ndarray, ratios: np.ndarray, steps: int, l2: float) -> tuple[np.ndarray, float]:
    """Weight of each bucket and the bias, by accelerated gradient descent on all rows.

    Both classes weigh the same in total.
    """
    row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    used, column = np.unique(np.concatenate([*buckets, np.zeros(0, np.int32)]), return_inverse=True)
    x = ratios[used][column]
    weigh = np.where(target == 1, 0.5 / target.sum(), 0.5 / (1 - target).sum())

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(row, x * w[column], minlength=len(target)) + w[-1]

    def pulled(error: np.ndarray) -> np.ndarray:
        return np.append(np.bincount(column, x * error[row], minlength=len(used)), error.sum())

    # The largest curvature bounds the step.
    v = np.ones(len(used) + 1)
    for _ in range(20):
        v = pulled(weigh * scores(v / np.linalg.norm(v)))
    rate = 1 / (0.25 * np.linalg.norm(v) + l2)
    w = ahead = np.zeros(len(used) + 1)
    for step in range(steps):
        error = weigh * (1 / (1 + np.exp(-np.clip(scores(ahead), -50, 50))) - target)
        new = ahead - rate * (pulled(error) + l2 * np.append(ahead[:-1], 0))
        ahead = new + step / (step + 3) * (new - w)
        w = new
    weights = np.zeros(len(ratios))
    weights[used] = w[:-1]
    return weights, float(w[-1])


def score(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Add ``toxicity`` (0 to 1) to ``docs``, from the whole text alone.

    A null or empty text has no n-grams and gets the score of the bias; without
    a model every row has 0.  Rows that repeat an id or a text are scored alike,
    each on its own.  An earlier column of this name is replaced.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    bits = letter_bits()

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, wanted = letters_only(bits), model.weights != 0
        for texts in batches:
            found = [np.zeros(0)]
            for part, row, bucket in present(pa.RecordBatch.from_arrays([texts], ["text"]), table, wanted):
                total = np.bincount(row, model.weights[bucket], minlength=part.num_rows) + model.bias
                found.append(1 / (1 + np.exp(-np.clip(total, -50, 50))))
            yield pa.array(np.concatenate(found))

    return docs.withColumn("toxicity", rate("text"))
