"""Topics: groups of articles whose embeddings point the same way.

Spherical k-means.  Starting centres come from a bounded sample of distinct
directions; after that every article counts in every round.  A round is one pass
over packed blocks of vectors that sums each topic's members map-side, so only
``k`` rows reach the driver, whatever the number of articles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audiencelab.operators.retrieval import ARTICLE_BLOCK, vector_blocks
from audiencelab.session import materialize

TOPICS = 40
#: Distinct directions, about, from which the starting centres are drawn.
SAMPLE = 20_000
#: Grouping ends when fewer than this share of articles lie nearer, by more than SLACK, to another centre.
RESTLESS_SHARE = 0.002
SLACK = 0.009


def full_vectors(vectors: DataFrame, dim: int) -> DataFrame:
    """Rows whose embedding has ``dim`` finite numbers, not all of them 0."""
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where((F.size(v) == dim) & finite & F.exists(v, lambda x: x != 0))


def direction(vector: Column) -> Column:
    """A vector scaled to length 1, to seven digits, so that multiples of a vector are equal."""
    squares = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    return F.transform(vector, lambda x: F.round(x.cast("double") / F.sqrt(squares), 7) + F.lit(0.0))


def sample_directions(vectors: DataFrame, size: int = SAMPLE) -> tuple[np.ndarray, int]:
    """About ``size`` distinct directions, chosen by hash, and how many there are in all."""
    distinct = materialize(vectors.select(direction(F.col("embedding")).alias("unit")).distinct(), "directions")
    count = distinct.count()
    if count > size:
        distinct = distinct.where(F.pmod(F.xxhash64("unit"), F.lit(1 << 30)) < int(size / count * (1 << 30)))
    rows = sorted(tuple(row.unit) for row in distinct.collect())
    return np.array(rows, np.float64), count


def products(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Cosine of each vector with each centre.

    Products are added slot by slot: a matrix product's last bits depend on a
    vector's place in its block, and equal vectors could then part.
    """
    lengths = np.linalg.norm(centres, axis=1)
    scaled = (centres / np.where(lengths > 0, lengths, 1)[:, None]).T
    out = np.zeros((len(units), len(centres)))
    for slot, row in enumerate(scaled):
        out += units[:, slot, None] * row
    return out


def starting_centres(units: np.ndarray, k: int, seed: int = 7, rounds: int = 50) -> np.ndarray:
    """Up to ``k`` centres of a sample: drawn far apart from each other, then moved to their members' mean."""
    draw = np.random.default_rng(seed)
    chosen = [int(draw.integers(len(units)))]
    apart = 1 - units @ units[chosen[0]]
    while len(chosen) < min(k, len(units)):
        apart[chosen] = 0
        weights = np.maximum(apart, 0) + 1e-15
        weights[chosen] = 0
        chosen.append(int(draw.choice(len(units), p=weights / weights.sum())))
        apart = np.minimum(apart, 1 - units @ units[chosen[-1]])
    centres, groups = units[chosen], None
    for _ in range(rounds):
        nearest = np.argmax(units @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T, axis=1)
        if groups is not None and (nearest == groups).all():
            break
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        held = np.linalg.norm(sums, axis=1) > 1e-9
        centres, groups = np.where(held[:, None], sums, centres), nearest
    return centres


def article_topics(vectors: DataFrame, k: int = TOPICS, dim: int = 32) -> DataFrame:
    """(news_id, topic, similarity): each article's topic from 1 to ``k``, and its cosine with the topic's centre.

    The centre is the mean of the members' vectors at length 1.  No topic is empty;
    with fewer than ``k`` distinct directions each is a topic.  Equal embeddings
    share a topic.  Embeddings of another length, with missing or infinite
    numbers, or all zeros, give no row.
    """
    usable = full_vectors(vectors, dim).select("news_id", "embedding")
    sample, _ = sample_directions(usable)
    if not len(sample):
        return usable.select("news_id", F.lit(0).cast("bigint").alias("topic"), F.lit(0.0).alias("similarity"))
    blocks = materialize(vector_blocks(usable, "news_id", "embedding", ARTICLE_BLOCK), "topic-vectors")
    owners, centres = settle(blocks, starting_centres(sample, k), dim)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, raw in zip(batch["news_ids"], batch["embedding"]):
                units = np.frombuffer(raw).reshape(-1, dim)
                topic = products(units, owners).argmax(axis=1)
                near = products(units, centres)[np.arange(len(units)), topic]
                yield pd.DataFrame({"news_id": ids, "topic": topic + 1, "similarity": near})

    return blocks.mapInPandas(label, "news_id string, topic bigint, similarity double")


def settle(blocks: DataFrame, start: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres that divide the vectors into topics, and the means of these topics, once nearly all vectors rest."""
    owners = centres = start
    while True:
        found = tally(blocks, owners, centres, dim)
        settled = found["restless"].sum() <= RESTLESS_SHARE * found["members"].sum()
        if owners is not centres and settled:
            return owners, centres
        full = found["members"] > 0
        means = np.where(full[:, None], found["sums"], centres)
        # An empty topic starts anew from the vector that fits its own topic worst.
        misfits = [t for t in np.argsort(found["fit"], kind="stable") if found["fit"][t] < 1 - 1e-12]
        empty = np.flatnonzero(~full)
        for topic, source in zip(empty, misfits):
            means[topic] = found["misfit"][source]
        owners, centres = (means, means) if len(empty) and misfits else (centres, means)


def tally(blocks: DataFrame, owners: np.ndarray, centres: np.ndarray, dim: int) -> dict[str, np.ndarray]:
    """Members, their sum and the worst-fitting one of each topic, when vectors go to the nearest of ``centres``.

    ``restless`` counts vectors that the nearest of ``owners`` holds although
    another of ``centres`` is clearly nearer.
    """
    k = len(centres)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for raw in batch["embedding"]:
                units = np.frombuffer(raw).reshape(-1, dim)
                near, rows = products(units, centres), np.arange(len(units))
                held, topic = products(units, owners).argmax(axis=1), near.argmax(axis=1)
                restless = near.max(axis=1) > near[rows, held] + SLACK
                fit = near[rows, topic]
                order = np.lexsort((fit, topic))
                first = order[np.unique(topic[order], return_index=True)[1]]
                sums = np.zeros((k, dim))
                np.add.at(sums, topic, units)
                yield pd.DataFrame({
                    "topic": topic[first],
                    "members": np.bincount(topic, minlength=k)[topic[first]],
                    "restless": np.bincount(topic, restless, k)[topic[first]].astype(np.int64),
                    "sums": list(sums[topic[first]]),
                    "fit": fit[first],
                    "misfit": list(units[first]),
                })

    parts = blocks.select("embedding").mapInPandas(
        measure, "topic int, members long, restless long, sums array<double>, fit double, misfit array<double>"
    )
    rows = parts.groupBy("topic").agg(
        F.sum("members").alias("members"),
        F.sum("restless").alias("restless"),
        F.array(*(F.sum(F.col("sums")[i]) for i in range(dim))).alias("sums"),
        F.min("fit").alias("fit"),
        F.min_by("misfit", F.struct("fit", "misfit")).alias("misfit"),
    ).collect()
    out = {
        "members": np.zeros(k, np.int64), "restless": np.zeros(k, np.int64), "fit": np.ones(k),
        "sums": np.zeros((k, dim)), "misfit": np.zeros((k, dim)),
    }
    for row in rows:
        for name, values in out.items():
            values[row.topic] = row[name]
    return out
