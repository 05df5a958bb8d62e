"""Approximate nearest-article search by an inverted file with compact codes.

Articles lie in lists around centres, and each carries a code of 256 bits, one per
random plane, that tells its side of the plane.  A question visits the lists whose
centres are nearest, compares codes there, and only articles whose codes differ in few
bits are scored with their real vectors.

How many lists to visit and how many bits may differ is measured, not guessed: on a
bounded sample of articles and questions, both are set so that nearly all true
neighbours pass.  Neighbours in the whole catalogue are nearer than in a sample of it,
so they pass at least as often.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.operators.retrieval import ARTICLE_BLOCK, QUERY_BLOCK, TOP_K, usable_vectors
from audiencelab.operators.topics import sample_directions, starting_centres

CODE_BITS = 256
#: Distinct articles and questions, about, on which the index is tuned.
SAMPLE_ARTICLES = 20_000
SAMPLE_QUESTIONS = 500
#: Most lists; more would make the sample too thin to place their centres.
MOST_LISTS = 1_000
#: Share of the sample's true neighbours that each of the two filters lets pass.
PASSING = 0.97


class VectorIndex(NamedTuple):
    """What questions and articles need to find each other: a few thousand numbers."""

    centres: np.ndarray
    planes: np.ndarray
    visits: int
    most_bits: int


def codes(units: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Each vector's sides of the planes, as 64-bit numbers."""
    return np.packbits(units @ planes.T >= 0, axis=1).view(np.uint64)


def differing_bits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Bits in which each code of one side differs from each of the other."""
    return sum(np.bitwise_count(a[:, None] ^ b[None, :]).astype(np.int16) for a, b in zip(left.T, right.T))


def train_index(vectors: DataFrame, queries: DataFrame, k: int = TOP_K, seed: int = 7) -> VectorIndex | None:
    """Place the lists and tune both filters on bounded samples; None without articles or questions.

    ``vectors`` has ``embedding`` and ``queries`` has ``query_vector``, all of one length.
    """
    articles, total = sample_directions(vectors, SAMPLE_ARTICLES)
    asked, _ = sample_directions(queries.select(F.col("query_vector").alias("embedding")), SAMPLE_QUESTIONS)
    if not len(articles) or not len(asked):
        return None
    lists = int(min(MOST_LISTS, max(1, total**0.5)))
    centres = starting_centres(articles, lists, seed, rounds=10)
    centres = centres / np.linalg.norm(centres, axis=1, keepdims=True)
    planes = np.random.default_rng(seed).standard_normal((CODE_BITS, articles.shape[1]))

    k = min(k, len(articles))
    true = np.argpartition(-(asked @ articles.T), k - 1, axis=1)[:, :k]
    home = np.argmax(articles @ centres.T, axis=1)
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    turns = place[np.arange(len(asked))[:, None], home[true]]
    bits = np.take_along_axis(differing_bits(codes(asked, planes), codes(articles, planes)), true, axis=1)
    needed = (int(np.quantile(x, PASSING, method="higher")) for x in (turns + 1, bits))
    return VectorIndex(centres, planes, *needed)


def in_lists(vectors: DataFrame, key: str, column: str, index: VectorIndex, visits: int, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors and their codes, each vector in its ``visits`` nearest lists."""
    dim = index.centres.shape[1]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            units = np.stack(batch[column].to_numpy()).astype(np.float64)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            marks, keys = codes(units, index.planes), batch[key].to_numpy()
            near = np.argsort(-(units @ index.centres.T), axis=1, kind="stable")[:, :visits]
            for place in np.unique(near):
                members = np.flatnonzero((near == place).any(axis=1))
                for at in range(0, len(members), size):
                    m = members[at : at + size]
                    yield pd.DataFrame({
                        "list": [place], f"{key}s": [keys[m]], column: [units[m].tobytes()], f"{key}_codes": [marks[m].tobytes()],
                    })

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.where(F.size(column) == dim).select(key, column).mapInPandas(
        deal, f"list int, {key}s array<{kind}>, {column} binary, {key}_codes binary"
    )


def search(vectors: DataFrame, queries: DataFrame, index: VectorIndex, k: int = TOP_K) -> DataFrame:
    """(query_id, rank, news_id, distance, scored): up to ``k`` near articles for each query.

    Distances are exact; equal ones go by article id.  ``scored`` counts the articles that were
    compared with the query by their real vectors.
    """
    dim = index.centres.shape[1]
    articles = in_lists(vectors, "news_id", "embedding", index, 1, ARTICLE_BLOCK)
    asked = in_lists(queries, "query_id", "query_vector", index, index.visits, QUERY_BLOCK)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_ids, left, left_codes, news_ids, right, right_codes in batch.itertuples(index=False):
                wanted, held = (np.frombuffer(x).reshape(-1, dim) for x in (left, right))
                marks = (np.frombuffer(x, np.uint64).reshape(-1, CODE_BITS // 64) for x in (left_codes, right_codes))
                q, n = np.nonzero(differing_bits(*marks) <= index.most_bits)
                found = pd.DataFrame({
                    "query_id": query_ids[q],
                    "news_id": news_ids[n],
                    "distance": 1.0 - (wanted[q] * held[n]).sum(axis=1),
                    "scored": np.bincount(q, minlength=len(wanted))[q],
                })
                best = found.sort_values(["query_id", "distance", "news_id"]).groupby("query_id")
                found = best.head(k)
                # One row per block and query carries the count, so that it can be summed.
                yield found.assign(scored=found["scored"].where(~found["query_id"].duplicated(), 0))

    pairs = asked.join(articles, "list").select(
        "query_ids", "query_vector", "query_id_codes", "news_ids", "embedding", "news_id_codes"
    )
    partials = pairs.mapInPandas(score, "query_id bigint, news_id string, distance double, scored bigint")
    whole = Window.partitionBy("query_id")
    return (
        partials.withColumn("scored", F.sum("scored").over(whole))
        .withColumn("rank", F.row_number().over(whole.orderBy("distance", "news_id")).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "news_id", "distance", "scored")
    )


def semantic_search_approx(vectors: DataFrame, requests: DataFrame, k: int = TOP_K) -> DataFrame:
    """Approximate top ``k`` articles per search request, by an index trained on these tables.

    Vectors of another length than most questions have, empty ones and those of all zeros are left out.
    """
    asked = usable_vectors(requests.where(F.col("kind") == "search"), "query_vector")
    asked = asked.select(F.col("request_id").alias("query_id"), "query_vector")
    dim = asked.agg(F.mode(F.size("query_vector"), True)).first()[0] or 0
    asked = asked.where(F.size("query_vector") == dim)
    held = usable_vectors(vectors, "embedding").where(F.size("embedding") == dim).select("news_id", "embedding")
    index = train_index(held, asked, k)
    if index is None:
        return asked.join(held, F.lit(False)).select(
            "query_id", F.lit(0).cast("bigint").alias("rank"), "news_id", F.lit(0.0).alias("distance")
        )
    return search(held, asked, index, k).drop("scored")
