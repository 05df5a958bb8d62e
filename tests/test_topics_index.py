from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from audiencelab.operators import topics, vector_index
from audiencelab.operators.retrieval import nearest_articles, usable_vectors

VECTORS = "news_id string, embedding array<float>"


def check_topics(found, vectors: dict[str, list[float]], k: int) -> None:
    """Every topic has members, similarities follow from the groups, and the grouping has settled."""
    assert len({row.news_id for row in found}) == len(found) == len(vectors)
    units = np.array([vectors[row.news_id] for row in found], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    topic = np.array([row.topic for row in found])
    assert set(topic) == set(range(1, k + 1))
    centres = np.stack([units[topic == t].mean(axis=0) for t in range(1, k + 1)])
    near = units @ (centres / np.linalg.norm(centres, axis=1, keepdims=True)).T
    own = near[np.arange(len(units)), topic - 1]
    assert np.allclose(own, [row.similarity for row in found], atol=1e-9)
    assert np.mean(near.max(axis=1) > own + 0.01) <= 0.01
    by_vector = {}
    for row in found:
        assert by_vector.setdefault(tuple(vectors[row.news_id]), row.topic) == row.topic


def test_topics_of_all_articles(spark, data_root):
    vectors = spark.read.parquet(os.path.join(data_root, "sf0.1", "article_vectors.parquet"))
    usable = {r.news_id: r.embedding for r in vectors.collect() if r.embedding and any(r.embedding)}
    check_topics(topics.article_topics(vectors.repartition(7)).collect(), usable, 40)


def test_topics_find_separate_groups_with_very_many_copies(spark):
    draw = np.random.default_rng(3)
    around = np.eye(4)[draw.integers(0, 4, 300)] + draw.normal(0, 0.05, (300, 4))
    rows = {f"N{i}": [float(np.float32(x)) for x in v] for i, v in enumerate(around)}
    rows |= {f"C{i}": [1.0, 0.0, 0.0, 0.0] for i in range(3000)}
    found = topics.article_topics(spark.createDataFrame(list(rows.items()), VECTORS), 4, 4).collect()
    check_topics(found, rows, 4)
    want = {name: int(np.argmax(v)) for name, v in rows.items()}
    assert len({(row.topic, want[row.news_id]) for row in found}) == 4


def test_few_directions_are_topics_of_their_own(spark):
    nan, inf = float("nan"), float("inf")
    rows = [("a", [1.0, 0.0]), ("b", [3.0, 0.0]), ("c", [0.0, 1.0]), ("d", [-1.0, 0.0]), ("none", None), ("empty", []),
            ("zeros", [0.0, 0.0]), ("long", [1.0, 0.0, 0.0]), ("nan", [nan, 1.0]), ("inf", [inf, 1.0]), ("gap", [None, 1.0])]
    found = topics.article_topics(spark.createDataFrame(rows, VECTORS), 40, 2).collect()
    topic = {row.news_id: row.topic for row in found}
    assert set(topic) == {"a", "b", "c", "d"} and topic["a"] == topic["b"]
    assert set(topic.values()) == {1, 2, 3} and all(abs(row.similarity - 1) < 1e-12 for row in found)
    nothing = topics.article_topics(spark.createDataFrame(rows[4:7], VECTORS), 40, 2)
    assert nothing.columns == ["news_id", "topic", "similarity"] and nothing.collect() == []


def test_index_finds_nine_of_ten_neighbours_and_scores_few_pairs(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    vectors = usable_vectors(spark.read.parquet(f"{folder}/article_vectors.parquet"), "embedding")
    requests = spark.read.parquet(f"{folder}/assistant_requests.parquet").where("kind = 'search'")
    asked = usable_vectors(requests, "query_vector").withColumnRenamed("request_id", "query_id")
    index = vector_index.train_index(vectors, asked)
    found = vector_index.search(vectors, asked, index).cache()
    exact = nearest_articles(vectors, asked)
    same = exact.join(found.drop("rank"), ["query_id", "news_id"])
    assert same.count() >= 0.9 * exact.count()
    scored = found.groupBy("query_id").agg(F.max("scored").alias("n")).agg(F.sum("n")).first()[0]
    assert scored < 0.1 * vectors.count() * asked.count()


def test_index_search_of_odd_and_empty_tables(spark):
    kinds = "request_id bigint, kind string, query_vector array<float>"
    articles = [("b", [1.0, 0.0]), ("a", [2.0, 0.0]), ("c", [0.0, 1.0]), ("zeros", [0.0, 0.0]), ("long", [1.0, 1.0, 1.0]), ("none", None)]
    asked = [(1, "search", [1.0, 0.0]), (2, "search", []), (3, "reader_profile", None), (4, "search", None)]
    vectors, requests = spark.createDataFrame(articles, VECTORS), spark.createDataFrame(asked, kinds)
    found = vector_index.semantic_search_approx(vectors, requests, 2).collect()
    assert [(r.query_id, r.rank, r.news_id) for r in sorted(found)] == [(1, 1, "a"), (1, 2, "b")]
    for left, right in ((vectors.limit(0), requests), (vectors, requests.limit(0))):
        none = vector_index.semantic_search_approx(left, right)
        assert none.columns == ["query_id", "rank", "news_id", "distance"] and none.collect() == []
