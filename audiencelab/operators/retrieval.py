"""Article embeddings, nearest-article search and reader profiles.

Exact search packs articles and queries into blocks and compares block with block;
each comparison hands on its ``k`` best articles per query, and a final per-query
top-``k`` merges them.  ``vector_index`` has the approximate search for large
catalogues.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_DIM = 32
HASHING_MODEL = "token-hash-32"
TOP_K = 10
# Vectors compared at a time: blocks of queries meet blocks of articles.
QUERY_BLOCK = 256
ARTICLE_BLOCK = 4096
READER_ID_PATTERN = r"^U[0-9]{1,12}\z"


# Embeddings.


def article_text(title: Column, abstract: Column) -> Column:
    """Text embedded for an article: title, '. ', then the abstract (or nothing)."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(". "), F.coalesce(abstract, F.lit("")))


TOKEN_PATTERN = r"[^\p{L}\p{N}]+"


def token_sums(texts: DataFrame, key: str, text: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """(key, sums): each lower-cased word of a text adds +1 or -1, by a second hash, to one of ``dim`` slots.

    Words are exploded and summed per ``(key, slot)`` with a hash aggregate, so
    long texts cost no more than their length.  Texts with no word, or whose sums are
    all 0, get no row.
    """
    tokens = texts.select(
        key, F.explode(F.split(F.lower(F.col(text)), TOKEN_PATTERN)).alias("_t")
    ).where(F.col("_t") != "")
    slots = tokens.groupBy(
        key,
        F.pmod(F.xxhash64("_t"), F.lit(dim)).cast("int").alias("_slot"),
    ).agg(
        F.sum(F.when(F.pmod(F.xxhash64("_t", F.lit("sign")), F.lit(2)) == 0, 1.0).otherwise(-1.0)).alias("_v")
    )
    dense = slots.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_slot", "_v"))).alias("_m"))
    vector = F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
    return dense.select(key, vector.alias("sums")).where(F.exists("sums", lambda x: x != 0))


def hashing_embed(texts: DataFrame, key: str, text: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Deterministic lexical embedding: :func:`token_sums` scaled to length 1.

    It is lexical, not semantic; it stands in where no language model is available.
    """
    norm = F.sqrt(F.aggregate("sums", F.lit(0.0), lambda acc, x: acc + x * x))
    return token_sums(texts, key, text, dim).select(
        key, F.transform("sums", lambda x: (x / norm).cast("float")).alias("embedding")
    )


def embed_articles(
    articles: DataFrame,
    encoder: Callable[[DataFrame, str, str], DataFrame] = hashing_embed,
    model: str = HASHING_MODEL,
) -> DataFrame:
    """Embed each article's title and abstract; articles with no vector are dropped.

    ``encoder(texts, key, text)`` returns ``key, embedding``; a real model can
    be plugged in as a ``mapInPandas`` over batches of texts.
    """
    texts = articles.select("news_id", article_text(F.col("title"), F.col("abstract")).alias("text"))
    embedded = encoder(texts, "news_id", "text")
    return embedded.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).select(
        "news_id", "embedding", F.lit(model).alias("model")
    )


# Exact search.


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose vector is non-empty and not all zeros."""
    v = F.col(column)
    nonzero = F.exists(v, lambda x: x != 0)
    return vectors.where(v.isNotNull() & (F.size(v) > 0) & nonzero)


def vector_blocks(vectors: DataFrame, key: str, column: str, size: int) -> DataFrame:
    """Rows of up to ``size`` unit vectors each: their keys, length and numbers."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, rows in batch.groupby(batch[column].map(len)):
                for at in range(0, len(rows), size):
                    part = rows.iloc[at : at + size]
                    numbers = np.stack(part[column].to_numpy()).astype(np.float64)
                    numbers /= np.linalg.norm(numbers, axis=1, keepdims=True)
                    yield pd.DataFrame({f"{key}s": [part[key].to_numpy()], "dim": [dim], column: [numbers.tobytes()]})

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInPandas(pack, f"{key}s array<{kind}>, dim int, {column} binary")


def nearest_articles(vectors: DataFrame, queries: DataFrame, k: int = TOP_K, digits: int | None = None) -> DataFrame:
    """Exact top-``k`` articles by cosine distance for each query vector.

    ``vectors`` has ``news_id, embedding``; ``queries`` has ``query_id,
    query_vector``.  Both are packed into blocks, and each block of queries
    meets each block of articles as one small matrix, so memory does not depend
    on the number of either.  Up to ``k`` articles a query leave each meeting;
    equal distances go by article id.  With ``digits``, distances are rounded before
    they are compared.
    """
    articles = vector_blocks(usable_vectors(vectors, "embedding"), "news_id", "embedding", ARTICLE_BLOCK)
    asked = vector_blocks(usable_vectors(queries, "query_vector"), "query_id", "query_vector", QUERY_BLOCK)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for query_ids, left, dim, news_ids, right, other_dim in batch.itertuples(index=False):
                if dim != other_dim:
                    continue
                wanted = np.frombuffer(left).reshape(-1, dim)
                held = np.frombuffer(right).reshape(-1, dim)
                near = wanted @ held.T
                # The product's last bits depend on the blocks: what is close to the
                # k-th place is compared again, number by number.
                edge = np.partition(near, -k, axis=1)[:, -k] if k < len(held) else np.full(len(wanted), -2.0)
                q, n = np.nonzero(near >= edge[:, None] - slack)
                distance = 1.0 - (wanted[q] * held[n]).sum(axis=1)
                if digits is not None:
                    distance = np.round(distance, digits) + 0.0
                found = pd.DataFrame({"query_id": query_ids[q], "news_id": news_ids[n], "distance": distance})
                yield found.sort_values(["query_id", "distance", "news_id"]).groupby("query_id").head(k)

    slack = 1e-9 if digits is None else 1e-9 + 10.0**-digits
    # Blocks, not rows, are paired: every query must be held against every article.
    pairs = asked.select("query_ids", "query_vector", "dim").crossJoin(
        articles.select("news_ids", "embedding", F.col("dim").alias("other_dim"))
    )
    partials = pairs.mapInPandas(score, "query_id bigint, news_id string, distance double")
    best = Window.partitionBy("query_id").orderBy("distance", "news_id")
    return (
        partials.withColumn("rank", F.row_number().over(best).cast("bigint"))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "news_id", "distance")
    )


def semantic_search(
    vectors: DataFrame,
    requests: DataFrame,
    items: DataFrame,
    articles: DataFrame,
    k: int = TOP_K,
) -> DataFrame:
    """Top ``k`` nearest articles per search request, with exposure and clicks."""
    queries = requests.where(F.col("kind") == "search").select(
        F.col("request_id").alias("query_id"), "query_vector"
    )
    hits = nearest_articles(vectors, queries, k)
    return decorate_hits(hits, items, articles)


def question_search(requests: DataFrame, items: DataFrame, articles: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` articles nearest to each typed question, by the words they share.

    Questions and articles are encoded alike, and their unscaled sums are compared
    in double precision.  A question without words gets no row.
    """
    texts = articles.select("news_id", article_text(F.col("title"), F.col("abstract")).alias("text"))
    asked = requests.where(F.col("kind") == "search").select(F.col("request_id").alias("query_id"), "text")
    hits = nearest_articles(
        token_sums(texts, "news_id", "text").withColumnRenamed("sums", "embedding"),
        token_sums(asked, "query_id", "text").withColumnRenamed("sums", "query_vector"),
        k,
        digits=9,
    )
    return decorate_hits(hits, items, articles)


def decorate_hits(hits: DataFrame, items: DataFrame, articles: DataFrame) -> DataFrame:
    """Add article attributes and engagement (0 when never shown) to search hits."""
    engagement = items.groupBy("news_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("times_shown"),
        F.count_if(F.col("clicked")).cast("bigint").alias("clicks"),
    )
    attrs = articles.select("news_id", "category", "subcategory", "title", "abstract")
    out = hits.join(attrs, on="news_id", how="left").join(engagement, on="news_id", how="left")
    return out.select(
        "query_id", "rank", "news_id", "category", "subcategory", "title", "abstract", "distance",
        F.coalesce("times_shown", F.lit(0)).cast("bigint").alias("times_shown"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
    )


# Reader profiles.


def reader_profiles(
    requests: DataFrame,
    reader_trend: DataFrame,
    status: DataFrame,
    drift: DataFrame,
    reads: DataFrame,
) -> DataFrame:
    """Engagement, status, drift and recent reads for each requested reader id.

    The id is used exactly as typed.  ``status`` is ``invalid_id`` unless it is
    ``U`` and 1-12 ASCII digits, ``unknown_reader`` when no engagement row
    exists, else ``ok``; only ``ok`` rows carry profile fields.
    """
    asked = requests.where(F.col("kind") == "reader_profile").select(
        "request_id", F.col("text").alias("reader_id")
    )
    valid = F.coalesce(F.col("reader_id").rlike(READER_ID_PATTERN), F.lit(False))
    wanted = asked.where(valid).select(F.col("reader_id").alias("user_id")).distinct()
    trend = reader_trend.join(wanted, on="user_id", how="left_semi").select("user_id", "latest_trend")
    state = status.join(wanted, on="user_id", how="left_semi").select("user_id", "engagement_status")
    drift_list = (
        drift.join(wanted, on="user_id", how="left_semi")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list(F.struct("share_change", "category"))).alias("_d"))
        .select("user_id", F.transform("_d", lambda x: x["category"]).alias("drift"))
    )
    read_list = (
        reads.join(wanted, on="user_id", how="left_semi")
        .groupBy("user_id")
        .agg(F.array_sort(F.collect_list(F.struct("read_rank", "news_id"))).alias("_r"))
        .select("user_id", F.transform("_r", lambda x: x["news_id"]).alias("recent_reads"))
    )
    profile = (
        trend.withColumn("_known", F.lit(True))
        .join(state, on="user_id", how="left")
        .join(drift_list, on="user_id", how="left")
        .join(read_list, on="user_id", how="left")
    )
    joined = asked.join(profile, asked["reader_id"] == profile["user_id"], how="left")
    ok = valid & F.col("_known").isNotNull()
    return joined.select(
        "request_id",
        "reader_id",
        F.when(~valid, "invalid_id").when(~ok, "unknown_reader").otherwise("ok").alias("status"),
        F.when(ok, F.col("latest_trend")).alias("latest_trend"),
        F.when(ok, F.col("engagement_status")).alias("engagement_status"),
        F.when(ok, F.coalesce("drift", F.array().cast("array<string>"))).alias("drift"),
        F.when(ok, F.coalesce("recent_reads", F.array().cast("array<string>"))).alias("recent_reads"),
    )
