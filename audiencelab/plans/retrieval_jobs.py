"""Search, embedding and reader-profile jobs, plus approximate counts at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelab.operators import content as E
from audiencelab.operators import retrieval as V
from audiencelab.operators import sketches, topics, vector_index
from audiencelab.plans import commerce_jobs, content_jobs
from audiencelab.sources import readers, schemas


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_table(spark, data_dir, "article_vectors", schemas.ARTICLE_VECTORS)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_table(spark, data_dir, "assistant_requests", schemas.ASSISTANT_REQUESTS)


def embed_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.embed_articles(content_jobs.articles(spark, data_dir))


def semantic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.semantic_search(
        _vectors(spark, data_dir),
        _requests(spark, data_dir),
        content_jobs.explode_impressions(spark, data_dir),
        content_jobs.articles(spark, data_dir),
        V.TOP_K,
    )


def question_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.question_search(
        _requests(spark, data_dir),
        content_jobs.explode_impressions(spark, data_dir),
        content_jobs.articles(spark, data_dir),
        V.TOP_K,
    )


def semantic_search_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return vector_index.semantic_search_approx(_vectors(spark, data_dir), _requests(spark, data_dir), V.TOP_K)


def article_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.article_topics(_vectors(spark, data_dir), topics.TOPICS)


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    imps = content_jobs.parse_impressions(spark, data_dir)
    items = E.explode_impressions(imps)
    history = E.click_history(imps)
    arts = content_jobs.articles(spark, data_dir)
    status = E.disengagement(imps, items, content_jobs.DISENGAGED_DAYS)
    trend = E.reader_engagement_trend(E.daily_engagement(items, arts, content_jobs.TREND_THRESHOLD))
    drift = E.topic_drift(items, history, arts, content_jobs.MIN_CLICKS, content_jobs.DRIFT_THRESHOLD)
    reads = E.pre_disengagement_reads(status, items, history, arts, content_jobs.RECENT_READS)
    return V.reader_profiles(_requests(spark, data_dir), trend, status, drift, reads)


def channel_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.channel_users_approx(commerce_jobs.build_sessions(spark, data_dir))


def daily_readers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.daily_readers_approx(
        content_jobs.explode_impressions(spark, data_dir), content_jobs.articles(spark, data_dir)
    )
