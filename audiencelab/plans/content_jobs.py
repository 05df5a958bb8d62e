"""Content jobs: each takes a session and the folder holding the input tables.

Defaults: trend threshold 0.10, disengaged after 2 days, at least 3 clicks per
period for topic drift with a 0.20 threshold, and 10 recent reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from audiencelab.operators import content as E
from audiencelab.operators import themes
from audiencelab.session import materialize
from audiencelab.sources import readers

TREND_THRESHOLD = 0.10
DISENGAGED_DAYS = 2
MIN_CLICKS = 3
DRIFT_THRESHOLD = 0.20
RECENT_READS = 10


def read_split_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_split_tsv(spark, data_dir, "behaviors")


def articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.dedupe_articles(readers.read_split_tsv(spark, data_dir, "news"))


def dedupe_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return articles(spark, data_dir)


def parse_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.parse_impressions(readers.read_split_tsv(spark, data_dir, "behaviors"))


def explode_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.explode_impressions(parse_impressions(spark, data_dir))


def click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.click_history(parse_impressions(spark, data_dir))


def daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.daily_engagement(
        explode_impressions(spark, data_dir), articles(spark, data_dir), TREND_THRESHOLD
    )


def reader_engagement_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.reader_engagement_trend(daily_engagement(spark, data_dir))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    imps = parse_impressions(spark, data_dir)
    return E.category_performance(
        E.explode_impressions(imps), E.click_history(imps), articles(spark, data_dir)
    )


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    imps = parse_impressions(spark, data_dir)
    return E.topic_drift(
        E.explode_impressions(imps),
        E.click_history(imps),
        articles(spark, data_dir),
        MIN_CLICKS,
        DRIFT_THRESHOLD,
    )


def disengagement(spark: SparkSession, data_dir: str) -> DataFrame:
    imps = parse_impressions(spark, data_dir)
    return E.disengagement(imps, E.explode_impressions(imps), DISENGAGED_DAYS)


def pre_disengagement_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    imps = parse_impressions(spark, data_dir)
    items = E.explode_impressions(imps)
    status = E.disengagement(imps, items, DISENGAGED_DAYS)
    return E.pre_disengagement_reads(
        status, items, E.click_history(imps), articles(spark, data_dir), RECENT_READS
    )


def winback_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unread articles for each reader who drops off."""
    imps = materialize(parse_impressions(spark, data_dir), "impressions")
    items, history, arts = E.explode_impressions(imps), E.click_history(imps), articles(spark, data_dir)
    status = E.disengagement(imps, items, DISENGAGED_DAYS)
    reads = E.pre_disengagement_reads(status, items, history, arts, RECENT_READS)
    clicked = materialize(E.read_articles(items, history), "clicked_articles")
    return E.winback_articles(clicked, materialize(reads.select("user_id", "news_id"), "last_reads"), arts)


def disengagement_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms in the last reads of readers who drop off, compared with engaged readers."""
    imps = materialize(parse_impressions(spark, data_dir), "impressions")
    items = E.explode_impressions(imps)
    readers = E.disengagement(imps, items, DISENGAGED_DAYS).where("engagement_status != 'Insufficient history'")
    reads = materialize(E.last_reads(readers, items, E.click_history(imps), RECENT_READS), "last_reads")
    return themes.disengagement_themes(reads, articles(spark, data_dir))


def content_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    imps = parse_impressions(spark, data_dir)
    return E.content_quality_summary(
        articles(spark, data_dir), imps, E.explode_impressions(imps), E.click_history(imps)
    )
