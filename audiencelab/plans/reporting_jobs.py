"""Reporting jobs over commerce and content results, with top 5 channels and 6 categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from audiencelab.operators import commerce as C
from audiencelab.operators import content as E
from audiencelab.operators import reporting as R
from audiencelab.plans import commerce_jobs, content_jobs
from audiencelab.session import materialize
from audiencelab.sources import readers, schemas

#: First and last shard of each period.
PERIODS = (("20201101", "20201130"), ("20201201", "20201231"), ("20210101", "20210131"))


def _status(spark: SparkSession, data_dir: str) -> DataFrame:
    return content_jobs.disengagement(spark, data_dir)


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    # Sessions and RFM segments both come from one written copy of the events.
    ev = commerce_jobs.shared_events(spark, data_dir)
    purchases = C.dedupe_purchases(ev)
    return R.kpis(
        C.build_sessions(ev, purchases),
        C.rfm_churn(ev, purchases, commerce_jobs.AS_OF, commerce_jobs.CHURN_DAYS),
        _status(spark, data_dir),
        content_jobs.reader_engagement_trend(spark, data_dir),
        content_jobs.topic_drift(spark, data_dir),
    )


def period_comparison(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[str, str]] = PERIODS, churn_days: int = 14
) -> DataFrame:
    """Headline metrics of the shop for any shard ranges, each built as if it were all there is."""
    raw = readers.read_table(spark, data_dir, "web_events", schemas.WEB_EVENTS)
    ev = commerce_jobs.write_events(R.in_periods(raw, periods))
    purchases = materialize(C.dedupe_purchases(ev), "dedupe_purchases")
    return R.period_comparison(C.build_sessions(ev, purchases), C.user_activity(ev, purchases), periods, churn_days)


def trend_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.trend_distribution(
        commerce_jobs.customer_revenue_trend(spark, data_dir),
        content_jobs.reader_engagement_trend(spark, data_dir),
    )


def retention_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.retention_status(commerce_jobs.rfm_churn(spark, data_dir), _status(spark, data_dir))


def weekly_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.weekly_channels(commerce_jobs.build_sessions(spark, data_dir), R.TOP_CHANNELS)


def daily_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_categories(
        content_jobs.explode_impressions(spark, data_dir),
        content_jobs.articles(spark, data_dir),
        R.TOP_CATEGORIES,
    )
