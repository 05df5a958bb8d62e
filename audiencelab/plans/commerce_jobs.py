"""Commerce jobs: each takes a session and the folder holding the input tables.

These wire readers to operators with the documented defaults (shards
2020-11-01 to 2021-01-31, as-of date 2021-01-31, churn after 30 days, trend
threshold 0.10).  They return lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.columns import (
    channel_group,
    clean_label,
    event_param,
    is_known,
    parse_shard_date,
    week_start,
)
from audiencelab.operators import commerce as C
from audiencelab.operators import forecast
from audiencelab.session import materialize
from audiencelab.sources import readers, schemas

START, END = readers.DEFAULT_START, readers.DEFAULT_END
AS_OF = "2021-01-31"
CHURN_DAYS = 30
TREND_THRESHOLD = 0.10
FORECAST_FROM = "2020-12-31"


def _raw_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.read_table(spark, data_dir, "web_events", schemas.WEB_EVENTS)


def _copied(raw: DataFrame):
    return [F.col("event_timestamp"), F.col("user_pseudo_id"), F.col("event_name")]


# Column operators applied across every raw event.


def read_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return readers.web_events(spark, data_dir, START, END)


def event_param_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_all(spark, data_dir)
    p = F.col("event_params")
    return raw.select(
        *_copied(raw),
        event_param(p, "ga_session_id", "int_value").alias("ga_session_id"),
        event_param(p, "ga_session_number", "int_value").alias("ga_session_number"),
        event_param(p, "page_location").alias("page_location"),
        event_param(p, "source").alias("source"),
        event_param(p, "medium").alias("medium"),
        event_param(p, "campaign").alias("campaign"),
    )


def placeholder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_all(spark, data_dir)
    return raw.select(
        *_copied(raw),
        is_known("traffic_source.source").alias("source_known"),
        is_known("traffic_source.medium").alias("medium_known"),
        is_known("traffic_source.name").alias("name_known"),
    )


def clean_label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_all(spark, data_dir)
    return raw.select(
        *_copied(raw),
        clean_label("device.category").alias("device_category"),
        clean_label("geo.country").alias("country"),
        clean_label("traffic_source.name").alias("campaign"),
    )


def week_start_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_all(spark, data_dir)
    dated = raw.select(*_copied(raw), parse_shard_date("event_date").alias("event_date"))
    return dated.where(F.col("event_date").isNotNull()).withColumn(
        "week_start", week_start("event_date")
    )


def channel_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw_all(spark, data_dir)
    p = F.col("event_params")
    with_params = raw.select(
        *_copied(raw),
        event_param(p, "source").alias("source"),
        event_param(p, "medium").alias("medium"),
    )
    return with_params.withColumn("channel_group", channel_group("source", "medium"))


# Commerce models.


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.flatten_events(readers.web_events(spark, data_dir, START, END))


def write_events(raw: DataFrame) -> DataFrame:
    """Flat events of raw ones, written once and read back, for jobs with several consumers.

    Without this each consumer (orders, sessions, channels) would scan the raw
    shards and flatten every event again.  Page addresses, the bulk of an event, are
    left out, as no model reads them.
    """
    flat = C.flatten_events(raw).drop("page_location", "user_id")
    return materialize(flat, "flatten_events", C.EVENTS_PER_FILE)


def shared_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_events(readers.web_events(spark, data_dir, START, END))


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return events(spark, data_dir)


def dedupe_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_purchases(events(spark, data_dir))


def explode_items(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = shared_events(spark, data_dir)
    return C.explode_items(ev, C.dedupe_purchases(ev))


def build_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = shared_events(spark, data_dir)
    return C.build_sessions(ev, C.dedupe_purchases(ev))


def funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.funnel_daily(build_sessions(spark, data_dir))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.channel_performance(build_sessions(spark, data_dir))


def acquisition_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.acquisition_channel(events(spark, data_dir))


def attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = shared_events(spark, data_dir)
    purchases = materialize(C.dedupe_purchases(ev), "dedupe_purchases")
    sessions = materialize(C.build_sessions(ev, purchases), "build_sessions")
    return C.attribution(purchases, sessions, C.acquisition_channel(ev))


def weekly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.weekly_revenue_trend(dedupe_purchases(spark, data_dir), TREND_THRESHOLD)


def customer_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.customer_revenue_trend(weekly_revenue_trend(spark, data_dir))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.product_affinity(explode_items(spark, data_dir))


def next_category(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = shared_events(spark, data_dir)
    purchases = C.dedupe_purchases(ev)
    return C.next_category(purchases, C.explode_items(ev, purchases), C.acquisition_channel(ev))


def rfm_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = shared_events(spark, data_dir)
    return C.rfm_churn(ev, C.dedupe_purchases(ev), AS_OF, CHURN_DAYS)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cohort_retention(build_sessions(spark, data_dir))


def placeholder_share(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = shared_events(spark, data_dir)
    return C.placeholder_share(ev, C.explode_items(ev, C.dedupe_purchases(ev)))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goods left in carts, for reminder campaigns."""
    ev = shared_events(spark, data_dir)
    return C.abandoned_carts(C.explode_items(ev, C.dedupe_purchases(ev)), C.acquisition_channel(ev))


def return_forecast(spark: SparkSession, data_dir: str, as_of: str = FORECAST_FROM) -> DataFrame:
    """Chance of each recent shopper to come back within 30 days after ``as_of``."""
    return forecast.return_forecast(events(spark, data_dir), as_of, CHURN_DAYS)
