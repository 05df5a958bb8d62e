"""Bring shop tables up to date with one new daily shard, without rebuilding them.

A shard touches few orders, sessions, users and report groups.  These are worked
out anew, all other rows are copied as they are.  Besides the tables, each run
keeps two small ones that later shards need: the raw purchase events, as an order
may be logged again later, and the first shard of each session, which tells how
far back its raw events must be read.

A refresh writes a new run and publishes it at the end.  One that stops leaves the
tables it started from in place and can be repeated, and applying a shard again
changes nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.changes import count_changes, matching, replaced
from audiencelab.functions.columns import is_known
from audiencelab.operators import commerce as C
from audiencelab.plans import commerce_jobs
from audiencelab.session import materialize, table_root
from audiencelab.sources import readers
from audiencelab.sources.sinks import new_run, publish, read_written, write_table

#: Refreshed tables and what identifies their rows.
KEYS = {
    "dedupe_purchases": ["transaction_key"],
    "build_sessions": ["session_key"],
    "funnel_daily": ["session_date", "channel_group", "device_category"],
    "channel_performance": ["channel_group", "source", "medium", "campaign"],
    "customer_revenue_trend": ["user_pseudo_id"],
}
MOMENT = ["user_pseudo_id", "event_timestamp"]


def build_tables(spark: SparkSession, raw: DataFrame, run: str) -> None:
    """Write the refreshed tables and what later shards need, from all raw events."""

    def put(name: str, table: DataFrame) -> DataFrame:
        write_table(table, run, name)
        return read_written(spark, run, name)

    put("purchase_events", raw.where("event_name = 'purchase'"))
    put("session_shards", first_shards(raw))
    events = commerce_jobs.write_events(raw)
    purchases = put("dedupe_purchases", C.dedupe_purchases(events))
    sessions = put("build_sessions", C.build_sessions(events, purchases))
    put("funnel_daily", C.funnel_daily(sessions))
    put("channel_performance", C.channel_performance(sessions))
    put("customer_revenue_trend", customer_trend(purchases))


def first_shards(raw: DataFrame) -> DataFrame:
    keyed = raw.select(C.session_key().alias("session_key"), "event_date").where("session_key is not null")
    return keyed.groupBy("session_key").agg(F.min("event_date").alias("first_shard"))


def customer_trend(purchases: DataFrame) -> DataFrame:
    return C.customer_revenue_trend(C.weekly_revenue_trend(purchases, commerce_jobs.TREND_THRESHOLD))


def redo_purchases(events: DataFrame, shard: DataFrame, before: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Orders that ``shard`` touches: (their old rows, their new rows).

    ``events`` holds all purchase events, those of the shard among them.  An order
    is touched if the shard logs its transaction, or an event of the same user and
    instant: copies of an event are numbered, and the number is the key of an order
    without a transaction id and decides between equally early copies.
    """
    moments = shard.where("event_name = 'purchase'").select(*MOMENT).distinct()
    moments = materialize(moments, "moments")
    transaction = F.col("ecommerce.transaction_id").alias("transaction_key")
    orders = matching(events, moments).select(transaction).where(is_known("transaction_key")).distinct()
    orders = materialize(orders, "orders")
    named = events.withColumn("transaction_key", transaction)
    by_order = matching(matching(named, orders), moments, keep=False)
    again = matching(named, moments).unionByName(by_order).drop("transaction_key")
    # Orders without a transaction id have their event's id as key.
    old = before.withColumn("event_timestamp", F.unix_micros("purchase_ts"))
    unnamed = matching(old.where("transaction_key = event_id"), moments).drop("event_timestamp")
    gone = matching(before, orders).unionByName(unnamed)
    return materialize(gone, "old_orders"), materialize(C.dedupe_purchases(C.flatten_events(again)), "new_orders")


def apply_shard(spark: SparkSession, raw: DataFrame, day: str, before: str, run: str) -> DataFrame:
    """Write the tables of run ``before``, brought up to date with shard ``day``, to ``run``.

    ``raw`` holds the raw events of all shards from the first one on.  Returns a row
    per table: table_name, rows_before, rows_after, and the keys that were inserted,
    updated and deleted.
    """
    old = {name: read_written(spark, before, name) for name in (*KEYS, "purchase_events", "session_shards")}
    shard = raw.where(F.col("event_date") == day)
    changes: dict[str, tuple[DataFrame, DataFrame]] = {}

    def put(name: str, keys: DataFrame, redone: DataFrame) -> DataFrame:
        """Replace the rows of ``keys`` and note their old and new versions."""
        changes[name] = matching(old[name], keys), redone
        write_table(replaced(old[name], keys, redone), run, name)
        return read_written(spark, run, name)

    earlier = old["purchase_events"].where(F.col("event_date") != day)
    write_table(earlier.unionByName(shard.where("event_name = 'purchase'")), run, "purchase_events")
    gone, redone = redo_purchases(read_written(spark, run, "purchase_events"), shard, old["dedupe_purchases"])
    changed_orders = gone.unionByName(redone)
    purchases = put("dedupe_purchases", changed_orders.select("transaction_key").distinct(), redone)

    # Sessions with new events are built anew from all of their events.
    shards = materialize(first_shards(shard), "first_shards")
    touched = shards.select("session_key")
    known = matching(old["session_shards"], touched)
    shards = known.unionByName(shards).groupBy("session_key").agg(F.min("first_shard").alias("first_shard"))
    write_table(replaced(old["session_shards"], touched, shards), run, "session_shards")
    start = known.agg(F.min("first_shard")).first()[0] or day
    since = raw.where(F.col("event_date").between(min(start, day), day)).withColumn("session_key", C.session_key())
    events = C.flatten_events(matching(since, touched).drop("session_key"))
    rebuilt = C.build_sessions(events, matching(purchases, touched))
    # The others among the changed orders' sessions only gain or lose orders.
    reordered = changed_orders.select("session_key").where("session_key is not null").distinct()
    reordered = matching(reordered, touched, keep=False)
    same_events = C.with_orders(matching(old["build_sessions"], reordered), matching(purchases, reordered))
    redone = materialize(rebuilt.unionByName(same_events), "new_sessions")
    sessions = put("build_sessions", touched.unionByName(reordered), redone)

    changed_sessions = changes["build_sessions"][0].unionByName(redone)
    for name, build in (("funnel_daily", C.funnel_daily), ("channel_performance", C.channel_performance)):
        groups = changed_sessions.select(*KEYS[name]).distinct()
        put(name, groups, materialize(build(matching(sessions, groups)), name))
    users = changed_orders.select("user_pseudo_id").distinct()
    put("customer_revenue_trend", users, materialize(customer_trend(matching(purchases, users)), "new_trends"))

    rows = []
    for name, (was, now) in changes.items():
        counts = count_changes(was, now, KEYS[name], ignore=["event_id"]).first()
        rows.append((name, old[name].count(), read_written(spark, run, name).count(), *counts))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_after bigint, inserted bigint, updated bigint, deleted bigint"
    )


def refresh(spark: SparkSession, raw: DataFrame, day: str, before: str) -> tuple[str, DataFrame]:
    """Apply a shard to the tables of run ``before`` and publish the result: (new run, what changed)."""
    run = new_run(table_root(spark))
    report = apply_shard(spark, raw, day, before, run)
    publish(spark, table_root(spark), run)
    return run, report


def commerce_refresh(spark: SparkSession, data_dir: str, day: str = readers.DEFAULT_END) -> DataFrame:
    """Build the tables up to the day before ``day``, then apply that day's shard and report what changed."""
    last = (datetime.strptime(day, "%Y%m%d") - timedelta(days=1)).strftime("%Y%m%d")
    before = new_run(table_root(spark))
    build_tables(spark, readers.web_events(spark, data_dir, readers.DEFAULT_START, last), before)
    publish(spark, table_root(spark), before)
    return refresh(spark, readers.web_events(spark, data_dir, readers.DEFAULT_START, day), day, before)[1]
