"""Structured Streaming versions of three jobs, for rows that keep arriving.

Each stream reads its input folder incrementally, keeps its running state in
Spark's state store under the reliable checkpoint folder, and writes the rows that
a micro-batch changed to a new ``epoch=N`` folder, so that a batch costs what its
input touches, not what the stream has ever seen.  A replayed epoch rewrites its own
folder, so a restart from the checkpoint neither loses nor repeats rows; the latest
row of each key is the current answer.  With
``availableNow`` the stream processes what is there and stops, which is how
the jobs below are run to completion.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.functions.columns import event_param, is_known
from audiencelab.operators.content import explode_impressions, parse_impressions
from audiencelab.session import ensure_checkpoint_dir, table_root
from audiencelab.sources import readers, schemas

FILES_PER_BATCH = 100


def _stream_id(name: str, source: str) -> str:
    return f"{name}-{hashlib.sha1(source.encode('utf-8')).hexdigest()[:12]}"


def run_to_snapshot(stream: DataFrame, name: str, source: str, keys: list[str]) -> DataFrame:
    """Run a stream that aggregates by ``keys`` until its input is consumed; return its latest rows."""
    spark = stream.sparkSession
    sid = _stream_id(name, source)
    checkpoint = f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{sid}"
    out = f"{table_root(spark)}/streams/{sid}"

    def write_changes(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch}")

    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(sid.replace("-", "_"))
        .start()
    )
    query.awaitTermination()
    changes = spark.read.parquet(out)
    values = [c for c in stream.columns if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("_latest"))
    return latest.select(*keys, "_latest.*")


def stream_files(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream the Parquet files at ``path``: a folder of files, or one file."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH)
    path = path.rstrip("/")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile():
        # A single file: list its folder, keeping only that file name.
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _event_stream(spark: SparkSession, path: str) -> DataFrame:
    raw = stream_files(spark, path, schemas.WEB_EVENTS)
    return raw.where(
        F.col("event_date").between(F.lit(readers.DEFAULT_START), F.lit(readers.DEFAULT_END))
    ).select(
        "user_pseudo_id",
        "event_timestamp",
        "event_name",
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        F.concat(
            F.col("user_pseudo_id"),
            F.lit("."),
            event_param("event_params", "ga_session_id", "int_value").cast("string"),
        ).alias("session_key"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("revenue_usd"),
    )


def _purchase_state(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Streamed purchases, one state row per transaction, or per user and instant when unkeyed.

    ``name`` keeps the state apart from that of other streams over the same rows.
    """
    events = _event_stream(spark, path).where(F.col("event_name") == "purchase")
    known = is_known("transaction_id")
    key = F.when(known, F.col("transaction_id")).otherwise(
        F.concat_ws("-", "user_pseudo_id", F.col("event_timestamp").cast("string"), F.lit("purchase"))
    )
    purchase = F.struct("event_ts", "user_pseudo_id", "session_key", "revenue_usd")
    state = events.groupBy(key.alias("_key"), known.alias("_known")).agg(
        F.min(F.when(known, purchase)).alias("_kept"),
        # Without a transaction id each event is its own order and keeps its own values.
        F.collect_list(F.when(~known, purchase)).alias("_orders"),
    )
    snapshot = run_to_snapshot(state, name, path, ["_key", "_known"])
    orders = F.when(F.col("_known"), F.array("_kept")).otherwise(F.array_sort("_orders"))
    expanded = snapshot.select("_key", "_known", F.posexplode(orders).alias("_n", "_first"))
    return expanded.select(
        F.when(F.col("_known"), F.col("_key"))
        .otherwise(F.concat_ws("-", F.col("_key"), (F.col("_n") + 1).cast("string")))
        .alias("transaction_key"),
        F.col("_first.user_pseudo_id").alias("user_pseudo_id"),
        F.col("_first.session_key").alias("session_key"),
        F.col("_first.event_ts").alias("purchase_ts"),
        F.col("_first.revenue_usd").alias("revenue_usd"),
    )


def purchase_dedupe_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases deduplicated continuously: the earliest event of each transaction."""
    return _purchase_state(spark, readers.table_path(data_dir, "web_events"), "purchase_dedupe")


def session_rollup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session event counts and funnel flags maintained as events stream in.

    The purchase flag comes from the deduplicated purchase stream, so a
    session holding only a repeated copy of an order does not convert.
    """
    path = readers.table_path(data_dir, "web_events")
    name = F.col("event_name")
    rollup = (
        _event_stream(spark, path)
        .where(F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(
            F.min("user_pseudo_id").alias("user_pseudo_id"),
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_if(name == "page_view").cast("bigint").alias("page_views"),
            F.bool_or(name == "view_item").alias("reached_view_item"),
            F.bool_or(name == "add_to_cart").alias("reached_add_to_cart"),
            F.bool_or(name == "begin_checkout").alias("reached_checkout"),
        )
    )
    sessions = run_to_snapshot(rollup, "session_rollup", path, ["session_key"])
    converted = (
        _purchase_state(spark, path, "session_purchases")
        .where(F.col("session_key").isNotNull())
        .select("session_key", F.lit(True).alias("_bought"))
        .distinct()
    )
    return sessions.join(converted, on="session_key", how="left").select(
        "session_key", "user_pseudo_id", "events", "page_views", "reached_view_item",
        "reached_add_to_cart", "reached_checkout",
        F.coalesce(F.col("_bought"), F.lit(False)).alias("reached_purchase"),
    )


def article_engagement_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running times shown and clicks per article from streamed impression lines."""
    path = readers.table_path(data_dir, "behavior_lines")
    lines = stream_files(spark, path, schemas.TEXT_LINES)
    shown = explode_impressions(parse_impressions(readers.behavior_rows(lines)))
    counts = shown.groupBy("news_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("times_shown"),
        F.count_if(F.col("clicked")).cast("bigint").alias("clicks"),
    )
    return run_to_snapshot(counts, "article_engagement", path, ["news_id"])
