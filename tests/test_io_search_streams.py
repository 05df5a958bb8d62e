"""Readers and writers, search, reader profiles, streams and builds."""

from __future__ import annotations

import csv
import glob
import os
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from audiencelab.operators import content as E
from audiencelab.operators import retrieval as V
from audiencelab.plans import builds, commerce_jobs, content_jobs, retrieval_jobs
from audiencelab.session import table_root
from audiencelab.sources import readers, schemas
from audiencelab.sources.sinks import current_run, export_csv, finished_tables, read_written, stopped_runs
from audiencelab.streaming import streams


def test_split_fields_pads_keeps_quotes_and_skips_blank_lines(spark):
    lines = spark.createDataFrame(
        [("train", 1, '1\tU1\t11/9/2019 9:00:00 AM\t"N1"'), ("train", 2, ""), ("dev", 3, "2\tU2")],
        schemas.TEXT_LINES,
    )
    rows = sorted(tuple(r) for r in readers.behavior_rows(lines).collect())
    assert rows == [
        ("dev", "2", "U2", "", "", ""),
        ("train", "1", "U1", "11/9/2019 9:00:00 AM", '"N1"', ""),
    ]


def test_extra_fields_fail_and_nothing_is_written(spark, scratch_dir):
    bad = spark.createDataFrame([("train", 1, "1\tU1\tt\th\ti\textra")], schemas.TEXT_LINES)
    news = spark.createDataFrame([("train", 1, "N1\tc")], schemas.TEXT_LINES)
    with pytest.raises(PySparkException):
        builds.load_content(spark, readers.news_rows(news), readers.behavior_rows(bad), scratch_dir)
    assert not os.path.exists(os.path.join(scratch_dir, "raw_news"))


def test_shard_filter_reaches_the_scan(spark, small_dir):
    plan = readers.web_events(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "20201101" in plan


def test_csv_export_round_trip(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a,b", None, True, 1.5), ('say "hi"', "x", False, None)],
        "name string, note string, flag boolean, value double",
    )
    path = os.path.join(scratch_dir, "report")
    # Two partitions, so the rows land in separate part files.
    assert export_csv(df.repartition(2), path) == 2
    data = []
    for part in glob.glob(os.path.join(path, "part-*.csv")):
        with open(part, newline="") as f:
            rows = list(csv.reader(f))
        assert rows[0] == ["name", "note", "flag", "value"]
        data += rows[1:]
    assert sorted(data) == sorted([["a,b", "", "true", "1.5"], ['say "hi"', "x", "false", ""]])
    empty = os.path.join(scratch_dir, "empty")
    assert export_csv(df.limit(0), empty) == 0
    assert all(os.path.getsize(p) == 0 for p in glob.glob(os.path.join(empty, "part-*")))


def test_exact_search_equals_brute_force(spark, small_dir):
    vectors = spark.read.schema(schemas.ARTICLE_VECTORS).parquet(os.path.join(small_dir, "article_vectors.parquet"))
    requests = spark.read.schema(schemas.ASSISTANT_REQUESTS).parquet(os.path.join(small_dir, "assistant_requests.parquet"))
    queries = requests.where(F.col("kind") == "search").select(F.col("request_id").alias("query_id"), "query_vector")
    got = {(r["query_id"], r["rank"]): (r["news_id"], r["distance"]) for r in V.nearest_articles(vectors, queries, 10).collect()}
    arts = [(r["news_id"], np.array(r["embedding"], dtype=np.float64)) for r in vectors.collect()
            if r["embedding"] and any(x != 0 for x in r["embedding"])]
    for q in queries.collect():
        if not q["query_vector"] or not any(x != 0 for x in q["query_vector"]):
            continue
        qv = np.array(q["query_vector"], dtype=np.float64)
        dists = sorted(
            (1 - float(qv @ v) / (np.linalg.norm(qv) * np.linalg.norm(v)), nid) for nid, v in arts
        )[:10]
        for rank, (dist, nid) in enumerate(dists, start=1):
            assert got[(q["query_id"], rank)][0] == nid
            assert got[(q["query_id"], rank)][1] == pytest.approx(dist, abs=1e-9)


def test_approximate_search_recall(spark, data_root):
    sf = os.path.join(data_root, "sf0.1")
    exact = retrieval_jobs.semantic_search(spark, sf).select("query_id", "news_id")
    approx = retrieval_jobs.semantic_search_approx(spark, sf).select("query_id", "news_id")
    found = exact.join(approx, ["query_id", "news_id"]).count()
    assert found / exact.count() >= 0.9


def test_streams_equal_batch(spark, small_dir):
    batch = commerce_jobs.dedupe_purchases(spark, small_dir)
    stream = streams.purchase_dedupe_stream(spark, small_dir)
    key = ["transaction_key"]
    assert stream.count() == batch.count()
    assert stream.join(batch.select("transaction_key", "purchase_ts"), key).where(
        stream["purchase_ts"] == batch["purchase_ts"]
    ).count() == batch.count()
    # A second run resumes from the checkpoint and gives the same rows.
    assert sorted(map(tuple, streams.purchase_dedupe_stream(spark, small_dir).collect())) == sorted(
        map(tuple, stream.collect())
    )
    counts = streams.article_engagement_stream(spark, small_dir)
    items = content_jobs.explode_impressions(spark, small_dir)
    want = items.groupBy("news_id").agg(F.count(F.lit(1)).alias("times_shown"), F.count_if("clicked").alias("clicks"))
    assert sorted(map(tuple, counts.collect())) == sorted(map(tuple, want.collect()))
    rollup = streams.session_rollup_stream(spark, small_dir)
    sessions = commerce_jobs.build_sessions(spark, small_dir).select(*rollup.columns)
    assert sorted(map(tuple, rollup.collect())) == sorted(map(tuple, sessions.collect()))


def test_unkeyed_purchases_keep_their_values(spark, scratch_dir):
    from tests.samples import shop_events

    # Made-up: two orders without a transaction id by one user at one instant, in a folder of two files.
    rows = shop_events(spark, [("9.1", 5, 1, "purchase", None, {"order": None, "revenue": v}) for v in (4.0, 9.0)])
    rows.repartition(2).write.parquet(f"{scratch_dir}/web_events.parquet")
    found = streams.purchase_dedupe_stream(spark, scratch_dir).collect()
    assert sorted(r["revenue_usd"] for r in found) == [4.0, 9.0]
    assert len({r["transaction_key"] for r in found}) == 2


def test_a_stream_writes_only_the_rows_that_new_lines_change(spark, scratch_dir):
    from tests.samples import text_lines

    folder = f"{scratch_dir}/behavior_lines.parquet"
    shown = [" ".join(f"N{n}-{n % 2}" for n in range(50)), "N3-1 N3-0 N99-0"]
    for number, articles in enumerate(shown):
        line = [str(number), "U1", "11/10/2019 8:00:00 AM", "", articles]
        text_lines(spark, [("train", line)]).write.mode("append").parquet(folder)
        found = {r.news_id: (r.times_shown, r.clicks) for r in streams.article_engagement_stream(spark, scratch_dir).collect()}
    assert len(found) == 51 and found["N3"] == (3, 2) and found["N99"] == (1, 0) and found["N5"] == (1, 1)
    name = streams._stream_id("article_engagement", folder)
    written = spark.read.parquet(f"{table_root(spark)}/streams/{name}").groupBy("epoch").count().collect()
    assert sorted(r["count"] for r in written if r["count"]) == [2, 50]


def test_full_build_writes_every_table_and_reruns_identically(spark, small_dir):
    root = table_root(spark)
    runs = []
    for _ in range(2):
        counts = {r["table_name"]: r["row_count"] for r in builds.full_build(spark, small_dir).collect()}
        assert len(counts) == 41
        runs.append((current_run(spark, root), counts))
    (first, counts), (second, again) = runs
    assert first != second and counts == again
    for name in ("channel_performance", "crm_contacts", "reader_engagement_trend", "kpis"):
        one, other = read_written(spark, first, name), read_written(spark, second, name)
        assert one.exceptAll(other).count() == 0


def test_builds_overlap_and_a_stopped_one_changes_nothing(spark, small_dir, monkeypatch):
    with ThreadPoolExecutor(2) as pool:
        both = [pool.submit(builds.commerce_build, spark, small_dir) for _ in range(2)]
        one, other = (sorted(map(tuple, f.result().collect())) for f in both)
    assert one == other
    published = current_run(spark, table_root(spark))

    def fail(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(builds.C, "cohort_retention", fail)
    with pytest.raises(RuntimeError):
        builds.commerce_build(spark, small_dir)
    assert current_run(spark, table_root(spark)) == published
    assert read_written(spark, published, "cohort_retention").count() > 0


def test_a_stopped_build_is_taken_up(spark, small_dir, monkeypatch):
    def fail(*_):
        raise RuntimeError("stopped")

    root = table_root(spark)
    with monkeypatch.context() as broken:
        broken.setattr(builds.E, "daily_engagement", fail)
        with pytest.raises(RuntimeError):
            builds.content_build(spark, small_dir)
    stopped = stopped_runs(spark, root)[0]
    done = finished_tables(spark, stopped)
    assert {"dedupe_articles", "parse_impressions", "explode_impressions", "click_history"} <= set(done)
    assert "daily_engagement" not in done
    whole = sorted(map(tuple, builds.content_build(spark, small_dir).collect()))
    want = current_run(spark, root)
    with monkeypatch.context() as costly:  # finished tables must not be built again
        costly.setattr(builds.E, "explode_impressions", fail)
        costly.setattr(builds.E, "parse_impressions", fail)
        assert sorted(map(tuple, builds.content_build(spark, small_dir, resume=stopped).collect())) == whole
    got = current_run(spark, root)
    assert got not in (want, stopped) and finished_tables(spark, stopped) == done
    for name, _ in whole:
        one, other = read_written(spark, want, name), read_written(spark, got, name)
        assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0
