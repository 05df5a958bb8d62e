"""Distributed rank, tiles and per-person sequences against single-window brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from audiencelab.functions.ranking import global_row_number, tile_of
from audiencelab.functions.sequences import next_in_sequence
from audiencelab.operators import commerce
from audiencelab.plans import commerce_jobs


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 11, 59, 300])
def test_tiles_equal_ntile(spark, n):
    rng = random.Random(n)
    rows = [(f"u{i}", float(rng.randint(0, 4)), rng.choice("ab")) for i in range(n)]
    df = spark.createDataFrame(rows, "user string, value double, grp string")
    ours = global_row_number(
        df, [F.col("value"), F.col("user")], group="grp", out="i", total_out="total", ranges=3
    ).withColumn("tile", tile_of(F.col("i"), F.col("total"), 5))
    brute = df.withColumn(
        "tile", F.ntile(5).over(Window.partitionBy("grp").orderBy("value", "user"))
    ).withColumn("i", F.row_number().over(Window.partitionBy("grp").orderBy("value", "user")))
    got = sorted((r["user"], r["i"], r["tile"]) for r in ours.collect())
    want = sorted((r["user"], r["i"], r["tile"]) for r in brute.collect())
    assert got == want


def test_row_number_with_hash_buckets(spark):
    rows = [(f"user{i}",) for i in range(500)]
    df = spark.createDataFrame(rows, "user string").withColumn("h", F.md5("user"))
    ours = global_row_number(df, [F.col("h"), F.col("user")], out="i", bucket=F.substring("h", 1, 2))
    brute = df.withColumn("i", F.row_number().over(Window.orderBy("h", "user")))
    assert sorted(map(tuple, ours.select("user", "i").collect())) == sorted(
        map(tuple, brute.select("user", "i").collect())
    )


def test_next_in_sequence_equals_lead(spark):
    rng = random.Random(7)
    # Made-up people: one heavy person with many rows over several buckets.
    rows = [("heavy" if rng.random() < 0.5 else f"p{rng.randint(0, 9)}", rng.randint(0, 1000), f"k{i}", i)
            for i in range(400)]
    df = spark.createDataFrame(rows, "person string, ts long, key string, value long").withColumn(
        "b", F.floor(F.col("ts") / 37)
    )
    ours = next_in_sequence(df, "person", ["ts", "key"], "value", "nxt", "b")
    brute = df.withColumn("nxt", F.lead("value").over(Window.partitionBy("person").orderBy("ts", "key")))
    got = sorted((r["key"], r["nxt"]) for r in ours.collect())
    want = sorted((r["key"], r["nxt"]) for r in brute.collect())
    assert got == want


def test_flat_events_lie_in_small_files(spark, small_dir, monkeypatch):
    monkeypatch.setattr(commerce, "EVENTS_PER_FILE", 100)
    events = commerce_jobs.shared_events(spark, small_dir)
    assert events.groupBy(F.input_file_name()).count().where("count > 100").count() == 0
