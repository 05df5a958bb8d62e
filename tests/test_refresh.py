"""Refreshing shop tables with one shard equals building them anew."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from audiencelab.functions.changes import count_changes
from audiencelab.operators import commerce
from audiencelab.plans import commerce_jobs, refresh
from audiencelab.session import table_root
from audiencelab.sources.sinks import current_run, new_run, publish, read_written
from tests.samples import shop_events

DAYS = 6


@pytest.fixture(scope="module")
def raw(spark):
    """Made-up events: orders logged again later, shared transaction ids, late events, copies and missing ids."""
    rng = random.Random(4)
    events = []
    for _ in range(700):
        user, day = f"{rng.randrange(25)}.1", rng.randrange(DAYS)
        name = rng.choice(["view_item", "page_view", "add_to_cart", "purchase", "purchase"])
        session = rng.choice([None, day // 2, day // 2 + 1])
        source = rng.choice([None, ("seek", "cpc", "frost"), ("letter", "email", "hello")])
        details = {"order": rng.choice([None, "(not set)", *map(str, range(60))]), "revenue": float(rng.randrange(90))}
        events.append((user, day, session, name, source, details if name == "purchase" else {}))
    rows = shop_events(spark, events)
    late = F.expr("date_format(to_date(event_date, 'yyyyMMdd') + cast(pmod(hash(event_timestamp, user_pseudo_id), 3) / 2 as int), 'yyyyMMdd')")
    rows = rows.withColumn("event_date", late)
    again = rows.where("event_name = 'purchase' and pmod(event_timestamp, 7) < 3").withColumn("event_date", F.lit(shard(DAYS)))
    return rows.unionByName(again).unionByName(rows.limit(40)).cache()


def shard(day: int) -> str:
    return (date(2020, 12, 1) + timedelta(days=day)).strftime("%Y%m%d")


def build(spark, raw, last: str) -> str:
    run = new_run(table_root(spark))
    refresh.build_tables(spark, raw.where(F.col("event_date") <= last), run)
    return run


def differences(spark, one: str, other: str) -> dict[str, tuple]:
    tables = ((name, key, read_written(spark, one, name), read_written(spark, other, name)) for name, key in refresh.KEYS.items())
    return {name: tuple(count_changes(a, b, key, ["event_id"]).first()) for name, key, a, b in tables}


def test_refreshed_tables_equal_a_full_build(spark, raw):
    before = build(spark, raw, shard(DAYS - 1))
    run, report = refresh.refresh(spark, raw, shard(DAYS), before)
    full = build(spark, raw, shard(DAYS))
    assert set(differences(spark, full, run).values()) == {(0, 0, 0)}
    rows = {r.table_name: r for r in report.collect()}
    assert {name: (r.inserted, r.updated, r.deleted) for name, r in rows.items()} == differences(spark, before, full)
    assert all(r.rows_after == r.rows_before + r.inserted - r.deleted for r in rows.values())
    assert rows["dedupe_purchases"].inserted and rows["build_sessions"].updated
    _, again = refresh.refresh(spark, raw, shard(DAYS), run)
    assert {(r.inserted, r.updated, r.deleted) for r in again.collect()} == {(0, 0, 0)}


def test_a_stopped_refresh_leaves_the_old_tables(spark, raw, monkeypatch):
    before = build(spark, raw, shard(DAYS - 1))
    publish(spark, table_root(spark), before)

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(refresh, "customer_trend", stop)
        refresh.refresh(spark, raw, shard(DAYS), before)
    assert current_run(spark, table_root(spark)) == before
    run, _ = refresh.refresh(spark, raw, shard(DAYS), before)
    assert current_run(spark, table_root(spark)) == run
    assert set(differences(spark, build(spark, raw, shard(DAYS)), run).values()) == {(0, 0, 0)}


def test_changes_between_versions(spark):
    columns = "k string, v double, w string"
    old = spark.createDataFrame([("a", 1.0, None), ("b", 2.0, "x"), (None, 3.0, "y"), ("d", 4.0, "z")], columns)
    new = spark.createDataFrame([("a", 1.0000000001, None), ("b", 2.0, "changed"), (None, 3.0, "y"), ("e", None, None)], columns)
    assert tuple(count_changes(old, new, ["k"]).first()) == (1, 1, 1)


def test_events_are_written_in_small_files_without_page_addresses(spark, raw, monkeypatch):
    written = []
    monkeypatch.setattr(commerce_jobs, "materialize", lambda df, *how: written.append((*how, df.columns)) or df)
    build(spark, raw, shard(0))
    (label, rows_per_file, columns), = written
    assert (label, rows_per_file) == ("flatten_events", commerce.EVENTS_PER_FILE)
    assert "page_location" not in columns
