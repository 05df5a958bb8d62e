"""Abandoned carts, return forecasts and reading themes, on made-up events and reads."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

import pytest

from audiencelab.operators import commerce as C
from audiencelab.operators import forecast, themes

ITEMS = "user_pseudo_id string, item_id string, item_name string, event_name string, event_ts timestamp, price_usd double"


def test_open_carts_equal_a_search_of_all_pairs(spark):
    rng = random.Random(3)
    noon = datetime(2020, 12, 1, 12)
    rows = [
        (
            f"u{rng.randrange(6)}", rng.choice(["a", "A", "b", "(not set)", None]), rng.choice(["Mug", "mug", "", None]),
            rng.choice(["add_to_cart", "begin_checkout", "purchase", "view_item"]), noon + timedelta(hours=rng.randrange(9)),
            rng.choice([None, 1.0, 2.5]),
        )
        for _ in range(160)
    ]
    want = {}
    for user, item in {(r[0], r[1]) for r in rows if r[1] in ("a", "A", "b")}:
        own = [r for r in rows if r[:2] == (user, item)]
        left = [
            r for r in own
            if r[3] in ("add_to_cart", "begin_checkout") and not any(p[3] == "purchase" and p[4] >= r[4] for p in own)
        ]
        if left:
            last = max(r[4] for r in left)
            want[user, item] = (
                min((r[2] for r in left if r[2]), default=None),
                "Checkout" if any(r[3] == "begin_checkout" for r in left) else "Add to cart",
                last,
                max((r[5] for r in left if r[4] == last and r[5]), default=None),
                "Email" if user == "u1" else None,
            )
    channels = spark.createDataFrame([("u1", "Email")], "user_pseudo_id string, acquisition_channel string")
    for copies in (1, 2):
        found = C.abandoned_carts(spark.createDataFrame(rows * copies, ITEMS), channels).collect()
        assert {(r[0], r[1]): tuple(r[2:]) for r in found} == want and len(found) == len(want)


def visits(spark, rows):
    return spark.createDataFrame(rows, "user_pseudo_id string, event_date date")


def test_forecast_ranks_regular_visitors_first_and_ignores_the_future(spark):
    """Made-up visitors: regular ones come every few days, others once in a while."""
    rng = random.Random(5)
    first = date(2020, 11, 2)
    rows = [
        (f"u{u}", first + timedelta(days=d))
        for u in range(400) for d in range(90) if rng.random() < (0.3 if u % 2 else 0.02)
    ]
    past = [r for r in rows if r[1] <= date(2020, 12, 31)]
    found = {r[0]: r[1] for r in forecast.return_forecast(visits(spark, rows), "2020-12-31").collect()}
    again = {r[0]: r[1] for r in forecast.return_forecast(visits(spark, past), "2020-12-31").collect()}
    assert set(found) == {u for u, day in past if day > date(2020, 12, 1)}
    assert found == pytest.approx(again, abs=1e-6)
    back = {u for u, day in rows if day > date(2020, 12, 31)}
    pairs = [(found[a] > found[b]) + (found[a] == found[b]) / 2 for a in found if a in back for b in found if b not in back]
    assert sum(pairs) / len(pairs) > 0.85
    assert sum(found.values()) / len(found) == pytest.approx(len(back & set(found)) / len(found), abs=0.05)


def test_forecast_without_earlier_visitors_or_with_one_outcome(spark):
    new = [("a", date(2020, 12, 30)), ("b", date(2020, 12, 31))]
    assert {r[1] for r in forecast.return_forecast(visits(spark, new), "2020-12-31").collect()} == {0.5}
    assert forecast.return_forecast(visits(spark, []), "2020-12-31").count() == 0
    for earlier, chance in ((["a", "b"], 1.0), (["c", "d"], 0.0)):
        rows = new + [(user, date(2020, 11, 20)) for user in earlier]
        found = forecast.return_forecast(visits(spark, rows), "2020-12-31").collect()
        assert [r[1] for r in found] == pytest.approx([chance, chance], abs=0.01)


def test_themes_count_each_reader_once(spark):
    articles = [
        ("N1", "Storm storm", "the Coast", '[{"Label": "Lima", "Type": "G"}, {"Label": ""}]', '[{"Label": "Lima"}]'),
        ("N2", "storm", None, '[{"Label": "lima"}, {"Type": "G"}]', '{"Label": "Oslo"}'),
        ("N3", "", None, "not json", "[1, 2]"),
        ("N4", "unread", None, None, None),
    ]
    reads = [("a", "Passive", "N1"), ("a", "Passive", "N1"), ("a", "Passive", "N2"), ("b", "Disengaged", "N3"), ("c", "Engaged", "N2"), ("d", "Engaged", "N9")]
    table = spark.createDataFrame(articles, "news_id string, title string, abstract string, title_entities string, abstract_entities string")
    found = themes.disengagement_themes(spark.createDataFrame(reads, "user_id string, engagement_status string, news_id string"), table)
    rows = {tuple(r[:2]): tuple(r[2:]) for r in found.collect()}
    assert rows == {
        ("word", "storm"): (1, 1, 0.5, 0.5, 1.0),
        ("word", "the"): (1, 0, 0.5, 0.0, None),
        ("word", "coast"): (1, 0, 0.5, 0.0, None),
        ("entity", "Lima"): (1, 0, 0.5, 0.0, None),
        ("entity", "lima"): (1, 1, 0.5, 0.5, 1.0),
    }
    only = themes.disengagement_themes(found.sparkSession.createDataFrame(reads[:1], "user_id string, engagement_status string, news_id string"), table)
    assert {r.engaged_share for r in only.collect()} == {None}
