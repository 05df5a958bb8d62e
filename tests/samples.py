"""Builders for small made-up shop events and news log lines."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from audiencelab.sources import schemas

START = datetime(2020, 12, 1, 12, tzinfo=timezone.utc)


def shop_events(spark, events, touch=("seek", "organic", "none")):
    """Raw shop rows from (user, day, session id, event name, session source or None, details).

    ``details`` may hold order, revenue and goods: (name, category, price) each.
    """
    rows = []
    for minute, (user, day, session, name, source, details) in enumerate(events):
        at = START + timedelta(days=day, minutes=0 if "order" in details and details["order"] is None else minute)
        params = [("ga_session_id", (None, session, None, None))]
        params += [(k, (v, None, None, None)) for k, v in zip(("source", "medium", "campaign"), source or ())]
        goods = [(n, n, category, price, 1, price) for n, category, price in details.get("goods", ())]
        bought = (details["order"], details["revenue"], len(goods)) if name == "purchase" else None
        rows.append(
            (
                at.strftime("%Y%m%d"), int(at.timestamp()) * 1_000_000, name, params, None, user,
                ("tablet", "Os"), ("Peru",), (touch[2], touch[1], touch[0]), bought, goods,
            )
        )
    return spark.createDataFrame(rows, schemas.WEB_EVENTS)


def text_lines(spark, lines):
    """Rows of a tab-separated file from (split, fields)."""
    rows = [(split, number, "\t".join(fields)) for number, (split, fields) in enumerate(lines, 1)]
    return spark.createDataFrame(rows, schemas.TEXT_LINES)
