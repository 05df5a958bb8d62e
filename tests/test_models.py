"""Shop, news and CRM models on small made-up samples with answers worked out by hand."""

from __future__ import annotations

import hashlib
from datetime import date

import pytest

from audiencelab.operators import commerce as C
from audiencelab.operators import content as E
from audiencelab.operators import crm as M
from audiencelab.operators import retrieval as V
from audiencelab.sources import readers, schemas
from tests.samples import shop_events, text_lines

LAMP, RUG, VASE = ("Lamp", "Light", 40.0), ("Rug", "Floor", 60.0), ("Vase", "Decor", 15.0)
AD, POST = ("seek", "cpc", "frost"), ("letter", "email", "hello")


@pytest.fixture(scope="module")
def shop(spark):
    events = C.flatten_events(
        shop_events(
            spark,
            [
                # 7.1 comes by an ad, returns by e-mail and buys twice; the second order is logged again.
                ("7.1", 0, 11, "view_item", AD, {"goods": [LAMP]}),
                ("7.1", 3, 12, "purchase", POST, {"order": "a", "revenue": 100.0, "goods": [LAMP, RUG]}),
                ("7.1", 9, 13, "purchase", AD, {"order": "b", "revenue": 15.0, "goods": [VASE]}),
                ("7.1", 9, 13, "purchase", AD, {"order": "b", "revenue": 15.0, "goods": [VASE]}),
                # 7.2 buys on the first visit; 7.3 only fills a cart, by a hidden source.
                ("7.2", 4, 21, "purchase", POST, {"order": "c", "revenue": 100.0, "goods": [LAMP, RUG]}),
                ("7.3", 5, 31, "add_to_cart", ("<Other>", "<Other>", "<Other>"), {"goods": [RUG]}),
            ],
        )
    ).cache()
    purchases = C.dedupe_purchases(events).cache()
    return {
        "events": events,
        "purchases": purchases,
        "items": C.explode_items(events, purchases).cache(),
        "sessions": C.build_sessions(events, purchases).cache(),
        "acquisition": C.acquisition_channel(events).cache(),
    }


def test_only_repeated_events_are_shuffled_to_number_them(spark, monkeypatch):
    """Made-up events: one logged three times, one twice with different goods, two once."""
    bought = {"order": None, "revenue": 1.0}
    events = [("7.1", 0, 1, "purchase", AD, bought)] * 3
    events += [("7.2", 0, 1, "purchase", AD, {**bought, "goods": [g]}) for g in (LAMP, RUG)]
    events += [("7.3", 0, 1, "purchase", AD, bought), ("7.1", 1, 1, "purchase", AD, bought)]
    flat = C.flatten_events(shop_events(spark, events))
    numbers = sorted((r.user_pseudo_id, r.event_date.day, int(r.event_id[-1])) for r in flat.collect())
    assert numbers == [("7.1", 1, 1), ("7.1", 1, 2), ("7.1", 1, 3), ("7.1", 2, 1), ("7.2", 1, 1), ("7.2", 1, 2), ("7.3", 1, 1)]
    once = flat._jdf.queryExecution().executedPlan().toString().split("Window")[0]
    assert "LeftAnti" in once and "hashpartitioning" not in once
    monkeypatch.setattr(C, "BROADCAST_HASHES", -1)
    assert sorted(C.flatten_events(shop_events(spark, events)).collect(), key=str) == sorted(flat.collect(), key=str)


def test_repeated_orders_count_once(shop):
    found = {r["transaction_key"]: r["revenue_usd"] for r in shop["purchases"].collect()}
    assert found == {"a": 100.0, "b": 15.0, "c": 100.0}
    sessions = {r["session_key"]: r for r in shop["sessions"].collect()}
    assert len(sessions) == 5 and sessions["7.1.13"]["transactions"] == 1
    assert [sessions[k]["channel_group"] for k in ("7.1.11", "7.1.12", "7.3.31")] == ["Paid Search", "Email", "Obfuscated"]


def test_credit_goes_to_sessions_before_an_order(shop):
    rows = C.attribution(shop["purchases"], shop["sessions"], shop["acquisition"]).collect()
    linear = {r["channel_group"]: r["conversions"] for r in rows if "inear" in r["attribution_model"]}
    # a: half each; b: two of three sessions by ad; c: e-mail alone. No row for the visitor who bought nothing.
    assert linear == {"Paid Search": pytest.approx(0.5 + 2 / 3), "Email": pytest.approx(0.5 + 1 / 3 + 1)}
    last = {r["channel_group"]: r["revenue_usd"] for r in rows if "ast" in r["attribution_model"]}
    assert last == {"Email": 200.0, "Paid Search": 15.0}


def test_products_bought_together(shop):
    pairs = {(r["product_a"], r["product_b"]): r for r in C.product_affinity(shop["items"]).collect()}
    assert set(pairs) == {("Lamp", "Rug"), ("Rug", "Lamp")}
    assert pairs["Lamp", "Rug"]["lift"] == pytest.approx(1.5, abs=1e-3)


def test_pairs_of_a_huge_basket_are_complete(spark):
    """A made-up order of 5,000 products beside small ones, spread over several tasks."""
    goods = [(f"t{o}", f"p{n}") for o, size in ((0, 5000), (1, 3), (2, 2), (3, 3)) for n in range(size)]
    items = spark.createDataFrame(goods, "transaction_key string, item_name string")
    pairs = C.product_affinity(items)
    assert pairs.where("product_a in ('p0', 'p7', 'p4000')").count() == 3 * 4999
    some = {(r.product_a, r.product_b): r for r in pairs.where("product_a in ('p0', 'p2') and product_b in ('p1', 'p4999')").collect()}
    assert some["p0", "p1"].transactions_with_both == 4 and some["p2", "p1"].transactions_with_both == 3
    assert some["p0", "p4999"].transactions_with_both == 1 and some["p0", "p4999"].transactions_with_a == 4
    small = items.where("transaction_key != 't0'")
    assert sorted(C.product_affinity(small, large=2).collect()) == sorted(C.product_affinity(small).collect())


def test_hidden_values_of_items_count_for_kept_orders_only(shop):
    found = {(r.grain, r.field): r for r in C.placeholder_share(shop["events"], shop["items"]).collect()}
    # Two goods viewed or in a cart, five bought; the repeated order's vase counts once.
    assert found["items", "items.item_name"].total_rows == 7
    assert found["events", "event_params.source"].obfuscated_rows == 1
    assert found["purchases", "ecommerce.transaction_id"].total_rows == 4


def test_next_categories_are_ranked_from_each_category(spark, shop):
    """7.1 buys Light and Floor goods, then Decor: one link from each of the two categories."""
    rows = C.next_category(shop["purchases"], shop["items"], shop["acquisition"]).where("segment = 'All customers'").collect()
    assert {(r.from_category, r.to_category, r.rank_in_segment, r.probability) for r in rows} == {
        ("Light", "Decor", 1, 1.0), ("Floor", "Decor", 1, 1.0)
    }


def test_funnel_channels_and_cohorts(shop):
    days = {(str(r.session_date), r.channel_group): r for r in C.funnel_daily(shop["sessions"]).collect()}
    first = days["2020-12-01", "Paid Search"]
    assert (first.sessions, first.view_item_sessions, first.purchase_sessions, first.view_to_cart_rate) == (1, 1, 0, 0.0)
    assert days["2020-12-04", "Email"].session_conversion_rate == 1.0
    channels = {r.channel_group: r for r in C.channel_performance(shop["sessions"]).collect()}
    email, ad = channels["Email"], channels["Paid Search"]
    assert (email.sessions, email.users, email.transactions, email.revenue_usd) == (2, 2, 2, 200.0)
    assert (ad.users, ad.converting_sessions, ad.avg_order_value_usd, ad.revenue_per_session_usd) == (1, 1, 15.0, 7.5)
    weeks = {(str(r.cohort_week), r.week_number): (r.cohort_users, r.active_users) for r in C.cohort_retention(shop["sessions"]).collect()}
    assert weeks == {("2020-11-30", 0): (3, 3), ("2020-11-30", 1): (3, 1)}


def test_revenue_trends(shop):
    weekly = C.weekly_revenue_trend(shop["purchases"])
    found = {(r.user_pseudo_id, str(r.week_start)): (r.trend, r.revenue_change_pct) for r in weekly.collect()}
    assert found == {
        ("7.1", "2020-11-30"): ("Baseline", None),
        ("7.1", "2020-12-07"): ("Contraction", pytest.approx(-0.85)),
        ("7.2", "2020-11-30"): ("Insufficient history", None),
    }
    latest = {r.user_pseudo_id: (r.revenue_usd, r.last_week_revenue_usd, r.latest_trend) for r in C.customer_revenue_trend(weekly).collect()}
    assert latest == {"7.1": (115.0, 15.0, "Contraction"), "7.2": (100.0, 100.0, "Insufficient history")}


def test_scores_and_churn(shop):
    rows = {r.user_pseudo_id: r for r in C.rfm_churn(shop["events"], shop["purchases"], "2021-01-04", 30).collect()}
    buyer = rows["7.1"]
    assert (buyer.transactions, buyer.revenue_usd, buyer.days_since_last_purchase, buyer.is_churned) == (2, 115.0, 25, False)
    assert (buyer.recency_score, buyer.frequency_score, buyer.monetary_score) == (2, 2, 2)
    assert rows["7.2"].is_lapsed_purchaser is False and rows["7.2"].days_since_last_purchase == 30
    assert rows["7.3"].rfm_segment == "Non-purchaser" and rows["7.3"].recency_score is None


def test_buyers_are_contacts_and_carts_are_leads(shop):
    trend = C.customer_revenue_trend(C.weekly_revenue_trend(shop["purchases"]))
    rfm = C.rfm_churn(shop["events"], shop["purchases"])
    people = M.crm_people(rfm, shop["acquisition"], shop["sessions"], trend).cache()
    assert {r["user_pseudo_id"]: r["crm_type"] for r in people.collect()} == {"7.1": "Contact", "7.2": "Contact", "7.3": "Lead"}
    assert M.crm_opportunities(shop["purchases"], people, shop["sessions"]).count() == 3
    assert M.crm_campaigns(shop["sessions"]).count() == 3
    assert M.crm_leads(people).first().last_name == "GA4 Visitor " + hashlib.md5(b"7.3").hexdigest()[:8]


@pytest.fixture(scope="module")
def news(spark):
    log = [
        ("train", ["1", "U70", "11/10/2019 8:00:00 AM", "N1 N1 N2", "N1-1 N2-0 N3-0"]),
        ("train", ["2", "U70", "11/11/2019 8:00:00 AM", "N1 N1 N2", "N2-1 N3-1"]),
        ("dev", ["3", "U71", "11/15/2019 9:30:00 PM", "", "N3-0"]),
    ]
    articles = [
        ("train", ["N1", "garden", "roses", "On roses", "", "u", "[]", "[]"]),
        ("train", ["N2", "cars", "", "On cars", "Wheels", "u", "[]", "[]"]),
        ("dev", ["N1", "other", "roses", "Changed", "", "u", "[]", "[]"]),
    ]
    impressions = E.parse_impressions(readers.behavior_rows(text_lines(spark, log))).cache()
    return {
        "impressions": impressions,
        "items": E.explode_impressions(impressions).cache(),
        "history": E.click_history(impressions).cache(),
        "articles": E.dedupe_articles(readers.news_rows(text_lines(spark, articles))).cache(),
    }


def test_articles_and_clicks(news):
    articles = {r["news_id"]: r for r in news["articles"].collect()}
    assert len(articles) == 2 and articles["N1"]["category"] == "garden" and articles["N2"]["subcategory"] is None
    assert news["items"].count() == 6 and news["items"].where("clicked").count() == 3
    table = E.category_performance(news["items"], news["history"], news["articles"]).collect()
    assert {r["category"]: r["clicks"] for r in table} == {"garden": 1, "cars": 1, "(unknown)": 1}


def test_reader_profiles(spark, news):
    status = E.disengagement(news["impressions"], news["items"], 2)
    assert {r["user_id"]: r["engagement_status"] for r in status.collect()} == {
        "U70": "Disengaged",
        "U71": "Insufficient history",
    }
    daily = E.daily_engagement(news["items"], news["articles"], 0.1)
    days = {(r.user_id, str(r.activity_date)): r for r in daily.collect()}
    assert [days["U70", f"2019-11-{d}"].clicked_categories for d in (10, 11)] == [1, 1]
    assert (days["U70", "2019-11-11"].clicks, days["U70", "2019-11-11"].trend) == (2, "Engagement expansion")
    drift = E.topic_drift(news["items"], news["history"], news["articles"], 3, 0.2)
    reads = E.pre_disengagement_reads(status, news["items"], news["history"], news["articles"], 10)
    asked = ["U70", "U99", "u70", "U70\n"]
    requests = spark.createDataFrame(
        [(i, None, "reader_profile", text, None) for i, text in enumerate(asked)], schemas.ASSISTANT_REQUESTS
    )
    found = V.reader_profiles(requests, E.reader_engagement_trend(daily), status, drift, reads)
    assert [r["status"] for r in found.orderBy("request_id").collect()] == ["ok", "unknown_reader", "invalid_id", "invalid_id"]
