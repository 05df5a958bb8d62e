"""Win-back articles, typed questions, period comparison and CRM upload files."""

from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from audiencelab.operators import commerce as C
from audiencelab.operators import content as E
from audiencelab.operators import crm as M
from audiencelab.operators import retrieval as V
from audiencelab.plans import builds
from audiencelab.sources import schemas


def test_winback_articles_equal_scoring_every_article(spark):
    """A made-up log: one reader clicks nearly everything, one article is clicked by nearly everyone."""
    rng = random.Random(6)
    clicks = {(f"U{u}", f"N{n}") for u in range(40) for n in range(60) if rng.random() < 0.1 or u == 0 and n % 9 or n == 1 and u % 8}
    reads = [(f"U{u}", n) for u in range(0, 40, 3) for n in sorted(x for w, x in clicks if w == f"U{u}")[:4]]
    articles = [(f"N{n}", f"c{n % 5}", f"title {n}") for n in range(55)]
    found = E.winback_articles(
        spark.createDataFrame(sorted(clicks), "user_id string, news_id string"),
        spark.createDataFrame(reads + reads[:5], "user_id string, news_id string"),
        spark.createDataFrame(articles, "news_id string, category string, title string"),
        k=7,
    ).collect()
    readers = defaultdict(set)
    for user, news in clicks:
        readers[news].add(user)
    want = {}
    for user in {u for u, _ in reads}:
        scores = []
        for news, _, _ in articles:
            if (user, news) not in clicks:
                seeds = [s for u, s in reads if u == user]
                parts = [len(readers[s] & readers[news]) / math.sqrt(len(readers[s]) * max(1, len(readers[news]))) for s in seeds]
                scores.append((-round(sum(parts), 9), news))
        want |= {(user, n + 1): (news, -s) for n, (s, news) in enumerate(sorted(x for x in scores if x[0] < 0)[:7])}
    got = {(r.user_id, r.rank): (r.news_id, r.score) for r in found}
    assert {k: n for k, (n, _) in got.items()} == {k: n for k, (n, _) in want.items()}
    assert all(got[k][1] == pytest.approx(want[k][1], abs=2e-9) for k in want)


def test_winback_scores_few_articles_but_all_that_can_be_best(spark):
    """A made-up log with groups of readers, and one article that relates to every other."""
    rng = random.Random(3)
    clicks = {(f"U{u}", f"N{n}") for u in range(60) for n in range(1, 121) if rng.random() < (0.4 if n % 6 == u % 6 else 0.02)}
    clicks |= {(f"U{u}", "N0") for u in range(60)}
    reads = [(u, n) for u, n in sorted(clicks) if n in ("N0", "N6", "N7", "N8", "N9", "N10", "N11")]
    clicked = spark.createDataFrame(sorted(clicks), "user_id string, news_id string")
    seeds = spark.createDataFrame(reads, "user_id string, seed string")
    related = E.related_articles(clicked, seeds, clicked.select("news_id").distinct()).localCheckpoint()
    every = seeds.join(related, "seed").join(clicked, ["user_id", "news_id"], "left_anti")
    scores = defaultdict(list)
    for r in every.groupBy("user_id", "news_id").agg({"relation": "sum"}).collect():
        scores[r[0]].append((-round(r[2], 9), r[1]))
    found = {tuple(r) for r in E.winback_candidates(clicked, seeds, related, k=3, strongest=20).collect()}
    assert {(u, n) for u, s in scores.items() for _, n in sorted(s)[:3]} <= found
    assert len(found) < sum(map(len, scores.values())) / 2


def test_questions_find_articles_with_their_words(spark):
    articles = spark.createDataFrame(
        [("N1", "c", "s", "Winter storm", "hits the coast"), ("N2", "c", "s", "Puppy film", None), ("N3", "c", "s", "Storm winter", "the coast hits"), ("N4", None, None, None, None)],
        "news_id string, category string, subcategory string, title string, abstract string",
    )
    items = spark.createDataFrame([("N1", True), ("N1", None), ("N1", False)], "news_id string, clicked boolean")
    texts = ["winter storm hits the coast", "  The COAST hits   storm, winter! ", "?!", "puppy film"]
    rows = [(i, None, "search", text, None) for i, text in enumerate(texts)] + [(9, None, "reader_profile", "U1", None)]
    found = V.question_search(spark.createDataFrame(rows, schemas.ASSISTANT_REQUESTS), items, articles, k=2).collect()
    by_question = defaultdict(list)
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_question[r.query_id].append((r.news_id, r.distance, r.times_shown, r.clicks))
    assert by_question[0] == by_question[1] == [("N1", 0.0, 3, 1), ("N3", 0.0, 0, 0)]
    assert set(by_question) == {0, 1, 3} and by_question[3][0][:2] == ("N2", 0.0)


def test_upload_files_use_the_fields_of_the_crm(spark, scratch_dir):
    day, money = date(2021, 1, 2), Decimal("5.50")
    frame = spark.createDataFrame
    tables = {
        "Account": frame([("house", "Shop", "Customer", "Retail")], "account_key string, name string, type string, industry string"),
        "Campaign": frame([(f"k{i}", "x", day, 2.5, 7) for i in range(5001)], "campaign_key string, campaign string, start_date date, revenue_usd double, users long"),
        "Contact": frame([("u1", "house", "Doe", None, money, True)], "user_pseudo_id string, account_key string, last_name string, rfm_segment string, lifetime_revenue_usd decimal(16,2), is_churned boolean"),
        "Lead": frame([("u2", "Individual")], "user_pseudo_id string, company string"),
        "Opportunity": frame([("t1", "house", "u1", None, "Closed Won", money, 3)], "transaction_id string, account_key string, contact_key string, campaign_key string, stage string, amount decimal(16,2), total_item_quantity long"),
        "CampaignMember": frame([("k1", None, "u2", "Sent")], "campaign_key string, contact_key string, lead_key string, status string"),
    }
    records = builds.write_upload_files(spark, tables, scratch_dir).collect()
    found = {(r.object, r.record_key): json.loads(r.payload) for r in records}
    assert found["Campaign", "k3"] == {
        "GA4_Campaign_Key__c": "k3", "GA4_Campaign_Name__c": "x", "StartDate": "2021-01-02", "GA4_Revenue__c": 2.5, "GA4_Users__c": 7,
    }
    assert found["Contact", "u1"] == {
        "GA4_User_Pseudo_Id__c": "u1", "Account": {"GA4_Account_Key__c": "house"}, "LastName": "Doe",
        "Lifetime_Revenue__c": 5.5, "Is_Churned__c": True,
    }
    assert found["Opportunity", "t1"] == {
        "GA4_Transaction_Id__c": "t1", "Account": {"GA4_Account_Key__c": "house"},
        "GA4_Contact__r": {"GA4_User_Pseudo_Id__c": "u1"}, "StageName": "Closed Won", "Amount": 5.5, "GA4_Item_Quantity__c": 3,
    }
    assert found["CampaignMember", "k1|u2"] == {
        "Campaign": {"GA4_Campaign_Key__c": "k1"}, "Lead": {"GA4_User_Pseudo_Id__c": "u2"}, "Status": "Sent",
    }
    assert {r.object: r.object_order for r in records} == {obj: n for n, obj in enumerate(M.OBJECT_ORDER, 1)}
    files = spark.read.text(f"{scratch_dir}/crm_upload/Campaign").groupBy("_metadata.file_name").count().collect()
    assert sum(r["count"] for r in files) == 5001 and max(r["count"] for r in files) <= 5000
