"""CRM shaping, merging and load audits on the hand-made shop fixture."""

from __future__ import annotations

import os
import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from audiencelab.operators import crm as M
from audiencelab.sources import schemas

def test_payloads_nest_lookups_and_omit_nulls(spark):
    rows = spark.createDataFrame(
        [("u1", "acct", None, datetime(2020, 11, 2).date()), ("u2", None, "x", None)],
        "user_pseudo_id string, account_key string, segment string, first_seen_date date",
    )
    out = {r["user_pseudo_id"]: json.loads(r["payload"]) for r in
           M.crm_payloads(rows, "user_pseudo_id", {"account_key": ("Account", "account_key")}).collect()}
    assert out["u1"] == {"user_pseudo_id": "u1", "Account": {"account_key": "acct"}, "first_seen_date": "2020-11-02"}
    assert out["u2"] == {"user_pseudo_id": "u2", "segment": "x"}


def _contacts(spark, rows):
    return spark.createDataFrame(rows, "record_id string, user_pseudo_id string, last_name string, transactions bigint")


def test_upsert_merges_by_key_ignoring_case(spark):
    current = _contacts(spark, [
        ("r1", "AbC", "old", 1), ("r2", None, "manual", 5), ("r3", "zzz", "keep", 2), ("r4", "q", "same", 3),
    ])
    incoming = spark.createDataFrame(
        [("abc", "new", None), ("fresh", "n", 4), ("Q", "same", 3)],
        "user_pseudo_id string, last_name string, transactions bigint",
    )
    merged = M.crm_upsert(current, incoming, "user_pseudo_id")
    rows = {(r["record_id"], r["user_pseudo_id"]): r for r in merged.collect()}
    assert rows[("r1", "AbC")]["last_name"] == "new"
    assert rows[("r1", "AbC")]["transactions"] == 1
    assert rows[("r1", "AbC")]["outcome"] == "updated"
    assert rows[("r2", None)]["outcome"] == "kept"
    assert rows[("r3", "zzz")]["outcome"] == "kept"
    assert rows[("r4", "q")]["outcome"] == "unchanged"
    assert rows[(None, "fresh")]["outcome"] == "inserted"
    again = M.crm_upsert(merged.drop("outcome"), incoming, "user_pseudo_id")
    values = sorted((r["user_pseudo_id"] or "", r["last_name"], r["transactions"]) for r in again.collect())
    assert values == sorted((r["user_pseudo_id"] or "", r["last_name"], r["transactions"]) for r in merged.collect())


def test_insert_new_members(spark):
    current = spark.createDataFrame(
        [("m1", "Email|x", "U1", None, "Sent", None)], schemas.CRM_MEMBERS
    )
    incoming = spark.createDataFrame(
        [("email|X", "u1", None, "Responded"), ("Email|x", None, "u9", "Sent")],
        "campaign_key string, contact_key string, lead_key string, status string",
    )
    out = M.crm_insert_new(current, incoming, ["campaign_key", "contact_key", "lead_key"]).collect()
    assert sorted((r["record_id"] or "", r["outcome"], r["status"]) for r in out) == [
        ("", "inserted", "Sent"), ("m1", "existing", "Sent"),
    ]


def test_load_audit_blocks_after_first_failure(spark):
    ts = datetime(2021, 2, 1, tzinfo=timezone.utc)
    results = spark.createDataFrame(
        [
            (1, 10, "Account", 1, "a", True, None, None, ts),
            (2, 10, "Campaign", 1, "c", False, "FIELD_ERROR", "bad field", ts),
            (3, 10, "Campaign", 2, "c2", False, "OTHER", "later error", ts),
            (4, 11, "Account", 1, "a", True, None, None, ts),
            (5, 11, "CampaignMember", 1, None, False, "DUPLICATE_VALUE", "dup", ts),
            (6, 12, "Account", 1, "a", False, "X", "account down", ts),
        ],
        schemas.CRM_LOAD_RESULTS,
    )
    audit = {(r["load_id"], r["object"]): r for r in M.crm_load_audit(results).collect()}
    assert len(audit) == 18
    assert audit[(10, "Campaign")]["failed"] == 2
    assert audit[(10, "Campaign")]["first_error"] == "bad field"
    assert audit[(10, "Contact")]["blocked"] is True
    assert audit[(10, "Campaign")]["blocked"] is False
    assert audit[(11, "CampaignMember")]["skipped"] == 1
    assert audit[(11, "CampaignMember")]["failed"] == 0
    assert audit[(12, "Campaign")]["blocked"] is True
    assert audit[(12, "Account")]["failed"] == 1


def test_contract_violations(spark):
    accounts = M.crm_accounts(spark)
    campaigns = spark.createDataFrame(
        [("Email|a", "n", "Email", 1.0, 1.0), ("email|A", "n", "Email", 1e15, 1.0)],
        "campaign_key string, name string, channel_group string, revenue_usd double, conversion_rate_pct double",
    )
    contacts = spark.createDataFrame(
        [("u1", "ga4-online-store", "x" * 300)], "user_pseudo_id string, account_key string, last_name string"
    )
    for c in ("acquisition_channel", "rfm_segment", "revenue_trend", "next_best_category"):
        contacts = contacts.withColumn(c, F.lit(None).cast("string"))
    contacts = contacts.withColumn("lifetime_revenue_usd", F.lit(1.0)).withColumn(
        "next_best_category_probability_pct", F.lit(1.0)
    )
    leads = spark.createDataFrame([("", "n", None, None)], "user_pseudo_id string, last_name string, acquisition_channel string, highest_funnel_stage string")
    opps = spark.createDataFrame(
        [("t1", "ga4-online-store", "u404", "Email|a", "n", "Closed Won", None, None, 1.0)],
        "transaction_id string, account_key string, contact_key string, campaign_key string, name string, stage string, first_touch_channel string, last_touch_channel string, amount double",
    )
    members = spark.createDataFrame([("Nope|x", "u1", None)], "campaign_key string, contact_key string, lead_key string")
    found = {tuple(r) for r in M.crm_contract_violations(accounts, campaigns, contacts, leads, opps, members).collect()}
    assert ("Campaign", "Email|a", "campaign_key", "duplicate_key") in found
    assert ("Campaign", "email|A", "campaign_key", "duplicate_key") in found
    assert ("Campaign", "email|A", "revenue_usd", "overflow") in found
    assert ("Contact", "u1", "last_name", "too_long") in found
    assert ("Lead", "", "user_pseudo_id", "missing_key") in found
    assert ("Opportunity", "t1", "contact_key", "orphan") in found
    assert ("CampaignMember", "Nope|x|u1", "campaign_key", "orphan") in found
    assert not any(obj == "Opportunity" and field == "campaign_key" for obj, _, field, _ in found)


def _sync_tables(spark, campaign_keys):
    """Six small CRM objects; every lookup resolves and no text is too long."""
    campaigns = spark.createDataFrame(
        [(k, "n", "Email", 1.0, 1.0) for k in campaign_keys],
        "campaign_key string, name string, channel_group string, revenue_usd double, conversion_rate_pct double",
    )
    contacts = spark.createDataFrame(
        [("u1", "ga4-online-store", "GA4 Customer u1", 2), ("u2", "ga4-online-store", "GA4 Customer u2", 1)],
        "user_pseudo_id string, account_key string, last_name string, transactions bigint",
    )
    for c in ("acquisition_channel", "rfm_segment", "revenue_trend", "next_best_category"):
        contacts = contacts.withColumn(c, F.lit("Email"))
    contacts = contacts.withColumn("lifetime_revenue_usd", F.lit(10.0)).withColumn(
        "next_best_category_probability_pct", F.lit(50.0)
    )
    leads = spark.createDataFrame(
        [("u3", "GA4 Visitor u3", "Email", "cart")],
        "user_pseudo_id string, last_name string, acquisition_channel string, highest_funnel_stage string",
    )
    opps = spark.createDataFrame(
        [("t1", "ga4-online-store", "u1", "Email|a", "n", "Closed Won", None, None, 1.0)],
        "transaction_id string, account_key string, contact_key string, campaign_key string, name string, "
        "stage string, first_touch_channel string, last_touch_channel string, amount double",
    )
    members = spark.createDataFrame(
        [("Email|a", "u1", None, "Responded"), ("Email|a", None, "u3", "Sent")],
        "campaign_key string, contact_key string, lead_key string, status string",
    )
    return {
        "Account": M.crm_accounts(spark), "Campaign": campaigns, "Contact": contacts,
        "Lead": leads, "Opportunity": opps, "CampaignMember": members,
    }


def _snapshots(spark):
    contacts = _contacts(spark, [("r1", "U1", "old", 1)])
    members = spark.createDataFrame([("m1", "email|A", "U1", None, "Sent", None)], schemas.CRM_MEMBERS)
    return contacts, members


def test_sync_loads_every_clean_object(spark, scratch_dir):
    from audiencelab.plans import builds

    current_contacts, current_members = _snapshots(spark)
    out = builds.sync_crm(spark, _sync_tables(spark, ["Email|a"]), current_contacts, current_members, scratch_dir)
    rows = {r["object"]: r for r in out.collect()}
    assert [rows[o]["status"] for o in M.OBJECT_ORDER] == ["loaded"] * 6
    assert [rows[o]["object_order"] for o in M.OBJECT_ORDER] == [1, 2, 3, 4, 5, 6]
    assert rows["Contact"]["records"] == 2
    assert rows["Contact"]["merge_outcomes"] == "inserted=1, updated=1"
    assert rows["CampaignMember"]["merge_outcomes"] == "existing=1, inserted=1"
    for obj in M.OBJECT_ORDER:
        staged = spark.read.text(f"{scratch_dir}/crm_outbox/{obj}").collect()
        assert len(staged) == rows[obj]["records"]
        names = {name for r in staged for name in json.loads(r["value"])}
        assert names and not any(name.startswith("_") for name in names)


def test_sync_stops_after_first_failing_object(spark, scratch_dir):
    from audiencelab.plans import builds

    current_contacts, current_members = _snapshots(spark)
    # Two campaign keys equal ignoring case: the campaign object fails.
    tables = _sync_tables(spark, ["Email|a", "email|A"])
    out = builds.sync_crm(spark, tables, current_contacts, current_members, scratch_dir)
    rows = {r["object"]: r for r in out.collect()}
    assert [rows[o]["status"] for o in M.OBJECT_ORDER] == [
        "loaded", "failed", "blocked", "blocked", "blocked", "blocked",
    ]
    assert rows["Campaign"]["violations"] == 2
    assert rows["Contact"]["merge_outcomes"] is None
    assert spark.read.text(f"{scratch_dir}/crm_outbox/Account").count() == 1
    assert not os.path.exists(f"{scratch_dir}/crm_outbox/Contact")


def test_sync_waits_for_objects_the_crm_rejected(spark, scratch_dir):
    from audiencelab.plans import builds

    current_contacts, current_members = _snapshots(spark)
    # Made-up answers: an old load failed at accounts, the latest one at contacts.
    answers = spark.createDataFrame(
        [
            (1, 1, "Account", 1, "a", False, "INVALID", "x", None),
            (2, 2, "Campaign", 1, "Email|a", False, "DUPLICATE_VALUE", "x", None),
            (3, 2, "Contact", 1, "u1", False, "INVALID", "x", None),
        ],
        schemas.CRM_LOAD_RESULTS,
    )
    out = builds.sync_crm(
        spark, _sync_tables(spark, ["Email|a"]), current_contacts, current_members, scratch_dir,
        results=answers, names={"Contact": {"last_name": "LastName"}},
    )
    status = {r["object"]: r["status"] for r in out.collect()}
    assert [status[o] for o in M.OBJECT_ORDER] == ["loaded", "loaded", "retried", "blocked", "blocked", "blocked"]
    staged = [json.loads(r["value"]) for r in spark.read.text(f"{scratch_dir}/crm_outbox/Contact").collect()]
    assert {p["LastName"] for p in staged} == {"GA4 Customer u1", "GA4 Customer u2"}
    assert not any("last_name" in p for p in staged)


def test_repeated_memberships_are_reported(spark):
    tables = _sync_tables(spark, ["Email|a"])
    twice = spark.createDataFrame([("email|A", "U1", None, "Sent")], tables["CampaignMember"].schema)
    tables["CampaignMember"] = tables["CampaignMember"].unionByName(twice)
    found = M.crm_contract_violations(*(tables[o] for o in ("Account", "Campaign", "Contact", "Lead", "Opportunity", "CampaignMember")))
    assert {(r["object"], r["key"], r["rule"]) for r in found.collect()} == {
        ("CampaignMember", "Email|a|u1", "duplicate_key"), ("CampaignMember", "email|A|U1", "duplicate_key"),
    }
