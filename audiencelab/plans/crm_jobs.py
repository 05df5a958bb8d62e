"""CRM jobs: shape commerce results into CRM objects and merge them into CRM snapshots.

Defaults: at most 400 contacts and 200 leads, house account
``ga4-online-store``; the commerce inputs use the commerce defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from audiencelab.operators import commerce as C
from audiencelab.operators import crm as M
from audiencelab.plans import commerce_jobs
from audiencelab.session import materialize, table_root
from audiencelab.sources import readers, schemas
from audiencelab.sources.sinks import new_run, publish, read_written, write_table

CONTACT_LOOKUPS = {"account_key": ("Account", "account_key")}


@dataclass(frozen=True)
class CommerceTables:
    """The commerce tables the CRM objects are shaped from."""

    events: DataFrame
    purchases: DataFrame
    items: DataFrame
    sessions: DataFrame
    acquisition: DataFrame
    rfm: DataFrame
    customer_trend: DataFrame
    next_category: DataFrame


def commerce_tables(spark: SparkSession, data_dir: str) -> CommerceTables:
    """The commerce tables the CRM objects need, computed from the raw shards.

    Events, orders, sessions and channels each feed several models, so each is written
    once and read back rather than recomputed (and reshuffled) per consumer.
    """
    ev = commerce_jobs.shared_events(spark, data_dir)
    purchases = materialize(C.dedupe_purchases(ev), "dedupe_purchases")
    items = C.explode_items(ev, purchases)
    acquisition = materialize(C.acquisition_channel(ev), "acquisition_channel")
    return CommerceTables(
        events=ev,
        purchases=purchases,
        items=items,
        sessions=materialize(C.build_sessions(ev, purchases), "build_sessions"),
        acquisition=acquisition,
        rfm=C.rfm_churn(ev, purchases, commerce_jobs.AS_OF, commerce_jobs.CHURN_DAYS),
        customer_trend=C.customer_revenue_trend(
            C.weekly_revenue_trend(purchases, commerce_jobs.TREND_THRESHOLD)
        ),
        next_category=C.next_category(purchases, items, acquisition),
    )


@dataclass(frozen=True)
class CrmTables:
    people: DataFrame
    accounts: DataFrame
    campaigns: DataFrame
    contacts: DataFrame
    leads: DataFrame
    opportunities: DataFrame
    members: DataFrame
    next_best: DataFrame


def crm_tables(
    spark: SparkSession,
    t: CommerceTables,
    max_contacts: int = M.MAX_CONTACTS,
    max_leads: int = M.MAX_LEADS,
) -> CrmTables:
    # Every CRM object is shaped from the people table: write it once, read it back.
    people = materialize(
        M.crm_people(t.rfm, t.acquisition, t.sessions, t.customer_trend, max_contacts, max_leads),
        "crm_people",
    )
    best = M.next_best_category(people, t.purchases, t.items, t.next_category)
    return CrmTables(
        people=people,
        accounts=M.crm_accounts(spark),
        campaigns=M.crm_campaigns(t.sessions),
        contacts=M.crm_contacts(people, best),
        leads=M.crm_leads(people),
        opportunities=M.crm_opportunities(t.purchases, people, t.sessions),
        members=M.crm_campaign_members(t.sessions, people),
        next_best=best,
    )


def _crm(spark: SparkSession, data_dir: str) -> CrmTables:
    return crm_tables(spark, commerce_tables(spark, data_dir))


def crm_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crm(spark, data_dir).people.select(*M.PEOPLE_COLUMNS)


def crm_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.crm_campaigns(commerce_jobs.build_sessions(spark, data_dir))


def crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crm(spark, data_dir).contacts


def crm_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crm(spark, data_dir).leads


def crm_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crm(spark, data_dir).opportunities


def crm_campaign_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crm(spark, data_dir).members


def next_best_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crm(spark, data_dir).next_best


def crm_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.crm_payloads(crm_contacts(spark, data_dir), "user_pseudo_id", CONTACT_LOOKUPS)


UPSERT_COLUMNS = (
    "record_id", "user_pseudo_id", "last_name", "rfm_segment", "revenue_trend",
    "lifetime_revenue_usd", "transactions", "is_churned", "next_best_category", "outcome",
)
MEMBER_COLUMNS = ("record_id", "campaign_key", "contact_key", "lead_key", "status", "outcome")


def crm_upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the merged contact snapshot as a new table and return it."""
    current = readers.read_table(spark, data_dir, "crm_contacts_export", schemas.CRM_CONTACTS)
    merged = M.crm_upsert(current, crm_contacts(spark, data_dir), "user_pseudo_id")
    run = new_run(table_root(spark))
    write_table(merged, run, "crm_contacts_merged")
    publish(spark, f"{table_root(spark)}/crm_snapshots", run)
    return read_written(spark, run, "crm_contacts_merged").select(*UPSERT_COLUMNS)


def crm_insert_members(spark: SparkSession, data_dir: str) -> DataFrame:
    current = readers.read_table(spark, data_dir, "crm_members_export", schemas.CRM_MEMBERS)
    merged = M.crm_insert_new(
        current, crm_campaign_members(spark, data_dir), ["campaign_key", "contact_key", "lead_key"]
    )
    return merged.select(*MEMBER_COLUMNS)


def crm_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    results = readers.read_table(spark, data_dir, "crm_load_results", schemas.CRM_LOAD_RESULTS)
    return M.crm_load_audit(results)


def crm_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _crm(spark, data_dir)
    # Each object is checked and also looked up as a parent: write each once.
    objects = [
        materialize(df, name)
        for name, df in (
            ("accounts", t.accounts), ("campaigns", t.campaigns), ("contacts", t.contacts),
            ("leads", t.leads), ("opportunities", t.opportunities), ("members", t.members),
        )
    ]
    return M.crm_contract_violations(*objects)
