"""Build jobs: rebuild whole groups of tables and write each one.

Every build writes to a run folder of its own and publishes it when complete,
so builds may overlap and a stopped one changes nothing.  ``resume``, the folder
of a stopped run over the same data, saves the work of the tables it finished:
they are copied to the new run and only the others are built.  Every model is
deterministic (ties are broken on full keys, samples come from hashes).  Within
a group, each model reads the tables written before it, which also cuts the
query lineage between models.  Shoppers and readers are never joined.

Runs go under :func:`audiencelab.session.table_root`; ``current_run`` names the
last one published.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.operators import commerce as C
from audiencelab.operators import content as E
from audiencelab.operators import crm as M
from audiencelab.operators import reporting as R
from audiencelab.operators import retrieval as V
from audiencelab.plans import commerce_jobs, content_jobs, crm_jobs
from audiencelab.session import table_root
from audiencelab.sources import readers, schemas
from audiencelab.sources.sinks import (
    export_csv,
    finished_tables,
    is_finished,
    new_run,
    publish,
    read_written,
    table_location,
    write_table,
)

COMMERCE_TABLES = (
    "flatten_events", "dedupe_purchases", "explode_items", "build_sessions", "funnel_daily",
    "channel_performance", "attribution", "weekly_revenue_trend", "customer_revenue_trend",
    "product_affinity", "next_category", "rfm_churn", "cohort_retention", "placeholder_share",
    "acquisition_channel",
)
CONTENT_TABLES = (
    "dedupe_articles", "parse_impressions", "explode_impressions", "click_history",
    "daily_engagement", "reader_engagement_trend", "category_performance", "topic_drift",
    "disengagement", "pre_disengagement_reads", "content_quality_summary",
)
CRM_TABLES = (
    "crm_people", "crm_accounts", "crm_campaigns", "crm_contacts", "crm_leads",
    "crm_opportunities", "crm_campaign_members", "next_best_category",
)
REPORT_TABLES = ("kpis", "trend_distribution", "retention_status", "weekly_channels", "daily_categories")
RAW_CONTENT_TABLES = ("raw_news", "raw_behaviors")

RESULT_SCHEMA = "table_name string, row_count bigint"


@contextmanager
def _run(spark: SparkSession, resume: str | None = None) -> Iterator[str]:
    """Folder of a new run, published if the block ends well.

    It starts with the tables that the stopped run ``resume`` finished; that run's folder stays as it is.
    """
    run = new_run(table_root(spark))
    if resume:
        _write_all(spark, run, {
            name: lambda name=name: read_written(spark, resume, name) for name in finished_tables(spark, resume)
        })
    yield run
    publish(spark, table_root(spark), run)


# Independent tables written at the same time by one build.
PARALLEL_WRITES = 8


def _write_all(spark: SparkSession, run: str, builds: dict[str, Callable[[], DataFrame]]) -> None:
    """Write tables that don't read each other at once; those the run has already are left as they are.

    One Spark job per table keeps the cluster busy while small tables finish.
    """

    def write(name: str) -> None:
        if not is_finished(spark, run, name):
            write_table(builds[name](), run, name, C.EVENTS_PER_FILE if name == "flatten_events" else 0)

    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        for future in [pool.submit(write, name) for name in builds]:
            future.result()


class _Writer:
    """Writes models in order and reads each back for the models after it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.counts: list[tuple[str, int]] = []

    def put(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.put_all({name: build})[name]

    def put_all(self, builds: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
        """Write models that only read tables written before."""
        _write_all(self.spark, self.root, builds)
        tables = {name: read_written(self.spark, self.root, name) for name in builds}
        self.counts += [(name, table.count()) for name, table in tables.items()]
        return tables

    def result(self) -> DataFrame:
        return self.spark.createDataFrame(self.counts, RESULT_SCHEMA)


def build_commerce(spark: SparkSession, raw_events: DataFrame, root: str) -> DataFrame:
    """Write the fifteen commerce tables from raw shard rows; one result row per table."""
    w = _Writer(spark, root)
    ev = w.put("flatten_events", lambda: C.flatten_events(raw_events))
    purchases = w.put("dedupe_purchases", lambda: C.dedupe_purchases(ev))
    base = w.put_all({
        "explode_items": lambda: C.explode_items(ev, purchases),
        "build_sessions": lambda: C.build_sessions(ev, purchases),
        "acquisition_channel": lambda: C.acquisition_channel(ev),
        "weekly_revenue_trend": lambda: C.weekly_revenue_trend(purchases, commerce_jobs.TREND_THRESHOLD),
    })
    items, sessions = base["explode_items"], base["build_sessions"]
    acquisition, weekly = base["acquisition_channel"], base["weekly_revenue_trend"]
    w.put_all({
        "funnel_daily": lambda: C.funnel_daily(sessions),
        "channel_performance": lambda: C.channel_performance(sessions),
        "attribution": lambda: C.attribution(purchases, sessions, acquisition),
        "customer_revenue_trend": lambda: C.customer_revenue_trend(weekly),
        "product_affinity": lambda: C.product_affinity(items),
        "next_category": lambda: C.next_category(purchases, items, acquisition),
        "rfm_churn": lambda: C.rfm_churn(ev, purchases, commerce_jobs.AS_OF, commerce_jobs.CHURN_DAYS),
        "cohort_retention": lambda: C.cohort_retention(sessions),
        "placeholder_share": lambda: C.placeholder_share(ev, items),
    })
    return w.result()


def _commerce(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    raw = readers.web_events(spark, data_dir, commerce_jobs.START, commerce_jobs.END)
    return build_commerce(spark, raw, run)


def commerce_build(spark: SparkSession, data_dir: str, resume: str | None = None) -> DataFrame:
    with _run(spark, resume) as run:
        return _commerce(spark, data_dir, run)


def load_content(spark: SparkSession, news: DataFrame, behaviors: DataFrame, root: str) -> DataFrame:
    """Validate then write the two all-text tables; nothing is written on failure."""
    counts = []
    for name, rows in (("raw_news", news), ("raw_behaviors", behaviors)):
        n = rows.count()  # fails on a line with too many fields
        if n == 0:
            raise ValueError(f"no lines for {name}")
        counts.append((name, n))
    _write_all(spark, root, {"raw_news": lambda: news, "raw_behaviors": lambda: behaviors})
    return spark.createDataFrame(
        [(name, read_written(spark, root, name).count()) for name, _ in counts], RESULT_SCHEMA
    )


def _content_load(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    return load_content(
        spark,
        readers.read_split_tsv(spark, data_dir, "news"),
        readers.read_split_tsv(spark, data_dir, "behaviors"),
        run,
    )


def content_load(spark: SparkSession, data_dir: str, resume: str | None = None) -> DataFrame:
    with _run(spark, resume) as run:
        return _content_load(spark, data_dir, run)


def build_content(spark: SparkSession, news: DataFrame, behaviors: DataFrame, root: str) -> DataFrame:
    """Write the eleven content tables from parsed news and behaviour rows."""
    w = _Writer(spark, root)
    first = w.put_all({
        "dedupe_articles": lambda: E.dedupe_articles(news),
        "parse_impressions": lambda: E.parse_impressions(behaviors),
    })
    articles, imps = first["dedupe_articles"], first["parse_impressions"]
    second = w.put_all({
        "explode_impressions": lambda: E.explode_impressions(imps),
        "click_history": lambda: E.click_history(imps),
    })
    items, history = second["explode_impressions"], second["click_history"]
    third = w.put_all({
        "daily_engagement": lambda: E.daily_engagement(items, articles, content_jobs.TREND_THRESHOLD),
        "disengagement": lambda: E.disengagement(imps, items, content_jobs.DISENGAGED_DAYS),
    })
    daily, status = third["daily_engagement"], third["disengagement"]
    w.put_all({
        "reader_engagement_trend": lambda: E.reader_engagement_trend(daily),
        "category_performance": lambda: E.category_performance(items, history, articles),
        "topic_drift": lambda: E.topic_drift(
            items, history, articles, content_jobs.MIN_CLICKS, content_jobs.DRIFT_THRESHOLD
        ),
        "pre_disengagement_reads": lambda: E.pre_disengagement_reads(
            status, items, history, articles, content_jobs.RECENT_READS
        ),
        "content_quality_summary": lambda: E.content_quality_summary(articles, imps, items, history),
    })
    return w.result()


def _content(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    return build_content(
        spark,
        readers.read_split_tsv(spark, data_dir, "news"),
        readers.read_split_tsv(spark, data_dir, "behaviors"),
        run,
    )


def content_build(spark: SparkSession, data_dir: str, resume: str | None = None) -> DataFrame:
    with _run(spark, resume) as run:
        return _content(spark, data_dir, run)


def build_crm(spark: SparkSession, t: crm_jobs.CommerceTables, root: str) -> DataFrame:
    """Write the eight CRM tables from commerce tables; people are sampled by user-id hash."""
    w = _Writer(spark, root)
    # Every column of each person, kept for the objects shaped from them.
    _write_all(spark, root, {
        "crm_people_profile": lambda: M.crm_people(t.rfm, t.acquisition, t.sessions, t.customer_trend)
    })
    people = read_written(spark, root, "crm_people_profile")
    best = w.put(
        "next_best_category",
        lambda: M.next_best_category(people, t.purchases, t.items, t.next_category),
    )
    w.put_all({
        "crm_people": lambda: people.select(*M.PEOPLE_COLUMNS),
        "crm_accounts": lambda: M.crm_accounts(spark),
        "crm_campaigns": lambda: M.crm_campaigns(t.sessions),
        "crm_contacts": lambda: M.crm_contacts(people, best),
        "crm_leads": lambda: M.crm_leads(people),
        "crm_opportunities": lambda: M.crm_opportunities(t.purchases, people, t.sessions),
        "crm_campaign_members": lambda: M.crm_campaign_members(t.sessions, people),
    })
    return w.result()


def crm_build(spark: SparkSession, data_dir: str, resume: str | None = None) -> DataFrame:
    """Write the commerce tables, then the CRM tables shaped from them."""
    with _run(spark, resume) as run:
        return _crm(spark, data_dir, run)


def _crm(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    _commerce(spark, data_dir, run)
    return build_crm(spark, written_commerce(spark, run), run)


def written_commerce(spark: SparkSession, root: str) -> crm_jobs.CommerceTables:
    def read(name: str) -> DataFrame:
        return read_written(spark, root, name)

    return crm_jobs.CommerceTables(
        events=read("flatten_events"),
        purchases=read("dedupe_purchases"),
        items=read("explode_items"),
        sessions=read("build_sessions"),
        acquisition=read("acquisition_channel"),
        rfm=read("rfm_churn"),
        customer_trend=read("customer_revenue_trend"),
        next_category=read("next_category"),
    )


def build_reports(
    spark: SparkSession,
    sessions: DataFrame,
    rfm: DataFrame,
    customer_trend: DataFrame,
    items: DataFrame,
    articles: DataFrame,
    status: DataFrame,
    reader_trend: DataFrame,
    drift: DataFrame,
    root: str,
) -> DataFrame:
    """Write the five report tables; shop and news rows sit side by side, never joined."""
    w = _Writer(spark, root)
    w.put_all({
        "kpis": lambda: R.kpis(sessions, rfm, status, reader_trend, drift),
        "trend_distribution": lambda: R.trend_distribution(customer_trend, reader_trend),
        "retention_status": lambda: R.retention_status(rfm, status),
        "weekly_channels": lambda: R.weekly_channels(sessions, R.TOP_CHANNELS),
        "daily_categories": lambda: R.daily_categories(items, articles, R.TOP_CATEGORIES),
    })
    return w.result()


def reporting_build(spark: SparkSession, data_dir: str, resume: str | None = None) -> DataFrame:
    """Write the commerce and content tables, then the reports built from them."""
    with _run(spark, resume) as run:
        return _reports(spark, data_dir, run)


def _reports(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    # Shop and news tables share nothing, so the two groups are built at once.
    with ThreadPoolExecutor(max_workers=2) as pool:
        shop = pool.submit(_commerce, spark, data_dir, run)
        news = pool.submit(_content, spark, data_dir, run)
        shop.result(), news.result()
    return reports_from_tables(spark, run)


def reports_from_tables(spark: SparkSession, root: str) -> DataFrame:
    def read(name: str) -> DataFrame:
        return read_written(spark, root, name)

    return build_reports(
        spark, read("build_sessions"), read("rfm_churn"), read("customer_revenue_trend"),
        read("explode_impressions"), read("dedupe_articles"), read("disengagement"),
        read("reader_engagement_trend"), read("topic_drift"), root,
    )


def export_reports(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write each report table as a CSV folder named after it."""
    counts = [
        (name, export_csv(read_written(spark, root, name), table_location(out_root, name)))
        for name in REPORT_TABLES
    ]
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def reporting_export(spark: SparkSession, data_dir: str) -> DataFrame:
    with _run(spark) as run:
        _reports(spark, data_dir, run)
        return export_reports(spark, run, run + "/exports")


def full_build(spark: SparkSession, data_dir: str, resume: str | None = None) -> DataFrame:
    """Commerce, content, CRM and reporting, one after another; later groups read earlier tables."""
    with _run(spark, resume) as run:
        parts = [_commerce(spark, data_dir, run), _content_load(spark, data_dir, run)]
        raw_news, raw_behaviors = read_written(spark, run, "raw_news"), read_written(spark, run, "raw_behaviors")
        parts.append(build_content(spark, raw_news, raw_behaviors, run))
        parts.append(build_crm(spark, written_commerce(spark, run), run))
        parts.append(reports_from_tables(spark, run))
        return reduce(DataFrame.unionByName, parts)


def embeddings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every article and store the vectors for search."""
    vectors = V.embed_articles(content_jobs.articles(spark, data_dir)).withColumn(
        "embedded_at", F.current_timestamp()
    )
    with _run(spark) as run:
        write_table(vectors, run, "article_embeddings")
        table = read_written(spark, run, "article_embeddings")
        return spark.createDataFrame([("article_embeddings", table.count())], RESULT_SCHEMA)


def sync_crm(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    current_contacts: DataFrame,
    current_members: DataFrame,
    root: str,
    *,
    results: DataFrame | None = None,
    names: dict[str, dict[str, str]] | None = None,
) -> DataFrame:
    """Validate, merge and stage the CRM objects in load order.

    Each object's rows are checked (:func:`crm_contract_violations`); an
    object with violations fails and every object after it is blocked, as a
    CRM load stops at its first failing object.  Contacts are merged into
    the current contact snapshot and memberships appended to the current
    ones, each written as a new table; loaded objects are staged as JSON
    payload folders.

    ``results`` holds the CRM's answers to earlier loads.  If the latest load
    had records of an object rejected, that object is staged again (``retried``)
    and those after it are blocked until the CRM has accepted it, as their
    records may refer to it.  ``names`` maps an object's columns to the CRM's own
    field names.  Returns one row per object.
    """
    rejected = None
    if results is not None:
        latest = results.join(results.agg(F.max("load_id").alias("load_id")), "load_id")
        first = M.crm_load_audit(latest).where("failed > 0").orderBy("object_order").first()
        rejected = first["object"] if first else None
    violations = M.crm_contract_violations(
        tables["Account"], tables["Campaign"], tables["Contact"], tables["Lead"],
        tables["Opportunity"], tables["CampaignMember"],
    )
    write_table(violations, root, "crm_sync_violations")
    per_object = dict(
        read_written(spark, root, "crm_sync_violations").groupBy("object").count().collect()
    )
    merged = {
        "Contact": M.crm_upsert(current_contacts, tables["Contact"], "user_pseudo_id"),
        "CampaignMember": M.crm_insert_new(
            current_members, tables["CampaignMember"], ["campaign_key", "contact_key", "lead_key"]
        ),
    }
    keys = {
        "Account": "account_key", "Campaign": "campaign_key", "Contact": "user_pseudo_id",
        "Lead": "user_pseudo_id", "Opportunity": "transaction_id", "CampaignMember": "campaign_key",
    }
    lookups = {
        "Contact": {"account_key": ("Account", "account_key")},
        "Opportunity": {
            "account_key": ("Account", "account_key"),
            "contact_key": ("Contact", "user_pseudo_id"),
            "campaign_key": ("Campaign", "campaign_key"),
        },
        "CampaignMember": {
            "campaign_key": ("Campaign", "campaign_key"),
            "contact_key": ("Contact", "user_pseudo_id"),
            "lead_key": ("Lead", "user_pseudo_id"),
        },
    }
    # Which objects load follows from the violation counts alone, so the
    # statuses are settled first and the loaded objects are staged at once.
    statuses = []
    failed_before = False
    for obj in M.OBJECT_ORDER:
        problems = int(per_object.get(obj, 0))
        if failed_before:
            statuses.append((obj, problems, "blocked"))
        elif problems:
            failed_before = True
            statuses.append((obj, problems, "failed"))
        elif obj == rejected:
            failed_before = True
            statuses.append((obj, problems, "retried"))
        else:
            statuses.append((obj, problems, "loaded"))

    def stage(obj: str) -> str | None:
        outcome = None
        if obj in merged:
            name = "crm_contacts_merged" if obj == "Contact" else "crm_members_merged"
            write_table(merged[obj], root, name)
            tallies = read_written(spark, root, name).groupBy("outcome").count().collect()
            outcome = ", ".join(f"{r['outcome']}={r['count']}" for r in sorted(tallies))
        payloads = M.crm_payloads(tables[obj], keys[obj], lookups.get(obj, {}), (names or {}).get(obj))
        payloads.select("payload").write.mode("overwrite").text(
            table_location(root, f"crm_outbox/{obj}")
        )
        return outcome

    loaded = [obj for obj, _, status in statuses if status in ("loaded", "retried")]
    with ThreadPoolExecutor(max_workers=max(1, len(loaded))) as pool:
        staged = {obj: pool.submit(stage, obj) for obj in loaded}
        outcomes = {obj: future.result() for obj, future in staged.items()}
    rows = [
        (obj, order, tables[obj].count(), problems, status, outcomes.get(obj))
        for order, (obj, problems, status) in enumerate(statuses, start=1)
    ]
    return spark.createDataFrame(
        rows,
        "object string, object_order bigint, records bigint, violations bigint, status string, merge_outcomes string",
    )


#: Tables of the CRM objects, parents first.
CRM_OBJECTS = {
    "Account": "crm_accounts", "Campaign": "crm_campaigns", "Contact": "crm_contacts",
    "Lead": "crm_leads", "Opportunity": "crm_opportunities", "CampaignMember": "crm_campaign_members",
}
#: Most records that the CRM takes in one upload file.
RECORDS_PER_FILE = 5000


def write_upload_files(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write a folder of JSON lines per CRM object under ``root``, parents first; returns all records."""
    for obj in M.OBJECT_ORDER:
        records = M.crm_upload_records(obj, tables[obj])
        write_table(records, root, f"crm_records/{obj}")
        lines = read_written(spark, root, f"crm_records/{obj}").select("payload")
        lines.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(table_location(root, f"crm_upload/{obj}"))
    return reduce(DataFrame.unionByName, [read_written(spark, root, f"crm_records/{obj}") for obj in M.OBJECT_ORDER])


def crm_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CRM tables and write their records as upload files under the CRM's own field names."""
    with _run(spark) as run:
        _crm(spark, data_dir, run)
        return write_upload_files(spark, {obj: read_written(spark, run, t) for obj, t in CRM_OBJECTS.items()}, run)


def crm_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CRM tables, then validate, merge and stage them object by object."""
    with _run(spark) as run:
        return _sync(spark, data_dir, run)


def _sync(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    _crm(spark, data_dir, run)
    tables = {obj: read_written(spark, run, name) for obj, name in CRM_OBJECTS.items()}
    current_contacts = readers.read_table(spark, data_dir, "crm_contacts_export", schemas.CRM_CONTACTS)
    current_members = readers.read_table(spark, data_dir, "crm_members_export", schemas.CRM_MEMBERS)
    results = readers.read_table(spark, data_dir, "crm_load_results", schemas.CRM_LOAD_RESULTS)
    return sync_crm(spark, tables, current_contacts, current_members, run, results=results)
