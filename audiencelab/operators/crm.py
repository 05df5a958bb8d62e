"""Shaping commerce results into CRM records, and merging them into CRM snapshots.

Only sampled people become contacts and leads, so those tables are bounded
by the sample caps; campaign figures cover all sessions.  Broadcasts below
are used only for tables whose size is bounded by a cap or a fixed list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from audiencelab.functions.columns import round_half_up
from audiencelab.functions.ranking import global_row_number
from audiencelab.operators.commerce import ALL_CUSTOMERS, order_categories

ACCOUNT_KEY = "ga4-online-store"
ACCOUNT_NAME = "Google Merchandise Store - Online Customers"
CONTACT_PREFIX, LEAD_PREFIX = "GA4 Customer ", "GA4 Visitor "
ORDER_PREFIX = "GA4 Order "
MAX_CONTACTS = 400
MAX_LEADS = 200

# CRM objects in load order; a failure stops every object after it.
OBJECT_ORDER = ("Account", "Campaign", "Contact", "Lead", "Opportunity", "CampaignMember")

# Campaign type by channel group; any other channel is 'Other'.
CAMPAIGN_TYPES = {
    "Email": "Email",
    "Paid Search": "Advertisement",
    "Display": "Banner Ads",
    "Referral": "Referral Program",
    "Affiliates": "Partners",
}

PEOPLE_COLUMNS = (
    "user_pseudo_id", "crm_type", "acquisition_channel", "revenue_trend",
    "highest_funnel_stage", "sample_hash", "sample_rank", "in_sample", "transactions",
    "revenue_usd", "rfm_segment",
)


def crm_people(
    rfm: DataFrame,
    acquisition: DataFrame,
    sessions: DataFrame,
    customer_trend: DataFrame,
    max_contacts: int = MAX_CONTACTS,
    max_leads: int = MAX_LEADS,
) -> DataFrame:
    """Contacts (purchasers) and leads (cart or checkout, no purchase), with a sample.

    The sample ranks each type by the hex MD5 of the user id, so a rebuild
    picks the same people.  Ranks are exact and computed without a
    single-task window (see :func:`global_row_number`).  All ``rfm`` columns
    are kept for the CRM objects built from this table.
    """
    intent = sessions.groupBy("user_pseudo_id").agg(
        F.bool_or("reached_add_to_cart").alias("_cart"),
        F.bool_or("reached_checkout").alias("_checkout"),
    )
    trend = customer_trend.select("user_pseudo_id", F.col("latest_trend").alias("revenue_trend"))
    people = (
        rfm.join(acquisition, on="user_pseudo_id", how="left")
        .join(intent, on="user_pseudo_id", how="left")
        .join(trend, on="user_pseudo_id", how="left")
        .withColumn(
            "crm_type",
            F.when(F.col("transactions") > 0, "Contact").when(
                F.col("_checkout") | F.col("_cart"), "Lead"
            ),
        )
        .withColumn(
            "highest_funnel_stage",
            F.when(F.col("_checkout"), "Checkout").when(F.col("_cart"), "Add to cart"),
        )
        .where(F.col("crm_type").isNotNull())
        .withColumn("sample_hash", F.md5(F.col("user_pseudo_id")))
        .drop("_cart", "_checkout")
    )
    ranked = global_row_number(
        people,
        [F.col("sample_hash"), F.col("user_pseudo_id")],
        group="crm_type",
        out="sample_rank",
        # The first three hex digits of a uniform hash: 4,096 even buckets in hash order.
        bucket=F.substring("sample_hash", 1, 3),
    )
    cap = F.when(F.col("crm_type") == "Contact", F.lit(max_contacts)).otherwise(F.lit(max_leads))
    return ranked.withColumn("in_sample", F.col("sample_rank") <= cap)


def crm_accounts(spark: SparkSession, key: str = ACCOUNT_KEY, name: str = ACCOUNT_NAME) -> DataFrame:
    """The single house account every contact and order belongs to."""
    return spark.range(1).select(
        F.lit(key).alias("account_key"),
        F.lit(name).alias("name"),
        F.lit("Customer").alias("type"),
        F.lit("Retail").alias("industry"),
    )


def campaign_key(channel: Column | str, campaign: Column | str) -> Column:
    channel = F.col(channel) if isinstance(channel, str) else channel
    campaign = F.col(campaign) if isinstance(campaign, str) else campaign
    return F.concat(channel, F.lit("|"), campaign)


def crm_campaigns(sessions: DataFrame) -> DataFrame:
    """One campaign record per channel and campaign, from all sessions."""
    kind = F.lit("Other")
    for channel, label in reversed(list(CAMPAIGN_TYPES.items())):
        kind = F.when(F.col("channel_group") == channel, F.lit(label)).otherwise(kind)
    grouped = sessions.groupBy("channel_group", "campaign").agg(
        F.min("session_date").alias("start_date"),
        F.max("session_date").alias("end_date"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue_usd").alias("_revenue"),
        F.count_if("reached_purchase").alias("_converting"),
    )
    return grouped.select(
        campaign_key("channel_group", "campaign").alias("campaign_key"),
        F.substring(F.concat(F.col("channel_group"), F.lit(" - "), F.col("campaign")), 1, 80).alias("name"),
        kind.alias("type"),
        F.lit("Completed").alias("status"),
        F.lit(False).alias("is_active"),
        "start_date",
        "end_date",
        "channel_group",
        "campaign",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("users").cast("bigint").alias("users"),
        F.col("transactions").cast("bigint").alias("transactions"),
        round_half_up("_revenue", 2).alias("revenue_usd"),
        round_half_up(F.lit(100.0) * F.col("_converting") / F.col("sessions"), 2).alias(
            "conversion_rate_pct"
        ),
    )


def _sampled(people: DataFrame, kind: str) -> DataFrame:
    return people.where((F.col("crm_type") == kind) & F.col("in_sample"))


def _last_name(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.substring("sample_hash", 1, 8))


def next_best_category(
    people: DataFrame, purchases: DataFrame, items: DataFrame, next_cat: DataFrame
) -> DataFrame:
    """One cross-sell pick per sampled contact, preferring their own channel's data.

    Candidates are transitions from the categories of the contact's latest
    order, for the contact's acquisition channel and for all customers;
    categories already in that order are removed before choosing.
    """
    contacts = _sampled(people, "Contact").select("user_pseudo_id", "acquisition_channel")
    latest = (
        purchases.join(contacts, on="user_pseudo_id", how="left_semi")
        .groupBy("user_pseudo_id")
        .agg(
            F.max_by("transaction_key", F.struct("purchase_ts", "transaction_key")).alias(
                "transaction_key"
            )
        )
    )
    owned = latest.join(order_categories(items), on="transaction_key", how="inner").join(
        contacts, on="user_pseudo_id"
    )
    segments = F.array(
        F.struct(F.col("acquisition_channel").alias("segment"), F.lit(0).alias("preference")),
        F.struct(F.lit(ALL_CUSTOMERS).alias("segment"), F.lit(1).alias("preference")),
    )
    wanted = (
        owned.select("user_pseudo_id", "categories", "acquisition_channel", F.explode("categories").alias("from_category"))
        .select("user_pseudo_id", "categories", "from_category", F.explode(segments).alias("_seg"))
        .select("user_pseudo_id", "categories", "from_category", "_seg.segment", "_seg.preference")
    )
    candidates = wanted.join(
        next_cat.select("segment", "from_category", "to_category", "probability"),
        on=["segment", "from_category"],
    ).where(~F.array_contains("categories", F.col("to_category")))
    pick = Window.partitionBy("user_pseudo_id").orderBy(
        "preference", F.col("probability").desc(), "to_category", "from_category"
    )
    return (
        candidates.withColumn("_n", F.row_number().over(pick))
        .where(F.col("_n") == 1)
        .select("user_pseudo_id", "to_category", "probability", "segment")
    )


def crm_contacts(people: DataFrame, best: DataFrame, account_key: str = ACCOUNT_KEY) -> DataFrame:
    """Sampled purchasers as contact records with their marketing profile."""
    contacts = _sampled(people, "Contact").join(best, on="user_pseudo_id", how="left")
    return contacts.select(
        "user_pseudo_id",
        F.lit(account_key).alias("account_key"),
        _last_name(CONTACT_PREFIX).alias("last_name"),
        F.lit("Web").alias("lead_source"),
        "acquisition_channel",
        "first_seen_date",
        "last_seen_date",
        "last_purchase_date",
        "sessions",
        "transactions",
        F.round(F.col("revenue_usd").cast("decimal(20,6)"), 2).cast("decimal(16,2)").alias(
            "lifetime_revenue_usd"
        ),
        "recency_score",
        "frequency_score",
        "monetary_score",
        "rfm_segment",
        "revenue_trend",
        "is_churned",
        "is_lapsed_purchaser",
        F.col("to_category").alias("next_best_category"),
        F.round((F.lit(100) * F.col("probability")).cast("decimal(20,6)"), 2)
        .cast("decimal(5,2)")
        .alias("next_best_category_probability_pct"),
    )


def crm_leads(people: DataFrame) -> DataFrame:
    """Sampled non-purchasers who showed intent, as lead records."""
    return _sampled(people, "Lead").select(
        "user_pseudo_id",
        _last_name(LEAD_PREFIX).alias("last_name"),
        F.lit("Individual").alias("company"),
        F.lit("Web").alias("lead_source"),
        F.lit("Open - Not Contacted").alias("status"),
        "acquisition_channel",
        "highest_funnel_stage",
        "first_seen_date",
        "last_seen_date",
        "sessions",
        "is_churned",
    )


def crm_opportunities(
    purchases: DataFrame, people: DataFrame, sessions: DataFrame, account_key: str = ACCOUNT_KEY
) -> DataFrame:
    """Orders of sampled contacts as won opportunities with their last-touch campaign."""
    contacts = _sampled(people, "Contact").select("user_pseudo_id", "acquisition_channel")
    orders = purchases.join(contacts, on="user_pseudo_id", how="inner")
    touched = orders.join(
        sessions.select("session_key", "channel_group", "campaign"), on="session_key", how="left"
    )
    return touched.select(
        F.col("transaction_key").alias("transaction_id"),
        F.lit(account_key).alias("account_key"),
        F.col("user_pseudo_id").alias("contact_key"),
        campaign_key("channel_group", "campaign").alias("campaign_key"),
        F.substring(F.concat(F.lit(ORDER_PREFIX), F.col("transaction_key")), 1, 120).alias("name"),
        F.lit("Closed Won").alias("stage"),
        F.col("purchase_date").alias("close_date"),
        F.round(F.coalesce(F.col("revenue_usd"), F.lit(0.0)).cast("decimal(20,6)"), 2)
        .cast("decimal(16,2)")
        .alias("amount"),
        F.col("acquisition_channel").alias("first_touch_channel"),
        F.col("channel_group").alias("last_touch_channel"),
        "total_item_quantity",
    )


def crm_campaign_members(sessions: DataFrame, people: DataFrame) -> DataFrame:
    """Which campaigns each sampled person arrived through, and whether they responded.

    ``Responded`` needs a cart add or a purchase in one of those sessions.
    """
    # Sampled people: at most the two caps together.
    sampled = people.where(F.col("in_sample")).select("user_pseudo_id", "crm_type")
    joined = sessions.join(sampled, on="user_pseudo_id", how="inner")
    grouped = joined.groupBy("channel_group", "campaign", "user_pseudo_id", "crm_type").agg(
        F.bool_or(F.col("reached_add_to_cart") | F.col("reached_purchase")).alias("_responded")
    )
    return grouped.select(
        campaign_key("channel_group", "campaign").alias("campaign_key"),
        F.when(F.col("crm_type") == "Contact", F.col("user_pseudo_id")).alias("contact_key"),
        F.when(F.col("crm_type") == "Lead", F.col("user_pseudo_id")).alias("lead_key"),
        F.when(F.col("_responded"), "Responded").otherwise("Sent").alias("status"),
    )


def crm_payloads(
    records: DataFrame, key: str, lookups: dict[str, tuple[str, str]], names: dict[str, str] | None = None,
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """JSON payload per record: NULLs omitted, dates ISO, lookups nested.

    ``lookups`` maps a column to ``(relationship, parent_key)``; that column
    becomes ``{relationship: {parent_key: value}}``, left out entirely when
    the value is NULL.  ``names`` maps columns to the CRM's own field names;
    others keep theirs.  Columns of ``leave_out`` aren't part of the payload.
    """
    names = names or {}
    fields: list[Column] = []
    for name in (c for c in records.columns if c not in leave_out):
        if name in lookups:
            relationship, parent_key = lookups[name]
            nested = F.struct(F.col(name).alias(parent_key))
            fields.append(F.when(F.col(name).isNotNull(), nested).alias(relationship))
        else:
            fields.append(F.col(name).alias(names.get(name, name)))
    options = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}
    return records.select(
        F.col(key), F.to_json(F.struct(*fields), options).alias("payload")
    )


# Standard fields of the CRM by column.
STANDARD_FIELDS = {
    "name": "Name", "type": "Type", "industry": "Industry", "status": "Status", "company": "Company",
    "amount": "Amount", "last_name": "LastName", "lead_source": "LeadSource", "is_active": "IsActive",
    "start_date": "StartDate", "end_date": "EndDate", "close_date": "CloseDate", "stage": "StageName",
}
# Custom fields that don't follow the rule of field_name, by object, or by column for all objects.
OWN_FIELDS = {
    "rfm_segment": "RFM_Segment__c",
    "lifetime_revenue_usd": "Lifetime_Revenue__c",
    "next_best_category_probability_pct": "Next_Best_Category_Probability__c",
    ("Campaign", "campaign"): "GA4_Campaign_Name__c",
    ("Campaign", "revenue_usd"): "GA4_Revenue__c",
    ("Campaign", "conversion_rate_pct"): "GA4_Conversion_Rate__c",
    ("Opportunity", "total_item_quantity"): "GA4_Item_Quantity__c",
}
# Columns whose custom fields are marked as the shop's: counts, and the keys of records.
SHOP_COLUMNS = ("sessions", "users", "transactions", "account_key", "campaign_key", "user_pseudo_id", "transaction_id")
RECORD_KEYS = {
    "Account": "account_key", "Campaign": "campaign_key", "Contact": "user_pseudo_id",
    "Lead": "user_pseudo_id", "Opportunity": "transaction_id",
}
# Columns that hold the key of a parent record: relationship and parent object.
PARENTS = {
    "Contact": {"account_key": ("Account", "Account")},
    "Opportunity": {
        "account_key": ("Account", "Account"),
        "contact_key": ("GA4_Contact__r", "Contact"),
        "campaign_key": ("Campaign", "Campaign"),
    },
    "CampaignMember": {
        "campaign_key": ("Campaign", "Campaign"), "contact_key": ("Contact", "Contact"), "lead_key": ("Lead", "Lead"),
    },
}


def field_name(obj: str, column: str) -> str:
    """Name of a column's field in the CRM: standard, or its capitalised words and ``__c``."""
    known = STANDARD_FIELDS.get(column) or OWN_FIELDS.get((obj, column)) or OWN_FIELDS.get(column)
    words = "_".join(word.capitalize() for word in column.split("_"))
    return known or ("GA4_" if column in SHOP_COLUMNS else "") + words + "__c"


def crm_upload_records(obj: str, records: DataFrame) -> DataFrame:
    """(object, object_order, record_key, payload): upload records of one object, parents by their keys."""
    if obj == "CampaignMember":
        key = F.concat_ws("|", "campaign_key", F.coalesce("contact_key", "lead_key"))
    else:
        key = F.col(RECORD_KEYS[obj])
    lookups = {
        column: (relationship, field_name(parent, RECORD_KEYS[parent]))
        for column, (relationship, parent) in PARENTS.get(obj, {}).items()
    }
    keyed = records.withColumn("record_key", key)
    names = {column: field_name(obj, column) for column in records.columns}
    payloads = crm_payloads(keyed, "record_key", lookups, names, leave_out=["record_key"])
    order = OBJECT_ORDER.index(obj) + 1
    return payloads.select(F.lit(obj).alias("object"), F.lit(order).cast("bigint").alias("object_order"), "record_key", "payload")


def _lower_key(c: str) -> Column:
    return F.lower(F.col(c))


def crm_upsert(current: DataFrame, incoming: DataFrame, key: str, record_id: str = "record_id") -> DataFrame:
    """Keyed merge of fresh records into a CRM snapshot; keys match ignoring case.

    A matched row keeps its record id and key text; every shared column takes
    the incoming value unless it is NULL (a NULL is never sent, so it cannot
    clear a field).  Current rows with a NULL key or no match stay as they
    are.  Unmatched incoming rows are added with a NULL record id.
    ``outcome`` is ``inserted``, ``updated``, ``unchanged`` or ``kept``.
    Merging the same incoming rows again changes no value.
    """
    shared = [c for c in incoming.columns if c in current.columns and c not in (key, record_id)]
    new = incoming.select(
        _lower_key(key).alias("_nk"),
        F.lit(True).alias("_hit"),
        *[F.col(c).alias(f"_new_{c}") for c in shared],
    )
    cur = current.withColumn("_ck", _lower_key(key))
    joined = cur.join(new, cur["_ck"] == new["_nk"], how="left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    changed = F.lit(False)
    for c in shared:
        fresh = F.col(f"_new_{c}")
        changed = changed | (fresh.isNotNull() & ~fresh.eqNullSafe(F.col(c)))
    merged = joined.select(
        *[
            F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) if c in shared else F.col(c)
            for c in current.columns
        ],
        F.when(~hit, "kept").when(changed, "updated").otherwise("unchanged").alias("outcome"),
    )
    known_keys = cur.select("_ck").where(F.col("_ck").isNotNull())
    added = incoming.join(
        known_keys, _lower_key(key) == known_keys["_ck"], how="left_anti"
    )
    inserted = added.select(
        *[
            (F.col(c) if c in incoming.columns and c != record_id else F.lit(None))
            .cast(current.schema[c].dataType)
            .alias(c)
            for c in current.columns
        ],
        F.lit("inserted").alias("outcome"),
    )
    return merged.unionByName(inserted)


def crm_insert_new(current: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Append memberships not already present; existing rows are kept unchanged.

    A membership is compared on ``keys`` ignoring case, NULL equal to NULL.
    Current rows get ``outcome`` ``existing``; added rows ``inserted`` with a
    NULL record id.
    """
    def normalised(df: DataFrame) -> DataFrame:
        return df.select("*", *[F.lower(F.col(k)).alias(f"_m{i}") for i, k in enumerate(keys)])

    present = normalised(current).select(*[f"_m{i}" for i in range(len(keys))]).distinct()
    fresh = normalised(incoming)
    cond = None
    for i in range(len(keys)):
        term = fresh[f"_m{i}"].eqNullSafe(present[f"_m{i}"])
        cond = term if cond is None else cond & term
    added = fresh.join(present, cond, how="left_anti")
    inserted = added.select(
        *[
            (F.col(c) if c in incoming.columns and c != "record_id" else F.lit(None))
            .cast(current.schema[c].dataType)
            .alias(c)
            for c in current.columns
        ],
        F.lit("inserted").alias("outcome"),
    )
    return current.withColumn("outcome", F.lit("existing")).unionByName(inserted)


def crm_load_audit(results: DataFrame) -> DataFrame:
    """Per-load, per-object tallies of load results, and which objects were blocked.

    ``DUPLICATE_VALUE`` errors count as skipped for any object.  Objects after
    the first object of a load with failures are blocked and count nothing.
    """
    spark = results.sparkSession
    order = spark.createDataFrame(
        [(name, i + 1) for i, name in enumerate(OBJECT_ORDER)], "object string, object_order bigint"
    )
    ok = F.coalesce(F.col("success"), F.lit(False))
    duplicate = ~ok & F.coalesce(F.col("error_code") == "DUPLICATE_VALUE", F.lit(False))
    failed = ~ok & ~duplicate
    tallies = results.groupBy("load_id", "object").agg(
        F.count(F.lit(1)).alias("_sent"),
        F.count_if(ok).alias("_ok"),
        F.count_if(duplicate).alias("_skipped"),
        F.count_if(failed).alias("_failed"),
        F.min_by("error_message", F.when(failed, F.struct("record_no", "result_id"))).alias("_first"),
    )
    # Six object names: a fixed list.
    grid = results.select("load_id").distinct().crossJoin(F.broadcast(order))
    full = grid.join(tallies, on=["load_id", "object"], how="left")
    first_fail = F.min(F.when(F.col("_failed") > 0, F.col("object_order"))).over(
        Window.partitionBy("load_id")
    )
    marked = full.withColumn("blocked", F.coalesce(F.col("object_order") > first_fail, F.lit(False)))

    def count(c: str) -> Column:
        return F.when(F.col("blocked"), F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return marked.select(
        "load_id",
        "object",
        "object_order",
        count("_sent").alias("sent"),
        count("_ok").alias("succeeded"),
        count("_skipped").alias("skipped"),
        count("_failed").alias("failed"),
        F.when(~F.col("blocked"), F.col("_first")).alias("first_error"),
        "blocked",
    )


# Field limits of the CRM objects: text length, and integer digits of numbers.
KEY_LIMITS = {"campaign_key": 255, "transaction_id": 255, "user_id": 100, "account_key": 80}
NAME_LIMIT = 255
CATEGORY_LIMIT = 100
LABEL_LIMIT = 40
MONEY_DIGITS = 14
PERCENT_DIGITS = 3


def _object_violations(
    obj: str,
    df: DataFrame,
    key: Column,
    key_field: str,
    texts: dict[str, int],
    money: Sequence[str] = (),
    percents: Sequence[str] = (),
    lookups: Sequence[tuple[str, DataFrame, str]] = (),
    extra_missing: Column | None = None,
) -> DataFrame:
    """All rule breaks of one CRM object in one pass over its rows.

    Each lookup is a left join to the distinct lower-cased parent keys; the
    duplicate check is a count over the lower-cased key.
    """
    rows = df.withColumn("_key", key)
    for i, (field, parent, parent_key) in enumerate(lookups):
        parents = parent.select(F.lower(F.col(parent_key)).alias(f"_pk{i}"), F.lit(True).alias(f"_hit{i}")).distinct()
        rows = rows.join(parents, F.lower(rows[field]) == parents[f"_pk{i}"], how="left")

    def rule(cond: Column, field: str, name: str) -> Column:
        return F.when(cond, F.struct(F.lit(field).alias("field"), F.lit(name).alias("rule")))

    blank = F.col("_key").isNull() | (F.col("_key") == "")
    if extra_missing is not None:
        blank = blank | extra_missing
    # Blank keys aren't compared: each is spread by its row's values instead of meeting in one task.
    compared = F.when(~blank, F.lower(F.col("_key")))
    spread = F.when(blank, F.xxhash64(*df.columns))
    rows = rows.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(compared, spread)))
    checks = [
        rule(blank, key_field, "missing_key"),
        rule(~blank & (F.col("_copies") > 1), key_field, "duplicate_key"),
    ]
    checks += [rule(F.length(F.col(f)) > limit, f, "too_long") for f, limit in texts.items()]
    checks += [rule(F.abs(F.col(f)) >= 10**MONEY_DIGITS, f, "overflow") for f in money]
    checks += [rule(F.abs(F.col(f)) >= 10**PERCENT_DIGITS, f, "overflow") for f in percents]
    checks += [
        rule(F.col(field).isNotNull() & F.col(f"_hit{i}").isNull(), field, "orphan")
        for i, (field, _, _) in enumerate(lookups)
    ]
    found = rows.select("_key", F.explode(F.filter(F.array(*checks), lambda r: r.isNotNull())).alias("_r"))
    return found.select(F.lit(obj).alias("object"), F.col("_key").alias("key"), "_r.field", "_r.rule")


def crm_contract_violations(
    accounts: DataFrame,
    campaigns: DataFrame,
    contacts: DataFrame,
    leads: DataFrame,
    opportunities: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Rows of the CRM-ready tables that break key, length, number or lookup rules.

    Keys must be present and unique ignoring case; text must fit its field;
    money may have at most 14 integer digits and percentages 3; lookup keys
    must exist in their parent table.  One row per ``(object, key, field, rule)``.
    """
    user_limit = KEY_LIMITS["user_id"]
    member_key = F.concat_ws("|", F.col("campaign_key"), F.coalesce(F.col("contact_key"), F.col("lead_key")))
    parts = [
        _object_violations(
            "Campaign", campaigns, F.col("campaign_key"), "campaign_key",
            {"campaign_key": KEY_LIMITS["campaign_key"], "name": NAME_LIMIT, "channel_group": LABEL_LIMIT},
            money=["revenue_usd"], percents=["conversion_rate_pct"],
        ),
        _object_violations(
            "Contact", contacts, F.col("user_pseudo_id"), "user_pseudo_id",
            {
                "user_pseudo_id": user_limit, "account_key": KEY_LIMITS["account_key"],
                "last_name": NAME_LIMIT, "acquisition_channel": LABEL_LIMIT,
                "rfm_segment": LABEL_LIMIT, "revenue_trend": LABEL_LIMIT,
                "next_best_category": CATEGORY_LIMIT,
            },
            money=["lifetime_revenue_usd"], percents=["next_best_category_probability_pct"],
            lookups=[("account_key", accounts, "account_key")],
        ),
        _object_violations(
            "Lead", leads, F.col("user_pseudo_id"), "user_pseudo_id",
            {
                "user_pseudo_id": user_limit, "last_name": NAME_LIMIT,
                "acquisition_channel": LABEL_LIMIT, "highest_funnel_stage": LABEL_LIMIT,
            },
        ),
        _object_violations(
            "Opportunity", opportunities, F.col("transaction_id"), "transaction_id",
            {
                "transaction_id": KEY_LIMITS["transaction_id"], "account_key": KEY_LIMITS["account_key"],
                "contact_key": user_limit, "campaign_key": KEY_LIMITS["campaign_key"], "name": NAME_LIMIT,
                "stage": LABEL_LIMIT, "first_touch_channel": LABEL_LIMIT, "last_touch_channel": LABEL_LIMIT,
            },
            money=["amount"],
            lookups=[
                ("account_key", accounts, "account_key"),
                ("contact_key", contacts, "user_pseudo_id"),
                ("campaign_key", campaigns, "campaign_key"),
            ],
        ),
        _object_violations(
            "CampaignMember", members, member_key, "key",
            {"campaign_key": KEY_LIMITS["campaign_key"], "contact_key": user_limit, "lead_key": user_limit},
            lookups=[
                ("campaign_key", campaigns, "campaign_key"),
                ("contact_key", contacts, "user_pseudo_id"),
                ("lead_key", leads, "user_pseudo_id"),
            ],
            extra_missing=(
                F.col("campaign_key").isNull() | (F.col("campaign_key") == "")
                | (F.col("contact_key").isNull() & F.col("lead_key").isNull())
            ),
        ),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
