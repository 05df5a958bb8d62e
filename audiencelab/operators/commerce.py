"""Commerce analytics over the shop's nested clickstream export.

Each function takes DataFrames (raw events or other operators' outputs) and
returns a lazy DataFrame; nothing is collected.  Aggregations are written so
Spark can combine partially before the shuffle, and per-person sequences go
through :mod:`audiencelab.functions.sequences` so that one very heavy visitor
does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.functions.columns import (
    OBFUSCATED,
    channel_group,
    clean_label,
    event_param,
    is_known,
    is_placeholder,
    parse_shard_date,
    ratio,
    week_start,
)
from audiencelab.functions.ranking import global_row_number, tile_of
from audiencelab.functions.sequences import next_in_sequence, time_bucket
from audiencelab.functions.skew import spread_join
from audiencelab.functions.trends import label_periods, latest_struct
from audiencelab.session import materialize

FUNNEL_EVENTS = ("view_item", "add_to_cart", "begin_checkout")
ALL_CUSTOMERS = "All customers"
# Products of a basket whose pairs one task forms.
LARGE_BASKET = 500
# Hashes of repeated events that are sent to every executor (8 bytes each).
BROADCAST_HASHES = 5_000_000
# Rows of a file of flat events.  Spark sorts a task's events to find the first of each session and user;
# it gives a task less data where files are small, so that these rows fit in memory instead of spilling.
EVENTS_PER_FILE = 50_000

# Raw columns that order the copies of an event sharing user, time and name.
COPY_ORDER = (
    "ecommerce", "event_params", "event_date", "user_id", "device", "geo", "traffic_source", "items",
)

FLAT_EVENT_COLUMNS = (
    "event_id",
    "session_key",
    "event_date",
    "event_ts",
    "event_timestamp",
    "event_name",
    "user_pseudo_id",
    "user_id",
    "ga_session_id",
    "ga_session_number",
    "page_location",
    "event_source",
    "event_medium",
    "event_campaign",
    "device_category",
    "country",
    "first_touch_source",
    "first_touch_medium",
    "first_touch_campaign",
    "transaction_id",
    "purchase_revenue_usd",
    "total_item_quantity",
    "items",
)


def session_key() -> Column:
    """Session of a raw event: its user and session id, NULL without an id."""
    number = event_param(F.col("event_params"), "ga_session_id", "int_value")
    return F.concat(F.col("user_pseudo_id"), F.lit("."), number.cast("string"))


def number_copies(raw: DataFrame) -> DataFrame:
    """Number the raw events sharing user, time and name in ``_copy``: 1, 2, ...

    Few events share all three.  Hashes of the three that occur more than once are
    found first, and only events with such a hash are shuffled; all others are
    number 1 where they are.
    """
    key = ["user_pseudo_id", "event_timestamp", "event_name"]
    hashed = raw.withColumn("_hash", F.xxhash64(*key))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("_hash")
    repeated = materialize(repeated, "repeated_events")
    if repeated.count() <= BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    copies = Window.partitionBy("_hash", *key).orderBy(*COPY_ORDER)
    single = hashed.join(repeated, "_hash", "left_anti").withColumn("_copy", F.lit(1))
    several = hashed.join(repeated, "_hash", "left_semi").withColumn("_copy", F.row_number().over(copies))
    return single.unionByName(several).drop("_hash")


def flatten_events(raw: DataFrame) -> DataFrame:
    """Typed, flat events with an ``event_id`` and a ``session_key``.

    ``event_id`` is ``user-micros-name-n`` where ``n`` numbers rows sharing the
    first three parts.  Copies are numbered in the order of all their other
    columns, so a recomputed task numbers them the same way.
    """
    numbered = number_copies(raw)
    params = F.col("event_params")
    return numbered.select(
        F.concat_ws(
            "-",
            "user_pseudo_id",
            F.col("event_timestamp").cast("string"),
            "event_name",
            F.col("_copy").cast("string"),
        ).alias("event_id"),
        session_key().alias("session_key"),
        parse_shard_date("event_date").alias("event_date"),
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "event_timestamp",
        "event_name",
        "user_pseudo_id",
        "user_id",
        event_param(params, "ga_session_id", "int_value").alias("ga_session_id"),
        event_param(params, "ga_session_number", "int_value").alias("ga_session_number"),
        event_param(params, "page_location").alias("page_location"),
        event_param(params, "source").alias("event_source"),
        event_param(params, "medium").alias("event_medium"),
        event_param(params, "campaign").alias("event_campaign"),
        F.col("device.category").alias("device_category"),
        F.col("geo.country").alias("country"),
        F.col("traffic_source.source").alias("first_touch_source"),
        F.col("traffic_source.medium").alias("first_touch_medium"),
        F.col("traffic_source.name").alias("first_touch_campaign"),
        F.col("ecommerce.transaction_id").alias("transaction_id"),
        F.col("ecommerce.purchase_revenue_in_usd").alias("purchase_revenue_usd"),
        F.col("ecommerce.total_item_quantity").alias("total_item_quantity"),
        "items",
    )


def dedupe_purchases(events: DataFrame) -> DataFrame:
    """One row per transaction: the earliest purchase event by ``(event_ts, event_id)``.

    The key is the transaction id when it is a real value, otherwise the
    event id, so placeholder ids never merge unrelated orders.
    """
    purchases = events.where(F.col("event_name") == "purchase").withColumn(
        "transaction_key",
        F.when(is_known("transaction_id"), F.col("transaction_id")).otherwise(F.col("event_id")),
    )
    first = Window.partitionBy("transaction_key").orderBy("event_ts", "event_id")
    kept = purchases.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1)
    return kept.select(
        "transaction_key",
        "event_id",
        "user_pseudo_id",
        "session_key",
        F.col("event_ts").alias("purchase_ts"),
        F.col("event_date").alias("purchase_date"),
        week_start("event_date").alias("purchase_week"),
        F.col("purchase_revenue_usd").alias("revenue_usd"),
        "total_item_quantity",
    )


def explode_items(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per item of each product-view, cart, checkout and kept purchase event."""
    funnel = events.where(F.col("event_name").isin(*FUNNEL_EVENTS)).withColumn(
        "transaction_key", F.lit(None).cast("string")
    )
    kept = events.where(F.col("event_name") == "purchase").join(
        purchases.select("event_id", "transaction_key"), on="event_id", how="inner"
    )
    cols = [
        "event_id", "event_name", "event_date", "event_ts", "user_pseudo_id",
        "session_key", "transaction_key", "items",
    ]
    both = funnel.select(*cols).unionByName(kept.select(*cols))
    item = F.col("item")
    price = item["price_in_usd"]
    qty = item["quantity"]
    return both.select(*cols[:-1], F.explode("items").alias("item")).select(
        *cols[:-1],
        item["item_id"].alias("item_id"),
        item["item_name"].alias("item_name"),
        item["item_category"].alias("item_category"),
        price.alias("price_usd"),
        qty.alias("quantity"),
        F.coalesce(item["item_revenue_in_usd"], price * qty.cast("double")).alias(
            "item_revenue_usd"
        ),
    )


def abandoned_carts(items: DataFrame, acquisition: DataFrame) -> DataFrame:
    """What each user put in the cart or took to checkout and has not bought since, in any session.

    Only known item ids count.  Name, price and time come from the rows without a later
    purchase: the first known name in binary order, and the highest price of the latest instant.
    """
    known = items.where(is_known("item_id"))
    bought = known.where("event_name = 'purchase'").groupBy("user_pseudo_id", "item_id").agg(F.max("event_ts").alias("_bought"))
    carts = known.where(F.col("event_name").isin("add_to_cart", "begin_checkout"))
    left = carts.join(bought, ["user_pseudo_id", "item_id"], "left").where("_bought is null or event_ts > _bought")
    rows = left.groupBy("user_pseudo_id", "item_id").agg(
        F.min(F.when(is_known("item_name"), F.col("item_name"))).alias("item_name"),
        F.when(F.bool_or(F.col("event_name") == "begin_checkout"), "Checkout").otherwise("Add to cart").alias("highest_funnel_stage"),
        # A missing price sorts below every price.
        F.max(F.struct("event_ts", "price_usd")).alias("_last"),
    )
    return rows.join(acquisition, "user_pseudo_id", "left").select(
        "user_pseudo_id", "item_id", "item_name", "highest_funnel_stage",
        F.col("_last.event_ts").alias("last_cart_ts"), F.col("_last.price_usd").alias("price_usd"), "acquisition_channel",
    )


def build_sessions(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """One row per session: where it came from, funnel depth and deduplicated revenue.

    One hash aggregate per session computes everything; the session's first
    event and first event carrying a source or medium are picked with
    ``min_by`` over ``(event_ts, event_id)``.
    """
    order = F.struct("event_ts", "event_id")
    has_source = F.col("event_source").isNotNull() | F.col("event_medium").isNotNull()
    name = F.col("event_name")
    per_session = (
        events.where(F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(
            F.min("user_pseudo_id").alias("user_pseudo_id"),
            F.min_by(
                F.struct("ga_session_id", "event_ts", "event_date", "device_category", "country"),
                order,
            ).alias("_first"),
            F.min_by(
                F.struct("event_source", "event_medium", "event_campaign"),
                F.when(has_source, order),
            ).alias("_src"),
            F.max("ga_session_number").alias("session_number"),
            F.count(F.lit(1)).alias("events"),
            F.count_if(name == "page_view").alias("page_views"),
            F.bool_or(name == "view_item").alias("reached_view_item"),
            F.bool_or(name == "add_to_cart").alias("reached_add_to_cart"),
            F.bool_or(name == "begin_checkout").alias("reached_checkout"),
        )
    )
    source = F.coalesce(F.col("_src.event_source"), F.lit("(direct)"))
    medium = F.coalesce(F.col("_src.event_medium"), F.lit("(none)"))
    rows = per_session.select(
        "session_key",
        "user_pseudo_id",
        F.col("_first.ga_session_id").alias("ga_session_id"),
        "session_number",
        (F.col("session_number") == 1).alias("is_new_user"),
        F.col("_first.event_ts").alias("session_start_ts"),
        F.col("_first.event_date").alias("session_date"),
        week_start("_first.event_date").alias("session_week"),
        clean_label("_first.device_category").alias("device_category"),
        clean_label("_first.country").alias("country"),
        source.alias("source"),
        medium.alias("medium"),
        clean_label("_src.event_campaign").alias("campaign"),
        F.col("events").cast("bigint").alias("events"),
        F.col("page_views").cast("bigint").alias("page_views"),
        "reached_view_item",
        "reached_add_to_cart",
        "reached_checkout",
        channel_group(source, medium).alias("channel_group"),
    )
    return with_orders(rows, purchases)


def with_orders(sessions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Set whether each session led to orders, how many, and their revenue."""
    orders = (
        purchases.where(F.col("session_key").isNotNull())
        .groupBy("session_key")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("transactions"),
            F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0.0))).alias("revenue_usd"),
        )
    )
    own = [c for c in sessions.columns if c not in ("reached_purchase", "transactions", "revenue_usd", "channel_group")]
    return sessions.select(*own, "channel_group").join(orders, on="session_key", how="left").select(
        *own,
        F.col("transactions").isNotNull().alias("reached_purchase"),
        F.coalesce("transactions", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("revenue_usd", F.lit(0.0)).alias("revenue_usd"),
        "channel_group",
    )


def funnel_daily(sessions: DataFrame) -> DataFrame:
    """Daily funnel stage counts and step rates by channel and device.

    Stages are counted independently, so a step rate can exceed 1.
    """
    counted = sessions.groupBy("session_date", "channel_group", "device_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if("reached_view_item").alias("view_item_sessions"),
        F.count_if("reached_add_to_cart").alias("add_to_cart_sessions"),
        F.count_if("reached_checkout").alias("checkout_sessions"),
        F.count_if("reached_purchase").alias("purchase_sessions"),
    )
    return counted.select(
        "session_date",
        "channel_group",
        "device_category",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in (
                "sessions", "view_item_sessions", "add_to_cart_sessions",
                "checkout_sessions", "purchase_sessions",
            )
        ],
        ratio("view_item_sessions", "sessions").alias("view_item_rate"),
        ratio("add_to_cart_sessions", "view_item_sessions").alias("view_to_cart_rate"),
        ratio("checkout_sessions", "add_to_cart_sessions").alias("cart_to_checkout_rate"),
        ratio("purchase_sessions", "checkout_sessions").alias("checkout_to_purchase_rate"),
        ratio("purchase_sessions", "sessions").alias("session_conversion_rate"),
    )


def channel_performance(sessions: DataFrame) -> DataFrame:
    """Traffic, conversion and order value per channel, source, medium and campaign."""
    counted = sessions.groupBy("channel_group", "source", "medium", "campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_pseudo_id").alias("users"),
        F.count_if("is_new_user").alias("new_user_sessions"),
        F.count_if("reached_purchase").alias("converting_sessions"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue_usd").alias("revenue_usd"),
    )
    return counted.select(
        "channel_group",
        "source",
        "medium",
        "campaign",
        F.col("sessions").cast("bigint").alias("sessions"),
        F.col("users").cast("bigint").alias("users"),
        F.col("new_user_sessions").cast("bigint").alias("new_user_sessions"),
        F.col("converting_sessions").cast("bigint").alias("converting_sessions"),
        F.col("transactions").cast("bigint").alias("transactions"),
        "revenue_usd",
        ratio("converting_sessions", "sessions").alias("conversion_rate"),
        ratio("revenue_usd", "transactions").alias("avg_order_value_usd"),
        ratio("revenue_usd", "sessions").alias("revenue_per_session_usd"),
    )


def acquisition_channel(events: DataFrame) -> DataFrame:
    """Each user's first-touch channel, read from their earliest event."""
    first = events.groupBy("user_pseudo_id").agg(
        F.min_by(
            F.struct("first_touch_source", "first_touch_medium"),
            F.struct("event_ts", "event_id"),
        ).alias("_ft")
    )
    return first.select(
        "user_pseudo_id",
        channel_group("_ft.first_touch_source", "_ft.first_touch_medium").alias(
            "acquisition_channel"
        ),
    )


def _linear_credit(purchases: DataFrame, sessions: DataFrame, bucket_hours: int) -> DataFrame:
    """Linear attribution without pairing every purchase with every session.

    A purchase ``p`` gives ``1 / N_p`` to each of the ``N_p`` sessions of its
    buyer that started at or before it.  Summed per session that is
    ``F(s) = sum of 1/N_p over purchases at or after s starts``.  Both ``N_p``
    (a running count of sessions) and ``F(s)`` (a running sum of purchases,
    from the end) are prefix sums over the buyer's merged timeline.  They are
    computed per ``(buyer, time bucket)`` plus one carried total per bucket,
    so a buyer with millions of sessions is still spread over many tasks.
    """
    u = "user_pseudo_id"
    timeline = sessions.select(
        u,
        F.col("session_start_ts").alias("ts"),
        F.lit(0).alias("kind"),  # sessions sort before purchases at the same instant
        F.col("session_key").alias("id"),
        "channel_group",
        F.lit(None).cast("double").alias("revenue"),
    ).unionByName(
        purchases.select(
            u,
            F.col("purchase_ts").alias("ts"),
            F.lit(1).alias("kind"),
            F.col("transaction_key").alias("id"),
            F.lit(None).cast("string").alias("channel_group"),
            F.coalesce(F.col("revenue_usd"), F.lit(0.0)).alias("revenue"),
        )
    ).withColumn("b", time_bucket("ts", bucket_hours))
    order = ["ts", "kind", "id"]
    is_session = (F.col("kind") == 0).cast("long")

    # Sessions started in the buyer's earlier buckets.
    per_bucket = timeline.groupBy(u, "b").agg(F.sum(is_session).alias("_s"))
    earlier = Window.partitionBy(u).orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(
        u, "b", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_s_before")
    )
    upto = Window.partitionBy(u, "b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = timeline.join(per_bucket, on=[u, "b"]).withColumn(
        "_n", F.col("_s_before") + F.sum(is_session).over(upto)
    )
    weighted = counted.withColumn(
        "_w", F.when(F.col("kind") == 1, 1.0 / F.col("_n"))
    ).withColumn("_wr", F.when(F.col("kind") == 1, F.col("revenue") / F.col("_n")))

    # Purchase weight in the buyer's later buckets.
    later_totals = weighted.groupBy(u, "b").agg(
        F.sum("_w").alias("_bw"), F.sum("_wr").alias("_bwr")
    )
    later = Window.partitionBy(u).orderBy("b").rowsBetween(1, Window.unboundedFollowing)
    later_totals = later_totals.select(
        u,
        "b",
        F.coalesce(F.sum("_bw").over(later), F.lit(0.0)).alias("_w_after"),
        F.coalesce(F.sum("_bwr").over(later), F.lit(0.0)).alias("_wr_after"),
    )
    onward = Window.partitionBy(u, "b").orderBy(*order).rowsBetween(0, Window.unboundedFollowing)
    credited = (
        weighted.join(later_totals, on=[u, "b"])
        .withColumn("_f", F.col("_w_after") + F.coalesce(F.sum("_w").over(onward), F.lit(0.0)))
        .withColumn(
            "_fr", F.col("_wr_after") + F.coalesce(F.sum("_wr").over(onward), F.lit(0.0))
        )
        .where((F.col("kind") == 0) & (F.col("_f") > 0))
    )
    return credited.groupBy("channel_group").agg(
        F.sum("_f").alias("conversions"), F.sum("_fr").alias("revenue_usd")
    )


def attribution(
    purchases: DataFrame,
    sessions: DataFrame,
    acquisition: DataFrame,
    bucket_hours: int = 24,
) -> DataFrame:
    """Conversions and revenue per channel under three attribution models.

    Sessionless purchases are left out.  ``first_touch`` credits the buyer's
    acquisition channel, ``last_touch`` the purchase's own session, and
    ``linear`` splits each purchase evenly over every session of the buyer
    that started at or before it, with no lookback limit.
    """
    p = purchases.where(F.col("session_key").isNotNull()).select(
        "transaction_key",
        "user_pseudo_id",
        "session_key",
        "purchase_ts",
        F.coalesce(F.col("revenue_usd"), F.lit(0.0)).alias("revenue_usd"),
    )
    first = (
        p.join(acquisition, on="user_pseudo_id", how="inner")
        .groupBy(F.col("acquisition_channel").alias("channel_group"))
        .agg(F.count(F.lit(1)).cast("double").alias("conversions"), F.sum("revenue_usd").alias("revenue_usd"))
        .select(F.lit("first_touch").alias("attribution_model"), "*")
    )
    last = (
        p.join(sessions.select("session_key", "channel_group"), on="session_key", how="inner")
        .groupBy("channel_group")
        .agg(F.count(F.lit(1)).cast("double").alias("conversions"), F.sum("revenue_usd").alias("revenue_usd"))
        .select(F.lit("last_touch").alias("attribution_model"), "*")
    )
    linear = _linear_credit(p, sessions, bucket_hours).select(
        F.lit("linear").alias("attribution_model"), "*"
    )
    return first.unionByName(last).unionByName(linear)


def weekly_revenue_trend(purchases: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Label each customer's purchasing week against their previous active week."""
    weekly = purchases.groupBy("user_pseudo_id", F.col("purchase_week").alias("week_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum(F.coalesce(F.col("revenue_usd"), F.lit(0.0))).alias("revenue_usd"),
    )
    return label_periods(
        weekly,
        "user_pseudo_id",
        "week_start",
        "revenue_usd",
        threshold,
        number_col="active_week_number",
        count_col="active_weeks",
        previous_period_col="previous_active_week",
        previous_measure_col="previous_revenue_usd",
        change_col="revenue_change_pct",
    ).select(
        "user_pseudo_id", "week_start", "transactions", "revenue_usd", "active_week_number",
        "active_weeks", "previous_active_week", "previous_revenue_usd", "revenue_change_pct",
        "trend",
    )


def customer_revenue_trend(weekly: DataFrame) -> DataFrame:
    """Lifetime totals and the latest week's trend for each purchasing customer."""
    rolled = weekly.groupBy("user_pseudo_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_weeks"),
        F.min("week_start").alias("first_purchase_week"),
        F.max("week_start").alias("last_purchase_week"),
        F.sum("transactions").cast("bigint").alias("transactions"),
        F.sum("revenue_usd").alias("revenue_usd"),
        latest_struct("week_start", "revenue_usd", "previous_revenue_usd", "revenue_change_pct", "trend"),
    )
    return rolled.select(
        "user_pseudo_id", "active_weeks", "first_purchase_week", "last_purchase_week",
        "transactions", "revenue_usd",
        F.col("_latest.revenue_usd").alias("last_week_revenue_usd"),
        F.col("_latest.previous_revenue_usd").alias("previous_revenue_usd"),
        F.col("_latest.revenue_change_pct").alias("last_revenue_change_pct"),
        F.col("_latest.trend").alias("latest_trend"),
    )


def product_affinity(items: DataFrame, large: int = LARGE_BASKET) -> DataFrame:
    """Support, confidence and lift of every ordered pair of products bought together.

    A basket is the set of distinct known item names of one purchase.
    Identical baskets are counted once with a multiplicity before pairs are
    formed, and pair counts are combined map-side before the shuffle.  The pairs
    of a basket with more than ``large`` products are formed by several tasks.
    """
    baskets = (
        items.where(F.col("transaction_key").isNotNull() & is_known("item_name"))
        .groupBy("transaction_key")
        .agg(F.array_sort(F.collect_set("item_name")).alias("basket"))
    )
    shapes = baskets.groupBy("basket").agg(
        F.count(F.lit(1)).alias("_times"), F.min("transaction_key").alias("_shape")
    )
    n_baskets = shapes.agg(F.sum("_times").alias("_n"))
    singles = (
        shapes.select(F.explode("basket").alias("product"), "_times")
        .groupBy("product")
        .agg(F.sum("_times").alias("_with"))
    )
    is_large = F.size("basket") > large
    in_one_task = (
        shapes.where(~is_large)
        .select(F.explode("basket").alias("product_a"), "basket", "_times")
        .select("product_a", F.explode("basket").alias("product_b"), "_times")
    )
    members = shapes.where(is_large).select("_shape", F.explode("basket").alias("product_a"), "_times")
    others = members.select("_shape", F.col("product_a").alias("product_b"))
    spread = spread_join(members, others, "_shape", size=large).select("product_a", "product_b", "_times")
    pairs = (
        in_one_task.unionByName(spread)
        .where(F.col("product_a") != F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("_times").alias("transactions_with_both"))
    )
    a = singles.select(F.col("product").alias("product_a"), F.col("_with").alias("transactions_with_a"))
    b = singles.select(F.col("product").alias("product_b"), F.col("_with").alias("transactions_with_b"))
    # n_baskets is a single row.
    joined = (
        pairs.join(a, on="product_a").join(b, on="product_b").crossJoin(F.broadcast(n_baskets))
    )
    support = ratio("transactions_with_both", "_n")
    confidence = ratio("transactions_with_both", "transactions_with_a")
    return joined.select(
        "product_a",
        "product_b",
        F.col("transactions_with_both").cast("bigint").alias("transactions_with_both"),
        F.col("transactions_with_a").cast("bigint").alias("transactions_with_a"),
        F.col("transactions_with_b").cast("bigint").alias("transactions_with_b"),
        support.alias("support"),
        confidence.alias("confidence"),
        ratio(confidence, ratio("transactions_with_b", "_n")).alias("lift"),
    )


def order_categories(items: DataFrame) -> DataFrame:
    """Distinct known categories of each kept purchase, sorted."""
    return (
        items.where(F.col("transaction_key").isNotNull() & is_known("item_category"))
        .groupBy("transaction_key")
        .agg(F.array_sort(F.collect_set("item_category")).alias("categories"))
    )


def next_category(
    purchases: DataFrame,
    items: DataFrame,
    acquisition: DataFrame,
    bucket_hours: int = 24,
) -> DataFrame:
    """Chance that a customer's next order adds a category, overall and per channel.

    Orders are sequenced per customer by ``(purchase_ts, transaction_key)``,
    including orders with no known category.  Each category ``f`` of an order
    links to each category of the next order that the first one lacked.
    """
    orders = (
        purchases.select("transaction_key", "user_pseudo_id", "purchase_ts")
        .join(order_categories(items), on="transaction_key", how="left")
        .withColumn("categories", F.coalesce("categories", F.array().cast("array<string>")))
        .withColumn("_b", time_bucket("purchase_ts", bucket_hours))
    )
    seq = next_in_sequence(
        orders,
        "user_pseudo_id",
        ["purchase_ts", "transaction_key"],
        "categories",
        "next_categories",
        "_b",
    ).where(F.col("_has_next"))
    segmented = seq.join(acquisition, on="user_pseudo_id", how="inner").select(
        F.explode(F.array(F.lit(ALL_CUSTOMERS), F.col("acquisition_channel"))).alias("segment"),
        "categories",
        "next_categories",
    )
    base = (
        segmented.select("segment", F.explode("categories").alias("from_category"))
        .groupBy("segment", "from_category")
        .agg(F.count(F.lit(1)).alias("purchase_pairs"))
    )
    counted = (
        segmented.select(
            "segment",
            F.explode("categories").alias("from_category"),
            F.array_except("next_categories", "categories").alias("_added"),
        )
        .select("segment", "from_category", F.explode("_added").alias("to_category"))
        .groupBy("segment", "from_category", "to_category")
        .agg(F.count(F.lit(1)).alias("transitions"))
    )
    rank = Window.partitionBy("segment", "from_category").orderBy(F.col("transitions").desc(), "to_category")
    return counted.join(base, on=["segment", "from_category"]).select(
        "segment",
        "from_category",
        "to_category",
        F.col("transitions").cast("bigint").alias("transitions"),
        F.col("purchase_pairs").cast("bigint").alias("purchase_pairs"),
        ratio("transitions", "purchase_pairs").alias("probability"),
        F.row_number().over(rank).cast("bigint").alias("rank_in_segment"),
    )


def user_activity(events: DataFrame, purchases: DataFrame) -> DataFrame:
    """First and last day, sessions and orders of every user.

    Money is summed as decimals, so the sum, and with it the order of equal
    spenders, doesn't depend on the order in which rows arrive.
    """
    activity = events.groupBy("user_pseudo_id").agg(
        F.min("event_date").alias("first_seen_date"),
        F.max("event_date").alias("last_seen_date"),
        F.count_distinct("session_key").cast("bigint").alias("sessions"),
    )
    revenue = F.coalesce(F.col("revenue_usd"), F.lit(0.0)).cast("decimal(28,9)")
    bought = purchases.groupBy("user_pseudo_id").agg(
        F.max("purchase_date").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("_tx"),
        F.sum(revenue).cast("double").alias("_rev"),
    )
    return activity.join(bought, on="user_pseudo_id", how="left").select(
        *activity.columns,
        "last_purchase_date",
        F.coalesce("_tx", F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce("_rev", F.lit(0.0)).alias("revenue_usd"),
    )


def rfm_churn(
    events: DataFrame,
    purchases: DataFrame,
    as_of: str = "2021-01-31",
    churn_days: int = 30,
) -> DataFrame:
    """Recency, frequency and monetary quintiles, segment and churn flags per user.

    Scores are equal-count tiles among purchasers (recency by days since the
    last purchase descending, frequency and monetary ascending, ties by user
    id), computed with exact distributed row numbers rather than a
    single-task ``NTILE`` window.
    """
    day = F.to_date(F.lit(as_of))
    users = user_activity(events, purchases).select(
        "*",
        F.datediff(day, F.col("last_seen_date")).cast("bigint").alias("days_since_last_seen"),
        F.datediff(day, F.col("last_purchase_date")).cast("bigint").alias("days_since_last_purchase"),
    )
    buyers = users.where(F.col("transactions") > 0)
    metrics = buyers.select(
        "user_pseudo_id",
        F.explode(
            F.array(
                F.struct(F.lit("R").alias("m"), (-F.col("days_since_last_purchase")).cast("double").alias("v")),
                F.struct(F.lit("F").alias("m"), F.col("transactions").cast("double").alias("v")),
                F.struct(F.lit("M").alias("m"), F.col("revenue_usd").alias("v")),
            )
        ).alias("_mv"),
    ).select("user_pseudo_id", F.col("_mv.m").alias("metric"), F.col("_mv.v").alias("value"))
    numbered = global_row_number(
        metrics,
        [F.col("value"), F.col("user_pseudo_id")],
        group="metric",
        out="_i",
        total_out="_total",
    )
    tiles = numbered.withColumn("_tile", tile_of(F.col("_i"), F.col("_total"), 5))
    scores = tiles.groupBy("user_pseudo_id").agg(
        F.max(F.when(F.col("metric") == "R", F.col("_tile"))).alias("recency_score"),
        F.max(F.when(F.col("metric") == "F", F.col("_tile"))).alias("frequency_score"),
        F.max(F.when(F.col("metric") == "M", F.col("_tile"))).alias("monetary_score"),
    )
    r, f, m = F.col("recency_score"), F.col("frequency_score"), F.col("monetary_score")
    scored = users.join(scores, on="user_pseudo_id", how="left")
    return scored.select(
        "user_pseudo_id", "first_seen_date", "last_seen_date", "sessions", "last_purchase_date",
        "transactions", "revenue_usd", "days_since_last_seen", "days_since_last_purchase",
        "recency_score", "frequency_score", "monetary_score",
        (F.col("days_since_last_seen") > churn_days).alias("is_churned"),
        ((F.col("transactions") > 0) & (F.col("days_since_last_purchase") > churn_days)).alias(
            "is_lapsed_purchaser"
        ),
        F.when(F.col("transactions") == 0, "Non-purchaser")
        .when((r >= 4) & (f >= 4), "Champion")
        .when(r >= 4, "Recent customer")
        .when((f >= 4) | (m >= 4), "At-risk high value")
        .otherwise("Lapsing customer")
        .alias("rfm_segment"),
    )


def cohort_retention(sessions: DataFrame) -> DataFrame:
    """Weekly retention of users grouped by the week of their first session."""
    user_weeks = sessions.select("user_pseudo_id", "session_week").distinct()
    cohorts = user_weeks.groupBy("user_pseudo_id").agg(F.min("session_week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        user_weeks.join(cohorts, on="user_pseudo_id")
        .withColumn(
            "week_number",
            F.floor(F.datediff("session_week", "cohort_week") / 7).cast("bigint"),
        )
        .groupBy("cohort_week", "week_number")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, on="cohort_week").select(
        "cohort_week",
        "week_number",
        F.col("cohort_users").cast("bigint").alias("cohort_users"),
        F.col("active_users").cast("bigint").alias("active_users"),
        ratio("active_users", "cohort_users").alias("retention_rate"),
    )


def placeholder_share(events: DataFrame, items: DataFrame) -> DataFrame:
    """Share of placeholder and obfuscated values in eight key commerce fields.

    One global aggregate over the events and one over the exploded items compute
    every count, and the two result rows are unpivoted together.
    """
    def known_only(c: str):
        v = F.col(c)
        return (
            F.count(v),
            F.count_if(v.isNotNull() & is_placeholder(v)),
            F.count_if(v.isin(*OBFUSCATED)),
        )

    def all_rows(c, where=None):
        v = F.col(c)
        cond = F.lit(True) if where is None else where
        return (
            F.count_if(cond),
            F.count_if(cond & is_placeholder(v)),
            F.count_if(cond & F.coalesce(v.isin(*OBFUSCATED), F.lit(False))),
        )

    specs = [
        ("events", "event_params.source", known_only("event_source")),
        ("events", "event_params.medium", known_only("event_medium")),
        ("events", "event_params.campaign", known_only("event_campaign")),
        ("events", "traffic_source.source", all_rows("first_touch_source")),
        ("events", "traffic_source.medium", all_rows("first_touch_medium")),
        ("purchases", "ecommerce.transaction_id", all_rows("transaction_id", F.col("event_name") == "purchase")),
        ("items", "items.item_name", all_rows("item_name")),
        ("items", "items.item_category", all_rows("item_category")),
    ]
    counts: dict[bool, list[Column]] = {True: [], False: []}
    for i, (grain, _, (total, holder, hidden)) in enumerate(specs):
        counts[grain == "items"] += [total.alias(f"t{i}"), holder.alias(f"p{i}"), hidden.alias(f"o{i}")]
    # One row on both sides.
    one_row = events.agg(*counts[False]).crossJoin(items.agg(*counts[True]))
    rows = F.array(
        *[
            F.struct(
                F.lit(grain).alias("grain"),
                F.lit(field).alias("field"),
                F.coalesce(F.col(f"t{i}"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.coalesce(F.col(f"p{i}"), F.lit(0)).cast("bigint").alias("placeholder_rows"),
                F.coalesce(F.col(f"o{i}"), F.lit(0)).cast("bigint").alias("obfuscated_rows"),
            )
            for i, (grain, field, _) in enumerate(specs)
        ]
    )
    return (
        one_row.select(F.inline(rows))
        .where(F.col("total_rows") > 0)
        .withColumn("placeholder_share", ratio("placeholder_rows", "total_rows"))
    )
