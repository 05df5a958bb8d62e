"""Content engagement over the news site's impression logs.

Readers are never joined to shoppers, and nothing here yields money.  Joins
to the article catalogue are left to Spark, which broadcasts it while its size
allows and splits skewed keys of popular articles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.functions.columns import ratio
from audiencelab.functions.skew import spread_join
from audiencelab.functions.trends import label_periods, latest_struct
from audiencelab.session import materialize

UNKNOWN = "(unknown)"
BEHAVIOR_TIME_FORMAT = "M/d/yyyy h:mm:ss a"


def _blank_to_null(c: str):
    return F.when(F.col(c) != "", F.col(c)).alias(c)


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def dedupe_articles(news: DataFrame) -> DataFrame:
    """One row per article: ``train`` wins over ``dev``; blank fields become NULL."""
    kept = news.where(F.col("news_id") != "")
    pick = Window.partitionBy("news_id").orderBy(
        F.col("split").desc(), "category", "subcategory", "title", "abstract", "url",
        "title_entities", "abstract_entities",
    )
    first = kept.withColumn("_n", F.row_number().over(pick)).where(F.col("_n") == 1)
    return first.select(
        "news_id",
        _blank_to_null("category"),
        _blank_to_null("subcategory"),
        "title",
        _blank_to_null("abstract"),
        _blank_to_null("url"),
        _blank_to_null("title_entities"),
        _blank_to_null("abstract_entities"),
    )


def parse_impressions(behaviors: DataFrame) -> DataFrame:
    """Key each impression by ``split-id`` and parse its zone-less wall-clock time."""
    ts = F.to_timestamp_ntz(F.col("time"), F.lit(BEHAVIOR_TIME_FORMAT))
    return behaviors.where(F.col("user_id") != "").select(
        F.concat(F.col("split"), F.lit("-"), F.col("impression_id")).alias("impression_key"),
        "split",
        "user_id",
        ts.alias("impression_ts"),
        F.to_date(ts).alias("impression_date"),
        F.when(F.col("history") != "", F.col("history")).alias("history"),
        "impressions",
    )


def _tokens(text: str):
    return F.filter(F.split(F.col(text), " "), lambda t: t != "")


def explode_impressions(impressions: DataFrame) -> DataFrame:
    """One row per article shown, with ``clicked`` true, false or NULL (no label)."""
    shown = impressions.select(
        "impression_key",
        "user_id",
        "impression_ts",
        "impression_date",
        F.explode(_tokens("impressions")).alias("_token"),
    )
    dash = F.instr(F.col("_token"), "-")
    after_first_dash = F.substring(F.col("_token"), dash + 1, F.lit(1 << 30))
    return shown.select(
        "impression_key",
        "user_id",
        "impression_ts",
        "impression_date",
        F.substring_index(F.col("_token"), "-", 1).alias("news_id"),
        F.when(dash > 0, after_first_dash == "1").alias("clicked"),
    )


def click_history(impressions: DataFrame) -> DataFrame:
    """Each reader's clicks from before the log; the newest has ``recency_rank`` 1.

    The latest impression carrying a history is found with a hash aggregate
    (``max_by``), so heavy readers add no per-reader sort.
    """
    latest = (
        impressions.where(F.col("history").isNotNull())
        .groupBy("user_id")
        .agg(F.max_by("history", F.struct("impression_ts", "impression_key")).alias("history"))
    )
    return latest.select(
        "user_id", F.posexplode(F.reverse(_tokens("history"))).alias("_pos", "news_id")
    ).select("user_id", "news_id", (F.col("_pos") + 1).cast("bigint").alias("recency_rank"))


def with_category(facts: DataFrame, articles: DataFrame, fill_unknown: bool = True) -> DataFrame:
    cats = articles.select("news_id", "category", "subcategory")
    joined = facts.join(cats, on="news_id", how="left")
    if fill_unknown:
        joined = joined.withColumn("category", F.coalesce("category", F.lit(UNKNOWN))).withColumn(
            "subcategory", F.coalesce("subcategory", F.lit(UNKNOWN))
        )
    return joined


def daily_engagement(items: DataFrame, articles: DataFrame, threshold: float = 0.10) -> DataFrame:
    """Daily clicks per reader, labelled against the reader's previous active day."""
    joined = with_category(items, articles, fill_unknown=False)
    clicked = F.coalesce(F.col("clicked"), F.lit(False))
    daily = joined.groupBy("user_id", F.col("impression_date").alias("activity_date")).agg(
        F.count_distinct("impression_key").cast("bigint").alias("impressions"),
        F.count(F.lit(1)).cast("bigint").alias("articles_shown"),
        F.count_if(clicked).cast("bigint").alias("clicks"),
        F.count_distinct(F.when(clicked, F.col("category"))).cast("bigint").alias("clicked_categories"),
    )
    labelled = label_periods(
        daily,
        "user_id",
        "activity_date",
        "clicks",
        threshold,
        number_col="active_day_number",
        count_col="active_days",
        previous_period_col="previous_active_date",
        previous_measure_col="previous_clicks",
        change_col="clicks_change_pct",
        expansion="Engagement expansion",
        contraction="Engagement contraction",
    )
    return labelled.select(
        "user_id", "activity_date", "impressions", "articles_shown", "clicks",
        ratio("clicks", "articles_shown").alias("click_through_rate"),
        "clicked_categories", "active_day_number", "active_days", "previous_active_date",
        "previous_clicks", "clicks_change_pct", "trend",
    )


def reader_engagement_trend(daily: DataFrame) -> DataFrame:
    """Totals over all active days and the latest day's label, per reader."""
    rolled = daily.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("active_days"),
        F.min("activity_date").alias("first_active_date"),
        F.max("activity_date").alias("last_active_date"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("articles_shown").cast("bigint").alias("articles_shown"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        latest_struct("activity_date", "clicks", "previous_clicks", "clicks_change_pct", "trend"),
    )
    return rolled.select(
        "user_id", "active_days", "first_active_date", "last_active_date", "impressions",
        "articles_shown", "clicks",
        ratio("clicks", "articles_shown").alias("click_through_rate"),
        F.col("_latest.clicks").alias("last_day_clicks"),
        F.col("_latest.previous_clicks").alias("previous_clicks"),
        F.col("_latest.clicks_change_pct").alias("last_clicks_change_pct"),
        F.col("_latest.trend").alias("latest_trend"),
    )


def category_performance(items: DataFrame, history: DataFrame, articles: DataFrame) -> DataFrame:
    """Exposure, clicks, reach and past clicks per category and subcategory.

    Rows are summed per reader before they are shuffled, so readers are counted as
    rows; distinct counts side by side would copy each row once per count.
    """
    group = ["category", "subcategory"]
    clicked = F.coalesce(F.col("clicked"), F.lit(False))
    readers = with_category(items, articles).groupBy(*group, "user_id").agg(
        F.count(F.lit(1)).alias("shown"), F.count_if(clicked).alias("clicks")
    )
    known = F.col("user_id").isNotNull()
    reach = readers.groupBy(*group).agg(
        F.sum("shown").alias("times_shown"),
        F.count_if(known).alias("readers_shown"),
        F.count_if(known & (F.col("clicks") > 0)).alias("readers_clicked"),
        F.sum("clicks").alias("clicks"),
    )
    variety = with_category(items.select("news_id").distinct(), articles).groupBy(*group).agg(
        F.count("news_id").alias("articles_shown_distinct")
    )
    shown = reach.join(variety, on=group)
    past = with_category(history, articles).groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("history_clicks")
    )
    both = shown.join(past, on=["category", "subcategory"], how="full")
    return both.select(
        "category",
        "subcategory",
        _zero_if_null("articles_shown_distinct"),
        _zero_if_null("times_shown"),
        _zero_if_null("clicks"),
        ratio("clicks", "times_shown").alias("click_through_rate"),
        _zero_if_null("readers_shown"),
        _zero_if_null("readers_clicked"),
        _zero_if_null("history_clicks"),
    )


def topic_drift(
    items: DataFrame,
    history: DataFrame,
    articles: DataFrame,
    min_clicks: int = 3,
    threshold: float = 0.20,
) -> DataFrame:
    """Change in each reader's clicked category mix between history and the log.

    Both periods are tagged and unioned, then counted in one aggregate per
    ``(reader, category)``; reader totals come from a window over those few
    rows per reader.
    """
    past = with_category(history, articles).select(
        "user_id", "category", F.lit(1).alias("_past"), F.lit(0).alias("_cur")
    )
    cur = with_category(items.where(F.col("clicked")), articles).select(
        "user_id", "category", F.lit(0).alias("_past"), F.lit(1).alias("_cur")
    )
    counts = past.unionByName(cur).groupBy("user_id", "category").agg(
        F.sum("_past").cast("bigint").alias("past_clicks"),
        F.sum("_cur").cast("bigint").alias("current_clicks"),
    )
    reader = Window.partitionBy("user_id")
    totals = counts.withColumn("user_past_clicks", F.sum("past_clicks").over(reader).cast("bigint")).withColumn(
        "user_current_clicks", F.sum("current_clicks").over(reader).cast("bigint")
    )
    kept = totals.where(
        (F.col("user_past_clicks") >= min_clicks) & (F.col("user_current_clicks") >= min_clicks)
    )
    shares = kept.withColumn("past_share", ratio("past_clicks", "user_past_clicks")).withColumn(
        "current_share", ratio("current_clicks", "user_current_clicks")
    ).withColumn("share_change", F.col("current_share") - F.col("past_share"))
    t = float(threshold)
    return shares.select(
        "user_id", "category", "past_clicks", "current_clicks", "user_past_clicks",
        "user_current_clicks", "past_share", "current_share", "share_change",
        (F.lit(0.5) * F.sum(F.abs("share_change")).over(reader)).alias("drift_score"),
        F.when(F.col("share_change") <= -t, "Drifting away")
        .when(F.col("share_change") >= t, "Growing interest")
        .otherwise("Stable")
        .alias("direction"),
    )


def disengagement(impressions: DataFrame, items: DataFrame, days: int = 2) -> DataFrame:
    """Engaged, Passive or Disengaged status of each reader at the end of the log."""
    now = impressions.agg(F.max("impression_ts").alias("_now"))
    clicked = F.coalesce(F.col("clicked"), F.lit(False))
    readers = items.groupBy("user_id").agg(
        F.min("impression_ts").alias("first_impression_ts"),
        F.max("impression_ts").alias("last_impression_ts"),
        F.max(F.when(clicked, F.col("impression_ts"))).alias("last_click_ts"),
        F.count_distinct("impression_date").cast("bigint").alias("active_days"),
        F.count_distinct("impression_key").cast("bigint").alias("impressions"),
        F.count_if(clicked).cast("bigint").alias("clicks"),
    )
    # ``now`` is one row.
    measured = readers.crossJoin(F.broadcast(now)).select(
        "*",
        F.timestamp_diff("HOUR", F.col("last_impression_ts"), F.col("_now")).alias(
            "hours_since_last_impression"
        ),
        F.timestamp_diff("HOUR", F.col("last_click_ts"), F.col("_now")).alias("hours_since_last_click"),
    )
    gap = days * 24
    return measured.select(
        "user_id", "first_impression_ts", "last_impression_ts", "last_click_ts", "active_days",
        "impressions", "clicks",
        F.col("hours_since_last_impression").cast("bigint").alias("hours_since_last_impression"),
        F.col("hours_since_last_click").cast("bigint").alias("hours_since_last_click"),
        F.when(F.col("active_days") < 2, "Insufficient history")
        .when(F.col("hours_since_last_impression") > gap, "Disengaged")
        .when(F.col("last_click_ts").isNull() | (F.col("hours_since_last_click") > gap), "Passive")
        .otherwise("Engaged")
        .alias("engagement_status"),
    )


def last_reads(readers: DataFrame, items: DataFrame, history: DataFrame, k: int = 10) -> DataFrame:
    """The last ``k`` articles that each of ``readers`` (user_id, engagement_status) clicked.

    Logged clicks come first, newest first, then history by recency; ties go
    by article id.  ``row_number() <= k`` lets Spark keep only the top ``k``
    per reader before the shuffle (a group limit), so heavy readers are cheap.
    """
    readers = readers.select("user_id", "engagement_status")
    reads = items.where(F.col("clicked")).select(
        "user_id",
        "news_id",
        F.col("impression_ts").alias("clicked_at"),
        F.lit("impression_log").alias("source"),
        F.lit(0).alias("_src"),
        F.lit(None).cast("bigint").alias("_rr"),
    ).unionByName(
        history.select(
            "user_id",
            "news_id",
            F.lit(None).cast("timestamp_ntz").alias("clicked_at"),
            F.lit("history").alias("source"),
            F.lit(1).alias("_src"),
            F.col("recency_rank").alias("_rr"),
        )
    )
    order = Window.partitionBy("user_id").orderBy(
        "_src", F.col("clicked_at").desc(), "_rr", "news_id"
    )
    return (
        reads.join(readers, on="user_id", how="left_semi")
        .withColumn("read_rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("read_rank") <= k)
        .join(readers, on="user_id")
    )


def pre_disengagement_reads(
    status: DataFrame,
    items: DataFrame,
    history: DataFrame,
    articles: DataFrame,
    k: int = 10,
) -> DataFrame:
    """The last ``k`` articles each Disengaged or Passive reader clicked, with what they are about."""
    at_risk = status.where(F.col("engagement_status").isin("Disengaged", "Passive"))
    ranked = last_reads(at_risk, items, history, k)
    attrs = articles.select("news_id", "category", "subcategory", "title", "abstract")
    return ranked.join(attrs, on="news_id", how="left").select(
        "user_id", "engagement_status", "read_rank", "news_id", "clicked_at", "source",
        "category", "subcategory", "title", "abstract",
    )


def read_articles(items: DataFrame, history: DataFrame) -> DataFrame:
    """Distinct (user_id, news_id) that a reader clicked, in the log or before it."""
    return items.where("clicked").select("user_id", "news_id").union(history.select("user_id", "news_id")).distinct()


def _band(relation) -> Column:
    """Number of a relation's band: the strongest are in band 0, the weakest share the last."""
    return F.least(F.floor(-2 * F.log2(F.greatest(relation, F.lit(1e-9)))), F.lit(20)).cast("int")


def related_articles(clicked: DataFrame, seeds: DataFrame, articles: DataFrame) -> DataFrame:
    """(seed, news_id, relation) for each article of ``seeds`` and each of ``articles`` that share a reader."""
    readers = clicked.groupBy("news_id").agg(F.count(F.lit(1)).alias("readers"))
    from_seed = clicked.withColumnRenamed("news_id", "seed").join(seeds.select("seed").distinct(), "seed", "left_semi")
    listed = clicked.join(articles, "news_id", "left_semi")
    both = spread_join(listed, from_seed, "user_id").where("news_id != seed")
    both = both.groupBy("seed", "news_id").agg(F.count(F.lit(1)).alias("both"))
    return (
        both.join(readers, "news_id")
        .join(readers.select(F.col("news_id").alias("seed"), F.col("readers").alias("seed_readers")), "seed")
        .select("seed", "news_id", (F.col("both") / F.sqrt(F.col("readers") * F.col("seed_readers"))).alias("relation"))
    )


def winback_candidates(clicked: DataFrame, seeds: DataFrame, related: DataFrame, k: int, strongest: int = 50) -> DataFrame:
    """Distinct (user_id, news_id) that hold each reader's ``k`` best unread articles.

    The ``strongest`` relations of each seed alone give every reader ``k`` articles with
    at least some score.  A better article reaches that score too, so one of its
    relations is at least the score over the number of the reader's seeds.  Weaker
    relations are not looked at; readers without ``k`` such articles get all of them.
    """
    top = Window.partitionBy("seed").orderBy(F.desc("relation"), "news_id")
    strong = related.withColumn("_n", F.row_number().over(top)).where(F.col("_n") <= strongest).drop("_n")
    partial = spread_join(seeds, strong, "seed").groupBy("user_id", "news_id").agg(F.sum("relation").alias("_sum"))
    order = Window.partitionBy("user_id").orderBy(F.desc("_sum"))
    reached = (
        partial.join(clicked, ["user_id", "news_id"], "left_anti")
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") <= k)
        .groupBy("user_id")
        .agg(F.min(F.when(F.col("_n") == k, F.col("_sum"))).alias("_sum"))
    )
    # Scores are compared after rounding, so nearly equal ones must stay in.
    least = F.greatest(F.coalesce("_sum", F.lit(0.0)) - 1e-8, F.lit(0.0)) / F.col("_seeds")
    limits = seeds.groupBy("user_id").agg(F.count(F.lit(1)).alias("_seeds")).join(reached, "user_id", "left")
    wanted = seeds.join(limits.select("user_id", least.alias("_least")), "user_id")
    wanted = wanted.withColumn("_band", F.explode(F.sequence(F.lit(0), _band(F.col("_least")))))
    found = spread_join(wanted, related.withColumn("_band", _band(F.col("relation"))), ["seed", "_band"])
    return found.where("relation >= _least").select("user_id", "news_id").distinct().join(clicked, ["user_id", "news_id"], "left_anti")


def winback_articles(clicked: DataFrame, reads: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` unread articles for each reader of ``reads``, by what other readers of theirs clicked.

    ``clicked`` holds distinct (user_id, news_id), ``reads`` the articles a reader
    last read.  Two articles are related by the readers who clicked both, over the
    square root of the product of the readers of each; a candidate's score sums its
    relation to all of the reader's last articles.  Readers are only followed from
    these articles, not from every article to every other, and only articles that
    can be among a reader's best are scored.  Very active readers and very
    popular articles are spread over tasks.
    """
    seeds = reads.select("user_id", F.col("news_id").alias("seed")).distinct()
    # Read three times: for the limits, the candidates and their scores.
    related = materialize(related_articles(clicked, seeds, articles), "related_articles")
    candidates = winback_candidates(clicked, seeds, related, k)
    scored = (
        candidates.join(seeds, "user_id")
        .join(related, ["seed", "news_id"])
        .groupBy("user_id", "news_id")
        .agg(F.round(F.sum("relation"), 9).alias("score"))
    )
    best = Window.partitionBy("user_id").orderBy(F.desc("score"), "news_id")
    ranked = scored.where("score > 0").withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= k)
    named = ranked.join(articles.select("news_id", "category", "title"), "news_id")
    return named.select("user_id", "rank", "news_id", "category", "title", "score")


def content_quality_summary(
    articles: DataFrame, impressions: DataFrame, items: DataFrame, history: DataFrame
) -> DataFrame:
    """One-row profile of coverage and gaps in the content files."""
    known = articles.select("news_id", F.lit(True).alias("_known"))
    news = articles.agg(
        F.count(F.lit(1)).alias("news_articles"),
        F.count_if(F.col("abstract").isNull()).alias("news_missing_abstract"),
        F.count_if(F.col("category").isNull()).alias("news_missing_category"),
    )
    imps = impressions.agg(
        F.count(F.lit(1)).alias("impressions"),
        F.count_distinct("user_id").alias("readers"),
        F.count_if(F.col("history").isNull()).alias("impressions_without_history"),
        F.min("impression_ts").alias("data_start_ts"),
        F.max("impression_ts").alias("data_end_ts"),
    )
    shown = items.join(known, on="news_id", how="left").agg(
        F.count(F.lit(1)).alias("articles_shown"),
        F.count_if(F.col("clicked")).alias("clicks"),
        F.count_if(F.col("clicked").isNull()).alias("shown_without_click_label"),
        F.count_if(F.col("_known").isNull()).alias("shown_missing_from_news"),
    )
    past = history.join(known, on="news_id", how="left").agg(
        F.count(F.lit(1)).alias("history_clicks"),
        F.count_if(F.col("_known").isNull()).alias("history_missing_from_news"),
    )
    # Four single-row aggregates side by side.
    row = news.crossJoin(imps).crossJoin(shown).crossJoin(past)
    counts = [
        "news_articles", "news_missing_abstract", "news_missing_category", "impressions",
        "readers", "impressions_without_history",
    ]
    return row.select(
        *[F.col(c).cast("bigint").alias(c) for c in counts],
        "data_start_ts",
        "data_end_ts",
        *[
            F.col(c).cast("bigint").alias(c)
            for c in (
                "articles_shown", "clicks", "shown_without_click_label",
                "shown_missing_from_news", "history_clicks", "history_missing_from_news",
            )
        ],
        ratio("clicks", "articles_shown").alias("overall_click_through_rate"),
        ratio("news_missing_abstract", "news_articles").alias("share_news_missing_abstract"),
        ratio("shown_missing_from_news", "articles_shown").alias("share_shown_missing_from_news"),
    )
