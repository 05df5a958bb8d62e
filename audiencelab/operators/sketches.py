"""Approximate distinct counts for very large groupings.

Distinct ids are held in HyperLogLog sketches, one per group; sketches merge
map-side, so the shuffle carries one small sketch per group and task instead of
every distinct id.  Relative standard error is ``RSD`` at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.operators.content import UNKNOWN, with_category
from audiencelab.operators.reporting import TOP_CATEGORIES, fold_top

RSD = 0.01
#: Binary logarithm of a stored sketch's registers; the error is 0.83 / sqrt(registers).
SKETCH_BITS = 14


def channel_users_approx(sessions: DataFrame, rsd: float = RSD) -> DataFrame:
    """Sessions (exact) and distinct users (approximate) per channel, source, medium, campaign."""
    return sessions.groupBy("channel_group", "source", "medium", "campaign").agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.approx_count_distinct("user_pseudo_id", rsd).cast("bigint").alias("users_approx"),
    )


def daily_readers_approx(items: DataFrame, articles: DataFrame, top_n: int = TOP_CATEGORIES) -> DataFrame:
    """Daily exposure and clicks (exact) and readers (approximate) per folded category.

    Items are summed once, to a row and a sketch of readers per day and
    category; ranking and folding work on those rows.
    """
    shown = with_category(items, articles).groupBy("impression_date", "category").agg(
        F.count(F.lit(1)).alias("_shown"),
        F.count_if("clicked").alias("_clicks"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("_readers"),
    )
    totals = shown.groupBy("category").agg(F.sum("_clicks").alias("_clicks"), F.sum("_shown").alias("_shown"))
    ranking = [F.col("_clicks").desc(), F.col("_shown").desc(), F.col("category")]
    top = fold_top(totals, "category", ranking, top_n, "_folded").select("category", "_folded")
    folded = shown.join(top, on="category", how="left").withColumn(
        "_folded", F.coalesce(F.col("_folded"), F.lit(UNKNOWN))
    )
    return folded.groupBy(
        F.col("impression_date").alias("activity_date"), F.col("_folded").alias("category")
    ).agg(
        F.sum("_shown").alias("times_shown"),
        F.sum("_clicks").alias("clicks"),
        F.hll_sketch_estimate(F.hll_union_agg("_readers")).alias("readers_approx"),
    )
