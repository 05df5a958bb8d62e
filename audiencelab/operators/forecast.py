"""Chance that a recently active shopper comes back, learned from earlier periods."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from audiencelab.session import materialize

TRAITS = ("active_days", "log_active_days", "days_away", "log_events")


def period_traits(events: DataFrame, as_of: str, days: int, periods: int) -> DataFrame:
    """What each user did in each of the last ``periods`` periods; period 0 ends with ``as_of``."""
    ago = F.date_diff(F.to_date(F.lit(as_of)), F.col("event_date"))
    recent = events.select("user_pseudo_id", "event_date", ago.alias("ago")).where(
        F.col("ago").between(0, days * periods - 1)
    )
    # Days first: their number is bounded, and a very active user's events combine before the shuffle.
    daily = recent.groupBy("user_pseudo_id", "ago").agg(F.count(F.lit(1)).alias("events"))
    return daily.groupBy("user_pseudo_id", F.floor(F.col("ago") / days).cast("int").alias("period")).agg(
        F.count(F.lit(1)).cast("double").alias("active_days"),
        F.log(F.count(F.lit(1)).cast("double")).alias("log_active_days"),
        F.min(F.col("ago") % days).cast("double").alias("days_away"),
        F.log(F.sum("events").cast("double")).alias("log_events"),
    )


def return_forecast(events: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """(user_pseudo_id, return_probability) of everyone active in the ``days`` that end with ``as_of``.

    A logistic regression learns who of the period before came back in the last
    one, and is applied to the last one.  Events after ``as_of`` are never read.  If nobody was
    active in the period before, there is nothing to learn from and everyone gets 0.5.
    """
    traits = materialize(period_traits(events, as_of, days, periods=2), "period_traits")
    latest = traits.where("period = 0")
    came_back = latest.select("user_pseudo_id", F.lit(1.0).alias("_back"))
    earlier = traits.where("period = 1").join(came_back, "user_pseudo_id", "left").fillna(0.0, ["_back"])
    if earlier.isEmpty():
        return latest.select("user_pseudo_id", F.lit(0.5).alias("return_probability"))
    vectors = VectorAssembler(inputCols=list(TRAITS), outputCol="_traits")
    learner = LogisticRegression(featuresCol="_traits", labelCol="_back", probabilityCol="_chance", regParam=0.001)
    scored = learner.fit(vectors.transform(earlier)).transform(vectors.transform(latest))
    # A model that saw one outcome only knows one class.
    return scored.select("user_pseudo_id", F.coalesce(F.get(vector_to_array("_chance"), F.lit(1)), F.lit(0.0)).alias("return_probability"))
