"""Per-person sequences that stay spread out when one person is very heavy.

A window ``PARTITION BY person`` sends all of a person's rows to one task.
One crawler-like visitor can own a large share of all rows, so these helpers
first cut each person's timeline into time buckets and work per
``(person, bucket)``; only one summary row per bucket is then combined per
person, which is small for everyone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000


def time_bucket(ts: Column | str, hours: int = 24) -> Column:
    """Whole ``hours``-long bucket number of a timestamp, independent of time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(hours * MICROS_PER_HOUR)).cast("bigint")


def next_in_sequence(
    df: DataFrame,
    person: str,
    order_by: Sequence[str],
    value: str,
    out: str,
    bucket: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the person's next row in ``order_by`` order.

    ``order_by`` must order a person's rows totally and ``bucket`` must not
    decrease along it.  The last row of a person gets NULL.  A NULL ``value``
    on the next row is returned as NULL too; ``_has_next`` tells the cases
    apart.
    """
    within = Window.partitionBy(person, bucket).orderBy(*order_by)
    nxt = F.lead(F.struct(F.col(value).alias("v"))).over(within)
    local = df.withColumn("_next_local", nxt)
    # One row per (person, bucket): the value on its first row.
    firsts = df.groupBy(person, bucket).agg(
        F.min_by(F.struct(F.col(value).alias("v")), F.struct(*order_by)).alias("_first")
    )
    following = Window.partitionBy(person).orderBy(bucket)
    firsts = firsts.select(
        person, bucket, F.lead("_first").over(following).alias("_next_bucket_first")
    )
    joined = local.join(firsts, on=[person, bucket], how="left")
    chosen = F.coalesce(F.col("_next_local"), F.col("_next_bucket_first"))
    return joined.withColumn(out, chosen["v"]).withColumn("_has_next", chosen.isNotNull()).drop(
        "_next_local", "_next_bucket_first"
    )
