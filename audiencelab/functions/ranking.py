"""Exact global row numbers and equal-count tiles without a one-task window.

``ROW_NUMBER()`` or ``NTILE()`` over a window with no (or a two-valued)
``PARTITION BY`` makes Spark move every row into a single task.  Here the
rows are range-partitioned on the full ordering key instead, the partition
assignment is frozen with a reliable checkpoint, each range is counted, and
a row's number is the sum of the counts of the ranges before it plus its
number inside its own range.  Only one row per range travels to the driver
side, so the work stays spread over the cluster at any size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.session import materialize


def global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    *,
    group: str | None = None,
    out: str = "row_number",
    total_out: str | None = None,
    ranges: int | None = None,
    bucket: Column | None = None,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order_by`` order.

    ``order_by`` must order rows totally (end it with a unique column), so the
    numbering does not depend on partitioning or task retries.  With
    ``group`` the numbering restarts for every value of that column; meant
    for a handful of groups (a population label, a metric name).  With
    ``total_out`` the size of the row's group is added as well.

    ``bucket``, when given, must be a deterministic column that never
    decreases along ``order_by`` and takes a bounded number of values (for
    example a prefix of a uniform hash); rows are then grouped by it
    directly.  Without it, rows are range-partitioned on the whole key and
    the assignment is frozen by writing the rows once to the checkpoint
    folder, because range bounds come from sampling and a recomputed stage
    could otherwise move rows.
    """
    spark = df.sparkSession
    if bucket is not None:
        ranged = df.withColumn("_range", bucket)
    else:
        n_ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
        keys = ([F.col(group)] if group else []) + list(order_by)
        ranged = materialize(
            df.repartitionByRange(n_ranges, *keys).withColumn("_range", F.spark_partition_id()),
            "ranges",
        )
    gcols = [group] if group else []
    counts = ranged.groupBy(*gcols, "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*gcols).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if total_out:
        offsets = offsets.withColumn(total_out, F.sum("_n").over(Window.partitionBy(*gcols)))
    # At most (ranges or bucket values) x groups rows: bounded, safe to broadcast.
    offsets = F.broadcast(offsets.drop("_n"))
    inside = Window.partitionBy(*gcols, "_range").orderBy(*order_by)
    return (
        ranged.join(offsets, on=[*gcols, "_range"], how="inner")
        .withColumn(out, (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
        .drop("_range", "_offset")
    )


def tile_of(row_number: Column, total: Column, tiles: int) -> Column:
    """Equal-count tile of a 1-based row number, as ``NTILE(tiles)`` assigns it.

    With ``q, r = divmod(total, tiles)`` the first ``r`` tiles hold ``q + 1``
    rows and the rest ``q`` rows; with fewer rows than tiles they run 1..n.
    """
    i = row_number - 1
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    return (
        F.when(i < big, F.floor(i / (q + 1)) + 1)
        .otherwise(r + F.floor((i - big) / q) + 1)
        .cast("bigint")
    )
