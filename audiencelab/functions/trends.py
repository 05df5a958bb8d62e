"""Period-over-period labels and latest-period roll-ups.

Both commerce (weekly revenue) and content (daily clicks) label each active
period of a person against that person's previous *active* period.  The
input is already aggregated to one row per person and period, so every
window below holds at most one row per period in the data's time span: the
per-person partitions stay small even for the heaviest person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.functions.columns import ratio

INSUFFICIENT = "Insufficient history"
BASELINE = "Baseline"
FLAT = "Flat"


def label_periods(
    df: DataFrame,
    person: str,
    period: str,
    measure: str,
    threshold: float,
    *,
    number_col: str,
    count_col: str,
    previous_period_col: str,
    previous_measure_col: str,
    change_col: str,
    expansion: str = "Expansion",
    contraction: str = "Contraction",
) -> DataFrame:
    """Number each person's periods and label each against the previous one.

    First rule wins: fewer than two periods is ``Insufficient history``; the
    first period is ``Baseline``; a rise from zero is an expansion; a
    relative change strictly above ``threshold`` is an expansion, strictly
    below ``-threshold`` a contraction; anything else, 0 to 0 included, is
    ``Flat``.  The change is NULL when the previous value is NULL or zero.
    """
    ordered = Window.partitionBy(person).orderBy(period)
    whole = Window.partitionBy(person)
    cur = F.col(measure)
    prev = F.col(previous_measure_col)
    change = ratio(cur - prev, prev)
    t = float(threshold)
    return (
        df.withColumn(number_col, F.row_number().over(ordered).cast("bigint"))
        .withColumn(count_col, F.count(F.lit(1)).over(whole).cast("bigint"))
        .withColumn(previous_period_col, F.lag(period).over(ordered))
        .withColumn(previous_measure_col, F.lag(measure).over(ordered))
        .withColumn(change_col, change)
        .withColumn(
            "trend",
            F.when(F.col(count_col) < 2, F.lit(INSUFFICIENT))
            .when(F.col(number_col) == 1, F.lit(BASELINE))
            .when((prev == 0) & (cur > 0), F.lit(expansion))
            .when(F.col(change_col) > F.lit(t), F.lit(expansion))
            .when(F.col(change_col) < F.lit(-t), F.lit(contraction))
            .otherwise(F.lit(FLAT)),
        )
    )


def latest_struct(period: str, *cols: str, name: str = "_latest") -> Column:
    """Aggregate reading ``cols`` from the row with the greatest ``period``.

    Used inside ``groupBy(person).agg(...)``: a hash aggregate with a partial
    (map-side) step, so a heavy person costs no more than a light one.
    ``period`` must be unique within a person.
    """
    return F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(period)).alias(name)
