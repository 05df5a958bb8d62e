"""Keys that changed between two versions of a table, and merging them in."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sums of money may differ in their last digits; less than this is no change.
TOLERANCE = 0.000001


def matching(rows: DataFrame, keys: DataFrame, *, keep: bool = True) -> DataFrame:
    """Rows whose values in the columns of ``keys`` occur there (or don't); NULL equals NULL."""
    there = keys.select(*[F.col(c).alias(f"_{c}") for c in keys.columns])
    same = reduce(Column.__and__, [rows[c].eqNullSafe(there[f"_{c}"]) for c in keys.columns])
    return rows.join(there, same, "left_semi" if keep else "left_anti")


def replaced(table: DataFrame, keys: DataFrame, redone: DataFrame) -> DataFrame:
    """``table`` with the rows of ``keys`` taken out and ``redone`` put in."""
    return matching(table, keys, keep=False).unionByName(redone)


def _differ(kind: str, a: Column, b: Column) -> Column:
    if kind in ("double", "float"):
        return ~(a.eqNullSafe(b) | F.coalesce(F.abs(a - b) < TOLERANCE, F.lit(False)))
    return ~a.eqNullSafe(b)


def count_changes(before: DataFrame, after: DataFrame, key: Sequence[str], ignore: Sequence[str] = ()) -> DataFrame:
    """One row (inserted, updated, deleted): keys only in ``after``, in both with other values, only in ``before``."""
    values = [(c, kind) for c, kind in after.dtypes if c not in (*key, *ignore)]
    old, new = (
        t.select(F.struct(*key).alias(f"{side}_key"), F.struct(F.lit(1), *[c for c, _ in values]).alias(side))
        for t, side in ((before, "old"), (after, "new"))
    )
    both = old.join(new, F.col("old_key").eqNullSafe(F.col("new_key")), "full")
    changed = [_differ(kind, F.col(f"old.{c}"), F.col(f"new.{c}")) for c, kind in values]
    return both.agg(
        F.count_if(F.col("old").isNull()).alias("inserted"),
        F.count_if(F.col("old").isNotNull() & F.col("new").isNotNull() & reduce(Column.__or__, changed)).alias("updated"),
        F.count_if(F.col("new").isNull()).alias("deleted"),
    )
