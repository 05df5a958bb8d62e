"""Keys for documents whose id may be missing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Real ids lie below this value; stand-ins for missing ids lie above it.
MISSING_FROM = 1 << 62


def document_key() -> Column:
    """doc_id, or a stand-in drawn from the text where doc_id is null.

    Stand-ins sort after all real ids, so rows without an id never come first.
    """
    drawn = F.xxhash64("text").bitwiseAND(F.lit((1 << 61) - 1)) + F.lit(MISSING_FROM)
    return F.coalesce(F.col("doc_id").cast("long"), drawn)


def real_id(column: str) -> Column:
    """The doc_id behind a key: null for a stand-in."""
    return F.when(F.col(column) < MISSING_FROM, F.col(column))


def free_names(rows: DataFrame, *names: str) -> list[str]:
    """Names for helper columns, each made longer until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
