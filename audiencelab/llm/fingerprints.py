"""Order-independent document fingerprints that can be updated without the text.

A fingerprint is the sum, modulo powers of two, of one wide vector per
paragraph.  The sum is the same in any order; adding or subtracting a
paragraph's vector inserts or deletes that paragraph.  One entry sums whole
hashes and settles equality.  The others count, for each of 62 hash bits, the
paragraphs in which it is set; from these counts follows how many paragraphs two
documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from audiencelab.llm.keys import document_key

#: Where a text is parted: after a line break or the end of a sentence. Long
#: paragraphs count as their sentences, so likeness also works on short texts.
PARAGRAPH_END = r"(?<=[.!?\n])\s*"
#: Entries are kept modulo this power of two.
MODULUS = 1 << 62
#: Each count entry k holds two 31-bit counts, for hash bits k and k + 31. No text has
#: more paragraphs than bytes, and none has 2^31 bytes, so counts never run over.
LANES, LANE_BITS = (0, 31), 31
LANE_MASK = sum(1 << lane for lane in LANES)


def fingerprint(text: Column) -> Column:
    """Vector of a text: array of number of paragraphs, hash sum and 31 count entries.

    A null or empty text has no paragraphs: all entries are 0.
    """
    parts = F.array_remove(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), "")
    return vector(parts)


def vector(paragraphs: Column) -> Column:
    """Vector of an array of paragraphs."""

    def entries(hashes: Column) -> Column:
        def summed(term) -> Column:
            return F.aggregate(
                hashes, F.lit(0).cast("long"), lambda acc, h: (acc + term(h)).bitwiseAND(F.lit(MODULUS - 1))
            )

        counts = [
            summed(lambda h, k=k: F.shiftrightunsigned(h, k).bitwiseAND(F.lit(LANE_MASK))) for k in range(LANE_BITS)
        ]
        return F.array(F.size(hashes).cast("long"), summed(lambda h: h.bitwiseAND(F.lit(MODULUS - 1))), *counts)

    # As an element of an array, the hashes are computed once and not again for every entry.
    return F.transform(F.array(F.transform(paragraphs, lambda p: F.xxhash64(p))), entries)[0]


def insert(one: Column, other: Column) -> Column:
    """Fingerprint of the paragraphs of both."""
    return F.zip_with(one, other, lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS - 1)))


def delete(one: Column, other: Column) -> Column:
    """Fingerprint of ``one`` without the paragraphs of ``other``."""
    return F.zip_with(one, other, lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS - 1)))


def as_text(prints: Column) -> Column:
    """A fingerprint as hexadecimal digits, 16 an entry."""
    return F.array_join(F.transform(prints, lambda v: F.lower(F.lpad(F.hex(v), 16, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common paragraphs, from 0 to 1; equal fingerprints have 1."""

    def signs(v: Column) -> Column:
        def lanes(entry: Column) -> Column:
            mask = F.lit((1 << LANE_BITS) - 1)
            return F.array(*[2.0 * F.shiftrightunsigned(entry, lane).bitwiseAND(mask) - v[0] for lane in LANES])

        return F.flatten(F.transform(F.slice(v, 3, LANE_BITS), lanes))

    def summed(term) -> Column:
        return F.aggregate(F.zip_with(signs(one), signs(other), term), F.lit(0.0), lambda acc, x: acc + x)

    both, size = summed(lambda a, b: a * b), summed(lambda a, b: a * a + b * b)
    share = F.when(size > 0, 2 * both / size).otherwise(0.0)
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)))


def with_next(docs: DataFrame, *, block: int = 4096) -> DataFrame:
    """Add to each row (doc_id, text, print) the text and print of the next doc_id as next_text, next_print.

    The last document is followed by the first.  Ids are integers, so a block of
    consecutive ids holds a bounded number of documents: each block is ordered on
    its own, with the first document of the next block as a guest at its end.
    Rows without an id come last.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), document_key().alias("key"))
    keyed = keyed.withColumn("block", F.floor(F.col("key") / block))
    heads = keyed.groupBy("block").agg(F.min("key").alias("head"))
    # One row per block of ids, without texts.
    order = Window.orderBy("block")
    to_guest = heads.select(
        F.coalesce(
            F.lag("block").over(order),
            F.last("block").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
        ).alias("host"),
        "head",
    )
    guests = keyed.join(to_guest, F.col("key") == F.col("head")).dropDuplicates(["key"])
    rows = keyed.withColumn("guest", F.lit(False)).unionByName(
        guests.select("doc_id", "text", "key", F.col("host").alias("block"), F.lit(True).alias("guest"))
    )
    rows = rows.withColumn("print", fingerprint(F.col("text")))
    inside = Window.partitionBy("block").orderBy("guest", "key", F.xxhash64("text"))
    return (
        rows.withColumn("next_text", F.lead("text").over(inside))
        .withColumn("next_print", F.lead("print").over(inside))
        .where(~F.col("guest"))
        .select("doc_id", "text", "print", "next_text", "next_print")
    )
