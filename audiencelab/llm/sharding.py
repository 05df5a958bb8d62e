"""Deal documents into shards that all hold the same mixture of sources.

Rows are shuffled within their source by a seeded hash and ranked.  A row's
rank divided by the size of its source says how far into the source it lies;
sorted by that fraction, the sources interleave in proportion, and any
contiguous cut of the order holds the mixture of the whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a ranking. Ranks are counted part by part, so no source needs one task.
PARTS = 4096


def interleave(docs: DataFrame, *, shards: int = 16, seed: int = 17) -> DataFrame:
    """Add shard (from 0) and slot (the place in it, gapless from 0) to ``docs``.

    Shards differ by one row at most.  Every source, a null one included, is
    spread evenly over them.  The result depends on doc_id, source, seed and
    the set of rows, not on their order or partitions; a null doc_id is a value
    like any other, and of rows alike in id and source any may come first.
    Earlier columns named shard or slot are replaced; an empty table stays empty.
    """
    kept = docs.drop("shard", "slot")
    order = F.xxhash64(F.lit(seed), "doc_id", "source")
    rows = kept.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("stratum"),
        order.alias("order"),
        F.shiftrightunsigned(order, 64 - PARTS.bit_length() + 1).alias("part"),
    )

    # Row numbers within a source: a hash splits even the largest one into equal parts.
    sizes = rows.groupBy("stratum", "part").agg(F.count("*").alias("n"))
    by_part = Window.partitionBy("stratum").orderBy("part")
    sizes = sizes.select(
        "stratum",
        "part",
        F.coalesce(F.sum("n").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("skip"),
        F.sum("n").over(Window.partitionBy("stratum")).alias("total"),
    )
    inside = Window.partitionBy("stratum", "part").orderBy("order")
    ranked = rows.join(sizes, ["stratum", "part"]).select(
        "row",
        "stratum",
        "order",
        ((F.col("skip") + F.row_number().over(inside) - 0.5) / F.col("total")).alias("fraction"),
    )

    # Places in the whole order, again part by part: fractions are spread evenly.
    ranked = ranked.withColumn("part", F.floor(F.col("fraction") * PARTS))
    sizes = ranked.groupBy("part").agg(F.count("*").alias("n"))
    # At most PARTS + 1 rows.
    sizes = sizes.select(
        "part",
        F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("skip"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    inside = Window.partitionBy("part").orderBy("fraction", "stratum", "order")
    placed = ranked.join(F.broadcast(sizes), "part").select(
        "row", "total", (F.col("skip") + F.row_number().over(inside) - 1).alias("place")
    )
    shard = F.expr(f"place * {shards} div total")
    return placed.withColumn("shard", shard).select(
        "row.*",
        F.col("shard").cast("int"),
        (F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"),
    )


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write one folder per shard with its rows in slot order over one or more files."""
    dealt.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
