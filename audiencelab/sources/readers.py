"""Readers for the raw inputs: clickstream shards and tab-separated text files.

All readers declare their schema and stay lazy: filters on the shard column
reach the Parquet scan (or prune ``event_date=...`` folders when the export is
stored partitioned by shard), and only the columns a job uses are read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audiencelab.sources import schemas

DEFAULT_START = "20201101"
DEFAULT_END = "20210131"
SPLITS = ("train", "dev")


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_event_shards(
    spark: SparkSession, path: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Raw clickstream rows whose ``yyyyMMdd`` shard lies in ``[start, end]``.

    The shard is the ``event_date`` text, not the timestamp: a late row keeps
    its shard.  Repeated rows are kept; rows with no shard are dropped.
    """
    events = spark.read.schema(schemas.WEB_EVENTS).parquet(path)
    return events.where(F.col("event_date").between(F.lit(start), F.lit(end)))


def web_events(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    return read_event_shards(spark, table_path(data_dir, "web_events"), start, end)


def read_text_lines(spark: SparkSession, root: str, file_name: str) -> DataFrame:
    """Lines of ``<root>/<split>/<file_name>`` for each split, tagged with the split.

    Returns ``split, line_no, line``.  One missing split is fine; if no split
    has the file, Spark's reader fails on the empty path list.
    """
    frames = []
    for split in SPLITS:
        path = f"{root.rstrip('/')}/{split}/{file_name}"
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        if not fs.exists(jvm_path):
            continue
        lines = spark.read.text(path, wholetext=False)
        frames.append(
            lines.select(
                F.lit(split).alias("split"),
                F.monotonically_increasing_id().alias("line_no"),
                F.col("value").alias("line"),
            )
        )
    if not frames:
        raise FileNotFoundError(f"no {file_name} under {root}/<split>/")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def split_fields(lines: DataFrame, fields: Sequence[str], kind: str) -> DataFrame:
    """Cut each non-empty line at every tab into ``fields``, all text.

    Quotes are ordinary characters, nothing is trimmed and no field is NULL:
    missing trailing fields become ``''``.  A line with more fields than
    ``fields`` fails the query.  ``split`` is kept as the first column.
    """
    parts = F.split(F.col("line"), "\t", -1)
    width = len(fields)
    too_wide = F.raise_error(
        F.concat(
            F.lit(f"{kind} line has more than {width} tab-separated fields: split "),
            F.col("split"),
            F.lit(" line "),
            F.col("line_no").cast("string"),
        )
    )
    # The check is a filter, so column pruning can never skip it.
    checked = lines.where(F.col("line") != "").where(
        F.when(F.size(parts) > width, too_wide).otherwise(F.lit(True))
    )
    return checked.select(
        "split",
        *[F.coalesce(F.get(parts, i), F.lit("")).alias(name) for i, name in enumerate(fields)],
    )


def behavior_rows(lines: DataFrame) -> DataFrame:
    return split_fields(lines, schemas.BEHAVIOR_FIELDS, "behaviour")


def news_rows(lines: DataFrame) -> DataFrame:
    return split_fields(lines, schemas.NEWS_FIELDS, "news")


def behavior_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_lines", schemas.TEXT_LINES)


def news_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_lines", schemas.TEXT_LINES)


def read_split_tsv(spark: SparkSession, data_dir: str, table: str = "behaviors") -> DataFrame:
    """Parsed all-text rows of the ``behaviors`` or ``news`` lines of both splits."""
    if table == "behaviors":
        return behavior_rows(behavior_lines(spark, data_dir))
    if table == "news":
        return news_rows(news_lines(spark, data_dir))
    raise ValueError(f"unknown table {table!r}; expected 'behaviors' or 'news'")
