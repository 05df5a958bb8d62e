"""Writers: tables of a build run in Parquet, and CSV export for dashboard tools."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_run(root: str) -> str:
    """A folder of its own for the tables of one build.

    Builds never write where another reads, so they may overlap, and a build
    that stops leaves the tables of earlier ones as they are.
    """
    return f"{root.rstrip('/')}/runs/{time.time_ns()}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, root: str, run: str) -> None:
    """Make the tables of a complete run the current ones of ``root``.

    Each run is recorded in a folder of its own: writers that append to one
    folder at the same time delete each other's unfinished files.
    """
    names = spark.createDataFrame([(time.time_ns(), run)], "published_at long, run string")
    names.coalesce(1).write.parquet(f"{root.rstrip('/')}/published_runs/entry={uuid.uuid4().hex}")


def current_run(spark: SparkSession, root: str) -> str:
    """Folder of the tables published last."""
    return spark.read.parquet(f"{root.rstrip('/')}/published_runs").agg(F.max_by("run", "published_at")).first()[0]


def _children(spark: SparkSession, folder: str) -> list[str]:
    """Names of what a folder holds; none if there is no such folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(f.getPath().getName() for f in system.listStatus(path)) if system.exists(path) else []


def is_finished(spark: SparkSession, run: str, name: str) -> bool:
    """Whether table ``name`` of a run is complete: Spark marks it after the last file."""
    return "_SUCCESS" in _children(spark, table_location(run, name))


def finished_tables(spark: SparkSession, run: str) -> list[str]:
    return [name for name in _children(spark, run) if is_finished(spark, run, name)]


def stopped_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of runs that were never published, newest first: they stopped, or are still at work."""
    root = root.rstrip("/")
    runs = {f"{root}/runs/{name}" for name in _children(spark, f"{root}/runs")}
    if _children(spark, f"{root}/published_runs"):
        runs -= {row.run for row in spark.read.parquet(f"{root}/published_runs").select("run").collect()}
    return sorted(runs, reverse=True)


def write_table(df: DataFrame, run: str, name: str, rows_per_file: int = 0) -> str:
    """Write ``df`` as table ``name`` of a run, in files of at most ``rows_per_file`` rows (0: no limit); returns its location."""
    path = table_location(run, name)
    df.write.mode("overwrite").option("compression", "zstd").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return path


def read_written(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def export_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as one folder of CSV text; returns the number of data rows.

    Header row of the column names, NULL as an empty field, booleans as
    ``true``/``false``, ISO dates and timestamps, and fields holding commas,
    quotes or line breaks quoted with doubled inner quotes.  An empty table
    gives empty output without a header.  Each task writes its own part file,
    and every part file starts with the header row.
    """
    rows = df.count()
    (
        df.write.mode("overwrite")
        .option("header", rows > 0)
        .option("nullValue", "")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )
    return rows
