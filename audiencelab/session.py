"""Session settings the jobs rely on, and where they keep their tables.

The jobs read two locations from the Spark session:

* ``spark.checkpoint.dir``: the cluster's shared folder for reliable
  checkpoints.  When it is unset (a local run), a ``_checkpoints`` folder
  under the table root is used instead.
* ``spark.audiencelab.tables.dir``: where build jobs write their tables.
  When unset, ``<spark.sql.warehouse.dir>/audiencelab`` is used, the same
  shared location Spark gives managed tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES_DIR_CONF = "spark.audiencelab.tables.dir"


def table_root(spark: SparkSession) -> str:
    """Folder under which build jobs write one sub-folder per table."""
    root = spark.conf.get(TABLES_DIR_CONF, None)
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/audiencelab"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting it only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    target = configured or table_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Path of a new folder under the checkpoint folder, deleted when the application ends."""
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/{label}-{uuid.uuid4().hex}"
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    system.mkdirs(folder)
    system.deleteOnExit(folder)
    return path


def materialize(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write ``df`` once to a new folder under the checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    only once (an unpersisted checkpoint computes it twice).  If an executor
    is lost later, the rows are re-read from shared storage, not recomputed.
    The folder is deleted when the application ends.  ``rows_per_file`` limits
    the rows of a file (0: no limit).
    """
    path = scratch_folder(df.sparkSession, label)
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.parquet(path)


def build_session(
    master: str = "local[*]", app: str = "audiencelab", conf: dict[str, str] | None = None
) -> SparkSession:
    """A session with the settings the jobs assume (UTC, ANSI, AQE)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
