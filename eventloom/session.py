"""Session helpers: a configured local session for tests and tools, and shared folders.

Library functions never read the clock or machine-local folders.  Tables a job
writes go under a workspace folder taken from the session; lineage checkpoints go
to the folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.eventloom.workspace"
# Also read under its short name.
WORKSPACE_CONF_SHORT = "eventloom.workspace"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the library is tuned for (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .appName("eventloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """Shared folder for the tables jobs write: ``spark.eventloom.workspace`` or the warehouse."""
    base = (spark.conf.get(WORKSPACE_CONF, None) or spark.conf.get(WORKSPACE_CONF_SHORT, None)
            or spark.conf.get("spark.sql.warehouse.dir"))
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name``; nothing else writes there."""
    return f"{workspace(spark)}/eventloom/{name}/run-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, setting one under the workspace if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or f"{workspace(spark)}/eventloom/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def path_is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` names a single file rather than a folder of files."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
