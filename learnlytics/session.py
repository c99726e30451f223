"""Spark session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock, adaptive execution with skew handling
# and partition coalescing, and Arrow for the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "learnlytics",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder of the session.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that one is
    used as it is.  Only a local session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="learnlytics-ckpt-"))
    return sc.getCheckpointDir()


def _has_named_warehouse(spark: SparkSession) -> bool:
    """Whether ``spark.sql.warehouse.dir`` is another folder than the one Spark takes when nothing is set."""
    default = spark.sparkContext._jvm.java.io.File("spark-warehouse").getCanonicalPath()
    path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return path not in (default, f"file:{default}", f"file://{default}")


def output_root(spark: SparkSession) -> str:
    """Folder under which the jobs write their tables.

    ``learnlytics.output.dir`` wins when set; otherwise the session's table
    warehouse (``spark.sql.warehouse.dir``), which a cluster points at shared storage.
    Without either, a cluster's tables go below its checkpoint folder: Spark's default
    warehouse is a folder of one machine, and the checkpoint folder is always shared.
    """
    root = spark.conf.get("learnlytics.output.dir", None)
    if root:
        return root.rstrip("/")
    one_process = spark.sparkContext.master.partition("[")[0] == "local"
    if one_process or _has_named_warehouse(spark):
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    shared = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return f"{shared.rstrip('/')}/tables"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, for a job that builds its tables from scratch."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_subdir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder (for streaming state)."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
