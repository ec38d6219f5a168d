"""Session settings and shared storage locations used by the jobs.

Every job runs with the session time zone pinned to UTC, because all dates,
hours and months in the warehouse are UTC calendar values.  Intermediate
results that must outlive one Spark action (staging copies of merged tables,
stream checkpoints, landed snapshots) go under the cluster's shared
checkpoint folder, read from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "riverbank", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; dates and hours are UTC values."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staging copies.

    Uses ``spark.checkpoint.dir`` when the cluster names one.  Where it is
    unset (a laptop or a test session) a folder under the session's
    warehouse is used and registered as the checkpoint folder.
    """
    base = spark.conf.get(CHECKPOINT_DIR_KEY, None) or ""
    context = _context(spark)
    if not base and context is not None:
        base = context.getConf().get(CHECKPOINT_DIR_KEY, "") or context.getCheckpointDir() or ""
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        if context is not None:
            context.setCheckpointDir(base)
    return base.rstrip("/")


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None (a remote session has
    no direct context)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def fresh_namespace(spark: SparkSession, label: str) -> str:
    """Create a catalog namespace that belongs to one run of a job.

    Its tables live in a run folder under the shared folder, so runs never
    collide with tables left by other sessions.
    """
    name = f"{label}_{uuid.uuid4().hex[:10]}"
    location = run_dir(spark, label)
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name} LOCATION '{location}'")
    return name
