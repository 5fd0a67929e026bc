"""Session settings and shared storage locations.

The caller owns the SparkSession.  Jobs only pin what their results depend on
(UTC session time zone, dynamic partition overwrite) and find scratch storage
under the cluster's shared checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def builder(master: str | None = None, app_name: str = "chartlake") -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and its
    skew-join handling splits hot snapshot keys; the UI stays off.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings results depend on: times are UTC, and a JSON object may repeat a key."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def allow_unbounded_recursion(spark: SparkSession) -> None:
    """Let recursive CTEs run to the end of the data.

    Walks that follow the data (page-token chains, nested objects) must not be
    cut short; Spark's default safety limits on recursive CTEs (100 levels,
    one million rows) would stop them with an error on large inputs.  The
    limits are read when a query runs, so they are set on the session.
    """
    spark.conf.set("spark.sql.cteRecursionLevelLimit", "-1")
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory the cluster names in ``spark.checkpoint.dir``.

    On a local master with no directory configured (tests, a laptop) a fresh
    temporary one is set; on a cluster an unset directory is an error, because
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running chartlake jobs")
    local = tempfile.mkdtemp(prefix="chartlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def scratch_root(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run's stored zones, under the checkpoint directory."""
    return os.path.join(checkpoint_dir(spark), "chartlake", f"{purpose}-{uuid.uuid4().hex[:12]}")
