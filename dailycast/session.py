"""Session settings and the shared storage root.

Every job works in UTC: census days are stored as midnight UTC and calendar
fields are read in UTC, so the session time zone is pinned before a plan is
built. Stored tables, checkpoints and saved models live under the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Census files hold some 40 rows a kilobyte; a task that groups them by day keeps all its keys in memory.
    "spark.sql.files.maxPartitionBytes": "16m",
}


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the runtime settings the jobs rely on and return the session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "dailycast", master: str | None = None) -> SparkSession:
    """A session with the defaults above; ``master`` is left to spark-submit when None."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    return use_utc(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set on the SparkContext at run time. Only a
    local-mode session (tests, a laptop) without either gets a new temporary
    folder of its own; on a cluster the setting is required, because every
    executor must reach the folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="dailycast-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/dailycast/{label}-{uuid.uuid4().hex[:12]}"
