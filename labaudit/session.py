"""Spark session settings and the shared storage locations the jobs write to.

Stored tables (the milestone table, the inference ledger, the audit and accuracy
facts, the raw snapshot log, stream checkpoints) live under a folder that every
executor can reach. On a cluster that is the folder named by
``spark.checkpoint.dir``; this module reads it from the running session and only
picks a local folder itself when the setting is absent, as in unit tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock (times are zone-less business
# times), adaptive execution for runtime join selection, partition coalescing
# and skew splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "labaudit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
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
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for stored tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or a checkpoint folder set on the
    context). When neither is set, a local session gets a new local folder,
    registered as its checkpoint folder; on a cluster that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="labaudit-")
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name below the shared folder for one run of one job.

    Nothing is created here: Spark's writers and stream checkpoints create
    the folders on whatever file system the shared folder is on.
    """
    return f"{shared_dir(spark)}/labaudit-runs/{label}-{uuid.uuid4().hex[:12]}"
