"""Session helpers: the settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job expects.  Times are read and written as UTC, and the
# adaptive planner re-plans joins, coalesces small shuffles and splits skewed
# partitions at run time.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # post-shuffle partitions of about 128 MB: large enough to amortize tasks, small enough to sort in memory
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
}
# Shuffle files go as soon as their query has ended, rather than when memory is next collected.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Set when the session starts: checkpoint files a job wrote are removed once nothing refers to them.
STARTUP_CONF = {"spark.cleaner.referenceTracking.cleanCheckpoints": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply JOB_CONF to a running session (runtime-settable keys only)."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "wardwatch",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**JOB_CONF, **STARTUP_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for lineage cuts and saved models.

    This is ``spark.checkpoint.dir``, or the session's checkpoint folder.  Only a
    local session, whose tasks share one machine, may go without: it uses its table
    warehouse.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path


def cut_lineage(df):
    """Materialize ``df`` in the cluster's checkpoint folder and continue from the saved copy.

    Used where one intermediate result feeds several later passes, so it is
    computed once and a lost executor does not force recomputing its lineage.
    The shuffles behind it are not needed again, so their files go at once.
    The folder is ``spark.checkpoint.dir`` when set, else ``_checkpoints`` under
    the shared folder of ``shared_dir``.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None) or os.path.join(shared_dir(spark), "_checkpoints")
        sc.setCheckpointDir(folder)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        return df.select("*").checkpoint(eager=True)   # a new query, which takes the setting
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new sub-folder of the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")
