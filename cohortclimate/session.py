"""Session settings and shared storage locations.

Jobs that write files put them under one shared root: the Spark setting
``spark.cohortclimate.workDir`` when present, otherwise the folder named by
``spark.checkpoint.dir``. On a cluster both must name shared storage that
every executor reaches, never a machine-local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_KEY = "spark.cohortclimate.workDir"
CHECKPOINT_KEY = "spark.checkpoint.dir"

# Settings tuned for the workload: adaptive execution re-plans joins and
# coalesces shuffle partitions at runtime, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "cohortclimate",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs, read from the session settings.

    Without either setting, a session with a ``local`` master (one machine,
    no cluster) gets a fresh folder of its own, recorded as its checkpoint
    folder; any other master must name shared storage.
    """
    root = spark.conf.get(WORK_DIR_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {WORK_DIR_KEY} or {CHECKPOINT_KEY} to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="cohortclimate-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder path under the work root for one run of ``job``."""
    return f"{work_root(spark)}/cohortclimate/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext at the configured checkpoint folder if needed."""
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return
    sc.setCheckpointDir(f"{work_root(spark)}/cohortclimate/_checkpoints")
