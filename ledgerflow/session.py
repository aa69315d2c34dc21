"""Spark session settings and the shared output folder.

Jobs that write tables (canonical lines, daily series, models, quarantine) put
them under the folder the cluster names in ``spark.checkpoint.dir``: a shared
location every executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC, UI off).

    ``conf`` adds or overrides settings, e.g. ``spark.driver.memory`` for a
    local-mode run where the driver JVM also runs every task.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         # Jobs build plans with many column expressions; recording the Python
         # call site of each one (only used in error messages) costs several JVM
         # round trips per expression.
         .config("spark.python.sql.dataFrameDebugging.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        b = b.config(key, value)
    return b.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``spark.checkpoint.dir`` when the cluster names one, else the context's
    checkpoint folder. Only a local-mode session with neither gets a fresh
    scratch folder of its own; on a cluster that is an error, since a
    machine-local folder is not visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_SETTING} to a shared folder for the job outputs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerflow-"))
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of a job under the shared folder."""
    return os.path.join(shared_dir(spark), "ledgerflow", job, uuid.uuid4().hex)
