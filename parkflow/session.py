"""Session settings and the shared work folder.

Jobs that write (lake documents, CSV, versioned tables, checkpoints) write
below one shared folder. On a cluster that folder is the one named by
``spark.checkpoint.dir`` (or ``parkflow.workspace``), which every executor
can reach, or the caller's checkpoint directory. A fresh local folder is used
only in local mode, where driver and executors are one process; a cluster
session without a shared folder is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORKSPACE_CONF = "parkflow.workspace"


# Time arithmetic is defined on UTC instants; of a key repeated in a JSON object the last value counts.
RESULT_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.sql.variant.allowDuplicateKeys": "true"}


def prepare_session(spark: SparkSession) -> None:
    """Make the settings that results depend on."""
    for key, value in RESULT_SETTINGS.items():
        spark.conf.set(key, value)


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root
    context = spark.sparkContext
    shared = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if shared:
        root = shared.rstrip("/") + "/parkflow"
    elif context.master.startswith("local") and not context.master.startswith("local-cluster"):
        root = tempfile.mkdtemp(prefix="parkflow-")
    else:
        raise ValueError(f"set spark.checkpoint.dir or {WORKSPACE_CONF} to a folder that all executors share")
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(workspace(spark).rstrip("/") + "/_checkpoints")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the workspace."""
    return f"{workspace(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex[:12]}"


def build_session(app_name: str = "parkflow", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime sizes, and splits skewed join partitions (one facility may hold
    a large share of all readings).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        **RESULT_SETTINGS,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
