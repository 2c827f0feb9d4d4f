"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """All times in the landed data are UTC; pin the session zone to match."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job-written tables.

    It is read from ``spark.checkpoint.dir``.  Only when the session names no
    such folder and runs on this machine alone, as in tests, is a fresh local
    folder made and registered, so later calls in the same session reuse it.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        try:
            base = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext (Spark Connect) only have the setting
            base = None
    if not base:
        master = spark.conf.get("spark.master", "local")
        if not master.split("[")[0] == "local":
            raise ValueError(f"{CHECKPOINT_CONF} must name a folder that all machines of {master} share")
        base = tempfile.mkdtemp(prefix="resalegap-")
        spark.conf.set(CHECKPOINT_CONF, base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
