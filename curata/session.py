"""Session settings every job relies on, and the shared storage root.

Raw times carry no zone and are read as UTC, so jobs pin the session zone.
Output tables, stream checkpoints and lineage cuts live under the shared folder
the cluster names in ``spark.checkpoint.dir``; a local session without that
setting gets a private scratch folder instead (a cluster session must set it).
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on (UTC, ANSI casts, AQE)."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the running context (``spark.checkpoint.dir``). Only a local-mode
    session without the setting gets a fresh scratch folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster session must name a shared folder"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="curata-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared root for one job run's tables."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
