"""Session helpers: building a session for the jobs and finding shared scratch space."""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC dates, adaptive execution (runtime partition
# coalescing, skew-join splitting, broadcast conversion) and no web UI.
JOB_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "marketframe", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONFIG, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Streaming checkpoints, lineage cuts and staged tables live under it, so
    they survive the loss of an executor. When the session sets none, a
    ``_checkpoints`` folder under the warehouse directory is used and recorded
    on the session. On a cluster that directory must be shared storage: one on
    the machine's own disk raises an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        check_shared(root, sc.master)
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def check_shared(path: str, master: str) -> None:
    """Raise an error if ``path`` lies on a machine's own disk while the work runs on several machines."""
    on_disk = path.startswith(("file:", "/"))
    if on_disk and not re.fullmatch(r"local(\[.*\])?", master):
        raise ValueError(f"{path} is not shared between machines; set spark.checkpoint.dir to a shared folder")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and continue from the written copy.

    Used where a small intermediate (one row per company-year or ticker-year)
    feeds both sides of a self-join: without it Spark would scan and resolve
    the whole feed once per side. The copy is reliable, so losing an executor
    does not force recomputing the feed.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
