"""Session helpers: settings the jobs rely on and shared storage locations."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wattcast", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse location, shared storage on a cluster."""
    path = spark.conf.get("spark.sql.warehouse.dir")
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and streaming progress.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise a
    folder under the warehouse, which is registered as the checkpoint folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        path = os.path.join(warehouse_dir(spark), "_checkpoints")
        spark.sparkContext.setCheckpointDir(path)
    return path


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def fit_partitions(spark: SparkSession, factor: int = 4) -> int:
    """Partitions for CPU-heavy per-series work: a few tasks per core."""
    return max(1, spark.sparkContext.defaultParallelism * factor)
