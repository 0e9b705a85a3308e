"""Spark session settings and shared scratch locations.

Jobs cut long lineages and keep streaming state under the folder the cluster
names in ``spark.checkpoint.dir``; that folder must be on shared storage.
``local_session`` is for development and tests only and sets a private
checkpoint folder when none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock, adaptive execution with skew
# splitting, and Arrow for the few pandas-backed steps.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "arledger") -> SparkSession:
    """A local-mode session with the package defaults, for development."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arledger-ckpt-"))
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder configured for this session.

    When none is configured, a local-mode session (everything runs on one
    machine) gets a private folder; a cluster session must name shared storage
    in ``spark.checkpoint.dir``.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root is not None:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if root is None and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="arledger-ckpt-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint root.

    The folder is not created; writers create it.  Each call returns a path
    that no earlier run used, so a job never reads leftovers of another run.
    """
    root = checkpoint_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")
