"""Spark session and shared-storage helpers.

Intermediate tables and checkpoints live under the folder the cluster names
in ``spark.checkpoint.dir``.  Only when that setting is absent (local runs,
tests) does the library pick a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "harborcast") -> SparkSession:
    """A local session for development and tests (UI off, UTC, AQE on)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", os.environ.get("HARBORCAST_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing a local one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="harborcast-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_root(spark: SparkSession) -> str:
    """The folder for written stages: the configured ``spark.checkpoint.dir`` itself when set.

    Spark adds a per-application subfolder to the RDD checkpoint folder;
    written stages go to the configured folder instead so that a restarted
    application finds (and resumes from) the complete ones.
    """
    ckpt = ensure_checkpoint_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or ckpt).rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared work folder."""
    return "/".join([work_root(spark), "harborcast", *parts])


def code_fingerprint() -> str:
    """Hash of this package's source files: stored stages are only reused by the same code."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode())
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


def fresh_path(spark: SparkSession, name: str) -> str:
    """A never-used path under the shared checkpoint folder."""
    return work_path(spark, "tmp", f"{name}-{uuid.uuid4().hex[:12]}")
