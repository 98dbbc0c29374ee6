"""Session settings and shared storage locations.

``build_session`` is for running the jobs from the command line or tests; on
a cluster the session comes from the platform and only the settings that are
still unset are filled in.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution for runtime re-planning and
# skew splitting, ANSI mode so that bad casts fail, and no web UI.
DEFAULT_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming state (the fact join keeps every order and item) lives on
    # local disk and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "starmart",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """A folder on storage that every executor can reach.

    The cluster names it in ``spark.checkpoint.dir``.  Only in local mode,
    where driver and executors share one machine, a fresh local temporary
    folder is used when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master
    if master.startswith("local"):
        return tempfile.mkdtemp(prefix="starmart-")
    raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a shared folder to write to."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return spark.sparkContext.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """A name that no earlier run has used."""
    return f"{prefix}{uuid.uuid4().hex[:12]}"
