"""Session settings the warehouse relies on, and where jobs may write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Trip times are wall-clock values read as UTC, and arrival hours are UTC.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # A task that reads trips also sorts them, which takes over ten times the bytes of their files.
    "spark.sql.files.maxPartitionBytes": "32m",
    # Most landed and stored files are small: by default a task would read eight of them at most.
    "spark.sql.files.openCostInBytes": "256k",
}


def use_warehouse_settings(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and keep adaptive execution on."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


# Shuffled trips take about five times the bytes of their files, and more when sorted.
BYTES_PER_PARTITION = 4 << 20
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def use_partitions_for(spark: SparkSession, size: int) -> None:
    """Have shuffles begin with enough partitions for ``size`` bytes of input, so that a
    task's share does not grow with it; adaptive execution joins small ones again."""
    now = int(spark.conf.get(FIRST_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if size // BYTES_PER_PARTITION > now:
        spark.conf.set(FIRST_PARTITIONS, str(size // BYTES_PER_PARTITION))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session. Only a local session without one gets a fresh
    temporary folder; a cluster must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
        )
    local = tempfile.mkdtemp(prefix="meterlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's tables."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
