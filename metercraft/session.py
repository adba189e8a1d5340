"""Session settings the billing jobs rely on.

Billing labels, months and windows are defined in UTC, so every job pins the
session time zone to UTC before it builds a plan. Jobs that write tables or
streaming checkpoints keep them below the shared checkpoint folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


# Settings for running the jobs on a cluster at full scale: adaptive execution
# (partition coalescing and skew splitting), a shuffle partition count sized for
# large inputs that AQE coalesces down, and the RocksDB state store with
# changelog checkpointing for the streaming state (deduplication, ledger).
CLUSTER_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def with_cluster_settings(builder: SparkSession.Builder) -> SparkSession.Builder:
    """Apply ``CLUSTER_SETTINGS`` to a session builder (state store settings must precede the first query)."""
    for key, value in CLUSTER_SETTINGS.items():
        builder = builder.config(key, value)
    return builder


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, the zone all billing rules use."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session. Only a local session without one gets a
    fresh private folder, so tests and single-machine runs work; a cluster
    session without a shared folder is an error rather than a silent write to
    one machine's disk.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running billing jobs")
    folder = tempfile.mkdtemp(prefix="metercraft-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A folder of its own below the shared checkpoint folder, for one run of a job."""
    root = checkpoint_root(spark)
    return root.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex[:12]}"
