"""Spark session defaults and the shared work folder.

Jobs that must materialise data (written tables, checkpoints that cut long
lineage) put it under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``.  Nothing is written to a machine-local temp folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    "spark.ui.enabled": "false",
    # State of streaming jobs lives in RocksDB on local disk with changelog
    # checkpoints, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def cluster_conf(executor_cores_total: int, shuffle_partitions: int | None = None) -> dict[str, str]:
    """Settings for a large cluster reading tens of terabytes.

    * Scan tasks of 512 MB keep the task count of a 100 TB scan near 200k.
    * Shuffles start from many partitions (4 per core and 2000 at least, or
      ``shuffle_partitions``) that adaptive execution coalesces toward 256 MB
      each, so a large aggregate never runs with too few, oversized
      partitions, and a small one is merged back to a few tasks.
    * Joins broadcast a side only when its measured size is under 64 MB;
      anything larger stays a shuffle join, with skewed partitions split.
    """
    initial = shuffle_partitions or max(2000, 4 * int(executor_cores_total))
    return {
        "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    }


def build_session(master: str | None = None, app_name: str = "qualiscope", conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting is required.  A single-machine session
    (``local`` master) without it gets a fresh folder of its own, since there
    the local disk is the only storage every task shares.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="qualiscope-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's output under the shared work folder."""
    return os.path.join(checkpoint_root(spark), "qualiscope", name, uuid.uuid4().hex)
