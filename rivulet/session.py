"""Session-level helpers: where jobs may write intermediate and output data."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written intermediates.

    It is the session's ``spark.checkpoint.dir``; when that is unset the
    warehouse folder, which a cluster also keeps on shared storage, is used.
    Machine-local temporary folders are never chosen.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getCheckpointDir()
    if not conf:
        conf = spark.conf.get("spark.sql.warehouse.dir")
    return conf.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/rivulet-{purpose}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over all cores when its scan yields fewer splits than
    cores (a few large files); CPU-heavy row work such as tokenizing then uses
    every core.  Inputs that already have enough splits are left as they are."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


# Settings the jobs are designed to run with on a cluster.  Adaptive execution
# re-plans joins and aggregates from measured sizes, merges small shuffle
# partitions and splits skewed ones; streaming state lives in RocksDB (on disk,
# not in executor heap) with changelog checkpoints; scans cut files into
# 128 MiB splits.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_cluster_conf(spark: SparkSession) -> None:
    """Set :data:`CLUSTER_CONF` values the session does not set already."""
    for key, value in CLUSTER_CONF.items():
        if spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)
