"""Where jobs keep their checkpoints and intermediate tables.

Streaming checkpoints and the tables that a job writes and reads back must live in
storage that every executor sees.  The cluster names that place in
``spark.checkpoint.dir``; jobs read it from the session and take a fresh folder under
it for every run.  Only a local-mode session without that setting (as in tests)
gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"

# Session settings these jobs are designed for on a large cluster.  Adaptive execution
# sizes shuffle partitions from measured data, splits skewed ones and broadcasts a
# join side only when its measured size is under the threshold; partitioned writes are
# rebalanced to the advisory size.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_cluster_conf(spark: SparkSession, overwrite: bool = False) -> None:
    """Set :data:`CLUSTER_CONF` on a session, keeping values it already has."""
    for key, value in CLUSTER_CONF.items():
        if overwrite or spark.conf.get(key, None) in (None, ""):
            spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError(
            f"{_CONF} is not set; on a cluster it must name storage shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="featureflow-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/featureflow/{label}-{uuid.uuid4().hex[:12]}"
