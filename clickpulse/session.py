"""Session defaults and the shared working folder.

Jobs that must survive the loss of executors write intermediate results and
streaming checkpoints under the cluster's shared checkpoint folder, which Spark
takes from ``spark.checkpoint.dir``.  The folder is read from the session; a
private one is created only for local sessions where none is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every clickpulse session should carry: UTC so that windows are
#: epoch aligned, adaptive execution for runtime re-planning (skewed joins,
#: partition coalescing, size-checked broadcast), Arrow for the Python paths.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


#: Settings for large clusters, to pass as ``extra`` to :func:`build_session`:
#: big scan splits, adaptive partition sizing and skew splitting, and the
#: RocksDB state store for streams with many keys (word counts, histograms).
CLUSTER_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "clickpulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`SESSION_DEFAULTS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    require_utc(spark)
    return spark


def require_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Wire timestamps are UTC wall-clock text and windows are epoch aligned;
    expressions take the session time zone when a plan is built, so this
    must hold before any clickpulse plan is constructed.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this application.

    Spark creates it from ``spark.checkpoint.dir`` (or ``setCheckpointDir``).
    A local session without one gets a private folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; clickpulse needs a shared "
                               "folder for checkpoints and intermediate tables")
        configured = tempfile.mkdtemp(prefix="clickpulse-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str, fresh: bool = True) -> str:
    """A folder below the shared checkpoint folder for one job run.

    With ``fresh`` a unique last component is appended, so that two runs never
    share a checkpoint or an output folder by accident.
    """
    path = "/".join([checkpoint_root(spark).rstrip("/"), "clickpulse", *parts])
    if fresh:
        path = f"{path}/{uuid.uuid4().hex}"
    return path


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python file APIs can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path
