"""Session construction and shared-folder helpers."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Session settings every job relies on: UTC wall clock, adaptive execution
#: (runtime coalescing and skew-join splitting) and the RocksDB state store,
#: which keeps streaming state off the JVM heap.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.sql.optimizer.enableJsonExpressionOptimization": "false",
}


def build_session(master: str | None = None, app_name: str = "campuspulse",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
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
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_DIRS: dict[int, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach, or else the folder that the caller has set on the
    context.  A local session without either gets a private folder; a cluster
    without either is an error, as its executors share no local folder.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        key = id(sc._jsc)
        if key not in _LOCAL_DIRS:
            _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="campuspulse-")
        path = _LOCAL_DIRS[key]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
