"""Session settings the jobs are designed for, and where they keep durable state.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns a sort-merge join into a broadcast join only after the
shuffle has measured the small side (a checked size, with the sort-merge join
as the fallback), and splits skewed join partitions. Nothing is broadcast on
a guess.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Stream state (ids seen, distinct keys per window) is kept without a
    # watermark, so it lives in RocksDB rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "roadstar",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for local runs; clusters bring their own)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf.update({
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    })
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def durable_dir(spark: SparkSession, name: str) -> str:
    """A folder for durable job state (stream checkpoints, lineage cuts) named `name`.

    It lives under the cluster's `spark.checkpoint.dir` when that is set, so it
    is on shared storage; otherwise under the catalog's warehouse folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    return base.rstrip("/") + "/" + name


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set under the warehouse only when none is configured."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir()
