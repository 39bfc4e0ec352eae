"""Spark session factory and the shared work folder.

Every job in the library takes a ``SparkSession`` from the caller; this module
only offers a convenient builder with the settings the jobs are tuned for
(adaptive execution with skew-join splitting, UTC session time, Arrow) and
resolves the shared folder where jobs stage intermediate tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Settings the jobs are designed for. ``spark.sql.shuffle.partitions`` is left
#: to the caller (cluster size); AQE coalesces small shuffles anyway.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every key seen; RocksDB holds that state on
    # local disk of each executor instead of the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "lens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs stage feature tables and write their outputs below it so that every
    executor can read them and lineage is cut at a durable copy.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:  # conf not set in this session
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and full folder, the same from every current directory."""
    if "://" not in path:
        path = os.path.abspath(path)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(place).toString()


def work_path(spark: SparkSession, job: str, data_dir: str, part: str = "") -> str:
    """Deterministic output folder for ``job`` run over ``data_dir``.

    Re-running a job overwrites the same folder, so outputs never pile up and a
    rerun replaces the previous result.
    """
    tag = hashlib.sha1(qualified(spark, data_dir).encode()).hexdigest()[:12]
    path = f"{checkpoint_root(spark)}/lens/{job}/{tag}"
    return f"{path}/{part}" if part else path
