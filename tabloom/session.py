"""Session helpers: building a local session and locating the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tabloom", extra: dict | None = None,
                  driver_memory: str = "8g") -> SparkSession:
    """A session with the settings the jobs expect: AQE on, UTC clock, no web UI.

    Network states of the price model (tens of MB) pass through the driver once per
    epoch, so the local driver gets more than the 1 GB default heap.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is set."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    spark.conf.set("spark.checkpoint.dir", fallback)
    return fallback


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one job's tables."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
    base = base.rstrip("/")
    return f"{base}/tabloom-work/{name}-{uuid.uuid4().hex[:12]}"


def stable_path(spark: SparkSession, name: str) -> str:
    """A fixed folder below the shared checkpoint folder, reused across runs."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set")
    return os.path.join(base.rstrip("/"), "tabloom-state", name)


def published_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """The folder of the files that a job publishes for ``data_dir``; a rerun overwrites them."""
    return stable_path(spark, f"{name}-{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the reliable folder named by the session's
    ``spark.checkpoint.dir`` (never a machine-local folder of this process)."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; a shared folder is needed")
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)
