"""Saving and loading networks and training checkpoints through Spark writers.

Everything goes through DataFrame writes, so a model folder can live on any file system
Spark can reach.  Each save goes to a new version folder below the model folder, and a
version counts as complete only when its ``_complete`` marker table exists; the marker
is written last, so a save interrupted midway reads as absent and is never written over.
"""

from __future__ import annotations

import json
import time
import uuid

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHUNK_FLOATS = 1 << 18


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def delete_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process wrote itself (callers must guarantee that)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(conf).delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return sorted(s.getPath().getName() for s in p.getFileSystem(conf).listStatus(p)
                  if s.isDirectory())


def write_arrays(spark: SparkSession, path: str, arrays: dict[str, np.ndarray]) -> None:
    rows = []
    for name, arr in arrays.items():
        flat = np.ascontiguousarray(arr, dtype=np.float32).reshape(-1)
        for c, start in enumerate(range(0, max(len(flat), 1), CHUNK_FLOATS)):
            rows.append((name, c, flat[start:start + CHUNK_FLOATS].tobytes()))
    df = spark.createDataFrame(rows, "name string, chunk int, blob binary")
    df.repartition(max(1, len(rows) // 8)).write.mode("overwrite").parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    rows = spark.read.parquet(path).orderBy("name", "chunk").collect()
    out: dict[str, list[bytes]] = {}
    for r in rows:
        out.setdefault(r["name"], []).append(r["blob"])
    return {k: np.frombuffer(b"".join(v), dtype=np.float32).copy() for k, v in out.items()}


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "payload string").coalesce(1).write.mode(
        "overwrite").parquet(path)


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.parquet(path).first()["payload"])


def mark_complete(spark: SparkSession, path: str) -> None:
    spark.range(1).select(F.lit(True).alias("complete")).coalesce(1).write.mode(
        "overwrite").parquet(f"{path}/_complete")


def is_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_complete/_SUCCESS")


def new_version(path: str, prefix: str = "v") -> str:
    """A fresh, sortable version folder below ``path``."""
    return f"{path}/{prefix}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_complete(spark: SparkSession, path: str, prefix: str = "v") -> str | None:
    """The newest complete version folder below ``path``, if any."""
    for name in reversed(list_dirs(spark, path)):
        if name.startswith(prefix) and is_complete(spark, f"{path}/{name}"):
            return f"{path}/{name}"
    return None
