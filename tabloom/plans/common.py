"""Helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_frame, stable_path

log = logging.getLogger("tabloom")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's reliable checkpoint folder."""
    return checkpoint_frame(df)


def fingerprint(df: DataFrame) -> str:
    """Row count and sum of row hashes: other rows give another text, their order does not."""
    digest = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return "{}-{}".format(*df.agg(F.count(F.lit(1)), digest).first())


def progress_path(spark: SparkSession, data_dir: str, name: str, job: str) -> str:
    """The folder in which ``job`` keeps its progress and output for a table, across sessions.

    It belongs to the table's folder and oldest file: files added later go on from there,
    while a table written anew starts afresh.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option(
        "pathGlobFilter", "*.parquet").load(f"{data_dir}/{name}.parquet")
    oldest = files.agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0]
    return stable_path(spark, f"{job}-{hashlib.sha256(repr((data_dir, oldest)).encode()).hexdigest()[:16]}")


def report(name: str, df: DataFrame, max_rows: int = 50) -> list:
    """Log a small result (bounded by ``max_rows``) and return its rows."""
    rows = df.limit(max_rows).collect()
    log.info("%s: %s", name, [r.asDict() for r in rows])
    return rows


BROADCAST_MAX_ROWS = 100_000  # rows of a few short columns: some 10 MB


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                       n_rows: int | None = None) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the choice to
    the planner (a shuffle join, with AQE able to switch or split skewed partitions)."""
    n = df.count() if n_rows is None else n_rows
    return F.broadcast(df) if n <= max_rows else df
