"""Dense 0-based positions over large tables without a single-partition window.

A global ``row_number()`` with no ``PARTITION BY`` sends every row to one task.  Here
the ordering value is split into buckets (high bits of a uniform hash, or ranges of a
key), rows are numbered inside each bucket in parallel, and each bucket's start offset
comes from a small table of bucket counts that is joined back by broadcast.  The count
table has at most ``groups x 2**bits`` rows, so its size is bounded by construction.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.hashing import HASH_BITS, seeded_hash
from ..session import checkpoint_frame

ROWS_PER_BUCKET = 1 << 20
MAX_BUCKET_BITS = 16


def bucket_bits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Bits of hash used for buckets so that a bucket holds about ``rows_per_bucket`` rows."""
    if n_rows <= rows_per_bucket:
        return 0
    return min(MAX_BUCKET_BITS, math.ceil(math.log2(n_rows / rows_per_bucket)))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def ranked_by_buckets(df: DataFrame, bucket: Column, order: Sequence[Column],
                      by: Sequence[str] = (), rank_col: str = "_rank") -> DataFrame:
    """Add ``rank_col``: the 0-based position within ``by`` groups in ``order``.

    ``bucket`` must be non-decreasing in ``order`` (so buckets are contiguous runs).
    """
    by = list(by)
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_o_{c}") for c in by], F.col("_bucket").alias("_o_bucket"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = tagged["_bucket"] == offsets["_o_bucket"]
    for c in by:
        cond = cond & tagged[c].eqNullSafe(offsets[f"_o_{c}"])
    joined = tagged.join(F.broadcast(offsets), cond, "inner")
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order)
    out = joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner) - 1)
    return out.drop("_bucket", "_o_bucket", "_offset", *[f"_o_{c}" for c in by])


def hash_rank(df: DataFrame, key: str, parts: Sequence[object], by: Sequence[str] = (),
              rank_col: str = "_rank", n_rows: int | None = None,
              hash_col: str = "_h") -> DataFrame:
    """Position of each row within ``by`` in the order of ``seeded_hash(key, *parts)``.

    Ties in the hash (practically never) are broken by ``key``.  The result depends only
    on the key values and the seed, never on partitioning or input order.
    """
    if n_rows is None:
        n_rows = df.count()
    bits = bucket_bits(n_rows)
    hashed = df.withColumn(hash_col, seeded_hash(key, *parts))
    bucket = F.shiftright(F.col(hash_col), HASH_BITS - bits) if bits else F.lit(0)
    return ranked_by_buckets(hashed, bucket, [F.col(hash_col), F.col(key)], by, rank_col)


def key_rank(df: DataFrame, order_cols: Sequence[str], rank_col: str = "_rank",
             by: Sequence[str] = (), n_rows: int | None = None,
             rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Position of each row within ``by`` ordered by ``order_cols`` (ascending, unique).

    Buckets are the partitions of a range partitioning by the leading order column.  They
    are written to the checkpoint folder, so that counting and numbering see the same ones.
    """
    if n_rows is None:
        n_rows = df.count()
    n_buckets = 1 << bucket_bits(n_rows, rows_per_bucket)
    bucket = F.lit(0)
    if n_buckets > 1:
        df = checkpoint_frame(df.repartitionByRange(n_buckets, order_cols[0]).withColumn(
            "_range", F.spark_partition_id()))
        bucket = F.col("_range")
    ranked = ranked_by_buckets(df, bucket, [F.col(c) for c in order_cols], by, rank_col)
    return ranked.drop("_range")
