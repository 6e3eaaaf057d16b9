"""Reproducible holdout splits, stratified splits, k-fold assignment and mini-batches.

Every assignment is a pure function of (seed, purpose, key): rows are ranked by a
seeded hash of their key (see :mod:`tabloom.operators.ranking`), and sizes are taken
from exact integer arithmetic on counts, so split sizes are exact and membership does
not change with partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ranking import hash_rank, key_rank


def _ceil_share(n: int, share: float) -> int:
    frac = Fraction(str(share))
    return math.ceil(frac * n)


def holdout_split(df: DataFrame, key: str, test_share: float = 0.2, seed: int = 42,
                  split_col: str = "split", names: tuple[str, str] = ("train", "test"),
                  n_rows: int | None = None, purpose: str = "holdout") -> DataFrame:
    """Shuffled split with exactly ``ceil(test_share * n)`` rows on the held-out side."""
    n = df.count() if n_rows is None else n_rows
    t = _ceil_share(n, test_share)
    ranked = hash_rank(df, key, (seed, purpose), rank_col="_rank", n_rows=n)
    return ranked.withColumn(
        split_col, F.when(F.col("_rank") < t, F.lit(names[1])).otherwise(F.lit(names[0]))
    ).drop("_rank", "_h")


def stratified_quotas(class_counts: dict, test_share: float = 0.2) -> dict:
    """Held-out rows per class: floors of ``t n_c / n``, then largest remainders.

    Ties in the remainder go to the smaller label.
    """
    n = sum(class_counts.values())
    if n == 0:
        return {}
    t = _ceil_share(n, test_share)
    quotas = {c: (t * nc) // n for c, nc in class_counts.items()}
    left = t - sum(quotas.values())
    order = sorted(class_counts, key=lambda c: (-((t * class_counts[c]) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, key: str, label: str, test_share: float = 0.2,
                     seed: int = 42, split_col: str = "split",
                     names: tuple[str, str] = ("train", "test"),
                     purpose: str = "stratified") -> tuple[DataFrame, dict, dict]:
    """Split with exact per-class held-out quotas.

    Returns ``(frame with split_col, class counts, quotas)``; the counts are one small
    aggregate (one row per class).
    """
    counts = {r[label]: r["n"] for r in
              df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quotas = stratified_quotas(counts, test_share)
    n = sum(counts.values())
    ranked = hash_rank(df, key, (seed, purpose), by=[label], rank_col="_rank", n_rows=n)
    quota_col = F.lit(0)
    for c, q in quotas.items():
        quota_col = F.when(F.col(label).eqNullSafe(F.lit(c)), F.lit(q)).otherwise(quota_col)
    out = ranked.withColumn(
        split_col,
        F.when(F.col("_rank") < quota_col, F.lit(names[1])).otherwise(F.lit(names[0])))
    return out.drop("_rank", "_h"), counts, quotas


def fold_of_rank(rank: Column, n: int, k: int) -> Column:
    """Fold of a 0-based rank when the first ``n mod k`` folds hold one extra row."""
    q, rem = divmod(n, k)
    big = (q + 1) * rem
    if q == 0:
        return rank.cast("int")
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(
        F.lit(rem) + F.floor((rank - big) / q)).cast("int")


def shuffled_kfold(df: DataFrame, key: str, k: int = 5, seed: int = 42,
                   fold_col: str = "fold", n_rows: int | None = None,
                   purpose: str = "kfold") -> DataFrame:
    """Unstratified shuffled folds 0..k-1; the first ``n mod k`` folds get one more row."""
    if k < 2:
        raise ValueError("k must be at least 2")
    n = df.count() if n_rows is None else n_rows
    ranked = hash_rank(df, key, (seed, purpose), rank_col="_rank", n_rows=n)
    return ranked.withColumn(fold_col, fold_of_rank(F.col("_rank"), n, k)).drop("_rank", "_h")


def contiguous_kfold(df: DataFrame, order_cols: Sequence[str], k: int = 5,
                     fold_col: str = "fold", n_rows: int | None = None) -> DataFrame:
    """Blocks of ``n div k`` consecutive rows; the last ``n mod k`` rows are in no fold."""
    if k < 2:
        raise ValueError("k must be at least 2")
    n = df.count() if n_rows is None else n_rows
    size = n // k
    if size == 0:
        raise ValueError("fewer rows than folds")
    ranked = key_rank(df, order_cols, rank_col="_rank", n_rows=n)
    return (ranked.withColumn(fold_col, F.floor(F.col("_rank") / size).cast("int"))
            .filter(F.col(fold_col) < k).drop("_rank"))


def assign_batches(df: DataFrame, key: str, batch_size: int, epoch: int, seed: int = 42,
                   batch_col: str = "batch", n_rows: int | None = None,
                   purpose: str = "batch") -> DataFrame:
    """Mini-batch number per row for one epoch, reshuffled per epoch; short last batch kept."""
    ranked = hash_rank(df, key, (seed, purpose, epoch), rank_col="_rank", n_rows=n_rows)
    return ranked.withColumn(batch_col, F.floor(F.col("_rank") / batch_size).cast("long")
                             ).drop("_rank", "_h")
