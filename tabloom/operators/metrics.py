"""Evaluation aggregates, each a single distributed aggregate pass.

Ratios with an empty denominator are 0 (``try_divide`` + ``coalesce``), matching the
usual convention for precision, recall and F1 when a class is never predicted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, pred: str, positive: int = 1) -> DataFrame:
    y, p = F.col(label), F.col(pred)
    return df.filter(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == positive) & (p == positive)).alias("tp"),
        F.count_if((y != positive) & (p == positive)).alias("fp"),
        F.count_if((y == positive) & (p != positive)).alias("fn"),
        F.count_if((y != positive) & (p != positive)).alias("tn"))


def binary_metrics(df: DataFrame, label: str, pred: str, positive: int = 1,
                   with_counts: bool = False) -> DataFrame:
    """n, accuracy, precision, recall, F1 for the positive class (one row)."""
    c = confusion_counts(df, label, pred, positive)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    cols = [n.cast("long").alias("n")]
    if with_counts:
        cols += [x.cast("long").alias(name) for x, name in
                 ((tp, "tp"), (fp, "fp"), (fn, "fn"), (tn, "tn"))]
    cols += [_ratio(tp + tn, n).alias("accuracy"), _ratio(tp, tp + fp).alias("precision"),
             _ratio(tp, tp + fn).alias("recall"), _ratio(2 * tp, 2 * tp + fp + fn).alias("f1")]
    return c.select(*cols)


def softplus(z: Column) -> Column:
    """ln(1 + e^z) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def binary_logit_loss(z0: Column, z1: Column, y: Column) -> Column:
    """Two-logit cross-entropy ``logsumexp(z0, z1) - z_y``, max-shifted."""
    d = z1 - z0
    lse = z0 + softplus(d)
    return lse - F.when(y == 1, z1).otherwise(z0)


def huber_loss(residual: Column, delta: float = 1.0) -> Column:
    a = F.abs(residual)
    return F.when(a < delta, 0.5 * residual * residual).otherwise(delta * (a - 0.5 * delta))


def log_rmse_value(pred: Column, label: Column) -> Column:
    """Squared log error with the prediction floored at 1 and the label unclamped."""
    floored = F.when(pred < 1.0, F.lit(1.0)).otherwise(pred)
    d = F.log(floored) - F.log(label)
    return d * d


def cv_summary_all(history: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Mean and population deviation of each metric over every (fold, epoch) value."""
    aggs = []
    for i, m in enumerate(metrics):
        aggs += [F.avg(m).alias(f"m{i}"), F.stddev_pop(m).alias(f"s{i}"),
                 F.count(m).alias(f"n{i}")]
    rows = ", ".join(f"'{m}', m{i}, s{i}, n{i}" for i, m in enumerate(metrics))
    return history.agg(*aggs).selectExpr(
        f"stack({len(metrics)}, {rows}) as (metric, mean, sd, n)").select(
        F.col("metric").cast("string"), F.col("mean").cast("double"),
        F.col("sd").cast("double"), F.col("n").cast("long"))


def cv_summary_last(history: DataFrame, metrics: Sequence[str], fold_col: str = "fold",
                    epoch_col: str = "epoch") -> DataFrame:
    """Mean over folds of each metric at the fold's last epoch."""
    per_fold = history.groupBy(fold_col).agg(
        *[F.max_by(m, epoch_col).alias(m) for m in metrics])
    return per_fold.agg(*[F.avg(m).alias(m) for m in metrics],
                        F.count(F.lit(1)).cast("int").alias("n_folds"))
