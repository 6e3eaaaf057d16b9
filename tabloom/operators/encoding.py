"""Categorical encoders: observed vocabularies, label codes and indicator columns.

Levels sort by their native type (numbers numerically, text by code point, which is
Spark's binary string order).  Vocabularies are collected only after a distinct, and a
``max_levels`` guard refuses to materialize an unbounded number of indicator columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LEVELS = 10_000


def observed_levels(df: DataFrame, col: str, missing: Column | None = None,
                    max_levels: int = MAX_LEVELS) -> list:
    """Sorted distinct non-missing values of ``col``."""
    values = df.select(F.col(col).alias("v"))
    cond = F.col("v").isNotNull() if missing is None else ~missing
    distinct = values.filter(cond).distinct()
    rows = distinct.limit(max_levels + 1).collect()
    if len(rows) > max_levels:
        raise ValueError(f"column {col} has more than {max_levels} levels")
    return sorted(r["v"] for r in rows)


def indicator_columns(col: str, levels: Sequence, drop_first: bool = False,
                      name_fmt: str = "{col}_{level}") -> dict[str, Column]:
    """``name -> 0/1`` columns, one per level (a null or unseen value gives all zeros)."""
    kept = list(levels)[1:] if drop_first else list(levels)
    out = {}
    for level in kept:
        name = name_fmt.format(col=col, level=level)
        out[name] = F.when(F.col(col).eqNullSafe(F.lit(level)), 1).otherwise(0).cast("int")
    return out
