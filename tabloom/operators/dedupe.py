"""Order-aware deduplication.

``dropDuplicates`` keeps an arbitrary row per key.  ``dedupe_first`` keeps the row with
the smallest ordering value, as one hash aggregate of ``min`` and ``min_by``: the
aggregate is partial (map-side), so a key holding a large share of the rows is reduced
inside each input partition before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_first(df: DataFrame, keys: Sequence[str], order_col: str,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct ``keys`` (a null equals only a null): the first by ``order_col``.

    Returns ``columns`` (default: all input columns, in input order).
    """
    columns = list(columns or df.columns)
    carried = [c for c in columns if c not in keys and c != order_col]
    agg = df.groupBy(*keys).agg(F.min(order_col).alias("_order"), *[
        F.min_by(c, order_col).alias(f"_c{i}") for i, c in enumerate(carried)])
    out = {order_col: F.col("_order")}
    out.update({c: F.col(f"_c{i}") for i, c in enumerate(carried)})
    out.update({k: F.col(k) for k in keys})
    return agg.select(*[out[c].alias(c) for c in columns])
