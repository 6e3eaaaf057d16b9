"""Running totals over large groups, without sorting a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, by: list[str], block: Column, order: list[str],
                   sums: list[str] = (), maxima: list[str] = ()) -> DataFrame:
    """``rows`` with ``<name>_upto``: the sum or maximum of a column over all rows of the same
    ``by`` group up to and including this one, in ``order``.

    ``block`` cuts a group into ranges and must never fall along ``order``.  Only the rows
    of one block are sorted together; what the blocks before add comes from their totals.
    ``rows`` is read twice, so an expensive input should be materialized.  Nulls in ``by``
    are equal.
    """
    keyed = rows.withColumn("_block", block)
    before = Window.partitionBy(*by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*by, "_block").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    names = [(c, F.sum) for c in sums] + [(c, F.max) for c in maxima]
    totals = keyed.groupBy(*by, "_block").agg(*[total(c).alias(c) for c, total in names])
    keys = [*by, "_block"]
    earlier = totals.select(*[F.col(c).alias(f"_key{i}") for i, c in enumerate(keys)],
                            *[total(c).over(before).alias(f"_{c}_before") for c, total in names])
    joined = keyed.withColumns({f"{c}_upto": total(c).over(upto) for c, total in names}).join(
        earlier, [F.col(c).eqNullSafe(F.col(f"_key{i}")) for i, c in enumerate(keys)], "left")
    merged = {f"{c}_upto": F.col(f"{c}_upto") + F.coalesce(f"_{c}_before", F.lit(0)) for c in sums}
    merged |= {f"{c}_upto": F.greatest(f"{c}_upto", f"_{c}_before") for c in maxima}
    return joined.withColumns(merged).select(*rows.columns, *merged)
