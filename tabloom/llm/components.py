"""Connected components of an edge table, by alternating large-star and small-star steps.

Every step is a grouped minimum and a join, so no component is ever gathered in one place.
Kiveris et al., "Connected Components in MapReduce and Beyond", 2014.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import saved


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``edges (a, b)``; a component's name is its
    smallest id.  Loops, repeated edges and nulls are allowed and change nothing; ids that
    stand in no edge to another id are not returned."""
    links = saved(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                               F.least("a", "b").alias("b")).distinct(),
                  "links")
    before = None
    while True:
        # large star: every neighbour above a node moves to that node's smallest neighbour
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        # small star: a node and its smaller neighbours move to the smallest of them
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b"))
        links = saved(small.distinct(), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
                        ).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).toDF("id", "component")
