"""Column moments and standardization (fit once, apply to any table).

The fit is one aggregate pass over the table; the fitted statistics are a handful of
numbers per feature and are applied as literals in a single projection, so transform
adds no join and stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def moments_frame(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> DataFrame:
    """One row per column: feature, position, n (non-null), mean, sd (null-skipping).

    ``ddof=0`` gives the population deviation, ``ddof=1`` the sample deviation (null
    when fewer than two values).
    """
    sd_fn = F.stddev_pop if ddof == 0 else F.stddev_samp
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), sd_fn(x).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = ", ".join(f"'{c}', {i}, n{i}, m{i}, s{i}" for i, c in enumerate(cols))
    return wide.selectExpr(
        f"stack({len(cols)}, {rows}) as (feature, position, n, mean, sd)"
    ).select(
        F.col("feature").cast("string"), F.col("position").cast("int"),
        F.col("n").cast("long"), F.col("mean").cast("double"), F.col("sd").cast("double"))


@dataclass
class ScalerModel:
    """Fitted means and deviations per feature, in feature order."""

    features: list[str]
    means: list[float | None]
    sds: list[float | None]
    counts: list[int] = field(default_factory=list)

    def to_rows(self) -> list[tuple]:
        return [(f, i, n, m, s) for i, (f, n, m, s) in
                enumerate(zip(self.features, self.counts, self.means, self.sds))]

    def frame(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([
            T.StructField("feature", T.StringType()), T.StructField("position", T.IntegerType()),
            T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()),
            T.StructField("sd", T.DoubleType())])
        return spark.createDataFrame(self.to_rows(), schema)

    def scaled(self, feature: str, value: Column, zero_sd_as_one: bool = True,
               fill: float | None = None) -> Column:
        i = self.features.index(feature)
        mean, sd = self.means[i], self.sds[i]
        if zero_sd_as_one and (sd is None or sd == 0.0):
            sd = 1.0
        if mean is None or sd is None or sd == 0.0:
            out = F.lit(None).cast("double")
        else:
            out = (value.cast("double") - F.lit(float(mean))) / F.lit(float(sd))
        if fill is not None:
            out = F.coalesce(out, F.lit(float(fill)))
        return out

    def transform(self, df: DataFrame, zero_sd_as_one: bool = True,
                  fill: float | None = None) -> DataFrame:
        return df.withColumns({f: self.scaled(f, F.col(f), zero_sd_as_one, fill)
                               for f in self.features})

    def to_dict(self) -> dict:
        return {"features": self.features, "means": self.means, "sds": self.sds,
                "counts": self.counts}

    @classmethod
    def from_dict(cls, d: dict) -> "ScalerModel":
        return cls(list(d["features"]), list(d["means"]), list(d["sds"]),
                   list(d.get("counts", [])))


def fit_scaler(df: DataFrame, cols: Sequence[str], ddof: int = 0) -> ScalerModel:
    """Fit a :class:`ScalerModel`; collects one row per feature to the driver."""
    rows = sorted(moments_frame(df, cols, ddof).collect(), key=lambda r: r["position"])
    return ScalerModel([r["feature"] for r in rows], [r["mean"] for r in rows],
                       [r["sd"] for r in rows], [r["n"] for r in rows])
