"""Month-by-month backtest of a robust linear price model.

The logarithm of the price is a linear function of the numeric features and of indicators for
main attribute and attribute combination.  What a least-squares fit needs to know of the sales
adds up: their number, the sums of features and prices per combination, and one small matrix.
So the model for a month comes from the sums of all months before it, and each sale is read
once, when its month comes: it is priced with the model so far, which gives the month's error,
and then added to the sums.  Its residual is limited to ``DELTA`` there, as in a fit with a
Huber loss, so that odd prices pull the model no further than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.metrics import huber_loss
from ..sources.tables import read_table
from . import equipment as E
from .common import materialize

DELTA = 1.0
PENALTY = 3.0   # on the indicators of combinations, as if each had so many sales of average price

WHOLE = -1      # key of the sums over all sales; others are combination codes


@dataclass
class PriceSums:
    """Sums over the sales so far, and the model that follows from them.

    A combination's entry holds the number of sales, the sums of their inputs and of their log
    prices.  Combinations are bounded by the declared vocabulary.
    """

    width: int
    squares: np.ndarray = field(default=None)     # inputs x (inputs and price)
    combos: dict[int, np.ndarray] = field(default_factory=dict)
    weights: np.ndarray | None = None
    effects: dict[int, float] = field(default_factory=dict)

    def add(self, sums: dict[int, np.ndarray]) -> None:
        """Add a month's sums and fit anew.

        Indicators of combinations exclude each other, so their weights can be written in
        terms of the others, which leaves a small system.
        """
        squares = sums[WHOLE].reshape(self.width, self.width + 1)
        self.squares = squares if self.squares is None else self.squares + squares
        for code, values in sums.items():
            if code != WHOLE:
                self.combos[code] = self.combos.get(code, 0) + values
        codes = list(self.combos)
        table = np.array([self.combos[c] for c in codes])
        n, inputs, price = table[:, 0] + PENALTY, table[:, 1:-1], table[:, -1]
        left = self.squares[:, :-1] - (inputs / n[:, None]).T @ inputs
        right = self.squares[:, -1] - inputs.T @ (price / n)
        # standardized inputs; one that never changed so far, such as the first month, gets no weight
        count, means = self.squares[0, 0], self.squares[0, :-1] / self.squares[0, 0]
        spread = np.sqrt(np.maximum(np.diag(self.squares) / count - means ** 2, 0))
        varies = spread > 1e-6 * (1 + np.abs(means))
        shape = np.diag(np.where(varies, 1 / np.where(varies, spread, 1), 0.0))
        shape[0] = -means @ shape
        shape[0, 0] = 1
        self.weights = shape @ np.linalg.lstsq(shape.T @ left @ shape, shape.T @ right, rcond=1e-10)[0]
        self.effects = dict(zip(codes, ((price - inputs @ self.weights) / n).tolist()))


def _month(weights: np.ndarray | None, effects: dict[int, float], delta: float):
    """Price a part of a month's sales and add them up; the key ``WHOLE - 1`` holds the loss."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        known = np.array(sorted(effects), np.int64)
        values = np.array([effects[c] for c in known.tolist()])
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            codes = batch.column("combo_code").to_numpy()
            x = batch.column("x").flatten().to_numpy().reshape(n, -1)
            y = batch.column("label").to_numpy()
            if weights is not None:
                guess = x @ weights
                if len(known):
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    guess = guess + np.where(known[at] == codes, values[at], 0.0)
                away = y - guess
                size = np.abs(away)
                loss = np.where(size < 1, away * away / 2, size - 0.5).sum()
                totals[WHOLE - 1] = totals.get(WHOLE - 1, 0) + np.array([loss])
                y = guess + np.clip(away, -delta, delta)
            rows = np.column_stack([np.ones(n), x, y])
            totals[WHOLE] = totals.get(WHOLE, 0) + (x.T @ rows[:, 1:]).ravel()
            found, inverse = np.unique(codes, return_inverse=True)
            sums = np.zeros((len(found), rows.shape[1]))
            np.add.at(sums, inverse, rows)
            for code, total in zip(found.tolist(), sums):
                totals[code] = totals.get(code, 0) + total
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(totals), pa.int64()), pa.array(list(totals.values()), pa.list_(pa.float64()))],
                ["key", "total"])
    return run


def _added_up(sales: DataFrame, model: PriceSums, delta: float) -> dict[int, np.ndarray]:
    parts = sales.select("combo_code", "x", "label").mapInArrow(
        _month(model.weights, model.effects, delta), "key long, total array<double>")
    sums = parts.select("key", F.posexplode("total").alias("i", "value")).groupBy("key", "i").agg(
        F.sum("value").alias("value")).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("v"))
    return {r["key"]: np.array(r["values"]) for r in sums.select("key", F.col("v.value").alias("values")).collect()}


def baseline_losses(sales: DataFrame) -> DataFrame:
    """Per month, its sales, those before it, and the error of predicting earlier group means."""
    by = ["main_attrs", "equip_level"]
    groups = sales.groupBy("month", *by).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("total"))
    months = materialize(groups.groupBy("month").agg(F.sum("n").alias("n_test"), F.sum("total").alias("total")))

    def before(by: list[str]) -> Window:
        return Window.partitionBy(*by or [F.lit(0)]).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    overall = months.select("month", "n_test", F.sum("n_test").over(before([])).alias("n_train"),
                            (F.sum("total").over(before([])) / F.sum("n_test").over(before([]))).alias("_all"))
    means = groups.select(F.col("month").alias("_month"), *[F.col(c).alias(f"_{c}") for c in by], (
        F.sum("total").over(before(by)) / F.sum("n").over(before(by))).alias("_mean"))
    same = [sales[c].eqNullSafe(means[f"_{c}"]) for c in ("month", *by)]
    rows = sales.join(means, same).join(F.broadcast(overall), "month").where("n_train > 0")  # a row per month
    return rows.groupBy("month", "n_train", "n_test").agg(F.avg(
        huber_loss(F.col("label") - F.coalesce("_mean", "_all"))).alias("baseline_loss"))


def backtest(valid: DataFrame, main_attrs: list[str]) -> DataFrame:
    """``(month, n_train, n_test, baseline_loss, model_loss)`` for every month with sales before it.

    ``valid`` are the valid trades.  Losses are means of the Huber loss of ``ln(1 + price)``.
    """
    flags = [F.when(F.col("main_attrs") == a, 1.0).otherwise(0.0) for a in main_attrs]
    numbers = [F.coalesce(c, F.lit(0.0)) for c in E.numeric_features(valid).values()]
    sales = materialize(valid.select(
        F.trunc(F.to_date("pay_ts"), "month").alias("month"), "main_attrs", "equip_level",
        F.col("combo_code").cast("long").alias("combo_code"), F.log1p("price").alias("label"),
        F.array(F.lit(1.0), *numbers, *flags).alias("x")).repartitionByRange("month", F.rand(1)))
    counts = baseline_losses(sales).collect()
    months = sorted(r["month"] for r in sales.select("month").distinct().collect())
    model, losses = PriceSums(1 + len(numbers) + len(flags)), {}
    for i, month in enumerate(months):
        own = sales.where(F.col("month") == month)
        if i == 0:
            # without a model yet, a first fit to all prices says which of them are odd
            first = PriceSums(model.width)
            first.add(_added_up(own, first, DELTA))
            sums = _added_up(own, first, DELTA)
            sums.pop(WHOLE - 1)
        else:
            sums = _added_up(own, model, DELTA)
            losses[month] = float(sums.pop(WHOLE - 1)[0])
        model.add(sums)
    return valid.sparkSession.createDataFrame(
        [(r["month"], r["n_train"], r["n_test"], r["baseline_loss"], losses[r["month"]] / r["n_test"])
         for r in sorted(counts, key=lambda r: r["month"])],
        "month date, n_train long, n_test long, baseline_loss double, model_loss double")


def equip_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    vocabulary = E.load_vocabulary(read_table(spark, data_dir, "attr_ranges"))
    return backtest(E.valid_sales(spark, data_dir), vocabulary.main)
