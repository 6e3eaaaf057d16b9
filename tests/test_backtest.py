"""The monthly price backtest: its laws, its baseline in plain Python, and its robust fit."""

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tabloom.plans import backtest as B
from tabloom.plans import equipment as E


def test_beats_group_means_month_by_month(spark, sf_small):
    rows = B.equip_price_backtest(spark, sf_small).orderBy("month").collect()
    for a, b in zip(rows, rows[1:]):
        assert b["n_train"] == a["n_train"] + a["n_test"]
    sales = E.valid_sales(spark, sf_small).select(
        F.trunc(F.to_date("pay_ts"), "month").alias("month"), "main_attrs", "equip_level",
        F.log1p("price").alias("y")).toPandas()
    assert rows[-1]["n_train"] + rows[-1]["n_test"] == len(sales)
    seen = defaultdict(list)
    everything: list = []
    want = {}
    for month, own in sales.groupby("month"):
        if everything:
            overall = np.mean(everything)
            away = [abs(r.y - (np.mean(seen[r.main_attrs, r.equip_level]) if seen[r.main_attrs, r.equip_level]
                               else overall)) for r in own.itertuples()]
            want[month] = np.mean([a * a / 2 if a < 1 else a - 0.5 for a in away])
        for r in own.itertuples():
            seen[r.main_attrs, r.equip_level].append(r.y)
            everything.append(r.y)
    assert {r["month"] for r in rows} == set(want)
    assert all(math.isclose(r["baseline_loss"], want[r["month"]], rel_tol=1e-9) for r in rows)
    model, baseline = (sum(r[c] * r["n_test"] for r in rows) for c in ("model_loss", "baseline_loss"))
    assert model < baseline


def test_sums_give_the_least_squares_fit():
    """With all prices near the model, the weights are those of one penalized fit to all rows."""
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(300), rng.normal(size=(300, 2)) * [1, 500], np.full(300, 2024.0)])
    codes = rng.integers(0, 5, 300)
    y = x @ [3, 0.2, 0.001, 0] + codes * 0.05 + rng.normal(size=300) * 0.01
    model = B.PriceSums(4)
    for part in (slice(0, 100), slice(100, 300)):
        rows = np.column_stack([np.ones(len(y[part])), x[part], y[part]])
        sums = {B.WHOLE: (x[part].T @ rows[:, 1:]).ravel()}
        sums |= {int(c): rows[codes[part] == c].sum(axis=0) for c in np.unique(codes[part])}
        model.add(sums)
    flags = np.eye(5)[codes]
    design = np.vstack([np.hstack([x[:, :3], flags]), np.hstack([np.zeros((5, 3)), np.eye(5) * math.sqrt(B.PENALTY)])])
    want = np.linalg.lstsq(design, np.concatenate([y, np.zeros(5)]), rcond=None)[0]
    assert np.allclose(model.weights[:3], want[:3], rtol=1e-6)
    assert model.weights[3] == 0  # an input that never changes says nothing about other values of it
    assert np.allclose([model.effects[c] for c in range(5)], want[3:], atol=1e-8)
