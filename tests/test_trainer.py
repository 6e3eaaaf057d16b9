"""Trainer: true batch order over shards, learning on planted targets, determinism, scoring."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloom.functions.hashing import seeded_hash
from tabloom.models.mlp import Layout, MLPSpec, init_state, train_step
from tabloom.models.trainer import PlateauSchedule, Tour, TrainConfig, Trainer, batch_bounds, score


def _planted(spark, n=600, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 3 * x[:, 0] - 2 * x[:, 1] + 0.1 * rng.normal(size=n)
    rows = [(i % 5, i, [float(v) for v in x[i]], float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "fold int, key long, x array<float>, y double")


def _spec(**kw):
    return MLPSpec(**{"dense_dim": 3, "hidden": [16], "out_dim": 1, "loss": "mse", "optimizer": "adam",
                      "lr": 0.01} | kw)


def _trained(spark, df, specs, held_out, **config):
    trainer = Trainer(spark, specs, held_out, TrainConfig(**{"epochs": 3, "batch_size": 16} | config))
    return trainer, trainer.run(trainer.prepare(df))


@pytest.mark.parametrize("rows_per_shard", [100_000, 300])
def test_beats_constant_predictor(spark, rows_per_shard):
    df = _planted(spark)
    _, ts = _trained(spark, df, {0: _spec()}, {0: 0}, epochs=15, rows_per_shard=rows_per_shard)
    ys = np.array([r["y"] for r in df.filter("fold = 0").collect()])
    baseline = float(((ys - ys.mean()) ** 2).mean())
    assert len(ts.history) == 15
    assert ts.history[-1]["val_loss"] < 0.2 * baseline
    assert (ts.history[-1]["n_train"], ts.history[-1]["n_val"]) == (480, 120)


@pytest.mark.parametrize("batchnorm", [False, True])
def test_five_shards_make_the_steps_of_one_process(spark, batchnorm):
    """One process reads the shards in the order of the network's tour, in plain NumPy."""
    df = _planted(spark, n=481)
    specs = {0: _spec(batchnorm=[batchnorm]), 1: _spec(lr=0.003, batchnorm=[batchnorm])}
    trainer, ts = _trained(spark, df, specs, {0: None, 1: 2}, rows_per_shard=97)
    assert trainer.shards == 5
    rows = df.withColumn("shard", F.pmod(seeded_hash("key", 42, "shard"), F.lit(5))).orderBy("key").toPandas()
    x, y = np.array(rows.x.tolist(), np.float32), rows.y.to_numpy()
    for m, spec in specs.items():
        state, layout, step = init_state(spec, [42, m]), Layout(spec), 0
        learned = rows.fold.ne(2) if m else rows.fold.ge(0)
        for epoch in (1, 2, 3):
            order = []
            for turn in range(5):
                shard = (m + epoch + turn) % 5
                mine = np.flatnonzero(learned & (rows["shard"] == shard))
                order.extend(np.random.default_rng([42, epoch, m, shard]).permutation(mine))
            batches = [order[i:i + 16] for i in range(0, len(order), 16)]
            if batchnorm and len(batches[-1]) == 1:
                batches[-2:] = [batches[-2] + batches[-1]]
            for batch in batches:
                step += 1
                train_step(spec, layout, state, step, spec.lr, x[batch], None, y[batch], None)
        assert ts.networks[m].step == step
        assert np.array_equal(ts.states[m], state)


def test_batches_do_not_change_with_the_cuts():
    for merge in (False, True):
        for n in range(0, 70):
            want = batch_bounds(n, 8, True, merge)
            assert [b - a for a, b in want].count(1) <= (not merge or n == 1)
            for cut in range(0, n + 1, 3):
                early = batch_bounds(cut, 8, False, merge)
                done = early[-1][1] if early else 0
                late = [(a + done, b + done) for a, b in batch_bounds(n - done, 8, True, merge)]
                assert early + late == want


def test_same_result_whatever_the_partitioning_and_cluster(spark):
    df = _planted(spark, n=300)
    specs, held_out = {m: _spec(dropout=[0.2]) for m in range(3)}, {0: 0, 1: 1, 2: None}
    runs = [_trained(spark, rows, specs, held_out, rows_per_shard=110, max_tasks=tasks, epochs_per_job=jobs)[1]
            for rows, tasks, jobs in [(df.repartition(7), 3, 9), (df.coalesce(1).orderBy(F.desc("key")), 2, 2)]]
    for m in specs:
        assert np.array_equal(runs[0].states[m], runs[1].states[m])
    assert [h["val_loss"] for h in runs[0].history] == [h["val_loss"] for h in runs[1].history]


def test_one_network_is_handed_over_once_per_task():
    tour = Tour({0: None}, {0: None}, shards=20, rings=1, tasks=4)
    for epoch in (1, 2, 7):
        assert sum(tour.moves(epoch, turn) for turn in range(20)) <= 5
    assert [sum(tour.task(0, s) == t for s in range(20)) for t in range(4)] == [5] * 4


def test_the_rate_falls_alike_on_one_shard_and_several(spark):
    df = _planted(spark, n=200)
    for rows_per_shard in (1000, 100):
        schedule = PlateauSchedule(patience=1, threshold=0.9)
        _, ts = _trained(spark, df, {0: _spec()}, {0: 0}, epochs=6, rows_per_shard=rows_per_shard, schedule=schedule)
        assert [round(h["lr"], 9) for h in ts.history] == [0.01, 0.01, 0.01, 0.001, 0.001, 0.0001]


def test_scores_do_not_depend_on_batching(spark):
    df = _planted(spark, n=200)
    _, ts = _trained(spark, df, {0: _spec()}, {0: None}, epochs=2)
    rows = df.select("key", "x")
    one = {r["key"]: r["out"][0] for r in score(rows.coalesce(1), _spec(), ts.states[0],
                                                 keep=["key"]).collect()}
    many = {r["key"]: r["out"][0] for r in score(rows.repartition(9), _spec(), ts.states[0],
                                                  keep=["key"]).collect()}
    assert one.keys() == many.keys()
    assert all(abs(one[k] - many[k]) <= 1e-9 * max(1.0, abs(one[k])) for k in one)


def test_several_models_train_independently(spark):
    df = _planted(spark, n=300)
    _, both = _trained(spark, df, {0: _spec(), 1: _spec()}, {0: 0, 1: 0}, epochs=2)
    _, alone = _trained(spark, df, {0: _spec()}, {0: 0}, epochs=2)
    assert np.array_equal(both.states[0], alone.states[0])
    assert not np.array_equal(both.states[0], both.states[1])


def test_rows_in_no_fold_train_only_the_final_model(spark):
    df = _planted(spark, n=100).withColumn("fold", F.when(F.col("key") < 90, F.col("fold")))
    _, ts = _trained(spark, df, {0: _spec(), 1: _spec()}, {0: 0, 1: None}, epochs=1)
    assert [(h["n_train"], h["n_val"]) for h in ts.history] == [(72, 18), (100, 0)]
