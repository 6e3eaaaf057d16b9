"""The NumPy network: gradients against finite differences, optimizer steps by hand."""

import numpy as np
import pytest

from tabloom.models.mlp import (ADAM_EPS, BETA1, BETA2, STEADY_STEP, IdleRows, Layout, MLPSpec, distinct_positions,
                                forward_eval, init_state, loss_and_grad_out, train_step)


def _loss(spec, state, x, idx, y):
    out = forward_eval(spec, state, x, idx)
    loss, _, _ = loss_and_grad_out(spec, out, y)
    return loss


@pytest.mark.parametrize("loss", ["ce", "huber", "mse"])
def test_gradient_matches_finite_differences(loss):
    rng = np.random.default_rng(0)
    out_dim = 2 if loss == "ce" else 1
    spec = MLPSpec(dense_dim=3, sparse_width=4, hidden=[5, 4], out_dim=out_dim, loss=loss,
                   optimizer="adam", lr=1.0, class_weights=[0.7, 2.0] if loss == "ce" else None)
    lay = Layout(spec)
    state = init_state(spec, 1).astype(np.float64)
    x = rng.normal(size=(6, 3))
    idx = rng.integers(0, 4, size=(6, 2))
    y = rng.integers(0, 2, size=6).astype(float) if loss == "ce" else rng.normal(size=6) * 2
    params = lay.n_params
    base = _loss(spec, state, x, idx, y)
    eps = 1e-6
    numeric = np.zeros(params)
    for i in range(params):
        s2 = state.copy()
        s2[i] += eps
        numeric[i] = (_loss(spec, s2, x, idx, y) - base) / eps
    # from zero moments one step leaves m = (1 - beta1) * gradient; lr 0 keeps weights
    s3 = state.copy()
    train_step(spec, lay, s3, 1, 0.0, x, idx, y, np.random.default_rng(0))
    analytic = s3[params:2 * params] / (1 - BETA1)
    assert np.allclose(analytic, numeric, rtol=1e-3, atol=1e-5)


def test_adamw_step_by_hand():
    spec = MLPSpec(dense_dim=2, hidden=[], out_dim=1, loss="mse", optimizer="adamw",
                   lr=0.1, weight_decay=0.5)
    lay = Layout(spec)
    state = init_state(spec, 3).astype(np.float64)
    p, m, v, _ = lay.views(state)
    w0, b0 = p["W0"].copy(), p["b0"].copy()
    x = np.array([[1.0, 2.0], [0.5, -1.0]])
    y = np.array([1.0, -2.0])
    pred = x @ w0[:, 0] + b0[0]
    g_w = (2 * (pred - y) / 2) @ x
    g_b = (2 * (pred - y) / 2).sum()
    train_step(spec, lay, state, 1, 0.1, x, None, y, np.random.default_rng(0))
    for g, before, after in ((g_w, w0[:, 0], p["W0"][:, 0]), (np.array([g_b]), b0, p["b0"])):
        mh = (1 - BETA1) * g / (1 - BETA1)
        vh = (1 - BETA2) * g * g / (1 - BETA2)
        want = before * (1 - 0.1 * 0.5) - 0.1 * mh / (np.sqrt(vh) + ADAM_EPS)
        assert np.allclose(after, want)


def test_clipping_bounds_the_step():
    spec = MLPSpec(dense_dim=2, hidden=[3], out_dim=1, loss="mse", optimizer="adam",
                   lr=0.0, clip_norm=1.0)
    lay = Layout(spec)
    state = init_state(spec, 0).astype(np.float64)
    x = np.array([[100.0, -50.0], [30.0, 80.0]])
    y = np.array([1e4, -1e4])
    train_step(spec, lay, state, 1, 0.0, x, None, y, np.random.default_rng(0))
    g = state[lay.n_params:2 * lay.n_params] / (1 - BETA1)
    assert np.linalg.norm(g) <= 1.0 + 1e-6


def test_batchnorm_eval_uses_running_statistics():
    spec = MLPSpec(dense_dim=2, hidden=[4], out_dim=1, batchnorm=[True], dropout=[0.5],
                   loss="huber", optimizer="adamw", lr=1e-2)
    lay = Layout(spec)
    state = init_state(spec, 0)
    x = np.random.default_rng(1).normal(size=(32, 2)).astype(np.float32)
    y = x.sum(axis=1)
    for step in range(1, 20):
        train_step(spec, lay, state, step, 1e-2, x, None, y, np.random.default_rng(step))
    _, _, _, buf = lay.views(state)
    assert not np.allclose(buf["rm0"], 0.0)
    a = forward_eval(spec, state, x[:5])
    b = np.vstack([forward_eval(spec, state, x[i:i + 1]) for i in range(5)])
    assert np.allclose(a, b, rtol=1e-12, atol=1e-12)


def test_one_hot_rows_update_like_the_dense_rule():
    """Updating only the hit one-hot rows' moments gives the dense AdamW result."""
    spec = MLPSpec(dense_dim=3, sparse_width=6, hidden=[5], out_dim=1, batchnorm=[True],
                   loss="huber", optimizer="adamw", lr=0.01, weight_decay=0.01,
                   clip_norm=0.5)
    lay = Layout(spec)
    rng = np.random.default_rng(2)
    x = rng.normal(size=(8, 3)).astype(np.float32)
    idx = rng.integers(0, 4, size=(8, 2))          # rows 4 and 5 are never hit
    y = rng.normal(size=8)
    a = init_state(spec, 5)
    b = a.copy()
    for step in range(1, 6):
        train_step(spec, lay, a, step, 0.01, x, idx, y, np.random.default_rng(step))
        train_step(spec, lay, b, step, 0.01, x, idx, y, np.random.default_rng(step),
                   sparse_rows=False)
    assert np.allclose(a, b, rtol=1e-5, atol=1e-7)
    assert not np.array_equal(a, init_state(spec, 5))


def test_idle_one_hot_rows_catch_up_with_the_dense_rule():
    spec = MLPSpec(dense_dim=3, sparse_width=400, hidden=[8], loss="huber", optimizer="adamw",
                   weight_decay=0.01, clip_norm=1.0)
    lay, rng = Layout(spec), np.random.default_rng(5)
    states = [init_state(spec, 1)]
    def batch():
        return rng.normal(size=(16, 3)).astype(np.float32), rng.integers(0, 400, (16, 1)), rng.normal(size=16)
    for step in range(1, STEADY_STEP + 1):
        train_step(spec, lay, states[0], step, 1e-3, *batch(), rng)
    states.append(states[0].copy())
    idle = IdleRows(spec, lay.views(states[1]), STEADY_STEP, 1e-3)
    for step in range(STEADY_STEP + 1, STEADY_STEP + 301):
        x, idx, y = batch()
        train_step(spec, lay, states[0], step, 1e-3, x, idx, y, rng)
        before = idle.rows[0].copy()
        train_step(spec, lay, states[1], step, 1e-3, x, idx, y, rng, idle=idle)
        assert set(np.flatnonzero((idle.rows[0] != before).any(axis=1))) <= set(idx.ravel())
    idle.catch_up(slice(None), step)
    np.testing.assert_allclose(states[1], states[0], rtol=1e-3, atol=3e-6)


def test_a_batch_reads_its_one_hot_rows_once():
    class Rows(IdleRows):
        reads = 0

        def current(self, at, step):
            Rows.reads += 1
            return super().current(at, step)

        def catch_up(self, at, step):
            raise AssertionError("written before the step and again after it")

    spec = MLPSpec(dense_dim=3, sparse_width=400, hidden=[8], loss="huber", optimizer="adamw", weight_decay=0.01)
    lay, rng, state = Layout(spec), np.random.default_rng(5), init_state(spec, 1)
    idle = Rows(spec, lay.views(state), STEADY_STEP, 1e-3)
    for step in range(STEADY_STEP + 1, STEADY_STEP + 4):
        train_step(spec, lay, state, step, 1e-3, rng.normal(size=(16, 3)).astype(np.float32),
                   rng.integers(0, 400, (16, 2)), rng.normal(size=16), rng, idle=idle)
    assert Rows.reads == 3


def test_distinct_positions_of_many_batches_at_once():
    idx = np.random.default_rng(6).integers(0, 30, (5, 16, 2))
    found = list(distinct_positions(idx))
    assert len(found) == len(idx)
    for batch, (values, place) in zip(idx, found):
        np.testing.assert_array_equal(values, np.unique(batch))
        np.testing.assert_array_equal(values[place], batch)


def test_plateau_rule_by_hand():
    from tabloom.models.trainer import PlateauSchedule

    sched = PlateauSchedule(factor=0.1, patience=2, threshold=1e-4)
    lr = 1e-3
    rates = []
    for loss in [1.0, 0.9, 0.89995, 0.9, 0.95, 0.5, 0.6, 0.6, 0.6]:
        lr = sched.step(loss, lr)
        rates.append(lr)
    # 0.89995 is not a relative drop above 1e-4 of 0.9, so epochs 3-5 are bad; the rate
    # falls after the third bad epoch (more than patience), then the count restarts
    assert rates[:4] == [1e-3] * 4
    assert rates[4] == pytest.approx(1e-4)
    assert rates[5:8] == [pytest.approx(1e-4)] * 3
    assert rates[8] == pytest.approx(1e-5)
