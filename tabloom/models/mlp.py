"""A small multilayer perceptron in NumPy: forward, backward, Adam/AdamW, BatchNorm.

The network state (weights, optimizer moments, normalization statistics) lives in one
flat ``float32`` vector so that shards can be averaged element-wise.  The input is a
dense feature block plus optional one-hot positions, which index extra rows of the
first weight matrix instead of materializing wide indicator columns.

Layer ``i`` computes ``Linear -> ReLU [-> BatchNorm] [-> Dropout]``; the last layer is
linear.  Initialization follows the usual uniform ``+-1/sqrt(fan_in)`` rule; Adam uses
beta = (0.9, 0.999), eps = 1e-8; BatchNorm momentum 0.1, eps 1e-5; dropout rescales by
``1 / (1 - p)``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field

import numpy as np

BETA1, BETA2, ADAM_EPS = 0.9, 0.999, 1e-8
BN_MOMENTUM, BN_EPS = 0.1, 1e-5
# Weights without a gradient, and their moments, shrink to numbers that processors are slow with.
TINY, FLUSH_STEPS = 1e-30, 100
# From this step on, the bias corrections of Adam hardly change while a moment fades.
STEADY_STEP = 5000


@dataclass
class MLPSpec:
    dense_dim: int
    sparse_width: int = 0
    hidden: list[int] = field(default_factory=list)
    out_dim: int = 1
    batchnorm: list[bool] = field(default_factory=list)
    dropout: list[float] = field(default_factory=list)
    loss: str = "mse"                      # 'ce', 'huber' or 'mse'
    optimizer: str = "adam"                # 'adam' (L2 added to the gradient) or 'adamw'
    lr: float = 1e-3
    weight_decay: float = 0.0
    clip_norm: float | None = None
    huber_delta: float = 1.0
    class_weights: list[float] | None = None

    def __post_init__(self):
        n = len(self.hidden)
        if not self.batchnorm:
            self.batchnorm = [False] * n
        if not self.dropout:
            self.dropout = [0.0] * n

    @property
    def input_dim(self) -> int:
        return self.dense_dim + self.sparse_width

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "MLPSpec":
        return cls(**json.loads(text))


class Layout:
    """Offsets of every tensor inside the flat state vector."""

    def __init__(self, spec: MLPSpec):
        self.spec = spec
        dims = [spec.input_dim, *spec.hidden, spec.out_dim]
        self.params: list[tuple[str, tuple[int, ...]]] = []
        self.buffers: list[tuple[str, tuple[int, ...]]] = []
        for i in range(len(dims) - 1):
            self.params += [(f"W{i}", (dims[i], dims[i + 1])), (f"b{i}", (dims[i + 1],))]
            if i < len(spec.hidden) and spec.batchnorm[i]:
                self.params += [(f"g{i}", (dims[i + 1],)), (f"beta{i}", (dims[i + 1],))]
                self.buffers += [(f"rm{i}", (dims[i + 1],)), (f"rv{i}", (dims[i + 1],))]
        self.n_params = sum(math.prod(s) for _, s in self.params)
        self.n_buffers = sum(math.prod(s) for _, s in self.buffers)
        # state = [params | adam m | adam v | buffers]
        self.size = 3 * self.n_params + self.n_buffers
        self.gradients: dict[int, dict] = {}   # views of work arrays, by the array's id

    def views(self, state: np.ndarray) -> tuple[dict, dict, dict, dict]:
        """Named array views (no copies) of params, m, v and buffers."""
        out = []
        for block in range(3):
            base, d = block * self.n_params, {}
            for name, shape in self.params:
                k = math.prod(shape)
                d[name] = state[base:base + k].reshape(shape)
                base += k
            out.append(d)
        base, buf = 3 * self.n_params, {}
        for name, shape in self.buffers:
            k = math.prod(shape)
            buf[name] = state[base:base + k].reshape(shape)
            base += k
        out.append(buf)
        return tuple(out)


def init_state(spec: MLPSpec, seed) -> np.ndarray:
    lay = Layout(spec)
    state = np.zeros(lay.size, dtype=np.float32)
    p, _, _, buf = lay.views(state)
    rng = np.random.default_rng(seed)
    dims = [spec.input_dim, *spec.hidden, spec.out_dim]
    for i in range(len(dims) - 1):
        bound = 1.0 / math.sqrt(dims[i])
        p[f"W{i}"][...] = rng.uniform(-bound, bound, size=(dims[i], dims[i + 1]))
        p[f"b{i}"][...] = rng.uniform(-bound, bound, size=(dims[i + 1],))
        if f"g{i}" in p:
            p[f"g{i}"][...] = 1.0
            buf[f"rv{i}"][...] = 1.0
    return state


def _first_layer(W: np.ndarray, b: np.ndarray, x: np.ndarray, idx: np.ndarray | None,
                 flags: np.ndarray) -> np.ndarray:
    """``flags`` holds the weights of the one-hot inputs that ``idx`` points at."""
    z = x @ W[:x.shape[1]] + b
    if idx is not None and idx.size:
        for at in idx.T:
            z += flags.take(at, axis=0)
    return z


def distinct_positions(idx: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per batch of ``idx`` (batches, rows, columns): its sorted distinct values, and where each
    of its values stands among them."""
    flat = idx.reshape(len(idx), -1)
    order = flat.argsort(axis=1)
    ordered = np.take_along_axis(flat, order, axis=1)
    new = np.ones(flat.shape, bool)
    np.not_equal(ordered[:, 1:], ordered[:, :-1], out=new[:, 1:])
    place = np.empty(flat.shape, np.int64)
    np.put_along_axis(place, order, new.cumsum(axis=1) - 1, axis=1)
    for values, first, at in zip(ordered, new, place):
        yield values[first], at.reshape(idx.shape[1:])


def forward_eval(spec: MLPSpec, state: np.ndarray, x: np.ndarray, idx: np.ndarray | None = None,
                 dtype: type = np.float64) -> np.ndarray:
    """Inference: no dropout, BatchNorm with running statistics."""
    lay = Layout(spec)
    p, _, _, buf = lay.views(state)
    n_hidden = len(spec.hidden)
    a = x.astype(dtype, copy=False)
    for i in range(n_hidden + 1):
        W, b = p[f"W{i}"].astype(dtype, copy=False), p[f"b{i}"].astype(dtype, copy=False)
        z = _first_layer(W, b, a, idx, W[spec.dense_dim:]) if i == 0 else a @ W + b
        if i == n_hidden:
            return z
        a = np.maximum(z, 0.0)
        if spec.batchnorm[i]:
            rm, rv = buf[f"rm{i}"].astype(dtype, copy=False), buf[f"rv{i}"].astype(dtype, copy=False)
            a = (a - rm) / np.sqrt(rv + BN_EPS) * p[f"g{i}"] + p[f"beta{i}"]
    return a


def loss_and_grad_out(spec: MLPSpec, out: np.ndarray, y: np.ndarray
                      ) -> tuple[float, np.ndarray, np.ndarray]:
    """Batch loss (the optimizer's objective), d loss / d out, and per-row losses."""
    n = out.shape[0]
    if spec.loss == "ce":
        z = out - out.max(axis=1, keepdims=True)
        e = np.exp(z)
        prob = e / e.sum(axis=1, keepdims=True)
        yi = y.astype(np.int64)
        row = -(z[np.arange(n), yi] - np.log(e.sum(axis=1)))
        w = (np.asarray(spec.class_weights, dtype=out.dtype)[yi]
             if spec.class_weights is not None else np.ones(n, dtype=out.dtype))
        wsum = w.sum()
        g = prob
        g[np.arange(n), yi] -= 1.0
        g *= (w / wsum)[:, None]
        return float((w * row).sum() / wsum), g, row
    r = out[:, 0] - y
    if spec.loss == "huber":
        d = spec.huber_delta
        near = np.minimum(np.maximum(r, -d), d)
        row = near * (r - 0.5 * near)
        g = near / n
    else:
        row = r * r
        g = 2.0 * r / n
    return float(np.add.reduce(row) / n), g[:, None].astype(out.dtype), row


class IdleRows:
    """One-hot rows of the first weights, which get their steps without a gradient all at once.

    In such steps a row's moments fade by fixed factors.  The sum of its updates is taken from a
    second-order series in the slow factor, which is closer than ``float32`` can hold.  Rows must
    be brought up to date before they are read; ``lr`` must not change meanwhile.
    """

    def __init__(self, spec: MLPSpec, views: tuple, step: int, lr: float):
        self.rows = [t["W0"][spec.dense_dim:] for t in views[:3]]
        self.step, self.lr = np.full(spec.sparse_width, step), lr
        self.kept = 1.0 - lr * spec.weight_decay
        self.start, self.factors = step, np.zeros((7, 0))

    @staticmethod
    def fit(spec: MLPSpec, step: int) -> bool:
        return spec.sparse_width > 0 and spec.optimizer == "adamw" and step >= STEADY_STEP

    def _factors(self, n: int) -> np.ndarray:
        """What ``n - 1`` and fewer steps do to a row, and last the bias correction after as many."""
        steps, slow = np.arange(n, dtype=np.float64), math.sqrt(BETA2)
        total, first, second = (x * (self.kept ** steps - x ** steps) / (self.kept - x)
                                for x in (BETA1, BETA1 * slow, BETA1 * BETA2))
        some = np.maximum(total, ADAM_EPS)
        mean = first / some
        return np.stack([self.kept ** steps, self.lr * total, mean, np.maximum(second / some - mean * mean, 0.0),
                         BETA1 ** steps, BETA2 ** steps,
                         1.0 / np.sqrt(1.0 - BETA2 ** (self.start + steps + 1.0 / (1.0 - BETA1)))])

    def current(self, at: np.ndarray | slice, step: int) -> list[np.ndarray]:
        """Copies of weights and moments as they are after ``step``."""
        w, m, v = (t[at] if isinstance(at, slice) else t.take(at, axis=0) for t in self.rows)
        if step - self.start >= self.factors.shape[1]:
            self.factors = self._factors(2 * (step - self.start) + 256).astype(w.dtype)
        since = self.step[at]
        kept, total, mean, spread, fast, slow = self.factors[:6].take(step - since, axis=1)[:, :, None]
        root = np.sqrt(v)
        root *= self.factors[6, since - self.start, None]
        part = 1.0 / (mean * root + np.float32(ADAM_EPS))
        part += spread * (root * part) ** 2 * part
        return [w * kept - total * m * part, m * fast, v * slow]

    def store(self, at: np.ndarray | slice, values: list[np.ndarray], step: int) -> None:
        for t, new in zip(self.rows, values):
            if isinstance(at, slice):
                t[at] = new
            else:   # whole rows as single items are written faster
                item = f"V{t.shape[1] * t.itemsize}"
                t.view(item)[:, 0][at] = new.view(item)[:, 0]
        self.step[at] = step

    def catch_up(self, at: np.ndarray | slice, step: int) -> None:
        self.store(at, self.current(at, step), step)


def train_step(spec: MLPSpec, lay: Layout, state: np.ndarray, step: int, lr: float,
               x: np.ndarray, idx: np.ndarray | None, y: np.ndarray,
               rng: np.random.Generator, views: tuple | None = None,
               sparse_rows: bool = True, idle: IdleRows | None = None,
               distinct: tuple[np.ndarray, np.ndarray] | None = None) -> float:
    """One mini-batch update in place; returns the batch loss before the update.

    Gradients are written into one flat buffer laid out like the parameters, so
    clipping and the optimizer update run as a few whole-vector operations.  ``views``
    (from ``lay.views(state)``) may be passed to skip rebuilding them every step.  With ``idle``,
    only the one-hot rows of the batch are updated; the others are left for it to catch up.
    ``distinct`` is what ``distinct_positions`` finds in ``idx``, if that is known already.
    """
    p, pm, pv, buf = views if views is not None else lay.views(state)
    n = lay.n_params
    # With decoupled (or no) weight decay, one-hot rows not hit by the batch have a zero
    # gradient, so their moment update needs no gradient pass; the result is the same.
    sparse = (sparse_rows and spec.sparse_width > 0 and idx is not None and idx.size > 0
              and (spec.optimizer == "adamw" or not spec.weight_decay))
    gflat = _scratch(("grad", n), state.dtype)
    G = _param_views(lay, gflat)
    n_hidden = len(spec.hidden)
    if idx is not None and idx.size:
        rows, inverse = distinct or next(distinct_positions(idx[None]))
    flags, at = p["W0"][spec.dense_dim:], idx
    if idle is not None:
        recent, at = idle.current(rows, step - 1), inverse
        flags = recent[0]
    cache = []
    a = x
    for i in range(n_hidden + 1):
        W, b = p[f"W{i}"], p[f"b{i}"]
        z = _first_layer(W, b, a, at, flags) if i == 0 else a @ W + b
        if i == n_hidden:
            out = z
            cache.append((a, None, None, None))
            break
        h = np.maximum(z, 0.0)
        bn = None
        if spec.batchnorm[i]:
            nb = h.shape[0]
            mu = np.add.reduce(h, axis=0) / nb
            away = h - mu
            var = np.add.reduce(away * away, axis=0) / nb
            inv = 1.0 / np.sqrt(var + BN_EPS)
            hn = away * inv
            unbiased = var * nb / max(nb - 1, 1)
            buf[f"rm{i}"][...] = (1 - BN_MOMENTUM) * buf[f"rm{i}"] + BN_MOMENTUM * mu
            buf[f"rv{i}"][...] = (1 - BN_MOMENTUM) * buf[f"rv{i}"] + BN_MOMENTUM * unbiased
            bn = (hn, inv)
            h = hn * p[f"g{i}"] + p[f"beta{i}"]
        mask = None
        if spec.dropout[i] > 0:
            keep = 1.0 - spec.dropout[i]
            mask = (rng.random(h.shape, dtype=np.float32) < keep).astype(h.dtype) / keep
            h = h * mask
        cache.append((a, z, bn, mask))
        a = h
    loss, g, _ = loss_and_grad_out(spec, out, y)
    for i in range(n_hidden, -1, -1):
        a_in, z, bn, mask = cache[i]
        if i < n_hidden:
            if mask is not None:
                g = g * mask
            if bn is not None:
                hn, inv = bn
                np.add.reduce(g * hn, axis=0, out=G[f"g{i}"])
                np.add.reduce(g, axis=0, out=G[f"beta{i}"])
                dhn = g * p[f"g{i}"]
                nb = dhn.shape[0]
                g = inv / nb * (nb * dhn - np.add.reduce(dhn, axis=0) - hn * np.add.reduce(dhn * hn, axis=0))
            g = g * (z > 0)
        W = p[f"W{i}"]
        np.add.reduce(g, axis=0, out=G[f"b{i}"])
        if i == 0:
            gw = G["W0"]
            np.matmul(a_in.T, g, out=gw[:spec.dense_dim])
            if idx is not None and idx.size:
                # gradient rows of the one-hot block: only rows hit in this batch
                hits, each = np.zeros(len(rows) * len(idx), dtype=gw.dtype), np.arange(len(idx))
                for column in inverse.T:
                    hits[column * len(idx) + each] += 1
                g_rows = hits.reshape(len(rows), len(idx)) @ g
            if spec.sparse_width and not sparse:
                gw[spec.dense_dim:].fill(0.0)
                if idx is not None and idx.size:
                    gw[spec.dense_dim + rows] = g_rows
        else:
            np.matmul(a_in.T, g, out=G[f"W{i}"])
            g = g @ W.T
    if step % FLUSH_STEPS == 0 and idle is None:
        state[np.abs(state) < TINY] = 0.0
    c1 = 1.0 - BETA1 ** step
    c2 = 1.0 - BETA2 ** step
    wd = spec.weight_decay
    if not sparse:
        if spec.clip_norm is not None:
            total = math.sqrt(float(np.dot(gflat, gflat)))
            if total > spec.clip_norm:
                gflat *= spec.clip_norm / (total + 1e-6)
        _adam(state[:n], state[n:2 * n], state[2 * n:3 * n], gflat, lr, wd, spec.optimizer,
              c1, c2)
        return loss
    # dense segments: everything except the one-hot block of W0 (rows dense_dim..)
    h1 = p["W0"].shape[1]
    lo, hi = spec.dense_dim * h1, spec.input_dim * h1
    segments = [(0, lo), (hi, n)]
    if spec.clip_norm is not None:
        total = math.sqrt(sum(float(np.dot(gflat[a:b], gflat[a:b])) for a, b in segments)
                          + float(np.dot(g_rows.ravel(), g_rows.ravel())))
        if total > spec.clip_norm:
            scale = spec.clip_norm / (total + 1e-6)
            for a, b in segments:
                gflat[a:b] *= scale
            g_rows *= scale
    for a, b in segments:
        _adam(state[a:b], state[n + a:n + b], state[2 * n + a:2 * n + b], gflat[a:b], lr, wd,
              spec.optimizer, c1, c2)
    w1, m1, v1 = (t[spec.dense_dim:] for t in (p["W0"], pm["W0"], pv["W0"]))
    hit = rows
    if idle is not None:
        (w1, m1, v1), hit = recent, slice(None)
    if wd:
        w1 *= (1.0 - lr * wd)
    m1 *= BETA1
    v1 *= BETA2
    m1[hit] += (1 - BETA1) * g_rows
    v1[hit] += (1 - BETA2) * (g_rows * g_rows)
    tmp = np.empty_like(w1) if idle is not None else _scratch(("adam-rows",) + w1.shape, state.dtype)
    np.sqrt(v1, out=tmp)
    tmp += ADAM_EPS * math.sqrt(c2)
    np.divide(m1, tmp, out=tmp)
    tmp *= lr * math.sqrt(c2) / c1
    w1 -= tmp
    if idle is not None:
        idle.store(rows, recent, step)
    return loss


def _adam(w, mm, vv, g, lr, wd, optimizer, c1, c2) -> None:
    """Adam (weight decay added to the gradient) or AdamW (decoupled), in place; ``g`` is used up."""
    if wd and optimizer == "adamw":
        w *= (1.0 - lr * wd)
    tmp = _scratch(("adam", len(w)), w.dtype)
    if wd and optimizer != "adamw":
        np.multiply(w, wd, out=tmp)
        g += tmp
    # m += (1 - b1) (g - m);  v += (1 - b2) (g^2 - v);  w -= lr m^ / (sqrt(v^) + eps)
    np.subtract(g, mm, out=tmp)
    tmp *= 1 - BETA1
    mm += tmp
    g *= g
    g -= vv
    g *= 1 - BETA2
    vv += g
    np.sqrt(vv, out=tmp)
    tmp += ADAM_EPS * math.sqrt(c2)
    np.divide(mm, tmp, out=tmp)
    tmp *= lr * math.sqrt(c2) / c1
    w -= tmp


def _param_views(lay: Layout, flat: np.ndarray) -> dict:
    """Named views of a parameter-sized flat work array, which must outlive the layout."""
    d = lay.gradients.get(id(flat))
    if d is None:
        d, base = {}, 0
        for name, shape in lay.params:
            k = math.prod(shape)
            d[name] = flat[base:base + k].reshape(shape)
            base += k
        lay.gradients[id(flat)] = d
    return d


_SCRATCH: dict = {}


def _scratch(key: tuple, dtype) -> np.ndarray:
    """A reusable work array per (purpose, shape, dtype), so steps do not reallocate."""
    k = (*key, dtype)
    arr = _SCRATCH.get(k)
    if arr is None:
        arr = _SCRATCH[k] = np.empty(key[1:], dtype=dtype)
    return arr
