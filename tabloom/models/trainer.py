"""Mini-batch training of :mod:`tabloom.models.mlp` networks in true batch order.

The rows are hashed into shards of bounded size (``rows_per_shard``), which stay where they
are, and a network travels from shard to shard.  On each it takes one optimizer step per batch;
rows that don't fill a batch travel on with it, so that an epoch makes the same steps as one
process that reads all shards in that order.  Several networks (cross-validation folds, other
losses or rates) train at once, each on another shard.  All epochs run in one Spark job:

* One shard: every network gets a task of its own with the rows it needs.
* Several shards: a barrier stage, whose tasks pass the networks on when one needs the shard of
  another task.  That takes about a second besides the training, so shards should be large.

Which shards there are follows from the data alone, so a network doesn't depend on the cluster.
A job that loses an executor starts again; ``epochs_per_job`` says how often the state returns
to the driver, which may save it.
"""

from __future__ import annotations

import base64
import math
import pickle
import time
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.hashing import seeded_hash
from ..session import checkpoint_frame
from .mlp import TINY, IdleRows, Layout, MLPSpec, distinct_positions, forward_eval, init_state, loss_and_grad_out, train_step

EVAL_ROWS = 8192
BLOCK_ROWS = 64
CHUNK_BYTES = 1 << 20

# what a network's batches add up in an epoch: loss * rows, rows; then the seconds it took
EPOCH_STATS = 3
# per side: n, sum w, sum w*loss, sum loss, correct, sum squared log error; of two classes also
# the rows of class 1, those predicted as such, and those that are both
SIDE_STATS = 9

RESULT = "model int, epoch int, shard int, part int, stats binary, state binary"


@dataclass
class PlateauSchedule:
    """Multiply the rate by ``factor`` after more than ``patience`` epochs without a
    relative drop of the monitored loss above ``threshold``."""

    factor: float = 0.1
    patience: int = 50
    threshold: float = 1e-4
    best: float = math.inf
    bad_epochs: int = 0

    def step(self, value: float, lr: float) -> float:
        if value < self.best * (1.0 - self.threshold):
            self.best, self.bad_epochs = value, 0
        else:
            self.bad_epochs += 1
        if self.bad_epochs > self.patience:
            self.bad_epochs = 0
            return lr * self.factor
        return lr


@dataclass
class TrainConfig:
    epochs: int
    batch_size: int
    seed: int = 42
    rows_per_shard: int = 1 << 18
    schedule: PlateauSchedule | None = None
    epochs_per_job: int = 1 << 30
    max_tasks: int | None = None   # tasks that can run at once; by default, the session's


@dataclass
class Network:
    """One network in training: its state and what it carries from shard to shard."""

    state: np.ndarray
    lr: float
    step: int = 0
    schedule: PlateauSchedule | None = None
    waiting: tuple | None = None   # x, idx and y of rows that don't fill a batch yet
    stats: np.ndarray = field(default_factory=lambda: np.zeros(EPOCH_STATS))

    def packed(self) -> bytes:
        """Only built-in types and arrays, so that workers need not have this package."""
        return pickle.dumps({**vars(self), "schedule": self.schedule and asdict(self.schedule)})

    @classmethod
    def unpacked(cls, data: bytes) -> "Network":
        values = pickle.loads(data)
        return cls(**{**values, "schedule": values["schedule"] and PlateauSchedule(**values["schedule"])})


@dataclass
class TrainState:
    """Everything needed to continue a run after a completed epoch."""

    epoch: int
    networks: dict[int, Network]
    history: list[dict] = field(default_factory=list)

    @property
    def states(self) -> dict[int, np.ndarray]:
        return {m: n.state for m, n in self.networks.items()}

    def progress(self) -> dict:
        """All but the weights, for saving as JSON."""
        return {"epoch": self.epoch, "history": self.history, "networks": {
            str(m): {"lr": n.lr, "step": n.step, "schedule": n.schedule and asdict(n.schedule)}
            for m, n in self.networks.items()}}

    @classmethod
    def restored(cls, progress: dict, states: dict[int, np.ndarray]) -> "TrainState":
        return cls(int(progress["epoch"]), {int(m): Network(
            states[int(m)], n["lr"], n["step"], n["schedule"] and PlateauSchedule(**n["schedule"]))
            for m, n in progress["networks"].items()}, progress["history"])


# ------------------------------------------------------------------------- in a task

def batch_bounds(n: int, size: int, at_end: bool, merge_single: bool) -> list[tuple[int, int]]:
    """Ranges of the next batches among ``n`` waiting rows.

    Before the end, only batches that the rest of the epoch cannot change are returned.  A last
    batch of one row joins the one before it if ``merge_single`` (normalization needs two rows).
    """
    if not at_end:
        whole = max(0, (n - 2) // size if merge_single else n // size)
        return [(i * size, (i + 1) * size) for i in range(whole)]
    starts = list(range(0, n, size))
    if merge_single and len(starts) > 1 and n - starts[-1] == 1:
        starts.pop()
    return list(zip(starts, [*starts[1:], n]))


@dataclass
class Shard:
    x: np.ndarray
    idx: np.ndarray | None
    y: np.ndarray
    fold: np.ndarray   # -1: in no fold

    def side(self, held_out: int | None, train: bool) -> np.ndarray:
        if held_out is None:
            return np.arange(len(self.y) if train else 0)
        return np.flatnonzero((self.fold >= 0) & ((self.fold != held_out) == train))

    def rows(self, at: np.ndarray) -> tuple:
        return self.x[at], None if self.idx is None else self.idx[at], self.y[at]


def _joined(a: tuple, b: tuple) -> tuple:
    return tuple(None if v is None else np.concatenate([u, v]) for u, v in zip(a, b)) if len(b[2]) else a


def train_on_shard(spec: MLPSpec, net: Network, shard: Shard, held_out: int | None, batch_size: int,
                   seed: list[int], at_end: bool) -> None:
    """Continue the network's epoch with the rows of one shard, in a seeded order."""
    rng = np.random.default_rng(seed)
    order = rng.permutation(shard.side(held_out, train=True))
    before = 0 if net.waiting is None else len(net.waiting[2])
    bounds = batch_bounds(before + len(order), batch_size, at_end, any(spec.batchnorm))
    layout = Layout(spec)
    views = layout.views(net.state)
    idle = IdleRows(spec, views, net.step, net.lr) if IdleRows.fit(spec, net.step) else None

    ordered = _joined(net.waiting, shard.rows(order)) if before else shard.rows(order)

    def rows(a: int, b: int) -> tuple:
        return tuple(v if v is None else v[a:b] for v in ordered)

    # positions are sorted for all whole batches at once, which takes less time than one by one
    whole = sum(b - a == batch_size for a, b in bounds)
    found = iter(())
    if whole and ordered[1] is not None and ordered[1].size:
        found = distinct_positions(ordered[1][:whole * batch_size].reshape(whole, batch_size, -1))
    for a, b in bounds:
        x, idx, y = rows(a, b)
        net.step += 1
        loss = train_step(spec, layout, net.state, net.step, net.lr, x, idx, y, rng, views, idle=idle,
                          distinct=next(found, None))
        net.stats[:2] += loss * (b - a), b - a
    if idle is not None:
        idle.catch_up(slice(None), net.step)
        net.state[np.abs(net.state) < TINY] = 0.0
    done = bounds[-1][1] if bounds else 0
    net.waiting = None if at_end else rows(done, before + len(order))


def side_stats(spec: MLPSpec, state: np.ndarray, shard: Shard, at: np.ndarray) -> np.ndarray:
    """Inference-mode sums over rows, in the order given for ``SIDE_STATS``."""
    s = np.zeros(SIDE_STATS)
    for start in range(0, len(at), EVAL_ROWS):
        x, idx, y = shard.rows(at[start:start + EVAL_ROWS])
        out = forward_eval(spec, state, x, idx, np.float32).astype(np.float64)
        _, _, row = loss_and_grad_out(spec, out, y)
        if spec.loss == "ce":
            yi = y.astype(np.int64)
            w = np.asarray(spec.class_weights)[yi] if spec.class_weights is not None else np.ones(len(y))
            found = np.argmax(out, axis=1)
            s += (len(y), w.sum(), (w * row).sum(), row.sum(), (found == yi).sum(), 0.0,
                  (yi == 1).sum(), (found == 1).sum(), (found * yi == 1).sum())
        else:
            with np.errstate(divide="ignore", invalid="ignore"):
                d = np.log(np.maximum(out[:, 0], 1.0)) - np.log(y)
            # a diverged network must not look good
            s[:6] += len(y), len(y), row.sum(), row.sum(), 0.0, np.sum(d * d)
    return s


@dataclass
class Tour:
    """Which task holds which shard, and when which network visits it.

    Tasks form ``rings`` that hold every shard once each; a network stays in its ring.
    """

    specs: dict[int, MLPSpec]
    held_out: dict[int, int | None]
    shards: int
    rings: int
    tasks: int

    def ring(self, model: int) -> int:
        return sorted(self.specs).index(model) // -(-len(self.specs) // self.rings)

    def task(self, ring, shard):
        """Also for columns.  A network alone in its ring finds its next shards in the same task."""
        place = ring * self.shards + shard
        if self.rings < len(self.specs):
            return place % self.tasks
        together = -(-self.rings * self.shards // self.tasks)
        return (place - place % together) / together

    def visit(self, model: int, epoch: int, turn: int) -> int:
        return (sorted(self.specs).index(model) + epoch + turn) % self.shards

    def moves(self, epoch: int, turn: int) -> bool:
        """Whether any network goes on to another task after this turn, or the epoch ends."""
        return turn == self.shards - 1 or any(len({
            self.task(self.ring(m), self.visit(m, epoch, t)) for t in (turn, turn + 1)}) > 1 for m in self.specs)


def _read_shards(batches: Iterator[pa.RecordBatch], dense_dim: int) -> dict[tuple[int, int], Shard]:
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return {}
    table = pa.Table.from_batches(batches).sort_by([("ring", "ascending"), ("shard", "ascending"), ("key", "ascending")])
    at = np.stack([table.column(c).to_numpy() for c in ("ring", "shard")], axis=1)
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]).any(axis=1)])
    out = {}
    for a, b in zip(first, [*first[1:], len(at)]):
        part = table.slice(a, b - a).combine_chunks()
        idx = None
        if "idx" in table.column_names:
            idx = part.column("idx").combine_chunks().flatten().to_numpy().astype(np.int64).reshape(b - a, -1)
        out[tuple(at[a].tolist())] = Shard(
            part.column("x").combine_chunks().flatten().to_numpy().astype(np.float32).reshape(b - a, dense_dim), idx,
            part.column("y").to_numpy().astype(np.float64), part.column("fold").to_numpy())
    return out


def _train_task(tour: Tour, cfg: TrainConfig, shared, first: int, last: int):
    together = tour.shards > 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = BarrierTaskContext.get() if together else TaskContext.get()
        me = context.partitionId()
        some = next(iter(tour.specs.values()))
        parts = _read_shards(batches, some.dense_dim)
        none = Shard(np.zeros((0, some.dense_dim), np.float32), None, np.zeros(0), np.zeros(0, int))
        mine = {(r, s) for r in range(tour.rings) for s in range(tour.shards) if tour.task(r, s) == me}
        rings = {r for r, _ in mine}
        nets = {m: Network.unpacked(n) for m, n in shared.value.items() if tour.ring(m) in rings}

        def told(message: dict) -> list[dict]:
            if not together:
                return [message]
            text = base64.b64encode(pickle.dumps(message)).decode()
            return [pickle.loads(base64.b64decode(t)) for t in context.allGather(text)]

        for epoch in range(first, last + 1):
            began = time.time()
            for net in nets.values():
                net.stats = np.zeros(EPOCH_STATS)
            trained = set()
            for turn in range(tour.shards):
                for m, net in nets.items():
                    shard = tour.visit(m, epoch, turn)
                    if (tour.ring(m), shard) in mine:
                        train_on_shard(tour.specs[m], net, parts.get((tour.ring(m), shard), none), tour.held_out[m],
                                       cfg.batch_size, [cfg.seed, epoch, m, shard], turn == tour.shards - 1)
                        trained.add(m)
                if together and tour.moves(epoch, turn):
                    for message in told({m: nets[m].packed() for m in trained}):
                        nets.update((m, Network.unpacked(n)) for m, n in message.items()
                                    if m in nets and m not in trained)
                    trained = set()
            losses: dict[int, np.ndarray] = {}
            for m, net in nets.items():
                for r, s in sorted(mine):
                    if r == tour.ring(m):
                        part = parts.get((r, s), none)
                        sides = [side_stats(tour.specs[m], net.state, part, part.side(tour.held_out[m], train))
                                 for train in (True, False)]
                        losses[m] = losses.get(m, 0) + sides[1][[0, 3]]
                        home = s == tour.visit(m, epoch, tour.shards - 1)
                        own = np.r_[net.stats[:2], time.time() - began] if home else np.zeros(EPOCH_STATS)
                        yield _result(m, epoch, s, 0, np.concatenate([own, [net.lr if home else 0.0], *sides]), b"")
            if cfg.schedule is not None:
                messages = told(losses)
                for m, net in nets.items():
                    n, total = sum(message[m] for message in messages if m in message)
                    if n:
                        net.lr = net.schedule.step(float(total / n), net.lr)
        for m, net in nets.items():
            home = tour.visit(m, last, tour.shards - 1)
            if (tour.ring(m), home) in mine:
                data = net.packed()
                for part, start in enumerate(range(0, len(data), CHUNK_BYTES)):
                    yield _result(m, last, home, part, np.zeros(0), data[start:start + CHUNK_BYTES])
    return run


def _result(model: int, epoch: int, shard: int, part: int, stats: np.ndarray, state: bytes) -> pa.RecordBatch:
    small = [pa.array([v], pa.int32()) for v in (model, epoch, shard, part)]
    return pa.RecordBatch.from_arrays([*small, pa.array([stats.tobytes()]), pa.array([state])],
                                      ["model", "epoch", "shard", "part", "stats", "state"])


# ------------------------------------------------------------------------- the trainer

def _history(spec: MLPSpec, model: int, epoch: int, stats: np.ndarray) -> dict:
    def side(name: str, s: np.ndarray) -> dict:
        n, weight, weighted, loss, correct, squares, *ones = s
        if not n:
            return {f"{name}_loss": None, f"{name}_acc": None, f"{name}_log_rmse": None, f"n_{name}": 0,
                    f"{name}_ones": [0, 0, 0]}
        return {f"{name}_ones": [int(v) for v in ones], f"n_{name}": int(n),
                f"{name}_loss": float(weighted / weight), f"{name}_acc": float(correct / n),
                f"{name}_log_rmse": float(math.sqrt(squares / n)) if spec.loss != "ce" else None}

    loss, rows, seconds, lr = stats[:EPOCH_STATS + 1]
    train, val = stats[EPOCH_STATS + 1:].reshape(2, SIDE_STATS)
    return {"model": model, "epoch": epoch, "lr": float(lr), "seconds": float(seconds),
            "rollup_loss": float(loss / rows) if rows else None, **side("train", train), **side("val", val)}


class Trainer:
    """Trains networks on one table, each without the fold that is held out for it.

    ``specs`` and ``held_out`` have an entry per network; with None it learns from all rows.
    The networks may differ in loss, rate and size, but not in their input.
    """

    def __init__(self, spark: SparkSession, specs: dict[int, MLPSpec], held_out: dict[int, int | None],
                 config: TrainConfig):
        self.spark, self.specs, self.held_out, self.config = spark, specs, held_out, config

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Number the shards and write the rows once.

        ``rows`` has ``key`` (unique), ``fold`` (int; null: held out from all networks that
        leave out a fold), ``x`` (array<float>), optional ``idx`` (array<int>) and ``y`` (double).
        """
        self.n_rows = rows.count()
        self.shards = max(1, math.ceil(self.n_rows / self.config.rows_per_shard))
        shard = F.pmod(seeded_hash("key", self.config.seed, "shard"), F.lit(self.shards)).cast("int")
        return checkpoint_frame(rows.withColumn("fold", F.coalesce(F.col("fold").cast("int"), F.lit(-1)))
                                .withColumn("shard", shard))

    def initial(self) -> TrainState:
        schedule = self.config.schedule
        return TrainState(0, {m: Network(init_state(spec, [self.config.seed, m]), spec.lr,
                                         schedule=schedule and replace(schedule)) for m, spec in self.specs.items()})

    def _tour(self) -> Tour:
        """Enough rings for all networks to train at once, as far as tasks can run at once."""
        models, free = len(self.specs), self.config.max_tasks or self.spark.sparkContext.defaultParallelism
        if self.shards == 1:
            return Tour(self.specs, self.held_out, 1, models, models)
        rings = max(1, min(math.ceil(models / self.shards), free // self.shards))
        return Tour(self.specs, self.held_out, self.shards, rings, min(rings * self.shards, free))

    def _job(self, prepared: DataFrame, ts: TrainState, last: int) -> TrainState:
        tour = self._tour()
        shared = self.spark.sparkContext.broadcast({m: n.packed() for m, n in ts.networks.items()})
        rings = F.explode(F.array(*map(F.lit, range(tour.rings))))
        placed = prepared.withColumn("ring", rings)
        placed = placed.repartitionById(tour.tasks, tour.task(F.col("ring"), F.col("shard")).cast("int"))
        found = placed.mapInArrow(_train_task(tour, self.config, shared, ts.epoch + 1, last), RESULT,
                                  barrier=tour.shards > 1).collect()
        shared.unpersist()
        stats, states = {}, {}
        for r in sorted(found, key=lambda r: r[:4]):
            if r["state"]:
                states[r["model"]] = states.get(r["model"], b"") + r["state"]
            else:
                key = r["epoch"], r["model"]
                stats[key] = stats.get(key, 0) + np.frombuffer(r["stats"])
        history = [_history(self.specs[m], m, epoch, s) for (epoch, m), s in sorted(stats.items())]
        return TrainState(last, {m: Network.unpacked(data) for m, data in states.items()}, ts.history + history)

    def run(self, prepared: DataFrame, ts: TrainState | None = None,
            on_job: Callable[[TrainState], None] | None = None, until: int | None = None) -> TrainState:
        """Train to ``config.epochs``, or to epoch ``until``; ``on_job`` gets the state after each job.

        The history has a row per network and epoch: the loss of its batches before each step
        (``rollup_loss``), the measures of both sides after the epoch in inference mode, the
        rate used and the seconds taken.
        """
        ts = ts or self.initial()
        end = self.config.epochs if until is None else min(until, self.config.epochs)
        while ts.epoch < end:
            ts = self._job(prepared, ts, min(end, ts.epoch + self.config.epochs_per_job))
            if on_job is not None:
                on_job(ts)
        return ts


# ------------------------------------------------------------------------ scoring

def score(df: DataFrame, spec: MLPSpec, state: np.ndarray, x_col: str = "x",
          idx_col: str | None = None, keep: list[str] | None = None,
          out_col: str = "out") -> DataFrame:
    """Append the network output (``array<double>``) to every row, in inference mode.

    The state is broadcast once, and rows are scored in Arrow batches.  These are filled up to
    whole blocks of rows, because matrix products round a last part block differently: so a
    row's output does not depend on the other rows.
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(state)
    keep = keep or [c for c in df.columns if c not in (x_col, idx_col)]
    spec_json = spec.to_json()
    fields = [f for f in df.schema.fields if f.name in keep]
    out_schema = T.StructType(fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        sp = MLPSpec.from_json(spec_json)
        st = bc.value
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            tbl = pa.Table.from_batches([batch])
            x = np.asarray(tbl.column(x_col).combine_chunks().values, dtype=np.float32)
            x = x.reshape(n, sp.dense_dim)
            idx = None
            if idx_col is not None:
                idx = np.asarray(tbl.column(idx_col).combine_chunks().values,
                                 dtype=np.int64).reshape(n, -1)
            fill = ((0, -n % BLOCK_ROWS), (0, 0))
            out = forward_eval(sp, st, np.pad(x, fill), None if idx is None else np.pad(idx, fill))[:n]
            cols = {c: tbl.column(c) for c in keep}
            flat = pa.array(out.reshape(-1), pa.float64())
            offsets = pa.array(np.arange(0, n * out.shape[1] + 1, out.shape[1], dtype=np.int32))
            cols[out_col] = pa.ListArray.from_arrays(offsets, flat)
            yield pa.Table.from_pydict(cols).to_batches()[0]
    return df.mapInArrow(run, out_schema)
