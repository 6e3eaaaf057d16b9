"""Text quality from document statistics, by kernel ridge regression with random features.

Random Fourier features approximate a Gaussian kernel over some twenty statistics of a text.
Each partition sums its share of the normal equations; the sums are added up by Spark and
solved once.  Isotonic regression turns the fitted values into probabilities.  It uses values
of texts that the fit did not see: the sums are kept by fold, so leaving a fold out is a
subtraction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import held_out, saved, table
from .toxicity import bounded_labels
from .word_hash import word_hashes

FEATURES = 256
FOLDS = 5
WIDTH = 4.0
PENALTY = 1.0
STEPS = 1_000

_KINDS = np.zeros((256, 8))  # shares of these kinds of bytes
for _kind, _bytes in enumerate((
        b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n",
        b".,;:'\"?!()-", b"#$%&*+/<=>@[\\]^_`{|}~", bytes(range(128, 256)))):
    _KINDS[list(_bytes), _kind] = 1


def statistics(text: bytes | None) -> np.ndarray:
    """Shares of kinds of characters, lengths of words and lines, and repetition."""
    text = text or b""
    data = np.frombuffer(text, np.uint8)
    n = max(len(data), 1)
    counts = np.bincount(data, minlength=256)
    shares = counts @ _KINDS / n
    words = word_hashes(text)
    lines = text.split(b"\n")
    n_words, distinct = max(len(words), 1), len(np.unique(words))
    pairs = len(np.unique(words[1:] * np.uint64(3) + words[:-1])) if len(words) > 1 else 1
    marks = counts[list(b".!?|#")] / n_words
    return np.array([
        *np.sqrt(shares), *np.minimum(marks, 3), np.log1p(n_words), np.log1p(n / n_words),
        np.log1p(n_words / len(lines)), distinct / n_words ** 0.8,
        pairs / max(n_words - 1, 1), len(set(lines)) / len(lines)])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray  # of the random features, per fold left out; the last uses all
    steps: np.ndarray | None = None  # fitted values and their probabilities
    levels: np.ndarray | None = None

    def features(self, rows: np.ndarray) -> np.ndarray:
        """Random Fourier features of a Gaussian kernel, and a constant."""
        draws = np.random.default_rng(0)
        waves = draws.normal(size=(rows.shape[1], FEATURES)) / WIDTH
        shift = draws.uniform(0, 2 * np.pi, FEATURES)
        scaled = np.clip((rows - self.mean) / self.scale, -6, 6)
        waved = np.cos(scaled @ waves + shift) * np.sqrt(2 / FEATURES)
        return np.column_stack([waved, np.ones(len(rows))])

    def probability(self, rows: np.ndarray) -> np.ndarray:
        value = self.features(rows) @ self.weights[-1]
        # a trace of the fitted value orders texts within a step
        level = np.interp(value, self.steps, self.levels)
        return np.clip(0.998 * level + 0.002 / (1 + np.exp(-np.clip(value, -30, 30))), 0, 1)


def isotonic(value: np.ndarray, label: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing means of ``label`` over ``value`` (sorted), by pooling adjacent violators."""
    pools: list[list[float]] = []
    for x, y, w in zip(value, label, n):
        pools.append([x * w, y * w, w])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], sums[:, 1] / sums[:, 2]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t.as_py()) for t in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([r.tolist() for r in rows], pa.list_(pa.float64())),
             batch.column(2)], ["doc_id", "x", "label"])


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    fold, x, label = (batch.column(c) for c in ("fold", "x", "label"))
    rows = x.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    return fold.to_numpy(), rows, label.to_numpy().astype(float)


def _normal_equations(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = FEATURES + 1
        sums = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            if batch.num_rows:
                fold, rows, label = _arrays(batch)
                inputs = model.features(rows)
                for k in range(FOLDS):
                    mine = inputs[fold == k]
                    sums[k] += mine.T @ np.column_stack([mine, label[fold == k]])
        flat = sums.reshape(FOLDS * size, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(flat)), pa.int32()),
             pa.array(flat.tolist(), pa.list_(pa.float64()))], ["line", "sums"])
    return run


def _left_out(model: QualityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                fold, rows, label = _arrays(batch)
                value = (model.features(rows) * model.weights[fold]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(value), pa.array(label)], ["value", "label"])
    return run


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                id_col: str = "doc_id", text_col: str = "text") -> QualityModel | None:
    """Fit on about ``MAX_LABELLED`` labelled texts; None if there are none."""
    chosen = bounded_labels(labels, id_col, label_col)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
    fold = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS)).cast("int")
    rows = saved(rows.mapInArrow(_measure, "doc_id long, x array<double>, label int")
                 .withColumn("fold", fold), "text-statistics")
    n_inputs = len(statistics(b""))
    moments = rows.agg(F.count(F.lit(1)), *[F.avg(F.col("x")[i]) for i in range(n_inputs)],
                       *[F.stddev_pop(F.col("x")[i]) for i in range(n_inputs)]).first()
    if not moments[0]:
        return None
    mean, scale = np.array(moments[1:]).reshape(2, -1)
    model = QualityModel(mean, np.maximum(scale, 1e-3), np.empty(0))

    added = (rows.mapInArrow(_normal_equations(model), "line int, sums array<double>")
             .groupBy("line").agg(F.aggregate(
                 F.collect_list("sums"), F.array_repeat(F.lit(0.0), FEATURES + 2),
                 lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("sums"))
             .orderBy("line").toPandas())
    sums = np.stack(added["sums"]).reshape(FOLDS, FEATURES + 1, FEATURES + 2)
    ridge = PENALTY * np.diag([1.0] * FEATURES + [0.0]) + 1e-9 * np.eye(FEATURES + 1)
    model.weights = np.stack([np.linalg.solve(s[:, :-1] + ridge, s[:, -1])
                              for s in [*(sums.sum(0) - sums), sums.sum(0)]])

    step = F.round(F.col("value") * STEPS)
    bins = (rows.mapInArrow(_left_out(model), "value double, label double").groupBy(step.alias("step"))
            .agg(F.avg("value").alias("value"), F.avg("label").alias("label"),
                 F.count(F.lit(1)).alias("n")).orderBy("step").toPandas())
    model.steps, model.levels = isotonic(*(bins[c].to_numpy() for c in ("value", "label", "n")))
    return model


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            texts = batch.column("_text")
            if model is None or not len(texts):
                score = np.full(len(texts), 0.5)
            else:
                score = model.probability(np.stack([statistics(t.as_py()) for t in texts]))
            kept = [c for c in batch.schema.names if c != "_text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(score)],
                                             [*kept, "score"])
    return run


def score_quality(docs: DataFrame, model: QualityModel | None, keep: list[str],
                  text_col: str = "text") -> DataFrame:
    """The ``keep`` columns of every row with ``score``, the probability of label 1.

    Null texts score like empty ones.  Without a model every score is 0.5.  A kept column
    ``score`` is replaced.
    """
    rows = docs.select(*keep, F.col(text_col).cast("binary").alias("_text")).drop("score")
    schema = rows.drop("_text").withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels that are not held out."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out("doc_id", 3, 1))
    labels = table(spark, data_dir, "labels").where(~held_out("doc_id", 3, 1))
    return score_quality(docs, fit_quality(docs, labels), ["doc_id", "held_out"]).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
