"""Whitening of embeddings: uncorrelated components of unit variance.

Sums and the covariance are added up per partition and then by matrix entry; only the matrix,
whose size is that of a vector squared, reaches the driver.  There it is reduced to tridiagonal
form, where counting sign changes brackets each leading eigenvalue and inverse iteration finds
its vector.  The components are broadcast, and every vector is projected where it lies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import table

COMPONENTS = 32
CLUSTER = 1e-3        # eigenvalues closer than this share of the largest are made orthogonal
NO_VARIANCE = 1e-12   # eigenvalues below this share of the largest are rounding errors


# ------------------------------------------------------------------ leading eigenvectors

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and mirror vectors of Householder's reduction."""
    a, mirrors = matrix.copy(), []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        v[0] += np.copysign(length, v[0])
        if length:
            v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = p - (v @ p) * v
        a[k + 1:, k] -= 2 * (v @ a[k + 1:, k]) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        mirrors.append(v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest, falling, each by bisection on the number of eigenvalues below."""
    n = len(diagonal)
    squares = np.concatenate([[0.0], beside ** 2])
    reach = np.abs(np.concatenate([[0.0], beside])) + np.abs(np.concatenate([beside, [0.0]]))
    scale = max(np.abs(diagonal).max() + reach.max(), np.finfo(float).tiny)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = n - 1 - np.arange(k)
    for _ in range(200):
        middle = (low + high) / 2
        below, pivot = np.zeros(k, int), np.ones(k)
        for d, s in zip(diagonal, squares):
            pivot = d - middle - s / pivot
            pivot[np.abs(pivot) < 1e-300 * scale + np.finfo(float).tiny] = -np.finfo(float).eps * scale
            below += pivot < 0
        low, high = np.where(below <= wanted, middle, low), np.where(below > wanted, middle, high)
        if (high - low <= 2 * np.finfo(float).eps * np.maximum(np.abs(low), np.abs(high))).all():
            break
    return (low + high) / 2


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a symmetric matrix, falling, and unit eigenvectors as
    columns; fewer if the others are zero but for rounding."""
    diagonal, beside, mirrors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, min(k, len(matrix)))
    values = values[values > max(NO_VARIANCE * values[0], 0)]
    small = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    rng, columns = np.random.default_rng(0), []
    for i, value in enumerate(values):
        near = [columns[j] for j in range(i) if values[j] - value <= CLUSTER * values[0]]
        # a little beside the eigenvalue, so that the system can be solved
        shifted = small - (value + (i + 1) * np.finfo(float).eps * values[0]) * np.eye(len(small))
        x = rng.normal(size=len(small))
        for _ in range(4):
            x = np.linalg.solve(shifted, x)
            for _ in range(2):
                for other in near:
                    x -= (other @ x) * other
                x /= np.linalg.norm(x)
        columns.append(x)
    vectors = np.array(columns).reshape(len(values), len(matrix)).T
    for i, v in reversed(list(enumerate(mirrors))):
        vectors[i + 1:] -= 2 * np.outer(v, v @ vectors[i + 1:])
    return values, vectors


# --------------------------------------------------------------------- fitting on Spark

@dataclass
class Whitening:
    """What whitens the vectors of one length."""

    n: int
    sums: np.ndarray               # per dimension, exact
    values: np.ndarray             # variances along the components, falling
    vectors: np.ndarray            # one column per component
    total: float                   # variance over all dimensions
    identity_error: float = 0.0    # largest entry of the whitened covariance minus identity

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n * x - sums``; taking off the whole mean first keeps the products small."""
        mean, rest = np.divmod(self.sums, self.n)
        return self.n * (x - mean) - rest

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.deviations(x) / self.n @ self.vectors / np.sqrt(self.values)


def _by_length(ids: pa.Array | None, vectors: pa.Array) -> Iterator[tuple[pa.Array | None, np.ndarray]]:
    """Ids and vectors of a batch as matrices, those of each length apart."""
    lengths = np.diff(vectors.offsets.to_numpy())
    flat, starts = vectors.flatten().to_numpy(), np.cumsum(lengths) - lengths
    for dims in np.unique(lengths):
        at = np.flatnonzero(lengths == dims)
        yield ids.take(pa.array(at)) if ids else None, flat[starts[at][:, None] + np.arange(dims)]


def _added_up(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> dict[int, np.ndarray]:
    """The sum of ``measure(vectors)``, a matrix, over all vectors of each length."""
    arrow = pa.int64() if kind == "long" else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _by_length(None, batch.column(0)):
                part = measure(x)
                totals[x.shape[1]] = totals[x.shape[1]] + part if x.shape[1] in totals else part
        for dims, total in totals.items():
            for i, row in enumerate(total):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([dims], pa.int32()), pa.array([i], pa.int32()), pa.array([row], pa.list_(arrow))],
                    ["dims", "i", "row"])

    wide = "decimal(38,0)" if kind == "long" else "double"
    entries = (rows.select("x").mapInArrow(run, f"dims int, i int, row array<{kind}>")
               .select("dims", "i", F.posexplode("row").alias("j", "value"))
               .groupBy("dims", "i", "j").agg(F.sum(F.col("value").cast(wide)).alias("value")))
    found: dict[int, dict] = {}
    for r in entries.collect():
        found.setdefault(r["dims"], {})[r["i"], r["j"]] = r["value"]
    kind_of = np.int64 if kind == "long" else np.float64
    out = {}
    for dims, cells in found.items():
        height, width = (max(k) + 1 for k in zip(*cells))
        out[dims] = np.array([[cells[i, j] for j in range(width)] for i in range(height)]).astype(kind_of)
    return out


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit on the whole-number vectors in column ``x``, for each length of vectors apart."""
    sums = _added_up(rows, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), "long")
    fits = {dims: Whitening(int(s[1][0]), s[0], np.empty(0), np.empty((dims, 0)), 0.0) for dims, s in sums.items()}

    def squares(x: np.ndarray) -> np.ndarray:
        fit = fits[x.shape[1]]
        centred = fit.deviations(x) / fit.n
        return centred.T @ centred

    for dims, total in _added_up(rows, squares, "double").items():
        fit, covariance = fits[dims], total / fits[dims].n
        fit.total = float(np.trace(covariance))
        if fit.total > 0:
            fit.values, fit.vectors = leading_components((covariance + covariance.T) / 2, components)

    def moments(x: np.ndarray) -> np.ndarray:
        white = np.hstack([fits[x.shape[1]].project(x), np.ones((len(x), 1))])
        return white.T @ white

    for dims, total in _added_up(rows, moments, "double").items():
        fit, total = fits[dims], total / fits[dims].n
        if len(fit.values):
            covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
            fit.identity_error = float(np.abs(covariance - np.eye(len(covariance))).max())
    return fits


def _whiten(fits: dict[int, Whitening]):
    names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, x in _by_length(batch.column(0), batch.column(1)):
                fit = fits[x.shape[1]]
                rows, k = len(x), len(fit.values)
                away = fit.deviations(x)
                fits_long = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
                spread = pa.array((away ** 2).sum(axis=1), pa.int64(), mask=~fits_long)
                owner = np.repeat(np.arange(rows), k)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(owner)), pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()),
                     pa.array(np.full(rows * k, fit.n), pa.int64()), spread.take(pa.array(owner)),
                     pa.array(fit.project(x).ravel(), pa.float64()),
                     pa.array(np.tile(fit.values / (fit.total or 1), rows), pa.float64()),
                     pa.array(np.full(rows * k, fit.identity_error), pa.float64())], names)
    return run


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)``: a row per
    vector and component, numbered from 1 by falling variance.

    Vectors hold whole numbers (``array<long>``), so that sums are exact; scale others first.
    ``n`` vectors were fitted.  ``deviation`` is the exact sum over dimensions of
    ``(n * x - sum)**2``, null beyond about 2**62; ``explained`` is the component's share of the
    variance, and ``identity_error`` the largest entry of the whitened covariance minus identity.

    Vectors that are null, empty or hold nulls have no rows.  Those of another length are fitted
    apart.  Directions without variance have no component, so equal vectors give no rows.  Every
    row counts, also those with equal or null ids.  Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<long>").alias("x")).where(
        (F.size("x") > 0) & F.forall("x", lambda v: v.isNotNull()))
    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.mapInArrow(_whiten(fit_whitening(rows, components)),
                           f"vec_id {kind}, component int, n long, deviation long, whitened double, "
                           "explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, in steps of 1/64.

    The shift by a million makes all numbers positive; it takes no part in the result.
    """
    steps = F.transform("embedding", lambda c: F.when(
        F.abs(c) < float("inf"), F.try_add(F.floor(c.cast("double") * 64), F.lit(1_000_000))))
    return whiten(table(spark, data_dir, "embeddings").select("vec_id", steps.alias("embedding")))
