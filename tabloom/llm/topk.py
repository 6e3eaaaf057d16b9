"""Exact search for the vectors with the largest inner product, by tiled matrix products.

Vectors are packed into blocks of rows, queries and candidates apart.  Each pair of blocks
is one matrix product, from which only every query's best rows go on; these lists are merged
first within a task and then across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import saved, table

QUERY_ROWS = 1024
CANDIDATE_ROWS = 8192
HELD_ENTRIES = 1 << 20   # of the lists that a task merges before it passes them on


def _pack(rows: int):
    def block(dims: int, ids: list[np.ndarray], values: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([dims], pa.int32()), pa.array([np.concatenate(ids).tobytes()], pa.binary()),
             pa.array([np.concatenate(values).tobytes()], pa.binary())], ["dims", "ids", "rows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            all_ids = batch.column(0).to_numpy(zero_copy_only=False)
            vectors = batch.column(1)
            lengths = np.diff(vectors.offsets.to_numpy())
            flat = vectors.flatten().to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            for dims in np.unique(lengths):
                at = np.flatnonzero(lengths == dims)
                for part in np.split(at, range(rows, len(at), rows)):
                    ids, values = held.setdefault(int(dims), ([], []))
                    ids.append(all_ids[part])
                    values.append(flat[starts[part][:, None] + np.arange(dims)])
                    if sum(map(len, ids)) >= rows:
                        yield block(int(dims), *held.pop(int(dims)))
        for dims, (ids, values) in held.items():
            yield block(dims, ids, values)
    return run


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query_id, vec_id, score)`` of each query's ``k`` best rows, ties to smaller ids.

    Rows with the same id and score count once.
    """
    exact = np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1]
    if exact < 2.0 ** 53:
        scores = queries @ rows.T
        least = -np.inf
    else:  # beyond what doubles hold exactly; scores outside the range of long stop at its ends
        whole = [np.array([[int(x) for x in row] for row in m], object) for m in (queries, rows)]
        low, high = -2 ** 63, 2 ** 63 - 1
        scores = np.array([[min(max(x, low + 1), high) for x in row]
                           for row in whole[0] @ whole[1].T], np.int64)
        least = low
    scores[query_ids[:, None] == ids] = least
    repeated, copies = np.unique(ids, return_counts=True)
    for i in repeated[copies > 1]:
        same = np.flatnonzero(ids == i)
        found = np.sort(scores[:, same], axis=1)
        found[:, 1:][found[:, 1:] == found[:, :-1]] = least
        scores[:, same] = found
    k = min(k, len(ids))
    bar = np.partition(scores, len(ids) - k, axis=1)[:, [len(ids) - k]]
    q, v = np.nonzero((scores >= bar) & (scores != least))
    found = scores[q, v]
    order = np.lexsort((ids[v], -found, q))
    q, v, found = q[order], v[order], found[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    top = rank < k
    return query_ids[q[top]], ids[v[top]], found[top].astype(np.int64)


def merge_lists(lists: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """One list ``(query_id, vec_id, score)`` with each query's ``k`` best entries, equal ones once."""
    queries, ids, scores = map(np.concatenate, zip(*lists))
    order = np.lexsort((ids, -scores, queries))
    rows = np.stack([queries, ids, scores])[:, order]
    rows = rows[:, np.r_[True, (rows[:, 1:] != rows[:, :-1]).any(axis=0)][:rows.shape[1]]]
    rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
    return tuple(rows[:, rank < k])


def _multiply(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(lists: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in merge_lists(lists, k)],
                                              ["query_id", "vec_id", "score"])

        lists, held = [], 0
        for batch in batches:
            for pair in batch.to_pylist():
                dims = pair["dims"]
                if dims != pair["q_dims"]:
                    continue
                ids = [np.frombuffer(pair[c], np.int64) for c in ("q_ids", "ids")]
                rows = [np.frombuffer(pair[c], np.float64).reshape(-1, dims)
                        for c in ("q_rows", "rows")]
                lists.append(best_of_tile(ids[0], rows[0], ids[1], rows[1], k))
                held += len(lists[-1][0])
                if held > HELD_ENTRIES:
                    lists = [merge_lists(lists, k)]
                    held = len(lists[0][0])
                    if held > HELD_ENTRIES // 2:  # too many queries for one task to keep
                        yield batch_of(lists)
                        lists, held = [], 0
        if lists:
            yield batch_of(lists)
    return run


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` vectors with the largest inner
    product, of whole-number vectors; equal scores rank by id.

    A row with the query's own id is no candidate for it.  Vectors that are null, empty or
    hold null or non-finite components take no part, and only vectors of equal length are
    compared.  A query without candidates has no rows.  Repeated rows count once.
    """
    def packed(df: DataFrame, rows: int, name: str) -> DataFrame:
        values = F.col(vector_col).cast("array<double>")
        sound = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        df = df.select(F.col(id_col).cast("long").alias("id"), values.alias("v")).where(
            F.col("id").isNotNull() & (F.size("v") > 0) & sound)
        return saved(df.mapInArrow(_pack(rows), "dims int, ids binary, rows binary"), name)

    # few, full query blocks: each is multiplied with every candidate block
    n = queries.count()
    queries = packed(queries.repartition(max(1, -(-n // QUERY_ROWS)), id_col), QUERY_ROWS, "queries")
    queries = queries.toDF("q_dims", "q_ids", "q_rows")
    tiles = packed(vectors, CANDIDATE_ROWS, "candidates").crossJoin(queries)
    found = tiles.mapInArrow(_multiply(k), "query_id long, vec_id long, score long").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in steps of 1/256."""
    scaled = F.transform("embedding", lambda x: F.when(
        F.abs(x) < float("inf"), F.floor(x.cast("double") * 256).cast("double")))
    whole = table(spark, data_dir, "embeddings").select("vec_id", scaled.alias("embedding"))
    return top_products(whole, whole.where("vec_id % 50 = 0"))
