"""Exact top-k search by inner product with the threshold algorithm."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.blocks import meeting

#: Vectors that are sorted and searched together, and queries that meet them at once.
SHARD, QUERIES = 8192, 512
#: List entries read in the first step; each step doubles the depth.
FIRST_DEPTH = 16


def _scaled(scale: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = [], []
            for i, v in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                x = np.array(v or [np.nan], np.float64)
                if i.is_valid and np.isfinite(x).all():
                    ids.append(i.as_py())
                    rows.append(np.floor(scale * x).astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    return run


def _grouped(size: int):
    """Pack the vectors of a task, by number of dimensions, into rows of up to size vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def row(d: int) -> pa.RecordBatch:
            ids, vectors = zip(*waiting.pop(d), strict=True)
            return pa.RecordBatch.from_arrays([pa.array([d]), pa.array([np.array(ids, np.int64).tobytes()]), pa.array([b"".join(vectors)])], ["dimensions", "ids", "vectors"])

        for batch in batches:
            for i, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                d = len(v) // 8
                waiting.setdefault(d, []).append((i, v))
                if len(waiting[d]) == size:
                    yield row(d)
        for d in list(waiting):
            yield row(d)

    return run


def search_shard(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """Yield (query, vector, score) for each query's k best vectors but itself, ties to the smaller id.

    Of rows that share an id only the best counts, so that they take one place of the k.

    Each dimension has a list of the vectors by value, which a query reads from its favourable end.
    What the values at the present depth add up to bounds every vector not met yet. Reading stops
    when that is less than the kth best score. When a step would meet most of the shard, the rest
    is read in order instead of by list.
    """
    n, d = vectors.shape
    top = max(int(np.abs(vectors).max(initial=0)), int(np.abs(queries).max(initial=0)))
    exact = np.float32 if top * top * d < 1 << 24 else np.float64 if top * top * d < 1 << 53 else np.int64
    x, q = vectors.astype(exact), queries.astype(exact)
    order = np.argsort(-vectors, axis=0, kind="stable")
    ranked = np.take_along_axis(vectors, order, axis=0)
    repeated = len(np.unique(ids)) < n
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    for row, own in enumerate(query_ids):
        rising, falling = np.flatnonzero(queries[row] > 0), np.flatnonzero(queries[row] < 0)
        met = np.zeros(n, bool)
        scores = np.full(n, np.iinfo(np.int64).min)
        depth, before = min(FIRST_DEPTH, n), 0
        while True:
            if depth * (len(rising) + len(falling)) >= n // 2 or depth == n:
                scores = (x @ q[row]).astype(np.int64)
                met[:] = True
            else:
                for lists in (order[before:depth, rising], order[n - depth : n - before, falling]):
                    new = np.unique(lists[~met[lists]])
                    met[new] = True
                    scores[new] = (x[new] @ q[row]).astype(np.int64)
            found = np.flatnonzero(met & (ids != own))
            if repeated:
                found = found[np.lexsort((-scores[found], ids[found]))]
                found = found[np.unique(ids[found], return_index=True)[1]]
            if len(found) > k:
                found = found[scores[found] >= np.partition(scores[found], -k)[-k]]
            bound = int(up[row] @ ranked[depth - 1] + down[row] @ ranked[n - depth])
            if met.all() or len(found) >= k and bound < scores[found].min():
                break
            before, depth = depth, min(2 * depth, n)
        for i in found[np.lexsort((ids[found], -scores[found]))][:k]:
            yield int(own), int(ids[i]), int(scores[i])


def _searched(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, ids, vectors, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = list(search_shard(np.frombuffer(vectors, np.int64).reshape(-1, d), np.frombuffer(ids, np.int64),
                                          np.frombuffer(queries, np.int64).reshape(-1, d), np.frombuffer(query_ids, np.int64), k))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found, strict=True) if found else [()] * 3)], ["query_id", "vec_id", "score"])

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: float = 256.0) -> DataFrame:
    """Return (query_id, rank, vec_id, score): the k vectors of highest inner product with each query.

    Both tables hold (vec_id, embedding, ...); components become floor(scale * component), and scores
    are exact integers. A vector isn't compared with a query of its own vec_id, nor with one of
    another length. Equal scores go to the smaller vec_id. Vectors that are NULL or empty, lack
    an id, or hold NULL or non-finite components take no part. Rows that repeat a vec_id count as one,
    with the highest score among them.

    The query set meets all vectors in blocks, and each block returns k different vec_ids for a query.
    """
    def ready(df: DataFrame, size: int) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(_scaled(scale), "vec_id long, vector binary")
        return df.mapInArrow(_grouped(size), "dimensions long, ids binary, vectors binary").checkpoint()

    asked = ready(queries, QUERIES).select("dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    pairs = meeting(ready(vectors, SHARD), asked)
    found = pairs.mapInArrow(_searched(k), "query_id long, vec_id long, score long").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
