"""Vectors packed into blocks, so that tasks work on matrices instead of rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Numbers that a block holds at most: 4 MB.
VALUES = 1 << 19


def finite(vector: str) -> Column:
    """Whether an array column holds numbers only: it isn't NULL or empty and has no NULL, infinite or NaN entry."""
    whole = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    return F.coalesce(whole & (F.size(vector) > 0), F.lit(False))


def matrix(data: bytes, dimensions: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(data, kind).reshape(-1, dimensions)


def _pack(kind: type, values: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def block(d: int) -> pa.RecordBatch:
            ids, rows = (np.concatenate(part) for part in zip(*waiting.pop(d), strict=True))
            return pa.RecordBatch.from_arrays(
                [pa.array([d]), pa.array([len(ids)]), pa.array([ids.tobytes()]), pa.array([rows.tobytes()])],
                ["dimensions", "size", "ids", "vectors"])

        for batch in batches:
            ids, lists = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(kind)
            ends = lists.offsets.to_numpy()
            sizes, starts = np.diff(ends), ends[:-1] - ends[0]
            for d in np.unique(sizes).tolist():
                of_size = np.flatnonzero(sizes == d)
                step = max(1, values // d)
                for rows in (of_size[i : i + step] for i in range(0, len(of_size), step)):
                    if sum(len(part[0]) for part in waiting.get(d, ())) + len(rows) > step:
                        yield block(d)
                    waiting.setdefault(d, []).append((ids[rows].astype(np.int64), flat[starts[rows, None] + np.arange(d)]))
        for d in list(waiting):
            yield block(d)

    return run


def packed(vectors: DataFrame, kind: type = np.float64, values: int = VALUES) -> DataFrame:
    """Return blocks (dimensions, size, ids, vectors) of the rows of vectors: an id and an array without NULLs each.

    The vectors of a block have the same number of dimensions, and at most so many values together.
    """
    return vectors.mapInArrow(_pack(kind, values), "dimensions long, size long, ids binary, vectors binary")


def meeting(blocks: DataFrame, queries: DataFrame) -> DataFrame:
    """Pair every block of vectors with every block of queries of as many dimensions.

    Both have a column dimensions and are checkpointed. The blocks are dealt to shares, and each share
    gets a copy of the queries, so the pairs spread over many tasks. The number of shares grows with the
    root of the number of blocks: copies of the queries and blocks to search in a task then grow alike.
    """
    count = blocks.count()
    shares = max(1, min(count, math.isqrt(16 * count)))
    row = F.monotonically_increasing_id()  # the number of the partition, then 33 bits for the row in it
    share = (F.shiftright(row, 33) + row.bitwiseAND((1 << 33) - 1)) % shares
    copies = queries.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    return blocks.withColumn("share", share).repartition(shares, "share", "dimensions").join(
        copies.repartition(shares, "share", "dimensions"), ["share", "dimensions"]).drop("share")
