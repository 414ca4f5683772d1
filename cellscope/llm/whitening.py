"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.blocks import finite, matrix, packed
from cellscope.llm.components import in_few_tasks

#: Entries are compared and fitted in steps of 1 / SCALE, as whole numbers around SHIFT.
SCALE, SHIFT = 64, 1_000_000
#: Entries above this lie outside the whole numbers that a double can hold, and count as not finite.
LARGEST = 2.0**46
#: Remainders below this share of the largest singular value are rounding errors.
NOISE = 1e-12
#: Vectors that one pass over the data multiplies.
STEP = 8


@dataclass(frozen=True)
class Whitening:
    """Mean and main directions of a table of vectors, with the variance along each direction."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float
    error: float = 0.0
    """Largest absolute entry of the covariance of the whitened vectors minus the identity."""

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - self.sums) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """The usable rows of vectors (vec_id, embedding, ...) as (vec_id, x), x being floor(SCALE * entry) + SHIFT."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    rows = rows.where(finite("x")).where(F.forall("x", lambda c: F.abs(c) < LARGEST))
    return rows.withColumn("x", F.transform("x", lambda c: F.floor(c * SCALE).cast("long") + SHIFT))


def _summed(blocks: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of an array that of() makes from a block's vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for d, data in zip(batch.column("dimensions").to_pylist(), batch.column("vectors").to_pylist(), strict=True):
                part = of(matrix(data, d, np.int64))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["position", "value"])

    sums = blocks.mapInArrow(run, f"position long, value {kind}").groupBy("position").agg(F.sum("value").alias("value"))
    return np.array([value for _, value in sorted(sums.coalesce(1).collect())])


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dimensions: int, total: float, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of a tall matrix X and their right singular vectors, as columns.

    product(V) returns Xᵀ(XV) for STEP columns at once, so that one pass over the data serves several vectors.
    The long left vectors U are never stored: each is X times a short vector, a column of short, and is
    kept with its Xᵀu, a column of back. That is enough to orthogonalise new left vectors against all
    earlier ones, as is done for the right vectors. UᵀXV is then block bidiagonal, and its
    singular values approach those of X. total is the sum of all squared singular values. The search ends when
    the wanted ones have settled and what is left of total couldn't hold a larger one; at the
    latest, when the right vectors span the whole space.
    """
    random = np.random.default_rng(0)
    right, short, back = np.zeros((3, dimensions, 0))
    new = np.zeros((dimensions, 0))
    while True:
        if not new.shape[1]:  # the right vectors so far are closed under XᵀX: go on in new directions
            new = np.sqrt(total) * random.normal(size=(dimensions, min(STEP, dimensions - right.shape[1])))
        new, lengths, _ = np.linalg.svd(new - right @ (right.T @ new), full_matrices=False)
        new = new[:, lengths > NOISE * np.sqrt(total)]
        if not new.shape[1]:
            continue
        new, _ = np.linalg.qr(new - right @ (right.T @ new))
        right = np.column_stack([right, new])
        left, image = new, product(new)
        for _ in range(2):
            shadow = short.T @ image
            left, image = left - short @ shadow, image - back @ shadow
        squares, turn = np.linalg.eigh(left.T @ image)
        turn = turn[:, squares > NOISE * total] / np.sqrt(squares[squares > NOISE * total])
        short, back = np.column_stack([short, left @ turn]), np.column_stack([back, image @ turn])
        p, values, q = np.linalg.svd(back.T @ right, full_matrices=False)
        k = min(wanted, len(values))
        rest = np.linalg.norm(back @ p[:, :k] - right @ q[:k].T * values[:k], axis=0)
        unseen = total - (values**2).sum()
        settled = k == wanted and (rest <= NOISE * np.sqrt(total)).all() and unseen < values[k - 1] ** 2 * (1 - 1e-9)
        if right.shape[1] == dimensions or settled:
            return values[:k], right @ q[:k].T
        new = image @ turn


def fit_whitening(rows: DataFrame, components: int = 16) -> Whitening | None:
    """Fit to the distinct vectors x of rows (vec_id, x); None if there are none.

    Of vectors of several lengths, only those of the commonest one count, the shorter one on a tie.
    Directions without variance are left out.
    """
    distinct = rows.select(F.lit(0).alias("id"), "x").distinct()
    blocks = packed(distinct, np.int64).checkpoint()
    sizes = blocks.groupBy("dimensions").agg(F.sum("size").alias("n")).orderBy(F.desc("n"), "dimensions").head(1)
    if not sizes:
        return None
    d, n = sizes[0]
    blocks = in_few_tasks(blocks.where(F.col("dimensions") == d), n)
    sums = _summed(blocks, lambda x: x.sum(axis=0), "long").astype(np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(v: np.ndarray) -> np.ndarray:
        def both(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return (x.T @ (x @ v)).reshape(-1)

        return _summed(blocks, both).reshape(v.shape)

    total = float(_summed(blocks, lambda x: (centred(x) ** 2).sum(keepdims=True).reshape(1))[0])
    values, directions = bidiagonalise(product, d, total, min(d, components)) if total else (np.zeros(0), np.zeros((d, 0)))
    kept = values > 1e-7 * np.sqrt(total)
    model = Whitening(n, sums, directions[:, kept], values[kept] ** 2 / n, total / n)
    if not kept.any():
        return model

    def products(x: np.ndarray) -> np.ndarray:
        y = model.whitened(x)
        return (y.T @ y).reshape(-1)

    return replace(model, error=float(np.abs(_summed(blocks, products) / n - np.eye(kept.sum()).reshape(-1)).max()))


def _squares(y: np.ndarray) -> list[int | None]:
    """The exact sum of squares of each row; None beyond the range of a long."""
    if float(np.abs(y).max(initial=0)) ** 2 * y.shape[1] < 2**62:
        return (y * y).sum(axis=1).tolist()
    sums = (y.astype(object) ** 2).sum(axis=1)
    return [s if s < 2**63 else None for s in sums]


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Return (vec_id, deviation, whitened) for the rows (vec_id, x) of the model's length.

    whitened holds the centred vector's coordinates along the directions, each divided by its standard
    deviation. deviation is the squared distance from the mean times n squared, an exact
    whole number; it is NULL where a long can't hold it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(model.sums))
            found = model.whitened(x)
            ends = np.arange(0, found.size + 1, max(1, found.shape[1]), dtype=np.int32) if found.size else np.zeros(len(x) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(_squares(model.n * x - model.sums), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(found.reshape(-1)))], ["vec_id", "deviation", "whitened"])

    kind = rows.schema["vec_id"].dataType.simpleString()
    return rows.where(F.size("x") == len(model.sums)).mapInArrow(run, f"vec_id {kind}, deviation long, whitened array<double>")
