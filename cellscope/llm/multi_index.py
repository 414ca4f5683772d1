"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.blocks import finite, matrix, meeting, packed

#: Bits of a code, and of each of the substrings that have an index of their own.
BITS, SUBSTRING = 256, 16
PARTS = BITS // SUBSTRING
#: Vectors from which the rotations are learned.
SAMPLE = 4096
#: Queries whose true neighbours set the radius, and the share of these neighbours that lies within it.
TRIAL_QUERIES, WITHIN = 100, 0.97
#: The indexes are read while their probes meet less than this share of a block; comparing all codes is cheaper then.
PROBED = 0.25
#: Queries whose codes are compared with a block at once.
ROWS = 64


class Codes:
    """Binary codes whose bits mostly agree for vectors of high inner product.

    Vectors get one more entry that makes them all as long as the longest, and queries a zero. The
    angle between the two then orders vectors by inner product. Codes are the signs of the vector after
    rotations, each learned so that the rotated sample lies close to its signs.
    """

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        x = self._even(sample)
        _, _, axes = np.linalg.svd(x, full_matrices=False)
        axes = axes[:BITS].T
        x = x @ axes
        random = np.random.default_rng(0)
        turns = []
        for _ in range(-(-BITS // x.shape[1])):
            turn, _ = np.linalg.qr(random.normal(size=(x.shape[1], x.shape[1])))
            for _ in range(20):
                p, _, q = np.linalg.svd(x.T @ np.where(x @ turn >= 0, 1.0, -1.0))
                turn = p @ q
            turns.append(turn)
        self.rotation = axes @ np.hstack(turns)[:, :BITS]

    def _even(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(axis=1)))
        return np.column_stack([x, rest])

    def _signs(self, x: np.ndarray) -> np.ndarray:
        return np.packbits(x @ self.rotation >= 0, axis=1).view(np.uint64)

    def vectors(self, x: np.ndarray) -> np.ndarray:
        """Codes of the rows of x as four 64-bit numbers each."""
        return self._signs(self._even(x))

    def queries(self, x: np.ndarray) -> np.ndarray:
        return self._signs(np.column_stack([x, np.zeros(len(x))]))


def distances(codes: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Number of differing bits of codes (..., words) and query codes that broadcast with them."""
    return np.bitwise_count(codes ^ query).sum(axis=-1, dtype=np.int16)


@lru_cache(maxsize=1)
def _ball() -> tuple[np.ndarray, np.ndarray]:
    """All substrings by their number of ones, and how many have up to 0, 1, ... ones (none for the last entry)."""
    ones = np.bitwise_count(np.arange(1 << SUBSTRING, dtype=np.uint32))
    return np.argsort(ones, kind="stable"), np.append(np.cumsum(np.bincount(ones)), 0)


def radii(radius: int) -> np.ndarray:
    """How far each substring is searched, -1 for not at all.

    A code that differs in more bits than that in every substring differs in more than radius bits altogether.
    """
    spare = radius + 1 - PARTS
    return spare // PARTS + (np.arange(PARTS) < spare % PARTS) if spare >= 0 else np.where(np.arange(PARTS) <= radius, 0, -1)


class Index:
    """For each substring of a block's codes the rows by its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        parts = codes.view(np.uint16)
        self.rows = np.argsort(parts, axis=0, kind="stable")
        self.starts = [np.searchsorted(parts[self.rows[:, j], j], np.arange((1 << SUBSTRING) + 1)) for j in range(PARTS)]

    def within(self, query: np.ndarray, radius: int) -> np.ndarray:
        """Rows of all codes that differ from the query's in at most radius bits."""
        met = np.zeros(len(self.codes), bool)
        values, counts = _ball()
        for j, (part, reach) in enumerate(zip(query.view(np.uint16), radii(radius), strict=True)):
            near = values[: counts[reach]] ^ int(part)
            first, size = self.starts[j][near], self.starts[j][near + 1] - self.starts[j][near]
            first, size = first[size > 0], size[size > 0]
            places = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
            met[self.rows[places, j]] = True
        rows = np.flatnonzero(met)
        return rows[distances(self.codes[rows], query) <= radius]


def near_rows(codes: np.ndarray, queries: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """For each query code the rows of codes within the radius, by index or, where probes would meet too many, one by one."""
    _, counts = _ball()
    if counts[radii(radius)].sum() / (1 << SUBSTRING) < PROBED:
        index = Index(codes)
        yield from (index.within(query, radius) for query in queries)
    else:
        for i in range(0, len(queries), ROWS):
            yield from map(np.flatnonzero, distances(codes[None], queries[i : i + ROWS, None]) <= radius)


def _searched(codes: Codes, radius: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, ids, vectors, query_ids, queries in zip(*(batch.column(c).to_pylist() for c in (
                    "dimensions", "ids", "vectors", "query_ids", "queries")), strict=True):
                x, q = matrix(vectors, d), matrix(queries, d)
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                coded, asked = codes.vectors(x), codes.queries(q)
                found = []
                for i, rows in enumerate(near_rows(coded, asked, radius)):
                    rows = rows[ids[rows] != query_ids[i]]
                    scores = x[rows] @ q[i]
                    order = np.lexsort((ids[rows], -scores))
                    order = order[np.sort(np.unique(ids[rows][order], return_index=True)[1])][:k]  # a repeated id takes one place
                    apart = distances(coded[rows[order]], asked[i])
                    found.append((np.full(len(order), query_ids[i]), ids[rows[order]], scores[order], apart.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score", "apart"])

    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return (query_id, rank, vec_id, score): for each query the k vectors found with the largest inner product.

    Both tables hold (vec_id, embedding, ...), with whole numbers as ids. A vector isn't compared with a query of
    its own vec_id, nor with one of another length. Equal scores go to the smaller vec_id, and rows that repeat
    a vec_id count as one, with its best score. Vectors that are NULL, empty or zero, lack an id, hold NULL or
    non-finite entries, or are too long for a double take no part.

    The codes' rotations are learned from SAMPLE vectors. The Hamming radius holds the share WITHIN of the true
    neighbours of TRIAL_QUERIES queries, found among all vectors. Every code within that radius of a query
    is retrieved and its vector compared in double precision. Queries that find fewer than k
    vectors this way are compared with all of them.
    """
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, c: a + c * c))

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where("vec_id IS NOT NULL")
        return df.where(finite("embedding")).withColumn("norm", norm).where((F.col("norm") > 0) & (F.col("norm") < float("inf")))

    def some(df: DataFrame, of: int, wanted: int) -> DataFrame:
        """About twice the wanted rows by their hashed ids, cut to the wanted number."""
        return df.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) <= (2 * wanted << 30) // max(1, of)).limit(wanted)

    plain, asked = usable(vectors), usable(queries)
    sizes = plain.groupBy(F.size("embedding").alias("d")).agg(F.count("*").alias("n"), F.max("norm").alias("longest")).collect()
    blocks = packed(plain.drop("norm")).checkpoint()
    query_blocks = packed(asked.drop("norm")).select(
        "dimensions", "size", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).checkpoint()
    schema = "query_id long, vec_id long, score double, apart int"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def top(pairs: DataFrame, codes: Codes, radius: int) -> DataFrame:
        found = pairs.mapInArrow(_searched(codes, radius, k), schema)
        found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"), F.min("apart").alias("apart"))
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    results = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for d, n, longest in sizes:
        of_size = F.size("embedding") == d
        own, own_queries = (b.where(F.col("dimensions") == d) for b in (blocks, query_blocks))
        number = own_queries.agg(F.sum("size")).head()[0]
        if not number:
            continue
        sample = [r[0] for r in some(plain.where(of_size), n, SAMPLE).select("embedding").collect()]
        codes = Codes(np.array(sample), longest)
        trial = packed(some(asked.where(of_size), number, TRIAL_QUERIES).drop("norm")).select(
            "dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).checkpoint()
        apart = [r[0] for r in top(meeting(own, trial), codes, BITS).select("apart").collect()]
        radius = int(np.quantile(apart, WITHIN, method="higher")) if apart else BITS
        found = top(meeting(own, own_queries.drop("size")), codes, radius).drop("apart").checkpoint()
        full = found.where(F.col("rank") == min(k, n)).select("query_id")
        short = asked.where(of_size).join(full, F.col("vec_id") == F.col("query_id"), "left_anti")
        rest = packed(short.drop("norm")).select("dimensions", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")).checkpoint()
        if not rest.isEmpty():
            found = found.join(full, "query_id", "left_semi").unionByName(top(meeting(own, rest), codes, BITS).drop("apart"))
        results = results.unionByName(found.select("query_id", "rank", "vec_id", "score"))
    return results
