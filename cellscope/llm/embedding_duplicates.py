"""Near-duplicate embeddings by randomly rotated binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.components import components

#: Vectors that a bucket holds on average; more vectors are dealt by more bits.
BUCKET = 200
#: Share of pairs right at the threshold that may meet in no bucket.
MISSED = 1e-5
#: Vectors of a bucket that one task compares with as many others.
BLOCK = 1024
#: Standard deviations of the estimate's error that the confidence bound allows for.
CONFIDENCE = 6.0
#: Signs that travel with a vector to its buckets, at least.
CODE_BITS = 128


def tables_and_bits(vectors: int, threshold: float) -> tuple[int, int]:
    """How many rotations deal the vectors to buckets, each by the signs of how many coordinates."""
    bits = max(1, min(30, round(np.log2(max(2, vectors / BUCKET)))))
    same_sign = 1 - np.arccos(threshold) / np.pi
    return int(np.ceil(np.log(MISSED) / np.log1p(-(same_sign**bits)))), bits


@lru_cache(maxsize=256)
def rotation(dimensions: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def code(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the rotated unit vectors and their correction factors.

    The factor is the inner product of a vector with its own code, scaled to unit length.
    """
    turned = vectors @ rotation(vectors.shape[1], seed)
    signs = np.where(turned >= 0, 1, -1).astype(np.int8)
    return signs, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(turned: np.ndarray, signs: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased inner products of rotated unit vectors (rows) with coded ones (columns), and the standard deviation by column."""
    d = turned.shape[1]
    found = turned.astype(np.float32) @ signs.T.astype(np.float32) / np.sqrt(d) / factors.astype(np.float32)
    return found, np.sqrt((1 - np.minimum(factors, 1) ** 2) / factors**2 / max(1, d - 1))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scale usable vectors to length 1; others get NULL."""
    for batch in batches:
        units = []
        for v in batch.column(1).to_pylist():
            x = np.array([np.nan] if not v else v, np.float64)
            top = np.abs(x).max()
            ok = np.isfinite(top) and top > 0
            units.append((x / top / np.linalg.norm(x / top)).tobytes() if ok else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(units, pa.binary())], ["vec_id", "unit"])


def _buckets(x: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """The bucket of each vector in each of the first tables."""
    d = x.shape[1]
    found = np.zeros((len(x), tables), np.int64)
    for t in range(tables):
        signs = x @ rotation(d, t + 1)[:, :bits] >= 0
        found[:, t] = (signs << np.arange(signs.shape[1])).sum(axis=1) + (d << bits)
    return found


def _dealt(tables: int, bits: int):
    """Turn vectors into binary codes, with the buckets they belong to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, units = batch.column(0), batch.column(1).to_pylist()
            sizes = np.array([len(u) // 8 for u in units])
            for d in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == d)
                x = np.frombuffer(b"".join(units[i] for i in rows), np.float64).reshape(-1, d)
                signs = np.concatenate([code(x, tables + 1 + k)[0] > 0 for k in range(-(-CODE_BITS // d))], axis=1)
                keys = _buckets(x, tables, bits) * tables + np.arange(tables)
                yield pa.RecordBatch.from_arrays([
                    nodes.take(pa.array(rows)), pa.array([c.tobytes() for c in np.packbits(signs, axis=1)], pa.binary()),
                    pa.array(keys.tolist(), pa.list_(pa.int64()))], ["node", "code", "keys"])

    return run


def _blocks(dealt: DataFrame) -> DataFrame:
    """Split the buckets of dealt (bucket, node, ...) into blocks and pair these up as (bucket, x, y).

    side tells a block that meets itself (2) from the first (0) and the second (1) of two. Buckets of one vector go.
    """
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    blocks = sizes.select("bucket", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    placed = dealt.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least("block", other).alias("x"), F.greatest("block", other).alias("y"),
        F.when(other == F.col("block"), 2).when(F.col("block") < other, 0).otherwise(1).alias("side")))
    paired = placed.withColumn("m", F.explode(meets)).select(*dealt.columns, "m.*")
    return paired.repartition("bucket", "x", "y")  # not by bucket alone, as one may hold most vectors


def _close(threshold: float):
    """Keep the vectors of two blocks whose code is as near to another's as those of linked vectors are."""
    differ = np.arccos(threshold) / np.pi  # share of signs in which vectors right at the threshold differ

    def close(table: pa.Table) -> pa.Table:
        signs = np.unpackbits(np.frombuffer(b"".join(table["code"].to_pylist()), np.uint8).reshape(table.num_rows, -1), axis=1)
        signs = signs.astype(np.float32) * 2 - 1
        width = signs.shape[1]
        side = table["side"].to_numpy()
        a, b = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        near = signs[a] @ signs[b].T >= width - 2 * (differ * width + CONFIDENCE * np.sqrt(differ * (1 - differ) * width))
        if len(a) and side[0] == 2:
            np.fill_diagonal(near, False)
        found = np.union1d(a[near.any(axis=1)], b[near.any(axis=0)])
        return table.select(["bucket", "node"]).take(pa.array(found, pa.int64()))

    return close


def _compared(threshold: float, tables: int, bits: int):
    def compare(table: pa.Table) -> pa.Table:
        units = table["unit"].to_pylist()
        x = np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)
        copies = table["copies"].to_numpy()
        side = table["side"].to_numpy()
        keys = _buckets(x, table["bucket"][0].as_py() % tables, bits)  # of the tables before this one
        a, b = np.flatnonzero(side != 1), np.flatnonzero(side != 0)  # side 2: the block meets itself
        turned = x @ rotation(x.shape[1], 0)
        signs, factors = code(x[b])
        found, deviation = estimate(turned[a], signs, factors)
        i, j = np.nonzero(found >= threshold - CONFIDENCE * deviation)
        i, j = a[i], b[j]
        if len(a) and len(b) and side[0] == 2:
            i, j = i[i < j], j[i < j]
        exact = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 65536]], x[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
        i, j = i[exact >= threshold], j[exact >= threshold]
        earlier = np.concatenate([(keys[i[k : k + 65536]] == keys[j[k : k + 65536]]).any(axis=1) for k in range(0, len(i), 65536)] or [np.zeros(0, bool)])
        i, j = i[~earlier], j[~earlier]  # each link counts in the first table that finds it
        links = np.bincount(i, copies[j], len(x)) + np.bincount(j, copies[i], len(x))
        parent = np.arange(len(x))  # one link from each vector to the first of its group here joins the same vectors
        while len(i):
            low = np.minimum(parent[i], parent[j])
            before = parent.copy()
            np.minimum.at(parent, i, low)
            np.minimum.at(parent, j, low)
            parent = parent[parent]
            if (parent == before).all():
                break
        rows = np.flatnonzero(links > 0)
        return pa.table({"a": table["node"].take(pa.array(rows)), "b": table["node"].take(pa.array(parent[rows])), "links": pa.array(links[rows].astype(np.int64))})

    return compare


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of vectors (vec_id, embedding, ...).

    Two vectors are linked when their cosine, in double precision, is at least threshold. n_links
    counts the other rows linked directly, component_id is the smallest vec_id that links lead to,
    and kept marks the row that bears it. Vectors that are NULL, empty, zero, or hold NULL or
    non-finite components are linked with nothing; nor are vectors of different lengths.

    Equal directions are merged first. Random rotations deal the others to buckets by the signs
    of their first coordinates, often enough that a pair at the threshold meets but for 1 in 100,000 cases.
    Only binary codes travel to the buckets; full vectors follow where a code has another near it.
    Buckets are compared in blocks: each pair is estimated from a binary code and its
    correction factor, and the cosine is computed where the confidence bound reaches the threshold.
    Blocks return the number of links of each vector and links enough to join its group, not all pairs.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    plain = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = plain.mapInArrow(_distinct, f"vec_id {kind}, unit binary").checkpoint()
    units = rows.where("unit IS NOT NULL").groupBy("unit").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    units = units.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    tables, bits = tables_and_bits(units.count(), threshold)
    dealt = units.select("node", "unit").mapInArrow(_dealt(tables, bits), "node long, code binary, keys array<long>")
    dealt = dealt.select("node", "code", F.explode("keys").alias("bucket"))
    near = _blocks(dealt).groupBy("bucket", "x", "y").applyInArrow(_close(threshold), "bucket long, node long").distinct().checkpoint()
    full = _blocks(near.join(units.select("node", "unit", "copies"), "node"))
    found = full.groupBy("bucket", "x", "y").applyInArrow(_compared(threshold, tables, bits), "a long, b long, links long").checkpoint()
    links = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "node")
    groups = components(found.select("a", "b")).select("node", "component")
    ends = units.join(groups, "node", "left").join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = ends.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ends = ends.join(least, "component").select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(ends, "unit", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))
