"""Near-duplicate documents by the similarity of their word shingles."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm import setsketch
from cellscope.llm.components import components, in_few_tasks
from cellscope.llm.text import mix, shingle_hashes, slices, word_hashes

SHINGLE_WORDS = 5
#: Registers of a band. Sets of similarity s agree on a band with probability s ** BAND.
BAND = 8
#: Share of pairs right at the threshold that may agree on no band.
MISSED = 1e-5
#: Buckets of up to this many sets are compared pair by pair, larger ones in blocks of sets.
SMALL_BUCKET, BLOCK = 8, 256
#: Pairs go on to the comparison of full sets unless their estimate lies this far below the threshold (four deviations).
MARGIN = 0.14
#: Hash slots that mark the texts to compare; this bounds what is broadcast, whatever the number of texts.
SLOTS = 1 << 20
#: Pairs of texts that are unpacked at once.
PAIRS = 128


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, stop, data, offsets in slices(batch.column(1)):
            sets = list(shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS))
            rows = setsketch.registers(sets)
            yield pa.RecordBatch.from_arrays([
                batch.column(0)[first:stop],
                batch.column(2)[first:stop],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([r.tobytes() for r in rows], pa.binary()),
            ], ["doc_id", "text_hash", "n_shingles", "content", "registers"])


def band_registers(threshold: float) -> np.ndarray:
    """The registers of each band, one band a row: as many bands as the threshold asks for.

    Every shuffle of the registers gives bands without a common register.
    """
    bands = math.ceil(math.log(MISSED) / math.log1p(-(threshold**BAND)))
    random = np.random.default_rng(0)
    return np.concatenate([random.permutation(setsketch.REGISTERS).reshape(-1, BAND) for _ in range(1 + bands * BAND // setsketch.REGISTERS)])[:bands]


def band_keys(registers: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The bucket of each row of registers in every band."""
    factors = mix(np.arange(1, BAND + 1, dtype=np.uint64)) | np.uint64(1)
    keys = np.empty((len(registers), len(chosen)), np.uint64)
    for i, band in enumerate(chosen):
        keys[:, i] = mix((registers[:, band] * factors).sum(axis=1) + np.uint64(i))
    return keys.view(np.int64)


def _bands(threshold: float):
    chosen = band_registers(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(_registers(batch.column(1)), chosen)
            ends = np.arange(0, keys.size + 1, len(chosen), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.reshape(-1)))], ["content", "buckets"])

    return run


def _estimated(threshold: float):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (_registers(batch.column(c)) for c in ("registers_a", "registers_b"))
                sizes = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                near = setsketch.similarity(a, b, *sizes) >= threshold - MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return keep


def _registers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(len(column), -1)


def _shingles(text: str) -> np.ndarray:
    _, _, data, offsets = next(slices(pa.array([text])))
    return next(shingle_hashes(*word_hashes(data, offsets), SHINGLE_WORDS))


def linked(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets share so many hundredths of their union."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.concatenate([x, y])
    both.sort(kind="stable")
    both = int((both[1:] == both[:-1]).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def _verified(threshold: float):
    percent = round(100 * threshold)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent = lru_cache(maxsize=4)(_shingles)
        for batch in (b.slice(i, PAIRS) for b in batches for i in range(0, b.num_rows, PAIRS)):
            found = [linked(_shingles(x), recent(y), percent) for x, y in zip(*(batch.column(c).to_pylist() for c in ("text_a", "text_b")), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    return compare


def _candidates(buckets: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare first: all pairs of small buckets (bucket, content, size, weight), and each set of a larger one with its hub.

    The hub is the set of most weight, which is found in most large buckets of its group.
    """
    small = buckets.where(F.col("size") <= SMALL_BUCKET).groupBy("bucket").agg(F.collect_list("content").alias("all"))
    pairs = small.select(F.explode("all").alias("a"), "all").select("a", F.explode("all").alias("b")).where("a < b")
    large = buckets.where(F.col("size") > SMALL_BUCKET)
    hubs = large.groupBy("bucket").agg(F.max(F.struct("weight", "content")).getField("content").alias("b"))
    return pairs.union(large.join(hubs, "bucket").where("content <> b").select(F.least("content", "b"), F.greatest("content", "b"))).distinct()


def _dealt(members: DataFrame) -> DataFrame:
    """Deal the members (bucket, content, component) of large buckets to blocks, and return a row for each meeting of two blocks.

    Only sets of different components need to meet. A bucket's largest component has blocks of its own, which meet
    the other blocks but not each other; its number below zero tells such a block. Buckets of one component are left out.
    """
    sizes = members.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("all"), F.count("*").alias("components")).where("components > 1")
    apart = F.col("all") > BLOCK  # a small bucket is one block that meets itself
    members = members.join(sizes, "bucket").withColumn("main", apart & (F.col("component") == F.col("top.component")))
    mains = F.when(apart, F.ceil(F.col("top.n") / BLOCK)).otherwise(0).cast("int")
    others = F.when(apart, F.ceil((F.col("all") - F.col("top.n")) / BLOCK)).otherwise(1).cast("int")
    own = F.when(F.col("main"), -1 - F.pmod(F.xxhash64("content"), mains)).otherwise(F.pmod(F.xxhash64("content"), others)).cast("int")
    met = F.sequence(F.when(F.col("main"), 0).otherwise(-mains), others - 1)
    return members.withColumn("own", own).withColumn("met", F.explode(met)).select(
        "bucket", F.least("own", "met").alias("x"), F.greatest("own", "met").alias("y"), "own", "content", "component")


def _across(threshold: float):
    """Compare the sets of two blocks and return links that join components: not all pairs, but enough to join the same ones."""
    percent, chosen = round(100 * threshold), band_registers(threshold)

    def compare(table: pa.Table) -> pa.Table:
        registers, sizes, own = _registers(table["registers"]), table["n"].to_numpy(), table["own"].to_numpy()
        keys = band_keys(registers, chosen)
        band = int(np.flatnonzero(keys[0] == table["bucket"][0].as_py())[0])
        _, component = np.unique(np.array(table["component"].to_pylist(), object), return_inverse=True)
        x, y = np.flatnonzero(own == table["x"][0].as_py()), np.flatnonzero(own == table["y"][0].as_py())
        met = []
        for i in x.tolist():
            j = y[y > i] if own[i] == table["y"][0].as_py() else y
            j = j[component[j] != component[i]]
            j = j[(registers[j] == registers[i]).mean(axis=1) >= threshold - 1.3 * MARGIN]  # a cheap estimate first
            j = j[~(keys[j, :band] == keys[i, :band]).any(axis=1)]  # others met in an earlier bucket
            if not len(j):
                continue
            similar = setsketch.similarity(np.broadcast_to(registers[i], (len(j), registers.shape[1])), registers[j], np.full(len(j), sizes[i]), sizes[j])
            met += [(s, i, k) for s, k in zip(similar.tolist(), j.tolist(), strict=True) if s >= threshold - MARGIN]

        def root(i: int) -> int:
            while parent[i] != i:
                i = parent[i]
            return i

        texts, found = table["text"], []
        shingles = lru_cache(maxsize=None)(lambda i: _shingles(texts[i].as_py()))
        first = {c: i for i, c in reversed(list(enumerate(component.tolist())))}
        parent = [first[c] for c in component.tolist()]
        for _, i, j in sorted(met, reverse=True):
            if root(i) != root(j) and linked(shingles(i), shingles(j), percent):
                parent[root(i)] = root(j)
                found.append((i, j))
        a, b = (table["content"].take(pa.array([pair[k] for pair in found], pa.int64())) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    return compare


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row of docs (doc_id, text, ...).

    Documents are linked when the Jaccard similarity of their sets of five-word shingles,
    in whole hundredths, is at least threshold. component_id is the smallest doc_id that
    links lead to, the document's own included, and kept marks the row that bears it.
    A text of one to four words is one shingle. Without words, or with NULL text, a
    document has no shingles and is linked with nothing. Rows that repeat a doc_id count
    as documents of their own under the same id; a NULL doc_id is never the smallest,
    so such a row is kept only if no other row of its component has an id.

    Equal sets are merged first. Sets that agree on a band of SetSketch registers share a bucket; two at the threshold
    share none in 1 of 100,000 cases. The likelihood estimate from both sketches drops pairs far below the threshold,
    and the others are compared on their full sets: in small buckets every pair, in larger ones first each set with a hub.
    That joins most of a dense group. Where a large bucket still holds several components, blocks of its
    sets are compared with each other, and give only as many links as join the components.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = docs.mapInArrow(
        _sketch, f"doc_id {kind}, text_hash long, n_shingles long, content binary, registers binary").checkpoint()
    sets = sketches.where("n_shingles > 0").groupBy("content").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers")).checkpoint()
    members = sets.select("content", "registers").mapInArrow(_bands(threshold), "content binary, buckets array<long>")
    members = members.select("content", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    buckets = members.join(shared, "bucket").checkpoint()
    size = buckets.count()
    weights = buckets.groupBy("content").agg(F.sum("size").alias("weight"))
    pairs = in_few_tasks(_candidates(buckets.join(weights, "content")), size)
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("content").alias(side), F.col("n").alias(f"n_{side}"), F.col("registers").alias(f"registers_{side}")), side)
    pairs = pairs.mapInArrow(_estimated(threshold), "a binary, b binary").checkpoint()
    crowded = buckets.where(F.col("size") > SMALL_BUCKET).select("bucket", "content")
    wanted = pairs.selectExpr("a content").union(pairs.select("b")).union(crowded.select("content")).distinct()
    chosen = sketches.join(wanted, "content", "left_semi").groupBy("content").agg(F.min(F.struct("doc_id", "text_hash")).alias("row"))
    chosen = chosen.select("content", F.col("row.doc_id").alias("id"), F.col("row.text_hash").alias("hash"))
    slot = F.pmod("text_hash", F.lit(SLOTS))  # texts of other slots need no shuffle
    slots = chosen.select(F.pmod("hash", F.lit(SLOTS)).alias("slot")).distinct()
    texts = docs.join(F.broadcast(slots), slot == slots.slot, "left_semi")
    texts = texts.join(chosen, docs.doc_id.eqNullSafe(chosen.id) & (docs.text_hash == chosen.hash))
    texts = texts.select("content", "text").dropDuplicates(["content"]).checkpoint()
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("content").alias(side), F.col("text").alias(f"text_{side}")), side)
    links = pairs.mapInArrow(_verified(threshold), "a binary, b binary").checkpoint()
    groups = components(links)
    crowded = crowded.join(groups.withColumnRenamed("node", "content"), "content", "left").withColumn("component", F.coalesce("component", "content"))
    met = _dealt(crowded).join(sets.select("content", "n", "registers"), "content").join(texts, "content")
    joins = met.groupBy("bucket", "x", "y").applyInArrow(_across(threshold), "a binary, b binary").checkpoint()
    if not joins.isEmpty():
        groups = components(links.union(joins))
    ends = sets.select(F.col("content").alias("node"), "first_id").join(groups, "node", "left")
    ends = ends.withColumn("component", F.coalesce("component", "node"))
    least = ends.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = ends.join(least, "component").select(F.col("node").alias("content"), "component_id")
    return sketches.join(found, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"))
