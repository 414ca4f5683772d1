"""Compressed files of the token ids of all documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cellscope.llm import rans
from cellscope.llm.tokens import encoder

#: A block takes whole documents until it has this many ids.
BLOCK_TOKENS = 1 << 20


def _tokenized(tokenizer: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for first, stop, ids, starts in encoder(tokenizer).slices(batch.column(1), end):
                lengths = np.diff(starts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0)[first:stop], pa.array(np.full(stop - first, part)), pa.array(before + starts[:-1]), pa.array(lengths),
                    pa.array([pack(ids[a:b].tobytes()) for a, b in zip(starts[:-1], starts[1:], strict=True)], pa.binary()),
                ], ["doc_id", "part", "before", "n_tokens", "ids"])
                before += int(starts[-1])

    return run


def _ids(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint32)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for packed in batch.column(0):
            found = np.bincount(_ids(packed.as_py()))
            if len(found) > len(counts):
                found, counts = counts, found
            counts[: len(found)] += found
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["token", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end: int = 2) -> None:
    """Write the token ids of docs (doc_id, text, ...) in ascending doc_id order to a new folder.

    A document is its ids by the tokenizer file, then the id end; NULL text counts as empty. A row
    of path/blocks is one block of whole documents in the format of rans.py, with their doc_ids,
    their lengths and the number of ids before them in the corpus. path/frequencies holds the
    table that all blocks share, counted over all ids. Rows that repeat a doc_id follow each
    other, and rows without one come first.
    """
    kind = docs.schema["doc_id"].dataType
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.mapInArrow(_tokenized(tokenizer, end), f"doc_id {kind.simpleString()}, part long, before long, n_tokens long, ids binary").checkpoint()
    counts = tokens.select("ids").mapInArrow(_counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).orderBy("token").toPandas()  # as many rows as the vocabulary at most
    sizes = {r.part: r.n for r in tokens.groupBy("part").agg(F.sum("n_tokens").alias("n")).collect()}  # a row for each partition
    starts = dict(zip(sorted(sizes), np.cumsum([0, *(sizes[k] for k in sorted(sizes))]).tolist(), strict=False))
    weights = np.bincount(counts["token"].astype(np.int64), counts["n"], minlength=1)
    frequency = rans.FrequencyTable.from_counts(weights).frequency
    spark.createDataFrame([(frequency.astype("<u4").tobytes(),)], "frequency binary").write.parquet(f"{path}/frequencies")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable(frequency)
        docs, start, ids, size = [], 0, [], 0

        def block() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([start]), pa.array([docs], pa.list_(to_arrow_type(kind))), pa.array([[len(x) for x in ids]], pa.list_(pa.int64())),
                pa.array([rans.encode(np.concatenate(ids), table)], pa.binary())], ["start", "doc_ids", "lengths", "block"])

        for batch in batches:
            for doc, part, before, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not docs:
                    start = starts[part] + before
                docs.append(doc)
                ids.append(_ids(packed))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    docs, ids, size = [], [], 0
        if docs:
            yield block()

    blocks = tokens.select("doc_id", "part", "before", "ids").mapInArrow(encoded, f"start long, doc_ids array<{kind.simpleString()}>, lengths array<long>, block binary")
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (doc_id, start, n_tokens, token_ids) for each document in the folder.

    start is the number of ids of all documents before it. token_ids are little-endian 32-bit integers.
    """
    frequency = np.frombuffer(spark.read.parquet(f"{path}/frequencies").first().frequency, "<u4")
    blocks = spark.read.parquet(f"{path}/blocks")
    kind = blocks.schema["doc_ids"].dataType.elementType

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = rans.FrequencyTable(frequency)
        for batch in batches:
            for start, docs, lengths, block in zip(*(batch.column(c) for c in ("start", "doc_ids", "lengths", "block")), strict=True):
                ids = rans.decode(block.as_py(), table)
                ends = np.cumsum([0, *lengths.as_py()])
                yield pa.RecordBatch.from_arrays([
                    docs.values, pa.array(start.as_py() + ends[:-1]), pa.array(np.diff(ends)),
                    pa.array([ids[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())], ["doc_id", "start", "n_tokens", "token_ids"])

    return blocks.mapInArrow(decoded, f"doc_id {kind.simpleString()}, start long, n_tokens long, token_ids binary")
