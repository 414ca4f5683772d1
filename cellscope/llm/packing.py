"""Packing tokenized documents into training sequences of fixed capacity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cellscope.llm.tokens import encoder

#: Pieces shorter than this part of the capacity are not cut further.
SHORTEST_PART = 16

PIECE = "doc_id {}, start long, length long, token_ids binary, doc_tokens long, sequence_id long, offset long"


def cut(length: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Cut a document into pieces (length, count), where a sequence holds count pieces of that class.

    Whole sequences come first. What is left gives the longest pieces that fit some whole
    number of times, and a short end, which joins the class of the next longer piece.
    """
    while length:
        count = -(-capacity // length)
        size = capacity // count
        if length < capacity // SHORTEST_PART:
            count, size = capacity // length, length
        yield size, count
        length -= size


def _packed(tokenizer: str, end: int, capacity: int, kind: pa.DataType):
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    types = [kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        waiting: dict[int, list] = defaultdict(list)  # class -> pieces (document, start, ids, document's length)
        out: list[tuple] = []

        def close(pieces: list) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, ids, total in pieces:
                out.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence += 1

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names)
            out.clear()
            return batch

        for batch in batches:
            docs = batch.column(0)
            for first, _, ids, starts in encoder(tokenizer).slices(batch.column(1), end):
                for i in range(len(starts) - 1):
                    doc, own, at = docs[first + i].as_py(), ids[starts[i] : starts[i + 1]], 0
                    for size, count in cut(len(own), capacity):
                        waiting[count].append((doc, at, own[at : at + size].copy(), len(own)))
                        at += size
                        if len(waiting[count]) == count:
                            close(waiting.pop(count))
                if out:
                    yield rows()
        line, room = [], capacity
        for doc, at, ids, total in (p for count in sorted(waiting) for p in waiting[count]):
            while len(ids):
                line.append((doc, at, ids[:room], total))
                at, ids, room = at + len(line[-1][2]), ids[room:], room - len(line[-1][2])
                if not room:
                    close(line)
                    line, room = [], capacity
        if line:
            close(line)
        if out:
            yield rows()

    return pack


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end: int = 1) -> DataFrame:
    """Cut and pack every document of docs (doc_id, text, ...) into sequences of at most capacity tokens.

    A document is its token ids by the tokenizer file, then the id end; NULL text counts as
    empty, so it is that one id. Returns one row per piece: the document, where the piece
    starts in it, its length, its ids as little-endian 32-bit integers, the document's number
    of tokens, the sequence, and where the piece starts there. Rows that repeat a doc_id, or
    lack one, are documents of their own.

    Pieces are sorted into classes by how many fit a sequence, and each task closes a
    sequence of a class when it has that many, without a shuffle or a look at other tasks.
    Pieces that wait in unfinished sequences when a task ends are laid end to end and cut at the
    capacity, so a task leaves at most one sequence partly filled.
    """
    kind = docs.schema["doc_id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    return docs.select("doc_id", "text").mapInArrow(_packed(tokenizer, end, capacity, to_arrow_type(kind)), PIECE.format(kind.simpleString()))
