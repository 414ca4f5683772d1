"""Repair of conversations whose turns are blank, repeated, cut off, missing or out of order.

A conversation is in order when it is empty or goes: a system turn or none, then user and assistant in
turn, ending with the assistant. The cheapest edits that bring one in order are found by a Viterbi search
over the places in this pattern. Its backpointers form a tree. Edits are
given out once all survivors descend from them, so memory holds only what is still open.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: From any place in the pattern every other one's continuations can be made good for this much.
SPARE = 7
#: Rows of output that are put together, and characters of text at which they are given out earlier.
ROWS, CHARACTERS = 4096, 1 << 22
BLANKS = " \t\n\x0b\x0c\r"

# Places in the pattern: nothing so far, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}


def _following(place: int) -> int:
    """Where a turn of the role that is due leads."""
    return ASSISTANT if place == USER else USER


class _Edit:
    """A survivor's last edits, with the number of survivors and later edits that build on them."""

    __slots__ = ("before", "letters", "uses")

    def __init__(self, before: _Edit | None, letters: str):
        self.before, self.letters, self.uses = before, letters, 0
        if before is not None:
            before.uses += 1


def _release(edit: _Edit | None) -> None:
    while edit is not None:
        edit.uses -= 1
        if edit.uses:
            return
        edit = edit.before


@lru_cache(maxsize=65536)
def _step(survivors: tuple[tuple[int, int], ...], initial: str, unwanted: bool, cut: bool) -> tuple[tuple, tuple]:
    """Survivors (place, cost) after a further row, and where each comes from: (number of the earlier survivor, edits).

    Survivors stand in the order of all their edits so far as text. No survivor's edits begin with all of another's,
    since each ends with the edit of the same row. So this order settles ties over any length.
    """
    best: dict[int, tuple[int, int, str]] = {}

    def offer(place: int, *path: int | str) -> None:
        best[place] = min(best.get(place, path), path)

    for rank, (place, cost) in enumerate(survivors):
        offer(place, cost + DELETE, rank, "D")  # inserting before a deleted row is never first: DI comes before ID
        for inserted in range(0 if unwanted else 3):
            so_far = cost + inserted * INSERT + cut * CUT_OFF
            if (initial, place) in _KEPT:
                offer(_KEPT[initial, place], so_far, rank, "I" * inserted + "K")
            offer(_following(place), so_far + REROLE, rank, "I" * inserted + "R")
            place = _following(place)
    least = min(cost for cost, _, _ in best.values())
    kept = sorted((rank, letters, place, cost - least) for place, (cost, rank, letters) in best.items() if cost <= least + SPARE)
    return tuple((place, cost) for _, _, place, cost in kept), tuple((rank, letters) for rank, letters, _, _ in kept)


def cheapest_edits(rows: Iterable[tuple[str, bool, bool]]) -> Iterator[str]:
    """Yield the edits of each row (role initial, whether it must go, whether it is cut off), then those after the last row.

    K keeps the row, R gives it the role that is due, D deletes it, and each I before that inserts a turn.
    Of equally cheap edits, the first in the order of text are taken. The edits of a row come as soon as
    all survivors agree on them, not only at the end.
    """
    root = _Edit(None, "")
    survivors, ends = ((START, 0),), [root]
    root.uses = 1
    unsettled, limit = 0, 16

    def settled() -> Iterator[str]:
        nonlocal root, unsettled
        path, edit = [], ends[0]
        while edit is not root:
            path.append(edit)
            edit = edit.before
        while path and root.uses == 1:
            root = path.pop()
            root.before = None
            unsettled -= 1
            yield root.letters

    for row in rows:
        survivors, steps = _step(survivors, *row)
        new = [_Edit(ends[rank], letters) for rank, letters in steps]
        for edit in new:
            edit.uses = 1
        for edit in ends:
            _release(edit)
        ends = new
        unsettled += 1
        if unsettled >= limit:
            yield from settled()
            limit = max(16, 2 * unsettled)
    last = {START: "", ASSISTANT: "", USER: "I", SYSTEM: "II"}
    _, rank = min((cost + INSERT * len(last[place]), rank) for rank, (place, cost) in enumerate(survivors))
    for i, edit in enumerate(ends):
        if i != rank:
            _release(edit)
    ends = [ends[rank]]
    yield from settled()
    yield last[survivors[rank][0]]


def _edited(rows: Iterable[tuple]) -> Iterator[tuple]:
    """Turn the rows (turn, role, text, fault) of a conversation into edits (turn, role, text, fault, edit, new_role)."""
    waiting: deque[tuple] = deque()

    def read() -> Iterator[tuple[str, bool, bool]]:
        for row in rows:
            waiting.append(row)
            yield row[1][:1], row[3] in ("blank", "duplicate"), row[3] == "truncated"

    place = START
    for letters in cheapest_edits(read()):
        for letter in letters:
            due = "assistant" if place == USER else "user"
            if letter == "I":
                yield None, None, "", None, "insert", due
                place = _following(place)
                continue
            turn, role, text, fault = waiting.popleft()
            if letter == "K":
                yield turn, role, text, fault, "keep", role
                place = _KEPT[role[:1], place]
            elif letter == "R":
                yield turn, role, text, fault, "rerole", due
                place = _following(place)
            else:
                yield turn, role, text, fault, "delete", None


def _streamed(batches: Iterator[pa.RecordBatch], change: Callable[[Iterator[tuple]], Iterator[tuple]],
              columns: Callable[[pa.Schema], list], text: int) -> Iterator[pa.RecordBatch]:
    """Pass the rows of all batches through change, one stream, and batch the result by rows and the length of its text column."""
    first = next(batches, None)
    if first is None:
        return
    schema = pa.schema(columns(first.schema))
    waiting: list[tuple] = []
    size = 0

    def rows() -> Iterator[tuple]:
        for batch in chain([first], batches):
            for i in range(0, batch.num_rows, 1024):
                yield from zip(*(c.to_pylist() for c in batch.slice(i, 1024).columns), strict=True)

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting, strict=True), schema, strict=True)], schema=schema)

    for row in change(rows()):
        waiting.append(row)
        size += len(row[text])
        if len(waiting) == ROWS or size > CHARACTERS:
            yield batch()
            waiting, size = [], 0
    if waiting:
        yield batch()


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Return the edits that bring the conversations of rows (conv_id, turn, role, text, ...) in order, in order.

    The result has one row for each row and each inserted turn: (conv_id, turn, role, text, fault, edit, new_role).
    The repaired conversation is (new_role, text) where edit isn't 'delete'. Rows of a conversation stand
    together in one partition, by turn with NULL first, then by role and text. A NULL role or text counts as
    one space, and rows without conv_id are one conversation.

    fault is the row's first one: 'blank' without any character but white space, 'duplicate' if role and text
    occurred earlier in the conversation, 'truncated' if the last other character is none of . ! ?.
    Blank and duplicate rows are deleted. Of all edits that leave a conversation in order, the cheapest are made:
    a new role costs 3, a deletion 4, an inserted empty turn 3, and a truncated row that stays 3.

    A conversation passes through one task as a stream, whatever its length. The task
    sorts on disk and keeps only rows whose edit is still open.
    """
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    rows = rows.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    text = F.rtrim("text", F.lit(BLANKS))
    copy = F.expr("row_number() OVER (PARTITION BY conv_id, role, text ORDER BY turn NULLS FIRST)")
    rows = rows.withColumn("copy", copy).withColumn("fault", F.when(text == "", "blank").when(F.col("copy") > 1, "duplicate").when(
        ~F.right(text, F.lit(1)).isin(".", "!", "?"), "truncated"))
    rows = rows.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text", "copy")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edits(found: Iterator[tuple]) -> Iterator[tuple]:
            for conversation, part in groupby(found, key=lambda row: row[0]):
                for edit in _edited(row[1:] for row in part):
                    yield conversation, *edit

        texts = [(c, pa.string()) for c in ("role", "text", "fault", "edit", "new_role")]
        yield from _streamed(batches, edits, lambda given: [given.field(0), given.field(1), *texts], 3)

    return rows.select("conv_id", "turn", "role", "text", "fault").mapInArrow(
        run, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, fault string, edit string, new_role string")


def _report(edits: Iterable[tuple]) -> tuple:
    turns, first, last = 0, None, None
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    illegal = cost = 0
    before, audit, digest, started = None, [], hashlib.sha256(), False
    for turn, role, text, fault, edit, new_role in edits:
        audit.append(edit[0].upper())
        cost += {"keep": 0, "rerole": REROLE, "delete": DELETE, "insert": INSERT}[edit]
        if edit != "insert":
            if turn is not None and turn != last:
                turns, first, last = turns + 1, turn if first is None else first, turn
            if fault:
                counts[fault] += 1
                cost += CUT_OFF * (fault == "truncated" and edit != "delete")
            illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
        if edit != "delete":
            digest.update(("\n" * started + f"{new_role}:{text}").encode())
            started = True
    gaps = int(last - first) + 1 - turns if turns else 0
    return gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()


def conversation_report(rows: DataFrame) -> DataFrame:
    """One row for each conversation of rows (conv_id, turn, role, text, ...): its faults and how it was repaired.

    gaps counts the turn numbers missing between the first and the last, blank, duplicate and truncated the
    rows by fault, and illegal the neighbouring rows whose roles can't follow each other. cost, audit and
    repaired_sha256 are the price of the edits, their initials, and the SHA-256 of the repaired lines "role:text".
    """
    repaired = repair_conversations(rows)
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports(found: Iterator[tuple]) -> Iterator[tuple]:
            for conversation, part in groupby(found, key=lambda row: row[0]):
                yield conversation, *_report(row[1:] for row in part)

        yield from _streamed(batches, reports, lambda given: [given.field(0), *((c, pa.int64()) for c in numbers), ("audit", pa.string()), ("repaired_sha256", pa.string())], 7)

    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return repaired.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in numbers)}, audit string, repaired_sha256 string")
