"""Repair of conversations, against all possible edits. The turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from cellscope.llm.conversations import cheapest_edits, conversation_report, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def plain_best(rows):
    """Try every way to keep, rerole and delete the rows and to insert turns between them."""
    choices = []
    for initial, unwanted, cut in rows:
        stay = [] if unwanted else [("K", 3 * cut, initial), ("R", 3 + 3 * cut, "u"), ("R", 3 + 3 * cut, "a")]
        choices.append([("D", 4, ""), *stay])
    found = []
    for edits in itertools.product(*choices):
        for gaps in itertools.product(["", "u", "a", "ua"], repeat=len(rows) + 1):
            if re.fullmatch("(s?(ua)+)?", gaps[0] + "".join(e[2] + g for e, g in zip(edits, gaps[1:], strict=True))):
                audit = "I" * len(gaps[0]) + "".join(e[0] + "I" * len(g) for e, g in zip(edits, gaps[1:], strict=True))
                found.append((sum(e[1] for e in edits) + 3 * audit.count("I"), audit))
    return min(found)[1]


def test_edits_are_the_cheapest_and_first():
    rnd = random.Random(5)
    for n in (0, 1, 2, 2, 2, *[3] * 60):
        rows = [(rnd.choice("suuaa x"), rnd.random() < 0.2, rnd.random() < 0.3) for _ in range(n)]
        assert "".join(cheapest_edits(rows)) == plain_best(rows), rows


def test_edits_come_before_the_conversation_ends():
    read = 0

    def rows():
        nonlocal read
        for i in range(10_000):
            read += 1
            yield "ua"[i % 2], False, False

    for given, _ in enumerate(cheapest_edits(rows())):
        assert read - given < 64


def test_report_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", 0), (1, 1, "assistant", "Yes?", 0), (1, 3, "user", "Go on", 0), (1, 4, "user", "Hi.", 0),  # cut off, then repeated
        (2, None, None, "Who?", 0), (2, 7, "assistant", None, 0),  # no role, no text
        (None, 5, "user", "A.", 0), (None, 5, "assistant", "B!", 0),  # no conv_id; equal turns go by role
        (3, 1, "user", " \t\n", 0),
    ]
    report = {r.conv_id: tuple(r)[1:] for r in conversation_report(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert report[1] == (1, 0, 1, 1, 1, 8, "KKDD", digest("user:Hi.\nassistant:Yes?"))
    assert report[2] == (0, 1, 0, 0, 1, 8, "DD", digest(""))
    assert report[3] == (0, 1, 0, 0, 0, 4, "D", digest(""))
    assert report[None] == (0, 0, 0, 0, 0, 6, "IKKI", digest("user:\nassistant:B!\nuser:A.\nassistant:"))


def test_repair_keeps_every_row_and_its_order(spark):
    rows = [(c, t, "user" if t % 3 else "assistant", f"{t}.", 0) for c in range(5) for t in range(50)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    given = [(r.conv_id, r.turn) for r in edits if r.edit != "insert"]
    assert sorted(given) == [(c, t) for c in range(5) for t in range(50)]
    assert all(given[i] < given[i + 1] for i in range(249) if given[i][0] == given[i + 1][0])
    for c in range(5):
        assert re.fullmatch("(ua)+", "".join(r.new_role[0] for r in edits if r.conv_id == c and r.edit != "delete"))


def test_empty_table(spark):
    assert conversation_report(spark.createDataFrame([], SCHEMA)).collect() == []
