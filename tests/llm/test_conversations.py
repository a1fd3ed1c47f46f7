"""Repair of conversations against a search over all edits."""

from __future__ import annotations

import hashlib
import random

from dailyseries.llm.conversations import Repair, repair_report, repaired_turns


def _cheapest(turns):
    """The cheapest edits, ties by their letters, with every state's whole text of edits kept."""
    best = {0: (0, "")}

    def offer(found, state, cost, edits):
        if state not in found or (cost, edits) < found[state]:
            found[state] = cost, edits

    def inserted(found):
        for _ in range(3):
            found = dict(found)
            for state, (cost, edits) in list(found.items()):
                offer(found, 3 if state == 2 else 2, cost + 2, edits + "I")
        return found

    for role, fault in turns:
        found = {}
        for state, (cost, edits) in inserted(best).items():
            offer(found, state, cost + 3, edits + "D")
            if fault not in ("blank", "duplicate"):
                cost, after = cost + (fault == "truncated"), 3 if state == 2 else 2
                offer(found, after, cost + 2, edits + "R")
                if role == ("a" if state == 2 else "u"):
                    offer(found, after, cost, edits + "K")
                if role == "s" and state == 0:
                    offer(found, 1, cost, edits + "K")
        best = found
    return min(x for state, x in inserted(best).items() if state in (0, 3))[1]


def test_edits_are_the_cheapest():
    rng = random.Random(4)
    for n in range(4000):
        turns = [(rng.choice("uuaasx" if n % 3 else "us"), rng.choice([None, None, None, "truncated", "blank", "duplicate"] if n % 2 else [None]))
                 for _ in range(rng.randrange(1, 11))]
        repair = Repair()
        assert "".join("".join(repair.add(*turn)) for turn in turns) + "".join(repair.finish()) == _cheapest(turns), turns


def test_certain_edits_leave_the_memory():
    repair = Repair()
    assert sum(len(repair.add("ua"[i % 2], None)) for i in range(10_000)) > 9_990


# Made-up turns with gaps, repeated rows, null turns and roles, and text that breaks off.
ROWS = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 4, "user", "Still there?"), (1, 5, "assistant", "Yes, I am"),
        (2, 3, "assistant", " \n"), (2, None, "user", "Early."), (3, 0, None, "Who?"), (3, 1, "assistant", None), (None, 0, "user", "Nobody."), (None, 1, "assistant", "Right.")]
SCHEMA = "conv_id long, turn long, role string, text string"


def test_report(spark):
    table = spark.createDataFrame(ROWS, SCHEMA).selectExpr("*", "'x' AS edit")
    got = {r["conv_id"]: r for r in repair_report(table).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1])[1:] == (2, 0, 1, 1, 2, 6, "KKDIKK", digest("system:Be brief.", "user:Hi?", "assistant:", "user:Still there?", "assistant:Yes, I am"))
    assert tuple(got[2])[1:] == (0, 1, 0, 0, 0, 5, "KDI", digest("user:Early.", "assistant:"))
    assert tuple(got[3])[1:7] == (0, 1, 0, 0, 1, 6) and got[3]["audit"] == "DD"
    assert tuple(got[None])[1:] == (0, 0, 0, 0, 0, 0, "KK", digest("user:Nobody.", "assistant:Right."))
    assert repair_report(table.where("false")).count() == 0


def test_repaired_rows(spark):
    rows = [tuple(r) for r in repaired_turns(spark.createDataFrame(ROWS, SCHEMA).where("conv_id = 2")).collect()]
    assert rows == [(2, None, "user", None, "K", "user", "Early."), (2, 3, "assistant", "blank", "D", None, None), (2, None, None, None, "I", "assistant", "")]
