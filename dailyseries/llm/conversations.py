"""Repair of conversations: the cheapest edits that leave one system turn at most and then user and assistant in turn.

A conversation is read as a stream in order of its turns. For each state it can be in, the cheapest edits so far
survive. They are branches of one tree of edits, whose nodes count the branches that need them. As soon as all
survivors share their first edits, these are certain and leave the memory. Survivors of equal cost are compared by all
their edits that are not certain yet.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailyseries.llm.broadcasting import sent_if_small
from dailyseries.session import computed_once

SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# What a conversation can end with: nothing, a system turn, a question, an answer. Only the first and last may stay.
START, SYSTEM, ASKED, ANSWERED = range(4)
# From any state, what follows can be had from any other at this additional cost. Survivors that cost more are hopeless.
DETOUR = 5


class Edit:
    """A node of the tree: an edit after those of its parent.

    ``jump`` leads to an ancestor far above, at the same depth for all nodes of one depth, so that the place where
    two branches part is found in few steps.
    """

    __slots__ = ("parent", "letter", "depth", "jump", "children", "survives", "attached")

    def __init__(self, parent: Edit | None, letter: str):
        self.parent, self.letter, self.children, self.survives, self.attached = parent, letter, [], False, parent is None
        if parent is None:
            self.depth, self.jump = 0, self
        else:
            far = parent.jump
            self.depth = parent.depth + 1
            self.jump = far.jump if parent.depth - far.depth == far.depth - far.jump.depth else parent

    def comes_before(self, other: Edit) -> bool:
        """Whether the edits up to this one, as text, sort before those up to the other."""
        a, b = self, other
        while a.depth > b.depth:
            a = a.jump if a.jump.depth >= b.depth else a.parent
        while b.depth > a.depth:
            b = b.jump if b.jump.depth >= a.depth else b.parent
        if a is b:
            return self.depth < other.depth
        while a.parent is not b.parent:
            a, b = (a.jump, b.jump) if a.jump is not b.jump else (a.parent, b.parent)
        return a.letter < b.letter


class Repair:
    """The survivors of one conversation. ``add`` and ``finish`` return the edits that have become certain."""

    def __init__(self):
        self.root = Edit(None, "")
        self.root.survives = True
        self.best = {START: (0, self.root)}

    @staticmethod
    def _offer(best: dict, state: int, cost: int, before: Edit, letter: str) -> None:
        known = best.get(state)
        if known is None or cost <= known[0]:
            edit = Edit(before, letter)
            if known is None or cost < known[0] or edit.comes_before(known[1]):
                best[state] = cost, edit

    def _with_inserts(self) -> dict:
        """The survivors, and what they become by inserted turns; more than two in a row are never worth it."""
        best = dict(self.best)
        for state, (cost, edit) in self.best.items():
            if state != ASKED:
                self._offer(best, ASKED, cost + COST[INSERT], edit, INSERT)
        if ASKED in best:
            self._offer(best, ANSWERED, best[ASKED][0] + COST[INSERT], best[ASKED][1], INSERT)
        return best

    def _survive(self, best: dict) -> list[str]:
        """Replaces the survivors, drops branches that no survivor needs, and returns what all survivors share."""
        for _, edit in best.values():
            edit.survives = True
            while not edit.attached:
                edit.attached = True
                edit.parent.children.append(edit)
                edit = edit.parent
        kept = {id(edit) for _, edit in best.values()}
        for _, edit in self.best.values():
            edit.survives = id(edit) in kept
            while not edit.survives and not edit.children and edit.parent is not None:
                edit.parent.children.remove(edit)
                edit = edit.parent
        self.best, certain = best, []
        while not self.root.survives and len(self.root.children) == 1:
            child = self.root.children.pop()
            child.parent, self.root = None, child
            certain.append(child.letter)
        return certain

    def add(self, role: str, fault: str | None) -> list[str]:
        """Takes the next turn, with the initial of its role."""
        best = {}
        for state, (cost, edit) in self._with_inserts().items():
            self._offer(best, state, cost + COST[DELETE], edit, DELETE)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += fault == TRUNCATED
            wanted, after = ("a", ANSWERED) if state == ASKED else ("u", ASKED)
            self._offer(best, after, cost + COST[REROLE], edit, REROLE)
            if role == wanted:
                self._offer(best, after, cost + COST[KEEP], edit, KEEP)
            elif role == "s" and state == START:
                self._offer(best, SYSTEM, cost + COST[KEEP], edit, KEEP)
        least = min(cost for cost, _ in best.values())
        return self._survive({state: x for state, x in best.items() if x[0] <= least + DETOUR})

    def finish(self) -> list[str]:
        """The rest of the edits, once all turns were taken."""
        ends = {state: x for state, x in self._with_inserts().items() if state in (START, ANSWERED)}
        cost, edit = next(iter(ends.values()))
        for other_cost, other in ends.values():
            if other_cost < cost or other_cost == cost and other.comes_before(edit):
                cost, edit = other_cost, other
        return self._survive({ANSWERED: (cost, edit)}) if edit is not self.root else []


EDITS = "conv_id {kind}, turn long, given_role string, fault string, edit string, role string, text string"


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations whose rows follow each other in order."""
    names, out, held = ["conv_id", "turn", "given_role", "fault", "edit", "role", "text"], [], 0
    repair, conversation, last, waiting, state = None, None, None, deque(), START
    kinds = None

    def certain(letters: list[str]) -> None:
        nonlocal state
        for letter in letters:
            turn, role, fault, text = waiting.popleft() if letter != INSERT else (None, None, None, "")
            given = role
            if letter == DELETE:
                role = text = None
            elif letter == KEEP and role[0] == "s":
                state = SYSTEM
            else:
                initial, state = ("assistant", ANSWERED) if state == ASKED else ("user", ASKED)
                role = role if letter == KEEP else initial
            out.append((conversation, turn, given, fault, letter, role, text))

    def batch() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * len(names)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)

    for rows in batches:
        kinds = [rows["conv_id"].type, pa.int64(), *[pa.string()] * 5]
        for conv_id, turn, role, text, first_turn in zip(*(rows[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "first_turn"))):
            if repair is None or conv_id != conversation:
                if repair:
                    certain(repair.finish())
                repair, conversation, last, state = Repair(), conv_id, None, START
            seen = text.rstrip(SPACE)
            # Equal rows of one turn follow each other; the first of them is no duplicate.
            again = first_turn is not None and ((turn is not None and (first_turn < turn)) or last == (turn, role, text))
            fault = BLANK if not seen else DUPLICATE if again else TRUNCATED if seen[-1] not in ".!?" else None
            last = turn, role, text
            waiting.append((turn, role, fault, text))
            certain(repair.add(role[:1], fault))
            held += len(text)
            if len(out) >= 10_000 or held > 1 << 23:
                held = 0
                yield batch()
    if repair:
        certain(repair.finish())
        yield batch()


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """The edits that repair each conversation, in order within a partition, with the turns they give.

    ``conversations`` has conv_id, turn, role and text; a null role or text counts as one space, null turns come first,
    and rows of one turn are taken in order of role and text. Roles are told by their first letter. A turn is ``blank``
    without visible text, ``duplicate`` where an earlier one has the same role and text, and ``truncated`` where its text
    does not end with ``.``, ``!`` or ``?``. The first of these is its fault.

    Keeping a turn (edit K) is free, giving it the role of user or assistant (R) costs 2, deleting it (D) 3 and inserting
    an empty one (I) 2; each truncated turn that stays costs 1. Blank and duplicate turns are deleted. Of the cheapest
    repairs the one whose letters sort first is taken. Returns conv_id, turn, given_role, fault, edit and the new role and
    text (null where deleted). Rows without conv_id form one conversation; an empty table gives no rows.

    One task reads a conversation from its beginning to its end, but holds only the turns whose edits are not certain.
    """
    space = F.lit(" ")
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    earliest = F.lit(-(1 << 63))
    repeated = (rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), F.col("digest").alias("_digest"))
                .agg(F.min(F.coalesce("turn", earliest)).alias("first_turn"), F.count("*").alias("_rows")).filter("_rows > 1").drop("_rows"))
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.col("digest") == F.col("_digest"))
    return (rows.join(sent_if_small(computed_once(repeated)), same, "left").select("conv_id", "turn", "role", "text", "first_turn")
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
            .mapInArrow(_repair, EDITS.format(kind=rows.schema["conv_id"].dataType.simpleString())))


class Report:
    """What the edits of one conversation add up to, taken one by one."""

    def __init__(self):
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.edits, self.checksum, self.kept = [], hashlib.sha256(), False

    def add(self, turn: int | None, given_role: str | None, fault: str | None, edit: str, role: str | None, text: str | None) -> None:
        if edit != INSERT:
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.turns += 1
            self.illegal += self.role is not None and self.role + given_role[:1] not in ("su", "ua", "au")
            self.role = given_role[:1]
        if fault:
            self.faults[fault] += 1
        self.cost += COST[edit] + (fault == TRUNCATED and edit != DELETE)
        self.edits.append(edit)
        if edit != DELETE:
            line = f"{role}:{text}"
            self.checksum.update((f"\n{line}" if self.kept else line).encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.edits), self.checksum.hexdigest()


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: what was wrong with it, its cheapest repair, and a checksum of the repaired text.

    gaps counts turn numbers that are missing between the first and the last, blank, duplicate and truncated the turns
    with that fault, and illegal the neighbouring turns whose roles cannot follow each other. cost and audit are the
    cost and the letters of the edits of :func:`repaired_turns`, which states how odd rows are read. repaired_sha256 is
    that of the lines ``role:text``.
    """
    numbers = ["gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"]
    texts = ["audit", "repaired_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, current, out, kind = None, None, [], None

        def batch() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 9
            out.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [kind, *[pa.int64()] * 6, *[pa.string()] * 2])], ["conv_id", *numbers, *texts])

        for rows in batches:
            kind = rows["conv_id"].type
            for conv_id, *edit in zip(*(c.to_pylist() for c in (rows[n] for n in ("conv_id", "turn", "given_role", "fault", "edit", "role", "text")))):
                if current is None or conv_id != conversation:
                    if current:
                        out.append((conversation, *current.row()))
                    conversation, current = conv_id, Report()
                current.add(*edit)
            yield batch()
        if current:
            out.append((conversation, *current.row()))
            yield batch()

    edits = repaired_turns(conversations)
    schema = f"conv_id {edits.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, {', '.join(f'{n} string' for n in texts)}"
    return edits.mapInArrow(report, schema)  # in the same tasks, as the edits lie in order there
