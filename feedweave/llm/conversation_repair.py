"""Repair the structure of conversations at the least cost, by Four-Russians block tables.

A sound conversation is an optional system turn and then users and assistants in turn, the
assistant last.  Turns may be kept, given another role or deleted, and empty ones inserted:

=======  ====================================================  ====
edit     does                                                  cost
=======  ====================================================  ====
``K``    keeps a turn                                          0
``R``    makes a turn the user's or the assistant's            2
``D``    deletes a turn; blank and repeated ones must go       3
``I``    inserts an empty turn of the user or the assistant    2
=======  ====================================================  ====

A turn that is cut off and not deleted costs 1 more.

At any point, what the rest costs depends on where the conversation stands: before its first turn,
after the system's, the user's or the assistant's.  Less their least, these four costs take only a
few dozen different values.  So for each of them and every block of ``BLOCK`` turns, a table holds
the costs before the block.  A conversation is read from its end, a block at a time, by looking them
up.  Then each block is expanded from its end once more, and the edits are traced from the front:
of all cheapest ones, those that come first in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import tasks

#: Turns that one table entry covers.
BLOCK = 4
RELABEL, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Where a conversation stands: at its start, or after a turn of the system, the user or the assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where the user's or assistant's turn leads that may come next, and who speaks it.
_ONWARDS = (USER, USER, ASSISTANT, USER)
_SPEAKER = {USER: "user", ASSISTANT: "assistant"}
#: Where keeping a turn leads, by the first letter of its role.
_KEPT = ({START: SYSTEM}, {START: USER, SYSTEM: USER, ASSISTANT: USER}, {USER: ASSISTANT}, {})
_INITIALS = "sua"
#: Kinds of turns: twice the place of its initial, 1 more if cut off; the last one must be deleted.
MUST_GO = 8
KINDS = 9

_SPACE = r"\x20\x09-\x0D"


def _before(after: tuple[int, ...], kind: int) -> tuple[int, ...]:
    """What the rest costs before a turn of this kind, given the costs after it."""
    costs = [DELETE + c for c in after]
    if kind != MUST_GO:
        for at, onwards in enumerate(_ONWARDS):
            costs[at] = min(costs[at], RELABEL + kind % 2 * CUT_OFF + after[onwards])
        for at, onwards in _KEPT[kind // 2].items():
            costs[at] = min(costs[at], kind % 2 * CUT_OFF + after[onwards])
    return _with_inserts(costs)


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for _ in costs:
        costs = [min(c, INSERT + costs[onwards]) for c, onwards in zip(costs, _ONWARDS)]
    return tuple(costs)


#: What is left to pay after the last turn.
_END = _with_inserts([0, 1 << 20, 1 << 20, 0])


def _edits(after: tuple[int, ...], kind: int, at: int) -> tuple[str, int]:
    """The first of the cheapest edits up to and including a turn of this kind, and where they lead."""
    before, edits = _before(after, kind), ""
    while True:
        extra = kind % 2 * CUT_OFF
        if before[at] == DELETE + after[at]:
            return edits + "D", at
        if before[at] == INSERT + before[_ONWARDS[at]]:
            edits, at = edits + "I", _ONWARDS[at]
        elif kind != MUST_GO and at in _KEPT[kind // 2] and before[at] == extra + after[_KEPT[kind // 2][at]]:
            return edits + "K", _KEPT[kind // 2][at]
        else:
            return edits + "R", _ONWARDS[at]


class _Tables:
    """All cost vectors less their least, and where turns and blocks of turns lead from each."""

    def __init__(self) -> None:
        least = min(_END)
        self.vectors = [tuple(c - least for c in _END)]
        known, steps, costs = {self.vectors[0]: 0}, [], []
        for vector in self.vectors:  # grows meanwhile
            steps.append([])
            costs.append([])
            for kind in range(KINDS):
                before = _before(vector, kind)
                normal = tuple(c - min(before) for c in before)
                if normal not in known:
                    known[normal] = len(self.vectors)
                    self.vectors.append(normal)
                steps[-1].append(known[normal])
                costs[-1].append(min(before))
        self.step, self.step_cost = np.array(steps), np.array(costs)
        self.block, self.block_cost = self.step, self.step_cost
        for _ in range(BLOCK - 1):
            cost = self.block_cost[..., None] + self.step_cost[self.block]
            self.block_cost = np.moveaxis(cost, -1, 1)
            self.block = np.moveaxis(self.step[self.block], -1, 1)
        self.block, self.block_cost = (t.reshape(len(steps), -1) for t in (self.block, self.block_cost))
        self.edits = [[[_edits(v, kind, at) for at in range(4)] for kind in range(KINDS)] for v in self.vectors]


@lru_cache(maxsize=1)
def _tables() -> _Tables:
    return _Tables()


def cheapest_edits(kinds: np.ndarray) -> tuple[int, Iterator[str]]:
    """The least cost of repairing turns of these kinds, and the edits up to each turn, then those after the last."""
    t = _tables()
    first = len(kinds) % BLOCK
    codes = kinds[first:].reshape(-1, BLOCK) @ KINDS ** np.arange(BLOCK)[::-1]
    after, total = [0], min(_END)
    for code in codes[::-1].tolist():
        total += int(t.block_cost[after[-1], code])
        after.append(int(t.block[after[-1], code]))
    last = after[-1]
    for kind in kinds[:first][::-1].tolist():
        total += int(t.step_cost[last, kind])
        last = int(t.step[last, kind])

    def trace() -> Iterator[str]:
        at, start = START, 0
        for stop, vector in zip(range(first, len(kinds) + 1, BLOCK), after[::-1]):
            block = kinds[start:stop].tolist()
            inner = [vector]
            for kind in block[:0:-1]:
                inner.append(int(t.step[inner[-1], kind]))
            for kind, v in zip(block, inner[::-1]):
                edits, at = t.edits[v][kind][at]
                yield edits
            start = stop
        yield "I" * (_END[at] // INSERT)

    return total + t.vectors[last][START], trace()


def _described(turns: DataFrame) -> DataFrame:
    """Each turn twice: first what decides its repair, then its text.  All of a conversation's first ones come first."""
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    digest = [F.xxhash64("role", "text"), F.xxhash64("text", "role")]
    blank = ~F.col("text").rlike(f"[^{_SPACE}]")
    cut_off = ~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z")
    fault = F.when(blank, 2).when(cut_off, 1).otherwise(0)
    described = turns.select("*", digest[0].alias("a"), digest[1].alias("b"), fault.alias("fault"))
    twice = F.explode(F.array(F.lit(False), F.lit(True))).alias("is_text")
    rows = described.select("*", twice).withColumn("text", F.when(F.col("is_text"), F.col("text")))
    return rows.repartition(tasks(turns), "conv_id").sortWithinPartitions(
        "conv_id", "is_text", F.col("turn").asc_nulls_first(), "role", "a", "b"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, dict, Iterator[tuple[str, str, str]]]]:
    """Each conversation's id, figures and edited turns: edit, role and text.  Texts are never held together."""
    for conv_id, rows in groupby(_rows(batches), key=lambda r: r[0]):
        figures = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal"), 0)
        kinds, seen, turns, before = bytearray(), set(), [], ""
        texts = None
        for row in rows:
            _, turn, role, text, a, b, fault, is_text = row
            if is_text:
                texts = row
                break
            if turn is not None:
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            initial = role[:1]
            fault = "blank" if fault == 2 else "duplicate" if (a, b) in seen else "truncated" if fault else None
            seen.add((a, b))
            if fault:
                figures[fault] += 1
            if kinds and before + initial not in ("su", "ua", "au"):
                figures["illegal"] += 1
            place = _INITIALS.find(initial) if initial else -1
            must_go = fault in ("blank", "duplicate")
            kinds.append(MUST_GO if must_go else (place if place >= 0 else 3) * 2 + (fault == "truncated"))
            before = initial
        if turns:
            figures["gaps"] = turns[1] - turns[0] + 1 - turns[2]
        figures["cost"], edits = cheapest_edits(np.frombuffer(bytes(kinds), np.uint8).astype(np.int64))

        def edited(row=texts, rows=rows, edits=edits):
            at = START
            for some in edits:
                for edit in some:
                    if edit == "I":
                        at = _ONWARDS[at]
                        yield "I", _SPEAKER[at], ""
                        continue
                    role, text = row[2], row[3]
                    if edit == "R":
                        at = _ONWARDS[at]
                        role = _SPEAKER[at]
                    elif edit == "K":
                        at = _KEPT[_INITIALS.find(role[:1])][at]
                    yield edit, role, text
                    row = next(rows, None)

        yield conv_id, figures, edited()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of each conversation as repaired: conv_id, place from 1, ``edit``, role and text.

    ``turns`` has conv_id, turn, role and text; a conversation's rows are in order of turn, nulls
    first, then of role.  Null roles and texts count as one space, null ids as one conversation.
    Deleted turns are in the result too, with edit ``D`` and their old role and text.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits = ((c, *turn) for c, _, edited in _conversations(batches) for turn in enumerate(edited, 1))
        while some := list(islice(edits, 1000)):
            ids, places, turns = zip(*some)
            kinds, roles, texts = zip(*turns)
            yield pa.RecordBatch.from_pydict(
                {
                    "conv_id": pa.array(ids, pa.int64()),
                    "place": pa.array(places, pa.int64()),
                    "edit": kinds,
                    "role": roles,
                    "text": texts,
                }
            )

    return _described(turns).mapInArrow(repair, "conv_id long, place long, edit string, role string, text string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the cost and letters of its repair, and a hash of the repaired turns.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not follow each other.
    Each turn counts under its first fault: ``blank``, ``duplicate`` (role and text came before in
    the conversation) or ``truncated``.  ``audit`` has the edits' letters in order.  The hash is over
    ``role:text`` of all turns left, one a line.

    One hash over a conversation means that one task reads all of it.  The texts pass through that
    task one by one; what it holds is some hundred bytes a turn.
    """
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for conv_id, figures, edited in _conversations(batches):
            audit, digest, between = [], hashlib.sha256(), b""
            for edit, role, text in edited:
                audit.append(edit)
                if edit != "D":
                    digest.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            out.append({"conv_id": conv_id, **figures, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            if len(out) == 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        yield pa.RecordBatch.from_pylist(out, schema)

    names = [("conv_id", pa.int64()), *[(c, pa.int64()) for c in columns], ("audit", pa.string()), ("repaired_sha256", pa.string())]
    schema = pa.schema(names)
    types = "conv_id long, " + ", ".join(f"{c} long" for c in columns) + ", audit string, repaired_sha256 string"
    return _described(turns).mapInArrow(report, types)
