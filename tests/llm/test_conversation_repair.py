"""Conversation repair against a search of all edits, on turns made up for the test."""

import hashlib
import itertools
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import Row

from feedweave.llm import conversation_repair as C

TURNS = "conv_id long, turn long, role string, text string"


def search(kinds):
    """Cost and letters of the first of all cheapest edits, by plain recursion."""
    onwards = {"": "u", "s": "u", "u": "a", "a": "u"}

    @lru_cache(maxsize=None)
    def rest(i, last, inserts):
        options = []
        if i == len(kinds):
            if last in ("", "a"):
                options.append((0, ""))
        else:
            kind, extra = kinds[i], kinds[i] % 2
            cost, edits = rest(i + 1, last, 0)
            options.append((3 + cost, "D" + edits))
            if kind != 8:
                cost, edits = rest(i + 1, onwards[last], 0)
                options.append((2 + extra + cost, "R" + edits))
                initial = "sua?"[kind // 2]
                if initial == onwards[last] or (initial == "s" and last == ""):
                    cost, edits = rest(i + 1, initial, 0)
                    options.append((extra + cost, "K" + edits))
        if inserts < 3:
            cost, edits = rest(i, onwards[last], inserts + 1)
            options.append((2 + cost, "I" + edits))
        return min(options, default=(10**6, ""))

    return rest(0, "", 0)


@pytest.mark.parametrize("length", [0, 1, 2, 3])
def test_every_short_conversation(length):
    for kinds in itertools.product(range(C.KINDS), repeat=length):
        cost, edits = C.cheapest_edits(np.array(kinds, np.int64))
        assert (cost, "".join(edits)) == search(kinds), kinds


def test_long_conversations_cross_blocks():
    chance = np.random.default_rng(1)
    for length in range(4, 40):
        kinds = chance.integers(0, C.KINDS, length)
        cost, edits = C.cheapest_edits(kinds)
        assert (cost, "".join(edits)) == search(tuple(kinds.tolist()))


def test_report_and_turns(spark):
    rows = [
        (1, 0, "user", "Hello."),
        (1, 1, "assistant", "Good day"),  # cut off
        (1, 3, "user", " \t"),  # blank
        (1, 4, "user", "Hello."),  # said before
        (2, 0, "assistant", "Well."),
        (None, None, None, None),
        (3, 5, "user", "Why?"),
        (3, 6, "assistant", "So.\n"),
        (3, 6, "assistant", "So.\n"),
    ]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r["conv_id"]: r for r in C.repair_report(turns).collect()}
    one = "user:Hello.\nassistant:Good day"
    assert got[1] == Row(
        conv_id=1, gaps=1, blank=1, duplicate=1, truncated=1, illegal=1, cost=7, audit="KKDD",
        repaired_sha256=hashlib.sha256(one.encode()).hexdigest(),
    )
    assert (got[2]["cost"], got[2]["audit"]) == (2, "IK")
    assert (got[None]["blank"], got[None]["audit"], got[None]["gaps"]) == (1, "D", 0)
    assert (got[3]["duplicate"], got[3]["illegal"], got[3]["audit"], got[3]["gaps"]) == (1, 1, "KKD", 0)
    repaired = C.repaired_turns(turns).where("conv_id = 2").orderBy("place").collect()
    assert [tuple(r) for r in repaired] == [(2, 1, "I", "user", ""), (2, 2, "K", "assistant", "Well.")]


def test_no_turns(spark):
    none = spark.createDataFrame([], TURNS)
    assert C.repair_report(none).collect() == []
    assert C.repaired_turns(none).collect() == []


def test_extra_columns_and_a_long_conversation(spark):
    roles = ["user", "assistant"]
    rows = [(7, i, roles[i % 2], f"turn {i}.", i, "x") for i in range(5001)]
    turns = spark.createDataFrame(rows, TURNS + ", a long, fault string")
    got = C.repair_report(turns).first()
    assert got["cost"] == 2 and got["audit"] == "K" * 5001 + "I"
