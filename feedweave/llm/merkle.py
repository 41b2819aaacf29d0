"""Merkle fingerprints of texts.

Sentences are the leaves, lines the paragraphs above them, and runs of paragraphs the
sections.  A section ends after a paragraph whose own hash says so (one in four), so an edit
moves no section borders beyond its own branch.  Two texts are equal if their roots are;
otherwise only the branches whose hashes differ need a look to find the edits.

Fingerprints are column expressions; hashes are MD5, kept as hex.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from difflib import SequenceMatcher
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave.llm.neighbours import GUEST, PART, in_parts

#: Hex digits of each leaf and section in the written fingerprint.
LEAF_DIGITS = 8
_EMPTY = hashlib.md5(b"").hexdigest()[:LEAF_DIGITS] + ","


def fingerprint(text: Column) -> Column:
    """``root/sections/leaves``: the root's hash, each section's hash and number of paragraphs, and
    the leaves, ``,`` between and ``;`` after a paragraph.

    Equal texts have equal fingerprints.  Null and empty texts share that of the empty text.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), r"(?<=\n)|(?<=[.!?] )")
    leaves = F.array_join(
        F.transform(pieces, lambda p: F.concat(F.md5(p.cast("binary")), F.when(p.endswith("\n"), ";").otherwise(","))), ""
    )
    paragraphs = F.transform(F.split(leaves, "(?<=;)"), lambda p: F.md5(p.cast("binary")))
    sections = F.split(F.concat(F.array_join(paragraphs, ";"), F.lit(";")), "(?<=[048c];)")
    # A paragraph's hash and the mark after it take 33 characters.
    hashes = F.transform(
        sections, lambda s: F.struct(F.md5(s.cast("binary")).alias("h"), (F.length(s) / 33).cast("int").alias("n"))
    )
    return F.concat(
        F.md5(F.array_join(hashes["h"], ";").cast("binary")),
        F.lit("/"),
        F.array_join(F.transform(hashes, lambda s: F.concat(F.substring(s["h"], 1, LEAF_DIGITS), F.lit(":"), s["n"])), ","),
        F.lit("/"),
        F.regexp_replace(leaves, f"([0-9a-f]{{{LEAF_DIGITS}}})[0-9a-f]*", "$1"),
    )


class Edits(NamedTuple):
    """Paragraphs by position from 0: deleted ones in the old text, added ones in the new, moved ones in both."""

    deleted: list[int]
    added: list[int]
    moved: list[tuple[int, int]]


def _branches(mark: str) -> tuple[list[str], list[range], list[str]]:
    """Hashes of a fingerprint's sections, the paragraphs of each, and the leaves of every paragraph."""
    _, sections, leaves = mark.split("/")
    hashes, places, at = [], [], 0
    for section in sections.split(","):
        name, n = section.split(":")
        hashes.append(name)
        places.append(range(at, at + int(n)))
        at += int(n)
    return hashes, places, leaves.split(";")


def edits(old: str, new: str) -> Edits:
    """What changed between two fingerprinted texts; only sections that differ are looked into."""
    if old.split("/")[0] == new.split("/")[0]:
        return Edits([], [], [])
    (ours, our_places, a), (theirs, their_places, b) = _branches(old), _branches(new)
    gone, fresh = [], []
    for same, i, j, k, n in SequenceMatcher(None, ours, theirs, False).get_opcodes():
        if same != "equal":
            before, after = ([p for r in places for p in r] for places in (our_places[i:j], their_places[k:n]))
            for kind, c, d, e, f in SequenceMatcher(None, [a[p] for p in before], [b[p] for p in after], False).get_opcodes():
                if kind != "equal":
                    gone += before[c:d]
                    fresh += after[e:f]
    left = defaultdict(list)
    for p in gone:
        left[a[p]].append(p)
    moved = [(left[b[p]].pop(0), p) for p in fresh if left[b[p]]]
    # After a final line break stands an empty paragraph, which is no text.
    deleted = sorted(p for places in left.values() for p in places if a[p] != _EMPTY)
    kept = {p for _, p in moved}
    return Edits(deleted, [p for p in fresh if p not in kept and b[p] != _EMPTY], moved)


def likeness(one: Column, other: Column) -> Column:
    """Share of leaves that two fingerprints have in common, 0 to 1; 1 if their roots are equal."""

    def leaves(mark: Column) -> Column:
        return F.array_distinct(F.split(F.rtrim(F.translate(F.substring_index(mark, "/", -1), ",;", "  ")), " "))

    a, b = leaves(one), leaves(other)
    return F.when(F.substring_index(one, "/", 1) == F.substring_index(other, "/", 1), 1.0).otherwise(
        2.0 * F.size(F.array_intersect(a, b)) / (F.size(a) + F.size(b))
    )


def edited_and_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version, and how alike the neighbours are.

    The edit replaces the last half of a text by as much of the start of the next document
    in ascending ``doc_id`` (the first follows the last).  Null texts count as empty.  Rows
    that share an id follow each other by the hash of their texts.
    """
    order = Window.partitionBy(PART).orderBy(GUEST, "doc_id", F.xxhash64("text"))
    texts = (
        in_parts(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id", ring=True)
        .where(F.col(GUEST) >= 0)
        .withColumn("next", F.coalesce(F.lead("text").over(order), F.lit("")))
        .where(F.col(GUEST) == 0)
        .withColumn("n_chars", F.length("text").cast("long"))
    )
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - half).cast("int")), F.substring(F.col("next"), F.lit(1), half))
    marks = (
        texts.select("doc_id", "n_chars", "text", "next", edited.alias("edited"))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            fingerprint(F.col("text")).alias("fingerprint"),
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
            fingerprint(F.col("next")).alias("next_fingerprint"),
        )
    )
    return marks.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
