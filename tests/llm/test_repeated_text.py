"""Removal of repeated passages against a dictionary of all strings, on texts made up for the test."""

import hashlib
import pickle

import numpy as np
import pytest

from feedweave.llm import repeated_text as R


def expected(text, uses, length):
    data = (text or "").encode()
    gone = np.zeros(len(data), bool)
    for i in range(len(data) - length + 1):
        if uses[data[i : i + length]] > 1:
            gone[i : i + length] = True
    runs = np.flatnonzero(np.diff(np.concatenate([[0], gone.astype(int)])) == 1)
    kept = bytes(b for b, g in zip(data, gone) if not g)
    return len(data), int(gone.sum()), len(runs), hashlib.sha256(kept).hexdigest()


def check(spark, texts, length):
    uses = {}
    for text in texts:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            uses[data[i : i + length]] = uses.get(data[i : i + length], 0) + 1
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    got = R.repeats_removed(spark.createDataFrame(rows, "doc_id long, text string, block string"), length).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == {i: expected(t, uses, length) for i, t in enumerate(texts)}
    return got


def random_text(chance, n):
    return "".join(chance.choice(list("abcdé "), n))


def test_cover_has_every_difference():
    assert {(a - b) % R.PERIOD for a in R.COVER for b in R.COVER} == set(range(R.PERIOD))


def test_names_tell_strings_apart():
    data = np.random.default_rng(3).integers(0, 2, 3000).astype(np.uint8)
    for width in (1, 2, 3, 5, 9, 17, 218):
        names, strings = R.names(data, width), [data[i : i + width].tobytes() for i in range(len(data) - width + 1)]
        assert len(set(zip(names.tolist(), strings))) == len(set(names.tolist())) == len(set(strings))


@pytest.mark.parametrize("length", [200, 400])
def test_passages_at_any_offset(spark, length):
    chance = np.random.default_rng(length)
    shared = random_text(chance, 700)
    texts = [random_text(chance, int(chance.integers(0, 900))) for _ in range(40)]
    for i in range(25):
        a, b = sorted(chance.integers(0, 700, 2))
        texts[i] = texts[i][: int(chance.integers(0, 300))] + shared[a:b] + texts[i]
    texts += [None, "", "x" * (length - 1), "y" * length, "z" * (length + 1), texts[30], texts[30], "ab" * 500]
    assert sum(r["n_removed"] for r in check(spark, texts, length)) > 0


def test_small_blocks_and_slices(spark, monkeypatch):
    monkeypatch.setattr(R, "_SLICE", 97)
    chance = np.random.default_rng(5)
    shared = random_text(chance, 900)
    blocks = [chance.integers(97, 123, 1500).astype(np.uint8) for _ in range(2)]
    data = b"".join(b.tobytes() for b in blocks)
    assert (R._sampled_names([{"id": 1, "bytes": len(data)}], data, 218) == R.names(np.frombuffer(data, np.uint8), 218)[R.sampled(len(data), 218)]).all()
    check(spark, [shared, random_text(chance, 50) + shared], 400)


def test_no_rows(spark):
    assert R.repeats_removed(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_rows_without_id_and_spans(spark):
    rows = [(None, "a" * 100 + "é" * 250), (1, "é" * 250), (1, "é" * 250)]
    got = R.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, len(r["kept"]), [tuple(s) for s in r["spans"]]) for r in got) == [
        (0, 100, [(100, 600)]), (1, 0, [(0, 500)]), (1, 0, [(0, 500)])
    ]


def test_shuffles_move_no_texts(spark):
    letters = np.random.default_rng(11).integers(97, 123, (40, 50_000)).astype(np.uint8)
    docs = spark.createDataFrame([(i, t.tobytes().decode()) for i, t in enumerate(letters)], "doc_id long, text string")
    blocks = R._blocks(docs).toPandas()
    assert blocks["size"].sum() == letters.size
    assert len(pickle.dumps(blocks)) < letters.size / 100
    assert b"".join(R._data(row) for row in blocks.sort_values("block").to_dict("records")) == letters.tobytes()
