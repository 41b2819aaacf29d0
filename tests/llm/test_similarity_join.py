"""The similarity join against comparing all pairs."""

import random

import pytest

from feedweave.llm import jaccard_join
from feedweave.llm.components import connected_components


def all_pairs(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, 1))} if w else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


@pytest.mark.parametrize("region", [4_000_000, 15_000])
def test_groups_equal_all_pairs(spark, monkeypatch, region):
    monkeypatch.setattr(jaccard_join, "REGION_SHINGLES", region)
    rng, rows = random.Random(5), [(900, None), (901, ""), (902, "a b"), (903, "A  b")]
    for i in range(120):
        words = [f"w{k}" for k in range(300)]
        for _ in range(rng.choice([0, 1, 2, 4, 6, 8, 12, 20])):
            words[rng.randrange(300)] = f"x{rng.randrange(3000)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, 4, 85).collect()}
    assert got == all_pairs(rows, 4, 85)


def test_repeated_rows_leave_one(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, "g h i j k l"), (4, None), (5, "m")]
    rows += [(1, "a b c d e f"), (3, "g h i j k l"), (3, "g h i j k l"), (4, None), (None, "x"), (None, "x")]
    kept = jaccard_join.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 0, 1, 3, 4, 5]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(30, 31), (5, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 21)}, 30: 30, 31: 30}


def test_copies_and_their_near_duplicates(spark):
    # Made-up texts: every third one stands several times, in different partitions.
    rng, rows = random.Random(8), []
    for i in range(60):
        words = [f"w{i // 4}-{k}" for k in range(200)]
        for _ in range(rng.choice([0, 1, 3, 5, 9])):
            words[rng.randrange(200)] = f"x{rng.randrange(3000)}"
        rows += [(i + 100 * copy, " ".join(words)) for copy in range(1 if i % 3 else 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5, "doc_id")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(docs, 4, 85).collect()}
    assert got == all_pairs(rows, 4, 85)


def test_a_task_lists_the_members_of_equal_sets_once(spark):
    text = " ".join(f"w{k}" for k in range(100))
    docs = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string").coalesce(1)
    found = docs.select(jaccard_join._summary(docs["text"], 4).alias("s")).select("s.*").collect()
    assert sum(r["some"] is not None for r in found) == 1 and {r["n_some"] for r in found} == {len(found[0]["some"])}
