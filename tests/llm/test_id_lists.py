"""Documents picked by lists of ids, against Python sets."""

import pytest

from feedweave.llm import id_lists


@pytest.mark.parametrize("most_rows", [4096, 1])
def test_rows_in_and_out_of_a_list(spark, monkeypatch, most_rows):
    monkeypatch.setattr(id_lists, "MOST_ROWS", most_rows)
    rows = [(None if i % 500 == 0 else i - 3000, str(i)) for i in range(9000)] + [(7, "again"), (8, "again")]
    listed = {i for i in range(-4000, 9000, 3)}
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    ids = spark.createDataFrame([(i,) for i in sorted(listed)] + [(7,)], "doc_id long")
    listed.add(7)
    got = [sorted(map(tuple, pick(docs, ids).collect()), key=str) for pick in (id_lists.with_ids, id_lists.without_ids)]
    assert got == [sorted([r for r in rows if (r[0] in listed) == kept], key=str) for kept in (True, False)]


def test_few_others_pass_the_filter(spark):
    ids = spark.range(0, 30_000, 3).withColumnRenamed("id", "doc_id")
    docs = spark.range(30_000).withColumnRenamed("id", "doc_id")
    hits = docs.join(*id_lists._filter(ids), "left_semi")
    assert hits.join(ids, "doc_id", "left_semi").count() == 10_000
    assert hits.count() < 12_000


def test_empty_list(spark):
    docs, ids = spark.createDataFrame([(1,), (None,)], "doc_id long"), spark.createDataFrame([], "doc_id long")
    assert id_lists.with_ids(docs, ids).count() == 0 and id_lists.without_ids(docs, ids).count() == 2
