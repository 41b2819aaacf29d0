"""Fairness of the mix, and repeated rows, on documents made up for the test."""

from pyspark.sql import functions as F

from feedweave.llm import mixing


def test_long_and_short_texts_are_taken_alike(spark):
    sizes = F.when(F.col("id") % 2 == 0, 64).otherwise(127)
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), sizes.alias("n"))
    docs = docs.withColumn("text", F.repeat(F.lit("w "), "n"))
    taken = mixing.mix(docs, weights=(1,), share=0.2).groupBy("size").agg(F.avg("copies").alias("share")).collect()
    assert all(abs(r["share"] - 0.2) < 0.02 for r in taken), taken


def test_repeated_rows_meet_the_target(spark):
    rows = [(0 if i < 50 else i, "s", "w " * 100, i) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, _copy long")
    taken = mixing.words_taken(docs).agg(F.sum("taken"), F.first("target")).first()
    assert taken[0] == taken[1] == 15_000
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == 150
    assert mixed.groupBy("_copy").count().agg(F.max("count")).first()[0] <= 2
