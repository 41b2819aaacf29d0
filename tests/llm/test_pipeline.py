"""A whole run of the corpus pipeline over the odd tables and an empty one."""

import os

import corpus_pipeline
from tests.conftest import data_root


def test_stages_keep_columns_and_rows_they_should(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, corpus_pipeline.stored(stage(spark, kept, folder), name)
        assert kept.columns == docs.columns and 0.5 * before.count() < kept.count() <= before.count(), name
        assert kept.exceptAll(before).count() == 0
    mixed = corpus_pipeline.STAGES[3][1](spark, kept, folder)
    assert mixed.columns == docs.columns and mixed.distinct().exceptAll(kept.distinct()).count() == 0


def test_no_documents(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
