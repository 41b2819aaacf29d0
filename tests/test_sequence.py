"""Ordered scans across buckets against pandas on the whole table."""

import random

import numpy as np
import pandas as pd
import pytest

from feedweave.operators import sequence as S


@pytest.fixture(scope="module")
def series(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(1, 5000), 400)
    rows = [(k, rnd.choice([None, rnd.randint(-50, 50)]), rnd.random()) for k in keys]
    return spark.createDataFrame(rows, "k bigint, v int, x double"), pd.DataFrame(rows, columns=["k", "v", "x"]).sort_values("k")


@pytest.mark.parametrize("buckets", [1, 5, 37])
def test_previous(spark, series, buckets):
    df, pdf = series
    got = S.with_previous(df, ["k"], ["v"], buckets=buckets).toPandas().sort_values("k")
    assert got["prev_k"].tolist()[1:] == pdf["k"].tolist()[:-1]
    assert pd.isna(got["prev_k"].iloc[0])
    exp_v = pdf["v"].shift(1)
    assert [None if pd.isna(a) else int(a) for a in got["prev_v"]] == [None if pd.isna(a) else int(a) for a in exp_v]


@pytest.mark.parametrize("buckets", [1, 7])
def test_forward_fill(spark, series, buckets):
    df, pdf = series
    got = S.forward_fill(df, ["k"], ["v"], buckets=buckets).toPandas().sort_values("k")
    exp = pdf["v"].ffill()
    assert [None if pd.isna(a) else int(a) for a in got["last_v"]] == [None if pd.isna(a) else int(a) for a in exp]


@pytest.mark.parametrize("buckets", [1, 9])
def test_running_sum(spark, series, buckets):
    df, pdf = series
    got = S.running_sum(df, ["k"], ["x"], buckets=buckets).toPandas().sort_values("k")
    assert np.allclose(got["cum_x"].values, pdf["x"].cumsum().values)


def test_exponential_smoothing(spark, series):
    df, pdf = series
    got = S.exponential_smoothing(df.select("k", "x"), "k", "x", 0.1, max_bucket_rows=50).toPandas().sort_values("k")
    e, exp = None, []
    for x in pdf["x"]:
        e = x if e is None else 0.1 * x + 0.9 * e
        exp.append(e)
    assert np.allclose(got["ewma"].values, exp, rtol=1e-9, atol=1e-9)


def test_bucket_tree_matches_count(spark):
    from pyspark.sql import functions as F

    bounds = [1.0, 5.0, 9.0, 13.0, 40.0]
    df = spark.range(0, 50).withColumn("b", S.bucket_of(F.col("id").cast("double"), bounds))
    for r in df.collect():
        assert r["b"] == sum(1 for b in bounds if b <= r["id"])
