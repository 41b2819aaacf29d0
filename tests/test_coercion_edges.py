"""Odd numbers and times in envelopes, and poller silences of exactly fifteen minutes."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from feedweave.functions.json_coerce import json_double, json_int, json_long
from feedweave.operators.decode import classify
from feedweave.streaming.rollups import poller_sessions


def test_only_decimal_text_counts_as_a_number(spark):
    # Made-up payloads.
    texts = ['{"v":"12d"}', '{"v":"0x1p4"}', '{"v":" 12.9 "}', '{"v":1e2}', '{"v":true}', '{"v":null}', "{}"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("v", F.parse_json("t"))
    got = rows.select("i", json_int(F.col("v"), "v").alias("n"), json_double(F.col("v"), "v").alias("d")).orderBy("i").collect()
    assert [r.n for r in got] == [0, 0, 12, 100, 1, 0, 0]
    assert [r.d for r in got][:4] == [0.0, 0.0, 12.9, 100.0]


def test_long_heights_keep_every_digit(spark):
    # Made-up payloads.
    texts = ['{"v":"9007199254740993.5"}', '{"v":9007199254740993.5}', '{"v":"-1.9"}', '{"v":1e30}', '{"v":"1e3"}', '{"v":9223372036854775808}']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").withColumn("v", F.parse_json("t"))
    got = rows.select("i", json_long(F.col("v"), "v").alias("n"), json_int(F.col("v"), "v").alias("k")).orderBy("i").collect()
    assert [r.n for r in got] == [9007199254740993, 9007199254740993, -1, 0, 1000, 0]
    assert [r.k for r in got] == [0, 0, -1, 0, 1000, 0]


def test_a_time_in_microseconds_is_bad_and_stops_nothing(spark):
    value = '{"source":"price","timestamp":%d,"data":"{}"}'
    rows = spark.createDataFrame([(value % 1704067200000,), (value % 1704067200000000,)], "msg_value string")
    got = {(r.outcome, r.reason) for r in classify(rows).collect()}
    assert got == {("ok", None), ("bad", "bad_time")}


def test_fifteen_minutes_of_silence_end_a_session(spark):
    start = datetime(2024, 1, 1)
    times = [start, start + timedelta(minutes=15), start + timedelta(minutes=29, seconds=59)]
    rows = spark.createDataFrame([("p", t) for t in times], "producer_id string, broker_time timestamp_ntz")
    assert sorted(r.records for r in poller_sessions(rows).collect()) == [1, 2]
