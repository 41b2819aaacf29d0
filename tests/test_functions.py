"""Coercion, time and envelope-decoding edge cases, in a session whose time zone has DST."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedweave.functions.json_coerce import json_double, json_int, json_long, json_text
from feedweave.functions.time import epoch_ms_of, epoch_ms_to_timestamp, hour_key, hour_start
from feedweave.operators import decode as D
from feedweave.operators import flatten as FL
from feedweave.feeds import BLOCKTIP, PRICE

COERCION = [
    # (JSON payload, as int, as long, as text, as double)
    ('{"a":42}', 42, 42, "42", 42.0),
    ('{"a":67234.99}', 67234, 67234, "67234.99", 67234.99),
    ('{"a":-1.9}', -1, -1, "-1.9", -1.9),
    ('{"a":"800000"}', 800000, 800000, "800000", 800000.0),
    ('{"a":"1.9"}', 1, 1, "1.9", 1.9),
    ('{"a":" 12 "}', 12, 12, " 12 ", 12.0),
    ('{"a":"abc"}', 0, 0, "abc", 0.0),
    ('{"a":"true"}', 0, 0, "true", 0.0),
    ('{"a":true}', 1, 1, "true", 1.0),
    ('{"a":false}', 0, 0, "false", 0.0),
    ('{"a":null}', 0, 0, "null", 0.0),
    ('{"a":{"b":1}}', 0, 0, "", 0.0),
    ('{"a":[1,2]}', 0, 0, "", 0.0),
    ("{}", 0, 0, "", 0.0),
    ('{"a":3000000000}', 0, 3000000000, "3000000000", 3e9),
    ('{"a":""}', 0, 0, "", 0.0),
]


def test_coercion_table(spark):
    df = spark.createDataFrame([(c[0],) for c in COERCION], "s string").select("s", F.try_parse_json("s").alias("v"))
    got = {
        r["s"]: (r["i"], r["l"], r["t"], r["d"])
        for r in df.select("s", json_int(F.col("v"), "a").alias("i"), json_long(F.col("v"), "a").alias("l"),
                           json_text(F.col("v"), "a").alias("t"), json_double(F.col("v"), "a").alias("d")).collect()
    }
    for s, i, l, t, d in COERCION:
        assert got[s] == (i, l, t, pytest.approx(d)), s


HOURS = [
    (0, 1970010100),
    (-1, 1969123123),
    (1704067199999, 2023123123),
    (1704067200000, 2024010100),
    (1709251199999, 2024022923),
    (1710037800000, 2024031002),  # inside New York's DST gap
]


def test_hour_keys_ignore_session_zone(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    df = spark.createDataFrame([(ms,) for ms, _ in HOURS], "ms bigint").withColumn("t", epoch_ms_to_timestamp(F.col("ms")))
    rows = df.select("ms", hour_key(F.col("t")).alias("h"), epoch_ms_of(F.col("t")).alias("back"), "t").collect()
    exp = dict(HOURS)
    for r in rows:
        assert r["h"] == exp[r["ms"]]
        assert r["back"] == r["ms"]
        assert r["t"] == dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=r["ms"])
    starts = df.select("t", hour_start(F.col("t")).alias("h0")).collect()
    for r in starts:
        assert r["h0"] == r["t"].replace(minute=0, second=0, microsecond=0)


# Made-up envelopes for the test, covering each decoder outcome.
MESSAGES = [
    ("{bad", "bad", "not_object"),
    ("", "bad", "not_object"),
    ("[1]", "bad", "not_object"),
    ("{'source':'price'}", "bad", "not_object"),
    ('{"source":"price","source":"price","timestamp":1,"data":"{}"}', "bad", "not_object"),
    ('{"timestamp":0,"data":"{}"}', "bad", "no_source"),
    ('{"source":"price","data":"{}"}', "bad", "no_timestamp"),
    ('{"source":"price","timestamp":0}', "bad", "no_data"),
    ('{"source":"price","timestamp":0,"data":"<html>"}', "bad", "bad_payload"),
    ('{"source":"Price"}', "dropped", None),
    ('{"source":"fee"}', "dropped", None),
    ('{"source":null}', "dropped", None),
    ('{"source":5,"data":"<html>"}', "dropped", None),
    ('{"source":"price","timestamp":null,"data":"{}"}', "ok", None),
    ('{"source":"price","timestamp":0,"data":{"bitcoin":{"usd":5}}}', "ok", None),
    ('{"source":"blocktip","timestamp":0,"data":"{}"}', "ok", None),
    ('{"source":"price","timestamp":"1704067200000","data":""}', "ok", None),
    (None, "bad", "null_value"),
]


def _records(spark, values):
    rows = [(0, i, None, v, dt.datetime(2024, 1, 1), None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_partition int, msg_offset bigint, msg_key string, msg_value string, broker_time timestamp_ntz, producer_id string")


def test_decoder_outcomes(spark):
    cls = D.classify(_records(spark, [m for m, _, _ in MESSAGES]))
    got = {r["msg_offset"]: (r["outcome"], r["reason"]) for r in cls.collect()}
    for i, (_, outcome, reason) in enumerate(MESSAGES):
        assert got[i] == (outcome, reason), MESSAGES[i][0]


def test_special_rows_flatten(spark):
    cls = D.classify(_records(spark, [
        '{"source":"price","timestamp":null,"data":"{}"}',
        '{"source":"price","timestamp":0,"data":{"bitcoin":{"usd":5}}}',
        '{"source":"blocktip","timestamp":0,"data":"{}"}',
        '{"source":"price","timestamp":1704067200000,"data":"{\\"bitcoin\\":{\\"usd\\":42283.58}}"}',
        '{"source":"price","timestamp":1704067200000,"data":"{\\"bitcoin\\":{\\"usd\\":42283.58}}"}',
    ]))
    prices = sorted((r["event_hour"], r["usd_price"]) for r in FL.flatten_feed(cls, PRICE).collect())
    assert prices == [(1970010100, 0), (1970010100, 0), (2024010100, 42283), (2024010100, 42283)]
    tips = FL.flatten_feed(cls, BLOCKTIP).collect()
    assert [(r["block_height"], r["block_hash"]) for r in tips] == [(0, "")]


def test_routes_add_up(spark):
    cls = D.classify(_records(spark, [m for m, _, _ in MESSAGES]))
    counts = {r["route"]: r["records"] for r in D.route_counts(cls).collect()}
    assert sum(counts.values()) == len(MESSAGES)


def test_tag_prefilter_keeps_escaped_tags(spark):
    # Made-up envelopes for the test: the tag spelled with a JSON escape still decodes to price.
    values = [
        '{"source":"pr\\u0069ce","timestamp":1,"data":"{\\"bitcoin\\":{\\"usd\\":7}}"}',
        '{"source":"price","timestamp":2,"data":"{}"}',
        '{"source":"fees","timestamp":3,"data":"{}"}',
    ]
    recs = _records(spark, values)
    cls = D.classify(recs)
    ok_price = {r["msg_offset"] for r in cls.where("outcome = 'ok' AND source = 'price'").collect()}
    kept = {r["msg_offset"] for r in recs.where(D.may_carry_tag("price")).collect()}
    assert ok_price == {0, 1} and ok_price <= kept and 2 not in kept


def test_raise_on_bad_fails_on_action(spark):
    ok_only = D.raise_on_bad(D.classify(_records(spark, ['{"source":"fees","timestamp":3,"data":"{}"}'])))
    assert ok_only.count() == 1
    with pytest.raises(Exception, match="undecodable record at partition 0 offset 1: not_object"):
        D.raise_on_bad(D.classify(_records(spark, ['{"source":"fees","timestamp":3,"data":"{}"}', "{bad"]))).count()
