"""Topic reports against plain-Python computations from the decoded records."""

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from feedweave.plans import topic
from tests import python_decoder as R

EPOCH = datetime(1970, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    import os

    from tests.conftest import data_root

    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    pdf = topic.records(spark, folder).toPandas()
    out = []
    for r in pdf.itertuples(index=False):
        outcome, reason, source, ts, payload, _ = R.decode(r.msg_value)
        tag = None
        if outcome == "dropped":
            ok, env = R.parse(r.msg_value)
            s = env["source"]
            tag = s if isinstance(s, str) else (None if s is None else None)
        out.append(dict(r._asdict(), outcome=outcome, reason=reason, source=source, ts=ts, tag=tag))
    return out


def ms(t):
    return (t - EPOCH) // __import__("datetime").timedelta(milliseconds=1)


def test_route_counts(spark, folder, records):
    got = {r["route"]: r["records"] for r in topic.route_by_source(spark, folder).collect()}
    exp = Counter(r["source"] if r["outcome"] == "ok" else r["outcome"] for r in records)
    assert got == dict(exp)
    assert sum(got.values()) == len(records)


def test_unknown_tags(spark, folder, records):
    got = {r["tag"]: r["records"] for r in topic.unknown_source_tags(spark, folder).collect()}
    exp = Counter(r["tag"] for r in records if r["outcome"] == "dropped")
    for tag, n in exp.items():
        if tag is not None:
            assert got[tag] == n
    assert sum(got.values()) == sum(exp.values())


def test_key_tag_mismatch(spark, folder, records):
    got = {(r["msg_partition"], r["msg_offset"]) for r in topic.key_tag_mismatch(spark, folder).collect()}
    exp = set()
    for r in records:
        ok, env = R.parse(r["msg_value"])
        if ok and isinstance(env, dict) and isinstance(env.get("source"), str) and r["msg_key"] is not None:
            if r["msg_key"] != env["source"]:
                exp.add((r["msg_partition"], r["msg_offset"]))
    assert got == exp


def test_producer_activity(spark, folder, records):
    got = {r["producer_id"]: (r["records"], r["ok_records"], r["dropped_records"], r["bad_records"]) for r in topic.producer_activity(spark, folder).collect()}
    exp = defaultdict(lambda: [0, 0, 0, 0])
    idx = {"ok": 1, "dropped": 2, "bad": 3}
    for r in records:
        e = exp[r["producer_id"]]
        e[0] += 1
        e[idx[r["outcome"]]] += 1
    assert got == {k: tuple(v) for k, v in exp.items()}


def test_late_messages(spark, folder, records):
    got = {(r["source"], r["day"]): (r["late_records"], r["max_lag_seconds"]) for r in topic.late_message_report(spark, folder).collect()}
    exp = defaultdict(lambda: [0, None])
    for r in records:
        if r["outcome"] != "ok":
            continue
        lag = ms(r["broker_time"]) - r["ts"]
        if lag > 600_000:
            e = exp[(r["source"], r["broker_time"].date())]
            e[0] += 1
            e[1] = lag if e[1] is None else max(e[1], lag)
    assert got == {k: (v[0], v[1] // 1000) for k, v in exp.items()}


def test_duplicate_messages(spark, folder, records):
    got = {r["msg_value"]: r["copies"] for r in topic.duplicate_message_report(spark, folder).collect()}
    exp = Counter(r["msg_value"] for r in records if r["outcome"] == "ok")
    assert got == {k: v for k, v in exp.items() if v >= 2}


def test_decode_errors(spark, folder, records):
    got = {(r["day"], r["reason"]): (r["bad_records"], r["producers"]) for r in topic.decode_error_summary(spark, folder).collect()}
    exp = defaultdict(lambda: [0, set()])
    for r in records:
        if r["outcome"] == "bad":
            e = exp[(r["broker_time"].date(), r["reason"])]
            e[0] += 1
            if r["producer_id"] is not None:
                e[1].add(r["producer_id"])
    assert got == {k: (v[0], len(v[1])) for k, v in exp.items()}


def test_broker_lag_percentiles_within_rank_tolerance(spark, folder, records):
    rows = topic.broker_lag_percentiles(spark, folder).collect()
    lags = defaultdict(list)
    for r in records:
        if r["outcome"] == "ok":
            lags[r["source"]].append(ms(r["broker_time"]) - r["ts"])
    for row in rows:
        vals = sorted(lags[row["source"]])
        n = len(vals)
        assert row["records"] == n
        for q, col in ((0.5, "p50_lag_ms"), (0.95, "p95_lag_ms"), (0.99, "p99_lag_ms")):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert row[col] in vals[lo - 1 : hi], (row["source"], col)


def test_heavy_producers(spark, folder, records):
    got = {r["producer_id"]: r["records_approx"] for r in topic.heavy_producers_approx(spark, folder).collect()}
    counts = Counter(r["producer_id"] for r in records if r["producer_id"] is not None)
    n = sum(counts.values())
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got and abs(got[p] - c) <= 0.001 * n
    for p in got:
        assert counts[p] >= 0.009 * n


def test_event_times_and_payload_values(spark, folder, records):
    rows = topic.event_times(spark, folder).collect()
    exp = {(r["msg_partition"], r["msg_offset"]): r["ts"] for r in records if r["outcome"] == "ok"}
    assert len(rows) == len(exp)
    for r in rows:
        ts = exp[(r["msg_partition"], r["msg_offset"])]
        assert r["timestamp_ms"] == ts and r["event_hour"] == R.hour_key(R.event_time(ts))
    nums = topic.payload_numbers(spark, folder).where("column_name = 'usd_price'").count()
    assert nums == sum(1 for r in records if r["outcome"] == "ok" and r["source"] == "price")


def test_stream_route_counts_per_hour(spark, folder, records):
    from feedweave.plans import streams

    got = {(r["hour_start"], r["route"]): r["records"] for r in streams.stream_hourly_feed_counts(spark, folder).collect()}
    exp = Counter((r["broker_time"].replace(minute=0, second=0, microsecond=0), r["source"] if r["outcome"] == "ok" else r["outcome"]) for r in records)
    assert got == dict(exp)
