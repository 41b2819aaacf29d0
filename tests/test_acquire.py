"""The retry policy, poll gate and message assembly against a plain-Python statement of the rules."""

import json
import os
from collections import defaultdict

import pytest

from feedweave.operators import acquire as A
from feedweave.operators import decode as D
from feedweave.plans import producer
from tests.conftest import data_root

BACKOFF = [1, 2, 4, 8, 16]


def python_fetch(requests, replies):
    by_req = defaultdict(list)
    for r in replies:
        by_req[r["request_id"]].append(r)
    out = {}
    for req in {r["request_id"]: r for r in requests}.values():
        served = []
        for rep in sorted(by_req[req["request_id"]], key=lambda x: x["attempt"]):
            served.append(rep)
            if rep["status"] != 429 or len(served) == 6:
                break
        last = served[-1] if served else None
        if last is None or (last["status"] == 429 and len(served) < 6):
            outcome = "no_response"
        elif last["status"] == 429:
            outcome = "rate_limited"
        elif last["status"] is None:
            outcome = "io_error"
        elif last["status"] == 200:
            outcome = "ok"
        else:
            outcome = "http_error"
        body = last["body"].replace("\r", "").replace("\n", "") if outcome == "ok" and last["body"] is not None else None
        out[req["request_id"]] = dict(
            poll_id=req["poll_id"], step=req["step"], outcome=outcome, status=None if last is None else last["status"],
            attempts=len(served), body=body, fetched_time=None if last is None else last["received_time"],
            limited=sum(1 for s in served if s["status"] == 429),
        )
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, spark):
    folder = os.path.join(data_root(), request.param)
    reqs = [r.asDict() for r in spark.read.parquet(f"{folder}/poll_requests.parquet").collect()]
    reps = [r.asDict() for r in spark.read.parquet(f"{folder}/http_responses.parquet").collect()]
    return folder, reqs, python_fetch(reqs, reps)


def test_fetch_log(spark, case):
    folder, _, exp = case
    got = {r["request_id"]: r.asDict() for r in producer.fetch_with_retry(spark, folder).collect()}
    assert set(got) == set(exp)
    for rid, e in exp.items():
        g = got[rid]
        for k in ("outcome", "status", "attempts", "body", "fetched_time"):
            assert g[k] == e[k], (rid, k, g[k], e[k])


def python_gate(reqs, fetched):
    polls = {r["poll_id"] for r in reqs}
    by_poll = defaultdict(dict)
    for rid, f in fetched.items():
        by_poll[f["poll_id"]][f["step"]] = (rid, f)
    kept, first_fail = {}, {}
    for p in polls:
        ff = 4
        for s in range(4):
            item = by_poll[p].get(s)
            if item is None or item[1]["outcome"] != "ok":
                ff = s
                break
            kept[(p, s)] = item
        first_fail[p] = ff
    return kept, first_fail, by_poll


def test_gate_assemble_and_outcomes(spark, case):
    folder, reqs, fetched = case
    kept, first_fail, by_poll = python_gate(reqs, fetched)
    got = {(r["poll_id"], r["step"]): r for r in producer.poll_cycle_gate(spark, folder).collect()}
    assert set(got) == set(kept)
    tips = {r["poll_id"]: r for r in producer.blocktip_assemble(spark, folder).collect()}
    exp_tips = {p for (p, s) in kept if s == 2}
    assert set(tips) == exp_tips
    for p, r in tips.items():
        h, x = kept[(p, 1)][1]["body"], kept[(p, 2)][1]["body"]
        assert r["payload"] == json.dumps({"height": h, "hash": x}, separators=(",", ":"), ensure_ascii=False)
    outcomes = {r["poll_id"]: r for r in producer.poll_outcomes(spark, folder).collect()}
    for p, ff in first_fail.items():
        o = outcomes[p]
        assert o["first_failed_step"] == (None if ff == 4 else ff)
        assert o["published"] == (ff > 0) + (ff > 2) + (ff > 3)
        if ff < 4:
            item = by_poll[p].get(ff)
            assert o["failure"] == ("missing_request" if item is None else item[1]["outcome"])


def test_backoff_per_poller(spark, case):
    folder, reqs, fetched = case
    producers = {r["request_id"]: (r["producer_id"], r["scheduled_time"].date()) for r in reqs}
    exp = defaultdict(lambda: [0, 0, 0])
    for rid, f in fetched.items():
        e = exp[producers[rid]]
        e[0] += 1
        e[1] += sum(BACKOFF[: min(f["limited"], 5)])
        e[2] += f["outcome"] == "rate_limited"
    got = {(r["producer_id"], r["day"]): [r["requests"], r["backoff_seconds"], r["rate_limited"]] for r in producer.rate_limit_backoff_per_poller(spark, folder).collect()}
    assert got == {k: v for k, v in exp.items()}


def test_published_messages_decode_back(spark, case):
    folder, _, _ = case
    msgs = producer.poll_and_publish(spark, folder)
    cls = D.classify(msgs.select(
        "msg_value", "source", "timestamp_ms", "payload", "poll_id",
    ).withColumnRenamed("source", "sent_source").withColumnRenamed("timestamp_ms", "sent_ts").withColumnRenamed("payload", "sent_payload")
     .selectExpr("*", "cast(poll_id as int) as msg_partition", "poll_id as msg_offset"))
    rows = cls.collect()
    assert rows
    for r in rows:
        # a NULL body (seen only in the odd tables) travels as JSON null and decodes as the empty payload
        assert r["source"] == r["sent_source"] and r["timestamp_ms"] == r["sent_ts"] and r["payload"] == (r["sent_payload"] or "")


def test_live_fetch_with_injected_transport(spark):
    # Made-up endpoints and replies for the test: the first URL is rate limited twice, the second fails.
    script = {"http://a.invalid/p": [(429, ""), (429, ""), (200, '{"bitcoin":\r\n{"usd":1.5}}')], "http://a.invalid/h": [(500, "<html>")]}
    state = defaultdict(int)

    def transport(url):
        i = state[url]
        state[url] += 1
        return script[url][min(i, len(script[url]) - 1)]

    waits = []
    reqs = spark.createDataFrame(
        [(0, 0, 0, "http://a.invalid/p", "poller-test", None), (1, 0, 1, "http://a.invalid/h", "poller-test", None)],
        "request_id bigint, poll_id bigint, step int, url string, producer_id string, scheduled_time timestamp_ntz",
    ).coalesce(1)
    got = {r["request_id"]: r for r in A.fetch_http(reqs, transport=transport, sleep=waits.append).collect()}
    assert got[0]["outcome"] == "ok" and got[0]["attempts"] == 3 and got[0]["body"] == '{"bitcoin":{"usd":1.5}}'
    assert got[1]["outcome"] == "http_error" and got[1]["status"] == 500 and got[1]["body"] is None


def test_reply_latency_counts_only_served_replies(spark, case):
    folder, reqs, fetched = case
    reps = [r.asDict() for r in spark.read.parquet(f"{folder}/http_responses.parquet").collect()]
    day_step = {r["request_id"]: (r["scheduled_time"].date(), r["step"]) for r in reqs}
    exp = defaultdict(list)
    for r in reps:
        f = fetched.get(r["request_id"])
        if f is not None and r["attempt"] <= f["attempts"]:
            exp[day_step[r["request_id"]]].append(r["elapsed_ms"])
    got = {(r["day"], r["step"]): r for r in producer.reply_latency_by_step(spark, folder).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k]["served_replies"] == len(v) and got[k]["max_elapsed_ms"] == max(v)
        assert abs(got[k]["avg_elapsed_ms"] - sum(v) / len(v)) < 1e-6


def test_live_fetch_gives_up_after_six_rate_limited_replies():
    from feedweave.operators.acquire import _fetch_one

    # Made-up endpoint for the test that always answers 429.
    calls, waits = [], []

    def transport(url):
        calls.append(url)
        return 429, ""

    outcome, status, attempts, limited, body = _fetch_one("http://a.invalid/x", transport, waits.append)
    assert (outcome, status, attempts, limited, body) == ("rate_limited", 429, 6, 6, None)
    assert waits == [1, 2, 4, 8, 16] and len(calls) == 6
