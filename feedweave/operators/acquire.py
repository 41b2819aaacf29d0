"""Acquisition: fetch with retries, gate each poll at its first failure, pair block tips.

A poll cycle makes four requests in order: step 0 price, 1 block height, 2 block
hash, 3 fees.  A request is retried only on status 429 - at most five retries, so
at most six replies are served, after waits of 1, 2, 4, 8 and 16 seconds.  The
first reply that is not 429 ends the request: 200 is ``ok``, another status
``http_error``, a failed connection (NULL status) ``io_error``; six 429 replies
give ``rate_limited``, and a reply log that runs out gives ``no_response``.

Two ways to produce the fetch log share that policy:

* :func:`fetch_log_from_replies` evaluates it over a table of recorded replies
  (``request_id, attempt, status, body, received_time``) with a single
  aggregation per request - replaying captured traffic, auditing a poller, or
  testing without a network;
* :func:`fetch_http` issues live requests from executors through an injectable
  transport, batch by batch with ``mapInPandas``.

The fetch log must be stored (see :func:`feedweave.session.materialize`) before it
is read twice, so a retried task never repeats a request.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.envelope import json_object

MAX_ATTEMPTS = 6  # one request plus at most five retries
BACKOFF_SECONDS = (1, 2, 4, 8, 16)  # waits before retries 1 to 5
CONNECT_TIMEOUT_SECONDS = 5
STEP_PRICE, STEP_HEIGHT, STEP_HASH, STEP_FEES = 0, 1, 2, 3
STEPS = (STEP_PRICE, STEP_HEIGHT, STEP_HASH, STEP_FEES)
RATE_LIMITED = 429

FETCH_LOG_SCHEMA = (
    "request_id bigint, poll_id bigint, step int, producer_id string, scheduled_time timestamp_ntz, "
    "outcome string, status int, attempts int, rate_limited_replies int, body string, fetched_time timestamp_ntz"
)


def join_lines(body):
    """Response lines joined with no separator: every CR and LF removed."""
    return F.regexp_replace(body, "[\r\n]", "")


def unique_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (repeated request rows are identical copies)."""
    return requests.select("request_id", "poll_id", "step", "url", "producer_id", "scheduled_time").distinct()


def fetch_log_from_replies(requests: DataFrame, replies: DataFrame) -> DataFrame:
    """Outcome of every request, serving its recorded replies in attempt order.

    ``attempt`` numbers the replies 1, 2, ... in the order they are served.  One
    aggregate per request finds the first non-429 reply and the last reply among the
    first six; replies after the one that ends the request are never looked at.
    """
    reply = F.struct("attempt", "status", "body", "received_time")
    stops = F.col("status").isNull() | (F.col("status") != RATE_LIMITED)
    per_request = replies.groupBy("request_id").agg(
        F.min(F.when(stops, reply)).alias("stop"),
        F.max(F.when(F.col("attempt") <= MAX_ATTEMPTS, reply)).alias("last6"),
    )
    reqs = unique_requests(requests)
    j = reqs.join(per_request, "request_id", "left")
    stop_in_time = F.col("stop").isNotNull() & (F.col("stop.attempt") <= MAX_ATTEMPTS)
    exhausted = F.col("last6").isNotNull() & (F.col("last6.attempt") >= MAX_ATTEMPTS)
    last = F.when(stop_in_time, F.col("stop")).otherwise(F.col("last6"))
    outcome = (
        F.when(stop_in_time & (F.col("stop.status") == 200), F.lit("ok"))
        .when(stop_in_time & F.col("stop.status").isNull(), F.lit("io_error"))
        .when(stop_in_time, F.lit("http_error"))
        .when(exhausted, F.lit("rate_limited"))
        .otherwise(F.lit("no_response"))
    )
    attempts = F.coalesce(last["attempt"], F.lit(0))
    limited = F.when(stop_in_time, attempts - 1).otherwise(attempts)
    return j.select(
        "request_id",
        "poll_id",
        "step",
        "producer_id",
        "scheduled_time",
        outcome.alias("outcome"),
        last["status"].alias("status"),
        attempts.cast("int").alias("attempts"),
        limited.cast("int").alias("rate_limited_replies"),
        F.when(outcome == "ok", join_lines(last["body"])).alias("body"),
        last["received_time"].alias("fetched_time"),
    )


Transport = Callable[[str], "tuple[int | None, str | None]"]


def urllib_transport(url: str) -> tuple[int | None, str | None]:
    """GET ``url`` with the 5 s timeout; returns (status, body), status None on I/O errors."""
    try:
        with urllib.request.urlopen(url, timeout=CONNECT_TIMEOUT_SECONDS) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, None
    except (urllib.error.URLError, OSError):
        return None, None


def _fetch_one(url: str, transport: Transport, sleep: Callable[[float], None]):
    attempts, limited = 0, 0
    status, body = None, None
    while attempts < MAX_ATTEMPTS:
        if attempts > 0:
            sleep(BACKOFF_SECONDS[attempts - 1])
        status, body = transport(url)
        attempts += 1
        if status != RATE_LIMITED:
            break
        limited += 1
    if status == RATE_LIMITED:
        outcome = "rate_limited"
    elif status is None:
        outcome = "io_error"
    elif status == 200:
        outcome = "ok"
    else:
        outcome = "http_error"
    if outcome == "ok" and body is not None:
        body = body.replace("\r", "").replace("\n", "")
    else:
        body = None
    return outcome, status, attempts, limited, body


def fetch_http(
    requests: DataFrame,
    transport: Transport | None = None,
    sleep: Callable[[float], None] = time.sleep,
    concurrency: int | None = None,
) -> DataFrame:
    """Issue every request from executors with the retry policy; returns the fetch log.

    ``concurrency`` bounds how many tasks call the APIs at once (the partition count).
    Store the result before using it twice: a recomputed task would fetch again.
    """
    send = transport or urllib_transport
    reqs = unique_requests(requests)
    if concurrency:
        reqs = reqs.repartition(concurrency, "request_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for r in pdf.itertuples(index=False):
                outcome, status, attempts, limited, body = _fetch_one(r.url, send, sleep)
                rows.append(
                    (r.request_id, r.poll_id, r.step, r.producer_id, r.scheduled_time, outcome, status, attempts, limited, body, pd.Timestamp.utcnow().tz_localize(None))
                )
            out = pd.DataFrame(
                rows,
                columns=["request_id", "poll_id", "step", "producer_id", "scheduled_time", "outcome", "status", "attempts", "rate_limited_replies", "body", "fetched_time"],
            )
            out["status"] = out["status"].astype("Int32")
            yield out

    return reqs.mapInPandas(run, FETCH_LOG_SCHEMA)


def _first_failed_step(mask_col) -> F.Column:
    """Least step 0..3 whose bit is not set in the ok-mask; 4 when none fails."""
    out = F.lit(4)
    for s in reversed(STEPS):
        out = F.when((F.col(mask_col).bitwiseAND(F.lit(1 << s))) == 0, F.lit(s)).otherwise(out)
    return out


def poll_gate(requests: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Per poll of ``requests``: the first failing step (4 when all four are ok) and its failure.

    A step fails when its outcome is not ok or its request row is missing.  One
    aggregate per poll folds the ok steps into a bit mask.
    """
    polls = requests.groupBy("poll_id").agg(F.min("producer_id").alias("producer_id"), F.min("scheduled_time").alias("scheduled_time"))
    per_poll = fetch_log.groupBy("poll_id").agg(
        F.coalesce(F.sum(F.when(F.col("outcome") == "ok", F.pow(F.lit(2), F.col("step")).cast("int"))), F.lit(0)).alias("ok_mask"),
        F.sum(F.when(F.col("step").isin(*STEPS), F.pow(F.lit(2), F.col("step")).cast("int"))).alias("seen_mask"),
    )
    g = polls.join(per_poll, "poll_id", "left").withColumn("ok_mask", F.coalesce(F.col("ok_mask"), F.lit(0)))
    g = g.withColumn("first_fail", _first_failed_step("ok_mask")).withColumn("seen_mask", F.coalesce(F.col("seen_mask"), F.lit(0)))
    return g


def gated_steps(requests: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """``(poll_id, step, request_id, body, fetched_time)`` for ok steps before the poll's first failure."""
    gate = poll_gate(requests, fetch_log).select("poll_id", "first_fail")
    ok = fetch_log.where(F.col("outcome") == "ok")
    return ok.join(gate, "poll_id").where(F.col("step") < F.col("first_fail")).select(
        "poll_id", "step", "request_id", "body", "fetched_time"
    )


def assemble_blocktips(gated: DataFrame) -> DataFrame:
    """Pair each poll's gated height (step 1) and hash (step 2) into one block-tip payload."""
    heights = gated.where(F.col("step") == STEP_HEIGHT).select("poll_id", F.col("body").alias("height"))
    hashes = gated.where(F.col("step") == STEP_HASH).select("poll_id", F.col("body").alias("hash"), "fetched_time")
    pairs = heights.join(hashes, "poll_id", "inner")
    return pairs.select(
        "poll_id", "height", "hash", json_object(("height", F.col("height")), ("hash", F.col("hash"))).alias("payload"), "fetched_time"
    )


def poll_messages(gated: DataFrame) -> DataFrame:
    """Messages a poll publishes: price (step 0), block tip (steps 1-2), fees (step 3)."""
    from feedweave.functions.envelope import envelope
    from feedweave.functions.time import epoch_ms_of

    price = gated.where(F.col("step") == STEP_PRICE).select("poll_id", F.lit("price").alias("source"), "fetched_time", F.col("body").alias("payload"))
    fees = gated.where(F.col("step") == STEP_FEES).select("poll_id", F.lit("fees").alias("source"), "fetched_time", F.col("body").alias("payload"))
    tips = assemble_blocktips(gated).select("poll_id", F.lit("blocktip").alias("source"), "fetched_time", "payload")
    msgs = price.unionByName(tips).unionByName(fees).withColumn("timestamp_ms", epoch_ms_of(F.col("fetched_time")))
    return msgs.select(
        "poll_id",
        "source",
        "timestamp_ms",
        "payload",
        F.col("source").alias("msg_key"),
        envelope(F.col("source"), F.col("timestamp_ms"), F.col("payload")).alias("msg_value"),
    )


def backoff_seconds(rate_limited_replies) -> F.Column:
    """Total wait before the retries a request made: 1 + 2 + 4 + ... for min(r, 5) retries."""
    r = F.least(rate_limited_replies, F.lit(len(BACKOFF_SECONDS)))
    return (F.pow(F.lit(2), r) - 1).cast("bigint")


TOPIC_PARTITIONS = 12
_FEED_INDEX = {"price": 0, "blocktip": 1, "fees": 2}


def as_topic_records(messages: DataFrame, partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Give published messages a topic identity: partition by key, a unique offset per
    (poll, feed), broker time at the fetch time."""
    feed_index = F.when(F.col("source") == "price", 0).when(F.col("source") == "blocktip", 1).otherwise(2)
    return messages.select(
        (F.col("poll_id") * 3 + feed_index).cast("bigint").alias("msg_offset"),
        F.pmod(F.hash(F.col("msg_key")), F.lit(partitions)).cast("int").alias("msg_partition"),
        "msg_key",
        "msg_value",
        F.timestamp_add("MILLISECOND", F.col("timestamp_ms"), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("broker_time"),
        "producer_id",
        "poll_id",
        "source",
        "timestamp_ms",
        "payload",
    )


def served_replies(fetch_log: DataFrame, replies: DataFrame) -> DataFrame:
    """The replies each request was actually served (attempts 1 .. its attempt count)."""
    served = fetch_log.select("request_id", "step", "scheduled_time", "attempts").where(F.col("attempts") > 0)
    return replies.join(served, "request_id").where(F.col("attempt") <= F.col("attempts"))


def reply_latency_by_step(fetch_log: DataFrame, replies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of the schedule and step: served replies and their latency (mean, ~p95, max)."""
    from feedweave.functions.time import utc_day

    s = served_replies(fetch_log, replies)
    return s.groupBy(utc_day(F.col("scheduled_time")).alias("day"), "step").agg(
        F.count(F.lit(1)).alias("served_replies"),
        F.avg("elapsed_ms").alias("avg_elapsed_ms"),
        F.percentile_approx("elapsed_ms", 0.95, accuracy).cast("int").alias("p95_elapsed_ms"),
        F.max("elapsed_ms").alias("max_elapsed_ms"),
    )
