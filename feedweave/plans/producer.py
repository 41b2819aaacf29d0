"""Producer jobs over ``poll_requests`` and ``http_responses`` (recorded replies).

The fetch log is computed once and stored before any later step reads it, so
gating, pairing and publishing all see the same outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.functions.time import utc_day
from feedweave.operators import acquire as A
from feedweave.session import materialize, new_work_dir
from feedweave.sources.topic import publish_to_folder

FETCH_COLUMNS = ("request_id", "poll_id", "step", "outcome", "status", "attempts", "body", "fetched_time")


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/poll_requests.parquet")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/http_responses.parquet")


def fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """The full fetch log (with poller and schedule), not yet stored."""
    return A.fetch_log_from_replies(_requests(spark, folder), _replies(spark, folder))


def stored_fetch_log(spark: SparkSession, folder: str) -> DataFrame:
    """The fetch log, written once to shared storage and read back."""
    return materialize(fetch_log(spark, folder), "fetch-log")


def fetch_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome, status, attempts and joined body of every scheduled request."""
    return fetch_log(spark, folder).select(*FETCH_COLUMNS)


def poll_cycle_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Ok steps of each poll before its first failure."""
    return A.gated_steps(_requests(spark, folder), stored_fetch_log(spark, folder))


def blocktip_assemble(spark: SparkSession, folder: str) -> DataFrame:
    """Block-tip payloads from each poll's gated height and hash."""
    return A.assemble_blocktips(poll_cycle_gate(spark, folder))


def fetch_outcomes_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Requests, attempts and rate-limited replies per day, step and outcome."""
    log = fetch_log(spark, folder)
    return log.groupBy(utc_day(F.col("scheduled_time")).alias("day"), "step", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("rate_limited_replies").cast("bigint").alias("rate_limited_replies"),
    )


def rate_limit_backoff_per_poller(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds spent backing off after 429 replies, per poller and day."""
    log = fetch_log(spark, folder)
    return log.groupBy("producer_id", utc_day(F.col("scheduled_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(A.backoff_seconds(F.col("rate_limited_replies"))).cast("bigint").alias("backoff_seconds"),
        F.count(F.when(F.col("outcome") == "rate_limited", F.lit(1))).alias("rate_limited"),
    )


def poll_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: poller, schedule, first failed step, messages published and the failure."""
    requests = _requests(spark, folder)
    log = stored_fetch_log(spark, folder)
    gate = A.poll_gate(requests, log)
    failed = log.select("poll_id", F.col("step").alias("first_fail"), F.col("outcome").alias("failed_outcome"))
    j = gate.join(failed, ["poll_id", "first_fail"], "left")
    ff = F.col("first_fail")
    published = (F.when(ff > A.STEP_PRICE, 1).otherwise(0) + F.when(ff > A.STEP_HASH, 1).otherwise(0) + F.when(ff > A.STEP_FEES, 1).otherwise(0))
    return j.select(
        "poll_id",
        "producer_id",
        "scheduled_time",
        F.when(ff < 4, ff).cast("int").alias("first_failed_step"),
        published.cast("int").alias("published"),
        F.when(ff >= 4, F.lit(None).cast("string")).otherwise(F.coalesce(F.col("failed_outcome"), F.lit("missing_request"))).alias("failure"),
    )


def poll_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the pollers publish: keyed envelopes for every gated feed of every poll."""
    requests = _requests(spark, folder)
    log = stored_fetch_log(spark, folder)
    msgs = A.poll_messages(A.gated_steps(requests, log))
    producers = requests.groupBy("poll_id").agg(F.min("producer_id").alias("producer_id"))
    return msgs.join(producers, "poll_id", "left")


def publish_polls(spark: SparkSession, folder: str, topic_folder: str) -> DataFrame:
    """Fetch, gate and publish every poll's messages to ``topic_folder``; returns the messages."""
    msgs = materialize(poll_messages(spark, folder), "poll-messages")
    publish_to_folder(A.as_topic_records(msgs), topic_folder)
    return msgs


def poll_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The producer job end to end: the published messages, read back from the topic folder."""
    topic = new_work_dir(spark, "topic")
    publish_polls(spark, folder, topic)
    published = spark.read.parquet(topic)
    return published.select("poll_id", "source", "timestamp_ms", "payload", "msg_key", "msg_value")


def poll_to_tables(spark: SparkSession, folder: str) -> DataFrame:
    """End to end: poll and publish to a topic folder, then stream-ingest that folder into the tables."""
    from feedweave.sources.tables import TableStore
    from feedweave.streaming.ingest import read_union, run_ingest_to_end

    work = new_work_dir(spark, "poll-to-tables")
    topic = f"{work}/topic"
    publish_polls(spark, folder, topic)
    store = TableStore(spark, f"{work}/tables", None)
    run_ingest_to_end(spark, topic, store, f"{work}/checkpoint", quarantine=True)
    return read_union(store)


def reply_latency_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Latency of the replies actually served, per day and request step."""
    return A.reply_latency_by_step(fetch_log(spark, folder), _replies(spark, folder))
