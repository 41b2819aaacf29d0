"""Streaming jobs over the topic dump, each run until the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedweave.session import new_work_dir
from feedweave.sources.topic import stream_records
from feedweave.streaming import rollups as R

TOPIC_TABLE = "feed_messages"


def _topic(folder: str) -> str:
    return f"{folder}/{TOPIC_TABLE}.parquet"


def read_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream with its explicit schema: one row per record, as landed by a file sink."""
    work = new_work_dir(spark, "topic-stream")
    R.stream_records_to_table(spark, _topic(folder), f"{work}/records", f"{work}/checkpoint")
    schema = "msg_partition int, msg_offset bigint, msg_value string, broker_time timestamp_ntz"
    return spark.read.schema(schema).parquet(f"{work}/records")


def stream_hourly_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly price count, min, max and mean maintained while the topic streams in.

    SQL in the same session reads the running result as ``hourly_price_stats``.
    """
    work = new_work_dir(spark, "hourly-price-stats")
    rollup = R.hourly_price_stats(stream_records(spark, _topic(folder)))
    return R.drain(spark, rollup, f"{work}/table", f"{work}/checkpoint", view_name="hourly_price_stats")


def stream_hourly_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per broker hour and route, maintained while the topic streams in."""
    work = new_work_dir(spark, "hourly-route-counts")
    rollup = R.hourly_route_counts(stream_records(spark, _topic(folder)))
    return R.drain(spark, rollup, f"{work}/table", f"{work}/checkpoint")


def stream_poller_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per-poller activity sessions from the live topic."""
    work = new_work_dir(spark, "poller-sessions")
    rollup = R.poller_sessions(stream_records(spark, _topic(folder)))
    return R.drain(spark, rollup, f"{work}/table", f"{work}/checkpoint")


