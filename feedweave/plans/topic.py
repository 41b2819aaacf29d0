"""Jobs over the topic dump ``feed_messages``: decoding, routing, flattening, topic health.

The dump may hold copies of a record.  Every job first decodes each row, keeps the few typed
columns it needs and only then reduces to one row per record, so message texts stay out of
the shuffle unless the job returns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.feeds import BLOCKTIP, FEES, PRICE, RECORD_KEY, FeedSpec
from feedweave.functions.time import epoch_ms_to_timestamp, hour_key
from feedweave.operators import decode as D
from feedweave.operators import flatten as FL
from feedweave.operators import topic_reports as R
from feedweave.sources.topic import read_topic, unique_records

TOPIC_TABLE = "feed_messages"
IS_OK, IS_BAD, IS_DROPPED = (f"outcome = '{o}'" for o in (D.OK, D.BAD, D.DROPPED))


LAG_COLUMNS = ("outcome", "source", "timestamp_ms", "broker_time")


def records(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The topic dump as it is, one row per record, with the given columns or all."""
    return unique_records(read_topic(spark, f"{folder}/{TOPIC_TABLE}.parquet"), columns)


def _decoded(spark: SparkSession, folder: str, tag: str | None = None) -> DataFrame:
    """Every row of the topic dump, decoded, copies included; with ``tag``, at least all rows of that feed."""
    raw = read_topic(spark, f"{folder}/{TOPIC_TABLE}.parquet")
    return D.classify(raw if tag is None else raw.where(D.may_carry_tag(tag)))


def classified(spark: SparkSession, folder: str, columns: tuple[str, ...], where: str = "true") -> DataFrame:
    """One row per record with the given columns of the dump or of its decoding."""
    return _decoded(spark, folder).where(where).select(*RECORD_KEY, *columns).distinct()


def feed_rows(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    """Rows of the feed's table from the whole topic, one per record."""
    return FL.flatten_feed(_decoded(spark, folder, feed.tag), feed, RECORD_KEY).distinct().drop(*RECORD_KEY)


def decode_envelopes(spark: SparkSession, folder: str) -> DataFrame:
    """Tag, epoch milliseconds and payload of each record, with its ok/dropped/bad outcome."""
    return classified(spark, folder, D.DECODE_COLUMNS[2:])


def route_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Records per route (price, blocktip, fees, dropped, bad)."""
    return D.route_counts(classified(spark, folder, ("outcome", "source")))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every record the decoder rejects, unchanged, with the reason."""
    return D.quarantine(classified(spark, folder, ("msg_key", "msg_value", "broker_time", "outcome", "reason"), IS_BAD))


def unknown_source_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Source tags the router drops, with counts and first/last broker time."""
    return D.unknown_source_tags(classified(spark, folder, ("outcome", "source_tag", "broker_time"), IS_DROPPED))


def key_tag_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose topic key disagrees with the envelope's source."""
    return D.key_tag_mismatch(classified(spark, folder, ("msg_key", "envelope_source", "producer_id")))


def price_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the price table, dollars truncated to whole dollars."""
    return feed_rows(spark, folder, PRICE)


def blocktip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the block-tip table: height as a long, hash as text."""
    return feed_rows(spark, folder, BLOCKTIP)


def fee_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the fee table: five tiers as integers."""
    return feed_rows(spark, folder, FEES)


def price_rows_with_cents(spark: SparkSession, folder: str) -> DataFrame:
    """Price rows in the alternative layout keeping epoch milliseconds and cents."""
    return FL.price_rows_with_cents(_decoded(spark, folder, PRICE.tag), RECORD_KEY).distinct().drop(*RECORD_KEY)


def flatten_by_declared_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Long-format rows driven by the declared column catalog ``table_columns``."""
    table_columns = spark.read.parquet(f"{folder}/table_columns.parquet")
    return FL.one_row_per_value(FL.declared_values(_decoded(spark, folder), table_columns).distinct())


def hourly_price_range(spark: SparkSession, folder: str) -> DataFrame:
    """Observations and lowest/highest price per UTC hour of the ingested price feed."""
    return R.hourly_price_range(price_rows(spark, folder))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per feed and broker day: records that reached the broker over ten minutes late."""
    return R.late_messages(classified(spark, folder, LAG_COLUMNS, IS_OK))


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes published at more than one offset."""
    return R.duplicate_messages(classified(spark, folder, ("outcome", "source", "msg_value", "broker_time"), IS_OK))


def producer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per poller: records by outcome and first/last broker time."""
    return R.producer_activity(classified(spark, folder, ("outcome", "broker_time", "producer_id")))


def decode_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts of undecodable records by reason."""
    return R.decode_errors_by_day(classified(spark, folder, ("outcome", "reason", "broker_time", "producer_id"), IS_BAD))


def broker_lag_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate broker-lag quantiles per feed."""
    return R.broker_lag_percentiles(classified(spark, folder, LAG_COLUMNS, IS_OK))


def ingest_lag_by_poller(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median delay from fetch to broker per poller and day."""
    return R.median_lag_by_poller(classified(spark, folder, (*LAG_COLUMNS, "producer_id"), IS_OK))


def heavy_producers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Pollers publishing at least one percent of all records, with approximate counts."""
    return R.heavy_producers(records(spark, folder, ("producer_id",)))


def event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Per ok record: envelope epoch milliseconds, the UTC wall-clock event_time and its hour key."""
    ok = classified(spark, folder, ("source", "timestamp_ms"), IS_OK)
    t = epoch_ms_to_timestamp(F.col("timestamp_ms"))
    return ok.select("msg_partition", "msg_offset", "source", "timestamp_ms", t.alias("event_time")).withColumn(
        "event_hour", hour_key(F.col("event_time"))
    )


def payload_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared INT/BIGINT payload value of every ok record, coerced (never NULL)."""
    return flatten_by_declared_columns(spark, folder).where("int_value IS NOT NULL").drop("text_value")


def payload_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared STRING payload value of every ok record, coerced to text (never NULL)."""
    return flatten_by_declared_columns(spark, folder).where("text_value IS NOT NULL").drop("int_value")


def conformed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The three feeds' rows in their tables' column order and types, required columns enforced."""
    return FL.flatten_all(_decoded(spark, folder), RECORD_KEY).distinct().drop(*RECORD_KEY)
