"""Feed presets and table layouts.

A feed is data: an envelope tag, a target table and the list of payload columns
with their JSON path and type.  One generic flatten serves every feed, so a new
feed only needs a new ``FeedSpec`` (or new rows in a declared-columns table).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

NAMESPACE = "mempool"

# Envelope columns that open every landed table, all required.
COMMON_COLUMNS = (
    ("source", "STRING"),
    ("event_time", "TIMESTAMP_NTZ"),
    ("event_hour", "INT"),
)


@dataclass(frozen=True)
class PayloadColumn:
    name: str
    json_path: str  # dotted path inside the payload, e.g. "bitcoin.usd"
    data_type: str  # Spark SQL type name: INT, BIGINT, DOUBLE or STRING


@dataclass(frozen=True)
class FeedSpec:
    tag: str
    table: str
    columns: tuple[PayloadColumn, ...]

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]


# The three built-in feeds: envelope tag, table name and payload columns.
PRICE = FeedSpec("price", "mempool_price", (PayloadColumn("usd_price", "bitcoin.usd", "INT"),))
BLOCKTIP = FeedSpec(
    "blocktip",
    "mempool_blocktip",
    (
        PayloadColumn("block_height", "height", "BIGINT"),
        PayloadColumn("block_hash", "hash", "STRING"),
    ),
)
FEES = FeedSpec(
    "fees",
    "mempool_fee",
    (
        PayloadColumn("fastest_fee", "fastestFee", "INT"),
        PayloadColumn("half_hour_fee", "halfHourFee", "INT"),
        PayloadColumn("hour_fee", "hourFee", "INT"),
        PayloadColumn("economy_fee", "economyFee", "INT"),
        PayloadColumn("minimum_fee", "minimumFee", "INT"),
    ),
)

FEEDS: tuple[FeedSpec, ...] = (PRICE, BLOCKTIP, FEES)
KNOWN_TAGS: tuple[str, ...] = tuple(f.tag for f in FEEDS)
FEED_BY_TABLE = {f.table: f for f in FEEDS}
FEED_BY_TAG = {f.tag: f for f in FEEDS}

_SPARK_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "DOUBLE": T.DoubleType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "BOOLEAN": T.BooleanType(),
}


def spark_type(name: str) -> T.DataType:
    return _SPARK_TYPES[name.upper()]


def table_schema(feed: FeedSpec) -> T.StructType:
    """Schema of a landed table: required envelope columns, then optional payload columns."""
    fields = [T.StructField(n, spark_type(t), nullable=False) for n, t in COMMON_COLUMNS]
    fields += [T.StructField(c.name, spark_type(c.data_type), nullable=True) for c in feed.columns]
    return T.StructType(fields)


# The wide layout that unions the three tables: table_name, the envelope columns and
# every payload column of every feed, in feed order.
UNION_COLUMNS: tuple[tuple[str, str], ...] = (
    (("table_name", "STRING"),)
    + COMMON_COLUMNS
    + tuple((c.name, c.data_type) for f in FEEDS for c in f.columns)
)

# Raw topic record as landed by the topic mirror.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("producer_id", T.StringType()),
    ]
)

# Identity of one topic record: rows equal in these are mirror copies of one record.
RECORD_KEY = ("msg_partition", "msg_offset")
