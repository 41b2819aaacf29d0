"""The topic: read records (batch or stream) and publish envelopes.

A topic record is ``(msg_partition, msg_offset, msg_key, msg_value, broker_time,
producer_id)``.  ``(msg_partition, msg_offset)`` names one record; an
at-least-once mirror may land the same record more than once as identical rows,
so every consumer first reduces to one row per record.

Kafka is supported through Spark's ``kafka`` format when its connector is on the
classpath; offline, a folder of Parquet (or JSON lines) files with the same
columns stands in for the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.feeds import RECORD_KEY, TOPIC_SCHEMA
from feedweave.functions.time import epoch_ms_to_timestamp
from feedweave.streaming.seen import first_sightings


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """Read a topic dump (Parquet) as a batch with the explicit record schema."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(path)


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single file becomes (its folder, its name as a filter).

    A folder - including a folder named like a file, as Spark writes tables - is read
    as it is.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isFile():
        folder, _, name = path.rstrip("/").rpartition("/")
        return folder, name
    return path, None


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a topic folder of Parquet files (or one ``.parquet`` file) as a stream.

    The schema is given, never inferred; ``max_files_per_trigger`` bounds the size of
    each micro-batch.
    """
    folder, name = stream_location(spark, path)
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, **options: str) -> DataFrame:
    """Read a live Kafka topic into the record layout (needs the Kafka connector jar).

    The broker's own (partition, offset) are unique, so no mirror repeats occur here.
    Starting offsets come from the checkpoint after the first run.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    raw = reader.load()
    return raw.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("msg_partition"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        epoch_ms_to_timestamp(F.unix_millis("timestamp")).alias("broker_time"),
        F.lit(None).cast("string").alias("producer_id"),
    )


def unique_records(records: DataFrame, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """One row per record ``(msg_partition, msg_offset)``, keeping ``columns`` (default: all).

    Mirror copies are identical rows, so on a batch a plain ``distinct`` over the
    needed columns is the same as de-duplicating by record id, and it runs as a hash
    aggregate with a map-side partial step: copies collapse before the shuffle, so a
    record copied many times never lands whole in one task.  A stream remembers
    ranges of the offsets it has seen.
    """
    cols = list(columns) if columns is not None else list(records.columns)
    for k in RECORD_KEY:
        if k not in cols:
            cols.insert(0, k)
    projected = records.select(*cols)
    if records.isStreaming:
        return first_sightings(projected)
    return projected.distinct()


def stream_records(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic folder as a stream with one row per record across all micro-batches."""
    return unique_records(read_topic_stream(spark, path, max_files_per_trigger))


def publish_to_folder(messages: DataFrame, path: str) -> None:
    """Append ``(msg_key, msg_value)`` messages to a topic folder as Parquet.

    Appending new files never touches earlier ones, so the folder can feed a file
    stream.  For a live broker use :func:`publish_to_kafka`.
    """
    messages.select("msg_key", "msg_value", *[c for c in messages.columns if c not in ("msg_key", "msg_value")]).write.mode(
        "append"
    ).parquet(path)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish keyed envelopes with ``acks=all`` and idempotent producers (needs the Kafka jar)."""
    (
        messages.select(F.col("msg_key").alias("key"), F.col("msg_value").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
        .option("topic", topic)
        .save()
    )
