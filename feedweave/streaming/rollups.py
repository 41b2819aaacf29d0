"""Live rollups over the topic stream, kept as tables readable by SQL.

Each rollup is a stateful streaming aggregation checkpointed with its state.
Late records, however late, still update their group: the aggregations keep a
bounded state per group (one per hour, per hour and route, per poller session)
and run in complete mode, so the table always holds the full current result and
the final result does not depend on how the input was split into micro-batches.
Each micro-batch replaces the table with a new version folder and repoints a
temporary view, so SQL readers never see a half-written result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.feeds import PRICE
from feedweave.functions.time import hour_start
from feedweave.operators import decode as D
from feedweave.operators import flatten as FL
from feedweave.sources.topic import stream_records

#: Longest silence within a poller's session: just under 15 minutes, since a window that ends
#: where the next record starts is merged with it.
SESSION_GAP = "14 minutes 59 seconds 999999 microseconds"


def hourly_price_stats(records: DataFrame) -> DataFrame:
    """Observations, least/greatest and mean ``usd_price`` per UTC hour key of the price feed."""
    rows = FL.flatten_feed(D.classify(records), PRICE)
    return rows.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("usd_price").alias("min_usd_price"),
        F.max("usd_price").alias("max_usd_price"),
        F.avg("usd_price").alias("avg_usd_price"),
    )


def hourly_route_counts(records: DataFrame) -> DataFrame:
    """Records per broker hour and route (each feed, dropped, bad)."""
    routed = D.classify(records).select(hour_start(F.col("broker_time")).alias("hour_start"), D.route_column().alias("route"))
    return routed.groupBy("hour_start", "route").agg(F.count(F.lit(1)).alias("records"))


def poller_sessions(records: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Per poller, stretches of publishing separated by silences longer than ``gap``."""
    active = records.where(F.col("producer_id").isNotNull())
    sessions = active.groupBy("producer_id", F.session_window("broker_time", gap).alias("w")).agg(
        F.min("broker_time").alias("session_start"),
        F.max("broker_time").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
    )
    return sessions.select("producer_id", "session_start", "session_end", "records")


def _slot(table_root: str, batch_id: int) -> str:
    return f"{table_root}/slot-{batch_id % 2}"


def run_rollup_to_table(
    rollup: DataFrame,
    table_root: str,
    checkpoint: str,
    view_name: str | None = None,
    trigger: dict | None = None,
    on_publish=None,
):
    """Keep the complete result of a streaming aggregation in a table under ``table_root``.

    Micro-batches alternate between two slot folders: batch ``b`` overwrites slot
    ``b % 2`` while readers still use the other one, then the temporary view
    ``view_name`` is pointed at the new slot.  Storage stays at two copies of the
    result, and a replayed batch rewrites its own slot.  Returns the ``StreamingQuery``.
    """
    spark = rollup.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        path = _slot(table_root, batch_id)
        batch.write.mode("overwrite").parquet(path)
        if view_name:
            spark.read.parquet(path).createOrReplaceTempView(view_name)
        if on_publish:
            on_publish(batch_id)

    writer = rollup.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()


def drain(
    spark: SparkSession, rollup: DataFrame, table_root: str, checkpoint: str, schema: str | None = None, view_name: str | None = None
) -> DataFrame:
    """Run a rollup over everything available, stop, and return its final table.

    SQL reads the running result as ``view_name``, if given.
    """
    published: list[int] = []
    q = run_rollup_to_table(rollup, table_root, checkpoint, view_name, {"availableNow": True}, published.append)
    try:
        q.awaitTermination()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
    if not published:
        return spark.createDataFrame([], rollup.schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(_slot(table_root, published[-1]))


def stream_records_to_table(spark: SparkSession, topic_path: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Land the topic as one row per record (mirror repeats removed) in a Parquet file sink.

    The file sink commits each micro-batch exactly once through its metadata log, so
    batch readers of ``sink`` see each record once even across restarts.
    """
    recs = stream_records(spark, topic_path, max_files_per_trigger).select("msg_partition", "msg_offset", "msg_value", "broker_time")
    q = recs.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        q.awaitTermination()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()
