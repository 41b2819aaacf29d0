"""Reports over classified topic records and flattened feed rows.

All of them are single aggregations: partial aggregates run map-side, so a hot
poller, feed or hour is collapsed before the shuffle and never lands whole in one
task.  Totals needed for thresholds are scalar subqueries over already-aggregated
data, not driver round trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedweave.functions.time import epoch_ms_of, utc_day
from feedweave.operators.decode import BAD, DROPPED, OK

LATE_AFTER_MS = 600_000  # a record is late when it reached the broker over ten minutes after its envelope time


def hourly_price_range(price_rows: DataFrame) -> DataFrame:
    """Per UTC hour key: observations and least/greatest ``usd_price`` (zeros included)."""
    return price_rows.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("observations"),
        F.min("usd_price").alias("min_usd_price"),
        F.max("usd_price").alias("max_usd_price"),
    )


def _lag_ms(classified: DataFrame) -> DataFrame:
    ok = classified.where(F.col("outcome") == OK)
    return ok.withColumn("lag_ms", epoch_ms_of(F.col("broker_time")) - F.col("timestamp_ms"))


def late_messages(classified: DataFrame) -> DataFrame:
    """Ok records whose broker time is over ten minutes after their envelope time, per feed and broker day."""
    late = _lag_ms(classified).where(F.col("lag_ms") > LATE_AFTER_MS)
    return late.groupBy("source", utc_day(F.col("broker_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("late_records"),
        F.floor(F.max("lag_ms") / 1000).cast("bigint").alias("max_lag_seconds"),
    )


def duplicate_messages(classified: DataFrame) -> DataFrame:
    """Envelope texts (byte for byte) carried by two or more ok records."""
    ok = classified.where(F.col("outcome") == OK)
    return (
        ok.groupBy("msg_value", "source")  # equal texts have equal sources
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("broker_time").alias("first_broker_time"),
            F.max("broker_time").alias("last_broker_time"),
        )
        .where(F.col("copies") >= 2)
    )


def producer_activity(classified: DataFrame) -> DataFrame:
    """Per poller (NULL is its own row): records by outcome and first/last broker time."""

    def n(outcome: str):
        return F.count(F.when(F.col("outcome") == outcome, F.lit(1))).alias(f"{outcome}_records")

    return classified.groupBy("producer_id").agg(
        F.count(F.lit(1)).alias("records"),
        n(OK),
        n(DROPPED),
        n(BAD),
        F.min("broker_time").alias("first_seen"),
        F.max("broker_time").alias("last_seen"),
    )


def decode_errors_by_day(classified: DataFrame) -> DataFrame:
    """Bad records per broker day and reason, with the number of distinct pollers."""
    bad = classified.where(F.col("outcome") == BAD)
    return bad.groupBy(utc_day(F.col("broker_time")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("bad_records"),
        F.countDistinct("producer_id").alias("producers"),
    )


def broker_lag_percentiles(classified: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact record count and approximate 50/95/99th percentile broker lag per feed.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges the
    partial sketches, so one pass suffices; ``accuracy`` bounds the rank error to
    ``records / accuracy``.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    agg = _lag_ms(classified).groupBy("source").agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
    return agg.select(
        "source",
        "records",
        F.col("q")[0].cast("bigint").alias("p50_lag_ms"),
        F.col("q")[1].cast("bigint").alias("p95_lag_ms"),
        F.col("q")[2].cast("bigint").alias("p99_lag_ms"),
    )


def heavy_producers(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Pollers with at least ``share`` of all records (non-null poller), with their counts.

    Counting per poller is one partial+final aggregate; the total is summed from
    those per-poller counts as a scalar subquery that reuses the same shuffle.
    """
    counts = (
        records.where(F.col("producer_id").isNotNull())
        .groupBy("producer_id")
        .agg(F.count(F.lit(1)).alias("records_approx"))
    )
    total = counts.agg(F.sum("records_approx")).scalar()
    return counts.where(F.col("records_approx") >= F.lit(share) * total)


def median_lag_by_poller(ok_records: DataFrame, bin_ms: int = 1000) -> DataFrame:
    """Per poller and broker day: ok records and the exact median delay from envelope to broker.

    Equal delays are counted first.  Running totals over bins of ``bin_ms`` tell which bins hold
    the middle records, and only the delays in those are put in order.  So a poller with a large
    share of all records is spread over many tasks until a few bins of it are left.
    """
    group = ["producer_id", "day"]
    lags = _lag_ms(ok_records).groupBy("producer_id", utc_day("broker_time").alias("day"), "lag_ms").agg(F.count("*").alias("n"))
    counts = lags.withColumn("bin", F.floor(F.col("lag_ms") / bin_ms))
    bins = counts.groupBy(*group, "bin").agg(F.sum("n").alias("n"))
    whole = Window.partitionBy(*group)
    middle = (
        bins.withColumn("upto", F.sum("n").over(whole.orderBy("bin")))
        .withColumn("records", F.sum("n").over(whole))
        .withColumn("before", F.col("upto") - F.col("n"))
        .withColumn("low", F.floor((F.col("records") + 1) / 2))
        .withColumn("high", F.floor(F.col("records") / 2) + 1)
        .where("before < high and upto >= low")
        .select(F.col("producer_id").alias("poller"), F.col("day").alias("on"), F.col("bin").alias("in_bin"), "before", "records", "low", "high")
    )
    same = F.col("producer_id").eqNullSafe(F.col("poller")) & (F.col("day") == F.col("on")) & (F.col("bin") == F.col("in_bin"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(*group, "bin").orderBy("lag_ms"))
    holds = [(F.col("upto") - F.col("n") < F.col(rank)) & (F.col("upto") >= F.col(rank)) for rank in ("low", "high")]
    return (
        counts.join(middle, same)
        .withColumn("upto", upto)
        .groupBy(*group, "records")
        .agg(*[F.max(F.when(hit, F.col("lag_ms"))).alias(name) for hit, name in zip(holds, ("a", "b"))])
        .select(*group, "records", ((F.col("a") + F.col("b")) / 2).alias("median_lag_ms"))
    )
