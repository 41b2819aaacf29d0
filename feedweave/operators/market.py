"""The market as known over time: a value for every five minutes, and figures per block."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.time import epoch_micros_of, epoch_ms_to_timestamp
from feedweave.operators import sequence as S

SLOT_SECONDS = 300
#: Columns of the time series, by table.
SERIES = {
    "mempool_price": ("usd_price",),
    "mempool_blocktip": ("block_height",),
    "mempool_fee": ("fastest_fee", "half_hour_fee", "hour_fee", "economy_fee", "minimum_fee"),
}


def market_state(tables: dict[str, DataFrame], seconds: int = SLOT_SECONDS) -> DataFrame:
    """Per time slot, the latest usable value of each column known at that time.

    Values that are null, 0 or less are skipped; at equal times the greatest counts.  Slots
    run without gaps from the first to the last observation of any table, and each column is
    filled on its own.  Observations are first reduced to one row per slot, so what is put in
    order grows with the time span, not with the rows.
    """
    columns = [c for names in SERIES.values() for c in names]
    width = seconds * 1_000_000
    parts = []
    for table, names in SERIES.items():
        values = [F.col(c) if c in names else F.lit(None) for c in columns]
        kinds = ["bigint" if c == "block_height" else "int" for c in columns]
        typed = [v.cast(kind).alias(c) for v, kind, c in zip(values, kinds, columns)]
        parts.append(tables[table].where("event_time is not null").select(epoch_micros_of("event_time").alias("at"), *typed))
    latest = [F.max(F.when(F.col(c) > 0, F.struct("at", F.col(c).alias("value"))))["value"].alias(c) for c in columns]
    seen = reduce(DataFrame.unionByName, parts).groupBy(F.ceil(F.col("at") / width).alias("slot")).agg(*latest)
    ends = seen.agg(F.min("slot").alias("first"), F.max("slot").alias("last")).first()
    first, after = (0, 0) if ends["first"] is None else (ends["first"], ends["last"] + 1)
    slots = seen.sparkSession.range(first, after).withColumnRenamed("id", "slot")
    filled = S.forward_fill(slots.join(seen, "slot", "left"), ["slot"], columns)
    time = epoch_ms_to_timestamp(F.col("slot") * (seconds * 1000))
    return filled.select(time.alias("slot_time"), *[F.col(f"last_{c}").alias(c) for c in columns])


def market_per_block(price: DataFrame, blocktip: DataFrame, fee: DataFrame) -> DataFrame:
    """For each block height, when it was the chain's tip and the price and fastest fee meanwhile.

    The tip is the greatest height seen so far, so a lower one that arrives late changes
    nothing.  Every price and fee row counts for the tip at its time, repeats included; null
    and zero values do not.
    """
    heights = blocktip.where("block_height > 0 and event_time is not null")
    per_time = heights.groupBy("event_time").agg(F.max("block_height").alias("height"))
    tips = S.running_max(per_time, ["event_time"], ["height"]).groupBy(F.col("max_height").alias("block_height"))
    tips = tips.agg(F.min("event_time").alias("event_time"))
    following = S.with_previous(tips, ["event_time"], ["block_height"])
    ends = following.where("prev_block_height is not null").select(
        F.col("prev_block_height").alias("block_height"), F.col("event_time").alias("tip_until")
    )

    def totals(rows: DataFrame, value: str, other: str) -> DataFrame:
        usable = rows.where((F.col(value) > 0) & F.col("event_time").isNotNull()).groupBy("event_time")
        sums = usable.agg(F.count("*").alias(f"{value}_n"), F.sum(F.col(value).cast("bigint")).alias(f"{value}_sum"))
        return sums.select("*", *[F.lit(None).cast("bigint").alias(f"{other}_{part}") for part in ("n", "sum")])

    sums = [f"{c}_{part}" for c in ("usd_price", "fastest_fee") for part in ("n", "sum")]
    observed = totals(price, "usd_price", "fastest_fee").unionByName(totals(fee, "fastest_fee", "usd_price"))
    merged = (
        observed.groupBy("event_time").agg(*[F.sum(c).alias(c) for c in sums]).join(tips, "event_time", "full")
    )
    placed = S.forward_fill(merged, ["event_time"], ["block_height"]).where("last_block_height is not null")
    counted = placed.groupBy(F.col("last_block_height").alias("block_height")).agg(*[F.sum(c).alias(c) for c in sums])
    n = {c: F.coalesce(f"{c}_n", F.lit(0)).cast("bigint") for c in ("usd_price", "fastest_fee")}
    return (
        tips.join(ends, "block_height", "left")
        .join(counted, "block_height", "left")
        .select(
            "block_height",
            F.col("event_time").alias("tip_from"),
            "tip_until",
            n["usd_price"].alias("price_observations"),
            (F.col("usd_price_sum") / F.col("usd_price_n")).alias("avg_usd_price"),
            n["fastest_fee"].alias("fee_observations"),
            (F.col("fastest_fee_sum") / F.col("fastest_fee_n")).alias("avg_fastest_fee"),
        )
    )
