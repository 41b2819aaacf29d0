"""Reports over the landed tables ``mempool_price``, ``mempool_blocktip`` and ``mempool_fee``.

Landed rows may repeat exactly, carry NULLs or zeros, and arrive out of time
order.  "Usable" prices are non-null and above 0; usable heights likewise.
Aggregations use partial+final aggregates (hot hours or heights collapse
map-side); anything that needs time order goes through
:mod:`feedweave.operators.sequence` after reducing to distinct keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.functions.time import hour_key, micros_between, utc_day
from feedweave.operators import sequence as S

GAP_SECONDS = 900  # a table is silent when two observations are more than 15 minutes apart
OUTLIER_SHARE = 0.05  # price differing from its hour's median by more than 5%
JUMP_SHARE = 0.02  # price move of 2% or more between consecutive observation times
EWMA_ALPHA = 0.1  # weight of the current hour in the smoothed hourly price
TREND_ORIGIN = "2023-10-01 00:00:00"  # x = 0 of the fee trend, in days


def usable_prices(price: DataFrame) -> DataFrame:
    return price.where(F.col("usd_price").isNotNull() & (F.col("usd_price") > 0))


def usable_heights(blocktip: DataFrame) -> DataFrame:
    return blocktip.where(F.col("block_height").isNotNull() & (F.col("block_height") > 0))


# --- per-table summaries -------------------------------------------------------------


def latest_row_per_feed(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: the greatest event_time and how many rows carry exactly that time."""
    parts = []
    for name, df in tables.items():
        per_time = df.groupBy("event_time").agg(F.count(F.lit(1)).alias("n"))
        last = per_time.agg(F.max(F.struct("event_time", "n")).alias("m"))
        parts.append(
            last.select(
                F.lit(name).alias("table_name"),
                F.col("m.event_time").alias("latest_event_time"),
                F.col("m.n").cast("bigint").alias("rows_at_latest"),
            )
        )
    return _union(parts)


def row_counts_per_table(tables: dict[str, DataFrame], payload_columns: dict[str, list[str]]) -> DataFrame:
    """Per table (empty ones included): all rows, and rows with a NULL payload column."""
    parts = []
    for name, df in tables.items():
        any_null = F.lit(False)
        for c in payload_columns[name]:
            any_null = any_null | F.col(c).isNull()
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(any_null, F.lit(1))).alias("null_payload_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_payload_rows")
        )
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- hourly and daily rollups ----------------------------------------------------------


def hourly_rollup_all_feeds(price: DataFrame, blocktip: DataFrame, fee: DataFrame) -> DataFrame:
    """One row per stored hour of any table: rows per feed, mean usable price and
    fastest fee, highest block.  All three tables go through one aggregation."""
    null_d = F.lit(None).cast("double")
    null_l = F.lit(None).cast("bigint")
    p = price.select(
        "event_hour",
        F.lit(1).alias("np"), F.lit(0).alias("nb"), F.lit(0).alias("nf"),
        F.when(F.col("usd_price") > 0, F.col("usd_price").cast("double")).alias("price"),
        null_d.alias("fast"), null_l.alias("height"),
    )
    b = blocktip.select(
        "event_hour",
        F.lit(0).alias("np"), F.lit(1).alias("nb"), F.lit(0).alias("nf"),
        null_d.alias("price"), null_d.alias("fast"), F.col("block_height").alias("height"),
    )
    f = fee.select(
        "event_hour",
        F.lit(0).alias("np"), F.lit(0).alias("nb"), F.lit(1).alias("nf"),
        null_d.alias("price"),
        F.when(F.col("fastest_fee") > 0, F.col("fastest_fee").cast("double")).alias("fast"),
        null_l.alias("height"),
    )
    return (
        p.unionByName(b).unionByName(f)
        .groupBy("event_hour")
        .agg(
            F.sum("np").cast("bigint").alias("price_rows"),
            F.sum("nb").cast("bigint").alias("blocktip_rows"),
            F.sum("nf").cast("bigint").alias("fee_rows"),
            F.avg("price").alias("avg_usd_price"),
            F.avg("fast").alias("avg_fastest_fee"),
            F.max("height").alias("max_block_height"),
        )
    )


def hourly_price_with_fees(price: DataFrame, fee: DataFrame) -> DataFrame:
    """Hourly mean price joined to hourly mean fee tiers, for hours present in both tables."""
    ph = price.groupBy("event_hour").agg(F.count(F.lit(1)).alias("price_rows"), F.avg("usd_price").alias("avg_usd_price"))
    fh = fee.groupBy("event_hour").agg(
        F.count(F.lit(1)).alias("fee_rows"),
        F.avg("fastest_fee").alias("avg_fastest_fee"),
        F.avg("hour_fee").alias("avg_hour_fee"),
        F.avg("economy_fee").alias("avg_economy_fee"),
    )
    return ph.join(fh, "event_hour", "inner").select(
        "event_hour", "price_rows", "fee_rows", "avg_usd_price", "avg_fastest_fee", "avg_hour_fee", "avg_economy_fee"
    )


def fee_rollup_day_hour(fee: DataFrame) -> DataFrame:
    """Mean fastest and economy fee per (UTC day, hour of day), per day, and overall, in one rollup."""
    base = fee.select(utc_day(F.col("event_time")).alias("day"), F.hour("event_time").alias("hour_of_day"), "fastest_fee", "economy_fee")
    agg = base.rollup("day", "hour_of_day").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("observations"),
        F.avg("fastest_fee").alias("avg_fastest_fee"),
        F.avg("economy_fee").alias("avg_economy_fee"),
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return agg.select(
        level.cast("int").alias("grouping_level"), "day", F.col("hour_of_day").cast("int").alias("hour_of_day"),
        "observations", "avg_fastest_fee", "avg_economy_fee",
    )


def daily_price_ohlc(price: DataFrame) -> DataFrame:
    """Open, high, low and close of usable prices per UTC day of event_time.

    Open is the earliest row (least price among rows at that time), close the latest
    (greatest price among ties); a struct min/max does both in one aggregation.
    """
    u = usable_prices(price)
    agg = u.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.min(F.struct("event_time", "usd_price")).alias("o"),
        F.max(F.struct("event_time", "usd_price")).alias("c"),
        F.max("usd_price").alias("high_usd"),
        F.min("usd_price").alias("low_usd"),
        F.count(F.lit(1)).alias("observations"),
    )
    return agg.select(
        "day", F.col("o.usd_price").alias("open_usd"), "high_usd", "low_usd", F.col("c.usd_price").alias("close_usd"), "observations"
    )


def approx_fee_quantiles_hourly(fee: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per stored hour: exact count and approximate median and 90th percentile of the fastest fee."""
    f = fee.where(F.col("fastest_fee").isNotNull())
    q = F.percentile_approx("fastest_fee", [0.5, 0.9], accuracy)
    agg = f.groupBy("event_hour").agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
    return agg.select(
        "event_hour", "observations", F.col("q")[0].cast("int").alias("median_fastest_fee"), F.col("q")[1].cast("int").alias("p90_fastest_fee")
    )


def approx_distinct_hashes_per_day(blocktip: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact observations and a HyperLogLog estimate of distinct block hashes."""
    b = blocktip.where(F.col("block_hash").isNotNull() & (F.col("block_hash") != ""))
    return b.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.approx_count_distinct("block_hash", rsd).cast("bigint").alias("distinct_hashes_approx"),
    )


# --- block heights ----------------------------------------------------------------------


def first_sighting_per_block_height(blocktip: DataFrame) -> DataFrame:
    """Per usable height: first and last event_time, sightings, distinct non-empty hashes."""
    b = usable_heights(blocktip)
    return b.groupBy("block_height").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct(F.when(F.col("block_hash") != "", F.col("block_hash"))).alias("distinct_hashes"),
    )


def new_blocks_per_day(blocktip: DataFrame) -> DataFrame:
    """Heights first seen on each UTC day, with the lowest and highest of them."""
    first = usable_heights(blocktip).groupBy("block_height").agg(F.min("event_time").alias("first_seen"))
    return first.groupBy(utc_day(F.col("first_seen")).alias("day")).agg(
        F.count(F.lit(1)).alias("new_heights"), F.min("block_height").alias("min_height"), F.max("block_height").alias("max_height")
    )


def conflicting_block_hashes(blocktip: DataFrame) -> DataFrame:
    """Usable heights reported with two or more distinct non-empty hashes."""
    b = usable_heights(blocktip).where(F.col("block_hash").isNotNull() & (F.col("block_hash") != ""))
    agg = b.groupBy("block_height").agg(
        F.countDistinct("block_hash").alias("hashes"),
        F.count(F.lit(1)).alias("observations"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )
    return agg.where(F.col("hashes") >= 2)


def missing_block_heights(blocktip: DataFrame) -> DataFrame:
    """Maximal runs of heights never observed, strictly between the least and greatest observed."""
    h = usable_heights(blocktip).select("block_height").distinct()
    prev = S.with_previous(h, ["block_height"], [])
    gaps = prev.where(F.col("block_height") - F.col("prev_block_height") > 1)
    return gaps.select(
        (F.col("prev_block_height") + 1).alias("gap_start"),
        (F.col("block_height") - 1).alias("gap_end"),
        (F.col("block_height") - F.col("prev_block_height") - 1).alias("gap_size"),
    )


def stale_tip_runs(blocktip: DataFrame) -> DataFrame:
    """Runs of consecutive observations (by event_time, then height) with the same height.

    Repeats of one (time, height) are consecutive, so they are counted first; a run
    starts where the height differs from the previous distinct (time, height), and
    every row takes the start of the latest run at or before it.
    """
    keys = usable_heights(blocktip).groupBy("event_time", "block_height").agg(F.count(F.lit(1)).alias("n"))
    order = ["event_time", "block_height"]
    prev = S.with_previous(keys, order, [], keep_bucket=True)
    starts = prev.withColumn(
        "run_start",
        F.when(
            F.col("prev_block_height").isNull() | (F.col("prev_block_height") != F.col("block_height")), F.col("event_time")
        ),
    ).drop("prev_event_time", "prev_block_height")
    filled = S.forward_fill(starts, order, ["run_start"])
    return filled.groupBy("block_height", F.col("last_run_start").alias("run_start")).agg(
        F.max("event_time").alias("run_end"), F.sum("n").cast("bigint").alias("observations")
    ).select("block_height", "run_start", "run_end", "observations")


# --- time order -------------------------------------------------------------------------


def feed_gap_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: adjacent distinct event_times more than 15 minutes apart."""
    parts = []
    for name, df in tables.items():
        times = df.select("event_time").where(F.col("event_time").isNotNull()).distinct()
        prev = S.with_previous(times, ["event_time"], [])
        gap_us = micros_between("prev_event_time", "event_time")
        parts.append(
            prev.where(gap_us > GAP_SECONDS * 1_000_000).select(
                F.lit(name).alias("table_name"),
                F.col("prev_event_time").alias("gap_start"),
                F.col("event_time").alias("gap_end"),
                F.floor(gap_us / 1_000_000).cast("bigint").alias("gap_seconds"),
            )
        )
    return _union(parts)


def price_jump_alerts(price: DataFrame) -> DataFrame:
    """Times whose mean usable price moved 2% or more from the previous observation time."""
    per_time = usable_prices(price).groupBy("event_time").agg(F.avg("usd_price").alias("price"))
    prev = S.with_previous(per_time, ["event_time"], ["price"])
    change = F.col("price") / F.col("prev_price") - 1
    return prev.where(F.col("prev_event_time").isNotNull() & (F.abs(change) >= JUMP_SHARE)).select(
        "event_time", "prev_event_time", "price", "prev_price", change.alias("change")
    )


def price_moving_average_24h(price: DataFrame) -> DataFrame:
    """Mean usable price over the trailing 24 hours ``(t - 24h, t]`` at every observation time.

    Running sums are taken over the distinct times; for each time ``t`` a probe at
    ``t - 24h`` (ordered after data at the same instant) reads the running sum of
    everything at or before it, and the window is the difference of the two.
    """
    per_time = usable_prices(price).groupBy("event_time").agg(
        F.sum("usd_price").cast("bigint").alias("s"), F.count(F.lit(1)).alias("c")
    )
    data = per_time.select("event_time", F.lit(0).alias("kind"), "s", "c", F.col("event_time").alias("t"))
    probes = per_time.select(
        F.timestamp_add("HOUR", F.lit(-24), F.col("event_time")).alias("event_time"),
        F.lit(1).alias("kind"),
        F.lit(0).cast("bigint").alias("s"),
        F.lit(0).cast("bigint").alias("c"),
        F.col("event_time").alias("t"),
    )
    sums = S.running_sum(data.unionByName(probes), ["event_time", "kind", "t"], ["s", "c"])
    at_t = sums.where(F.col("kind") == 0).select("t", F.col("cum_s").alias("s_t"), F.col("cum_c").alias("c_t"))
    before = sums.where(F.col("kind") == 1).select("t", F.col("cum_s").alias("s_b"), F.col("cum_c").alias("c_b"))
    j = at_t.join(before, "t")
    rows = (F.col("c_t") - F.col("c_b")).cast("bigint")
    return j.select(
        F.col("t").alias("event_time"), ((F.col("s_t") - F.col("s_b")) / rows).alias("avg_24h"), rows.alias("rows_24h")
    )


def blocktip_price_asof(blocktip: DataFrame, price: DataFrame) -> DataFrame:
    """Every block-tip row with the latest usable price at or before its event_time.

    Distinct price times (with their greatest price) and distinct tip times are
    merged in time order, prices first at equal times; a forward fill gives each tip
    time its as-of price, which is then joined back to the tip rows by time.
    """
    prices = usable_prices(price).groupBy("event_time").agg(F.max("usd_price").alias("p"))
    tip_times = blocktip.select("event_time").where(F.col("event_time").isNotNull()).distinct()
    merged = prices.select(
        "event_time", F.lit(0).alias("kind"), F.struct(F.col("event_time").alias("price_time"), F.col("p").alias("usd_price")).alias("quote")
    ).unionByName(
        tip_times.select("event_time", F.lit(1).alias("kind"), F.lit(None).cast("struct<price_time:timestamp_ntz,usd_price:int>").alias("quote"))
    )
    filled = S.forward_fill(merged, ["event_time", "kind"], ["quote"]).where(F.col("kind") == 1)
    asof = filled.select("event_time", F.col("last_quote.price_time").alias("price_time"), F.col("last_quote.usd_price").alias("usd_price"))
    return blocktip.join(asof, "event_time", "left").select("event_time", "block_height", "block_hash", "price_time", "usd_price")


def price_ewma(price: DataFrame, alpha: float = EWMA_ALPHA) -> DataFrame:
    """Exponentially smoothed hourly mean price over hours with usable prices.

    ``ewma = alpha * hourly_price + (1 - alpha) * previous ewma``, starting at the first
    hour's price.  Unrolled, ``ewma_n = sum_i w_(n,i) * x_i``; within a range partition
    the sum is a scaled running sum, and each partition's incoming ewma is carried
    from the partition summaries (one row per partition).
    """
    hourly = usable_prices(price).groupBy("event_hour").agg(F.avg("usd_price").alias("hourly_price"))
    return S.exponential_smoothing(hourly, "event_hour", "hourly_price", alpha)


def price_outliers(price: DataFrame, share: float = OUTLIER_SHARE) -> DataFrame:
    """Usable prices more than ``share`` away from the exact median of their stored hour."""
    u = usable_prices(price)
    med = u.groupBy("event_hour").agg(F.percentile(F.col("usd_price"), F.lit(0.5)).alias("median"))
    j = u.join(med, "event_hour")
    dev = F.col("usd_price") / F.col("median") - 1
    return j.where(F.abs(F.col("usd_price") - F.col("median")) > F.lit(share) * F.col("median")).select(
        "event_time", "event_hour", "usd_price", "median", dev.alias("deviation")
    )


# --- fees ---------------------------------------------------------------------------------

TIERS = ("fastest_fee", "half_hour_fee", "hour_fee", "economy_fee", "minimum_fee")
BREAKS = ("fastest_half", "half_hour", "hour_economy", "economy_minimum")


def fee_tier_inversions(fee: DataFrame) -> DataFrame:
    """Fee rows whose tiers are not ordered fastest >= half hour >= hour >= economy >= minimum."""
    complete = fee.where(F.greatest(*[F.col(t).isNull() for t in TIERS]) == F.lit(False))
    first_break = F.lit(None).cast("string")
    for i in reversed(range(len(BREAKS))):
        first_break = F.when(F.col(TIERS[i]) < F.col(TIERS[i + 1]), F.lit(BREAKS[i])).otherwise(first_break)
    return complete.select("event_time", *TIERS, first_break.alias("first_break")).where(F.col("first_break").isNotNull())


def fee_trend_fit(fee: DataFrame) -> DataFrame:
    """Least-squares line of each tier on time in days since the trend origin, one aggregation."""
    rows = fee.where(
        (F.greatest(*[F.col(t).isNull() for t in TIERS]) == F.lit(False)) & (F.col("fastest_fee") > 0)
    ).withColumn(
        "x", micros_between(F.lit(TREND_ORIGIN).cast("timestamp_ntz"), F.col("event_time")) / 86_400_000_000.0
    )
    aggs = [F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("vx")]
    for t in TIERS:
        aggs += [F.regr_slope(F.col(t).cast("double"), F.col("x")).alias(f"s_{t}"), F.regr_intercept(F.col(t).cast("double"), F.col("x")).alias(f"i_{t}")]
    one = rows.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(t).alias("tier"), F.col(f"s_{t}").alias("slope"), F.col(f"i_{t}").alias("icpt")) for t in TIERS])
    ).alias("e")
    varies = (F.col("vx") > 0)
    return one.select("n", "vx", stacked).select(
        "e.tier",
        "n",
        F.when(varies, F.col("e.slope")).alias("slope_per_day"),
        F.when(varies, F.col("e.icpt")).alias("intercept"),
    )


def validate_landed_tables(
    tables: dict[str, DataFrame], feed_tags: dict[str, str], required: dict[str, list[str]], payload: dict[str, list[str]]
) -> DataFrame:
    """Count rows breaking each rule per table: required_null, wrong_source, hour_mismatch, optional_null."""
    parts = []
    for name, df in tables.items():
        req_null = F.lit(False)
        for c in required[name]:
            req_null = req_null | F.col(c).isNull()
        opt_null = F.lit(False)
        for c in payload[name]:
            opt_null = opt_null | F.col(c).isNull()
        wrong_src = F.col("source").isNotNull() & (F.col("source") != F.lit(feed_tags[name]))
        mismatch = F.col("event_hour").isNotNull() & F.col("event_time").isNotNull() & (F.col("event_hour") != hour_key(F.col("event_time")))
        counts = df.agg(
            F.count(F.when(req_null, 1)).alias("required_null"),
            F.count(F.when(wrong_src, 1)).alias("wrong_source"),
            F.count(F.when(mismatch, 1)).alias("hour_mismatch"),
            F.count(F.when(opt_null, 1)).alias("optional_null"),
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.explode(
                    F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in ("required_null", "wrong_source", "hour_mismatch", "optional_null")])
                ).alias("e"),
            ).select("table_name", "e.rule", "e.violations")
        )
    return _union(parts).where(F.col("violations") > 0)



def block_interval_stats(blocktip: DataFrame) -> DataFrame:
    """Seconds between the first sightings of consecutive block heights, per UTC day.

    Each usable height's first sighting is paired with that of the height just below
    it (only when that height was seen too, so missed blocks do not inflate the
    interval); the day is that of the later block.  Intervals may be negative when
    pollers saw tips out of order; they are kept as observed.
    """
    first = usable_heights(blocktip).groupBy("block_height").agg(F.min("event_time").alias("first_seen"))
    prev = S.with_previous(first, ["block_height"], ["first_seen"])
    pairs = prev.where(F.col("prev_block_height") == F.col("block_height") - 1)
    secs = micros_between("prev_first_seen", "first_seen") / 1_000_000
    return pairs.groupBy(utc_day(F.col("first_seen")).alias("day")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg(secs).alias("avg_interval_seconds"),
        F.max(secs).alias("max_interval_seconds"),
    )
