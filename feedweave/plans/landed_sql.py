"""Reference SQL (DuckDB dialect) stating what the landed-table reports return.

Each constant answers the same question as the job of the same name in
:mod:`feedweave.plans.landed`, written directly over the tables ``mempool_price``,
``mempool_blocktip`` and ``mempool_fee`` (and ``table_columns``) with plain SQL
windows, so the distributed implementations can be checked against it.
"""

LATEST_ROW_PER_FEED_SQL = """
WITH t AS (
  SELECT 'mempool_price' AS table_name, event_time FROM mempool_price
  UNION ALL SELECT 'mempool_blocktip', event_time FROM mempool_blocktip
  UNION ALL SELECT 'mempool_fee', event_time FROM mempool_fee
), m AS (SELECT table_name, max(event_time) AS latest_event_time FROM t GROUP BY table_name)
SELECT m.table_name, m.latest_event_time,
       (SELECT count(*) FROM t WHERE t.table_name = m.table_name AND t.event_time = m.latest_event_time) AS rows_at_latest
FROM m
"""

ROW_COUNTS_PER_TABLE_SQL = """
SELECT 'mempool_price' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE usd_price IS NULL) AS null_payload_rows FROM mempool_price
UNION ALL
SELECT 'mempool_blocktip', count(*), count(*) FILTER (WHERE block_height IS NULL OR block_hash IS NULL) FROM mempool_blocktip
UNION ALL
SELECT 'mempool_fee', count(*), count(*) FILTER (WHERE fastest_fee IS NULL OR half_hour_fee IS NULL OR hour_fee IS NULL
       OR economy_fee IS NULL OR minimum_fee IS NULL) FROM mempool_fee
"""

HOURLY_ROLLUP_ALL_FEEDS_SQL = """
WITH hours AS (
  SELECT event_hour FROM mempool_price UNION SELECT event_hour FROM mempool_blocktip UNION SELECT event_hour FROM mempool_fee
), p AS (SELECT event_hour, count(*) AS n, avg(usd_price) FILTER (WHERE usd_price > 0) AS a FROM mempool_price GROUP BY 1),
b AS (SELECT event_hour, count(*) AS n, max(block_height) AS m FROM mempool_blocktip GROUP BY 1),
f AS (SELECT event_hour, count(*) AS n, avg(fastest_fee) FILTER (WHERE fastest_fee > 0) AS a FROM mempool_fee GROUP BY 1)
SELECT h.event_hour, coalesce(p.n, 0) AS price_rows, coalesce(b.n, 0) AS blocktip_rows, coalesce(f.n, 0) AS fee_rows,
       p.a AS avg_usd_price, f.a AS avg_fastest_fee, b.m AS max_block_height
FROM hours h LEFT JOIN p USING (event_hour) LEFT JOIN b USING (event_hour) LEFT JOIN f USING (event_hour)
"""

HOURLY_PRICE_WITH_FEES_SQL = """
WITH p AS (SELECT event_hour, count(*) AS price_rows, avg(usd_price) AS avg_usd_price FROM mempool_price GROUP BY 1),
f AS (SELECT event_hour, count(*) AS fee_rows, avg(fastest_fee) AS avg_fastest_fee, avg(hour_fee) AS avg_hour_fee,
             avg(economy_fee) AS avg_economy_fee FROM mempool_fee GROUP BY 1)
SELECT event_hour, price_rows, fee_rows, avg_usd_price, avg_fastest_fee, avg_hour_fee, avg_economy_fee
FROM p JOIN f USING (event_hour)
"""

FEE_ROLLUP_DAY_HOUR_SQL = """
SELECT (CASE WHEN grouping(day, hour_of_day) = 0 THEN 2 WHEN grouping(day, hour_of_day) = 1 THEN 1 ELSE 0 END)::INT AS grouping_level,
       day, hour_of_day, count(*) AS observations, avg(fastest_fee) AS avg_fastest_fee, avg(economy_fee) AS avg_economy_fee
FROM (SELECT CAST(event_time AS DATE) AS day, hour(event_time)::INT AS hour_of_day, fastest_fee, economy_fee FROM mempool_fee)
GROUP BY ROLLUP (day, hour_of_day)
"""

DAILY_PRICE_OHLC_SQL = """
WITH u AS (SELECT CAST(event_time AS DATE) AS day, event_time, usd_price FROM mempool_price WHERE usd_price > 0)
SELECT day,
       min(usd_price) FILTER (WHERE event_time = (SELECT min(event_time) FROM u u2 WHERE u2.day = u.day)) AS open_usd,
       max(usd_price) AS high_usd, min(usd_price) AS low_usd,
       max(usd_price) FILTER (WHERE event_time = (SELECT max(event_time) FROM u u2 WHERE u2.day = u.day)) AS close_usd,
       count(*) AS observations
FROM u GROUP BY day
"""

FIRST_SIGHTING_PER_BLOCK_HEIGHT_SQL = """
SELECT block_height, min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS sightings,
       count(DISTINCT block_hash) FILTER (WHERE block_hash <> '') AS distinct_hashes
FROM mempool_blocktip WHERE block_height > 0 GROUP BY block_height
"""

NEW_BLOCKS_PER_DAY_SQL = """
WITH f AS (SELECT block_height, min(event_time) AS t FROM mempool_blocktip WHERE block_height > 0 GROUP BY 1)
SELECT CAST(t AS DATE) AS day, count(*) AS new_heights, min(block_height) AS min_height, max(block_height) AS max_height
FROM f GROUP BY 1
"""

CONFLICTING_BLOCK_HASHES_SQL = """
SELECT block_height, count(DISTINCT block_hash) AS hashes, count(*) AS observations,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM mempool_blocktip WHERE block_height > 0 AND block_hash IS NOT NULL AND block_hash <> ''
GROUP BY block_height HAVING count(DISTINCT block_hash) >= 2
"""

MISSING_BLOCK_HEIGHTS_SQL = """
WITH h AS (SELECT DISTINCT block_height FROM mempool_blocktip WHERE block_height > 0),
l AS (SELECT block_height, lag(block_height) OVER (ORDER BY block_height) AS prev FROM h)
SELECT prev + 1 AS gap_start, block_height - 1 AS gap_end, block_height - prev - 1 AS gap_size
FROM l WHERE block_height - prev > 1
"""

STALE_TIP_RUNS_SQL = """
WITH r AS (
  SELECT event_time, block_height,
         row_number() OVER (ORDER BY event_time, block_height) AS rn,
         row_number() OVER (PARTITION BY block_height ORDER BY event_time, block_height) AS rh
  FROM mempool_blocktip WHERE block_height > 0
), g AS (SELECT *, rn - rh AS grp FROM r)
SELECT block_height, min(event_time) AS run_start, max(event_time) AS run_end, count(*) AS observations
FROM g GROUP BY block_height, grp
"""

FEED_GAP_REPORT_SQL = """
WITH t AS (
  SELECT DISTINCT 'mempool_price' AS table_name, event_time FROM mempool_price
  UNION ALL SELECT DISTINCT 'mempool_blocktip', event_time FROM mempool_blocktip
  UNION ALL SELECT DISTINCT 'mempool_fee', event_time FROM mempool_fee
), l AS (SELECT table_name, event_time, lag(event_time) OVER (PARTITION BY table_name ORDER BY event_time) AS prev FROM t)
SELECT table_name, prev AS gap_start, event_time AS gap_end,
       (epoch_us(event_time) - epoch_us(prev)) // 1000000 AS gap_seconds
FROM l WHERE epoch_us(event_time) - epoch_us(prev) > 900000000
"""

PRICE_JUMP_ALERTS_SQL = """
WITH p AS (SELECT event_time, avg(usd_price) AS price FROM mempool_price WHERE usd_price > 0 GROUP BY 1),
l AS (SELECT event_time, lag(event_time) OVER w AS prev_event_time, price, lag(price) OVER w AS prev_price
      FROM p WINDOW w AS (ORDER BY event_time))
SELECT event_time, prev_event_time, price, prev_price, price / prev_price - 1 AS change
FROM l WHERE prev_event_time IS NOT NULL AND abs(price / prev_price - 1) >= 0.02
"""

PRICE_MOVING_AVERAGE_24H_SQL = """
WITH u AS (SELECT event_time, usd_price FROM mempool_price WHERE usd_price > 0),
t AS (SELECT DISTINCT event_time FROM u)
SELECT t.event_time, avg(u.usd_price) AS avg_24h, count(*) AS rows_24h
FROM t JOIN u ON u.event_time <= t.event_time AND u.event_time > t.event_time - INTERVAL 24 HOUR
GROUP BY t.event_time
"""

BLOCKTIP_PRICE_ASOF_SQL = """
WITH p AS (SELECT event_time, max(usd_price) AS usd_price FROM mempool_price WHERE usd_price > 0 GROUP BY 1)
SELECT b.event_time, b.block_height, b.block_hash, p.event_time AS price_time, p.usd_price
FROM mempool_blocktip b ASOF LEFT JOIN p ON b.event_time >= p.event_time
"""

PRICE_EWMA_SQL = """
WITH RECURSIVE h AS (
  SELECT event_hour, avg(usd_price) AS hourly_price, row_number() OVER (ORDER BY event_hour) AS i
  FROM mempool_price WHERE usd_price > 0 GROUP BY event_hour
), e(i, event_hour, hourly_price, ewma) AS (
  SELECT i, event_hour, hourly_price, hourly_price FROM h WHERE i = 1
  UNION ALL
  SELECT h.i, h.event_hour, h.hourly_price, 0.1 * h.hourly_price + 0.9 * e.ewma FROM h JOIN e ON h.i = e.i + 1
)
SELECT event_hour, hourly_price, ewma FROM e
"""

PRICE_OUTLIERS_SQL = """
WITH u AS (SELECT event_time, event_hour, usd_price FROM mempool_price WHERE usd_price > 0),
m AS (SELECT event_hour, median(usd_price) AS median FROM u GROUP BY 1)
SELECT u.event_time, u.event_hour, u.usd_price, m.median, u.usd_price / m.median - 1 AS deviation
FROM u JOIN m USING (event_hour) WHERE abs(u.usd_price - m.median) > 0.05 * m.median
"""

FEE_TIER_INVERSIONS_SQL = """
SELECT event_time, fastest_fee, half_hour_fee, hour_fee, economy_fee, minimum_fee,
  CASE WHEN fastest_fee < half_hour_fee THEN 'fastest_half' WHEN half_hour_fee < hour_fee THEN 'half_hour'
       WHEN hour_fee < economy_fee THEN 'hour_economy' WHEN economy_fee < minimum_fee THEN 'economy_minimum' END AS first_break
FROM mempool_fee
WHERE fastest_fee IS NOT NULL AND half_hour_fee IS NOT NULL AND hour_fee IS NOT NULL AND economy_fee IS NOT NULL
  AND minimum_fee IS NOT NULL
  AND (fastest_fee < half_hour_fee OR half_hour_fee < hour_fee OR hour_fee < economy_fee OR economy_fee < minimum_fee)
"""

FEE_TREND_FIT_SQL = """
WITH r AS (
  SELECT (epoch_us(event_time) - epoch_us(TIMESTAMP '2023-10-01 00:00:00')) / 86400000000.0 AS x, *
  FROM mempool_fee
  WHERE fastest_fee > 0 AND half_hour_fee IS NOT NULL AND hour_fee IS NOT NULL AND economy_fee IS NOT NULL
    AND minimum_fee IS NOT NULL
), s AS (
  SELECT 'fastest_fee' AS tier, x, fastest_fee::DOUBLE AS y FROM r UNION ALL
  SELECT 'half_hour_fee', x, half_hour_fee FROM r UNION ALL
  SELECT 'hour_fee', x, hour_fee FROM r UNION ALL
  SELECT 'economy_fee', x, economy_fee FROM r UNION ALL
  SELECT 'minimum_fee', x, minimum_fee FROM r
)
SELECT tier, count(*) AS n, regr_slope(y, x) AS slope_per_day, regr_intercept(y, x) AS intercept FROM s GROUP BY tier
"""

VALIDATE_LANDED_TABLES_SQL = """
WITH v AS (
  SELECT 'mempool_price' AS table_name,
    count(*) FILTER (WHERE source IS NULL OR event_time IS NULL OR event_hour IS NULL) AS required_null,
    count(*) FILTER (WHERE source <> 'price') AS wrong_source,
    count(*) FILTER (WHERE event_hour <> year(event_time) * 1000000 + month(event_time) * 10000 + day(event_time) * 100 + hour(event_time)) AS hour_mismatch,
    count(*) FILTER (WHERE usd_price IS NULL) AS optional_null
  FROM mempool_price
  UNION ALL
  SELECT 'mempool_blocktip',
    count(*) FILTER (WHERE source IS NULL OR event_time IS NULL OR event_hour IS NULL),
    count(*) FILTER (WHERE source <> 'blocktip'),
    count(*) FILTER (WHERE event_hour <> year(event_time) * 1000000 + month(event_time) * 10000 + day(event_time) * 100 + hour(event_time)),
    count(*) FILTER (WHERE block_height IS NULL OR block_hash IS NULL)
  FROM mempool_blocktip
  UNION ALL
  SELECT 'mempool_fee',
    count(*) FILTER (WHERE source IS NULL OR event_time IS NULL OR event_hour IS NULL),
    count(*) FILTER (WHERE source <> 'fees'),
    count(*) FILTER (WHERE event_hour <> year(event_time) * 1000000 + month(event_time) * 10000 + day(event_time) * 100 + hour(event_time)),
    count(*) FILTER (WHERE fastest_fee IS NULL OR half_hour_fee IS NULL OR hour_fee IS NULL OR economy_fee IS NULL OR minimum_fee IS NULL)
  FROM mempool_fee
)
SELECT table_name, rule, violations FROM v
UNPIVOT (violations FOR rule IN (required_null, wrong_source, hour_mismatch, optional_null))
WHERE violations > 0
"""

BLOCK_INTERVAL_STATS_SQL = """
WITH f AS (SELECT block_height, min(event_time) AS first_seen FROM mempool_blocktip WHERE block_height > 0 GROUP BY 1),
l AS (SELECT block_height, first_seen, lag(block_height) OVER w AS prev_h, lag(first_seen) OVER w AS prev_t
      FROM f WINDOW w AS (ORDER BY block_height))
SELECT CAST(first_seen AS DATE) AS day, count(*) AS intervals,
       avg((epoch_us(first_seen) - epoch_us(prev_t)) / 1000000.0) AS avg_interval_seconds,
       max((epoch_us(first_seen) - epoch_us(prev_t)) / 1000000.0) AS max_interval_seconds
FROM l WHERE prev_h = block_height - 1 GROUP BY 1
"""

MARKET_PER_BLOCK_SQL = """
WITH h AS (SELECT event_time, max(block_height) AS height FROM mempool_blocktip WHERE block_height > 0 GROUP BY event_time),
r AS (SELECT event_time, max(height) OVER (ORDER BY event_time) AS tip FROM h),
t AS (SELECT tip AS block_height, min(event_time) AS tip_from FROM r GROUP BY tip),
s AS (SELECT *, lead(tip_from) OVER (ORDER BY tip_from) AS tip_until FROM t),
p AS (SELECT s.block_height, count(*) AS n, avg(usd_price) AS mean FROM mempool_price m ASOF JOIN s
      ON m.event_time >= s.tip_from WHERE usd_price > 0 GROUP BY s.block_height),
f AS (SELECT s.block_height, count(*) AS n, avg(fastest_fee) AS mean FROM mempool_fee m ASOF JOIN s
      ON m.event_time >= s.tip_from WHERE fastest_fee > 0 GROUP BY s.block_height)
SELECT s.block_height, tip_from, tip_until, coalesce(p.n, 0) AS price_observations, p.mean AS avg_usd_price,
       coalesce(f.n, 0) AS fee_observations, f.mean AS avg_fastest_fee
FROM s LEFT JOIN p USING (block_height) LEFT JOIN f USING (block_height)
"""

_FIVE_MINUTE_COLUMNS = {
    "usd_price": "mempool_price",
    "block_height": "mempool_blocktip",
    "fastest_fee": "mempool_fee",
    "half_hour_fee": "mempool_fee",
    "hour_fee": "mempool_fee",
    "economy_fee": "mempool_fee",
    "minimum_fee": "mempool_fee",
}

MARKET_STATE_EVERY_FIVE_MINUTES_SQL = (
    """
WITH a AS (SELECT event_time FROM mempool_price UNION ALL SELECT event_time FROM mempool_blocktip
           UNION ALL SELECT event_time FROM mempool_fee),
e AS (SELECT ceil(epoch(min(event_time)) / 300)::BIGINT AS i, ceil(epoch(max(event_time)) / 300)::BIGINT AS j FROM a),
g AS (SELECT make_timestamp(unnest(range(i, j + 1)) * 300000000) AS slot_time FROM e)
SELECT slot_time, """
    + ", ".join(_FIVE_MINUTE_COLUMNS)
    + " FROM g"
    + "".join(
        f" ASOF LEFT JOIN (SELECT event_time AS t_{c}, max({c}) AS {c} FROM {table} WHERE {c} > 0 GROUP BY event_time)"
        f" ON slot_time >= t_{c}"
        for c, table in _FIVE_MINUTE_COLUMNS.items()
    )
)

REFERENCE_SQL = {
    "market_per_block": MARKET_PER_BLOCK_SQL,
    "market_state_every_five_minutes": MARKET_STATE_EVERY_FIVE_MINUTES_SQL,
    "block_interval_stats": BLOCK_INTERVAL_STATS_SQL,
    "latest_row_per_feed": LATEST_ROW_PER_FEED_SQL,
    "row_counts_per_table": ROW_COUNTS_PER_TABLE_SQL,
    "hourly_rollup_all_feeds": HOURLY_ROLLUP_ALL_FEEDS_SQL,
    "hourly_price_with_fees": HOURLY_PRICE_WITH_FEES_SQL,
    "fee_rollup_day_hour": FEE_ROLLUP_DAY_HOUR_SQL,
    "daily_price_ohlc": DAILY_PRICE_OHLC_SQL,
    "first_sighting_per_block_height": FIRST_SIGHTING_PER_BLOCK_HEIGHT_SQL,
    "new_blocks_per_day": NEW_BLOCKS_PER_DAY_SQL,
    "conflicting_block_hashes": CONFLICTING_BLOCK_HASHES_SQL,
    "missing_block_heights": MISSING_BLOCK_HEIGHTS_SQL,
    "stale_tip_runs": STALE_TIP_RUNS_SQL,
    "feed_gap_report": FEED_GAP_REPORT_SQL,
    "price_jump_alerts": PRICE_JUMP_ALERTS_SQL,
    "price_moving_average_24h": PRICE_MOVING_AVERAGE_24H_SQL,
    "blocktip_price_asof": BLOCKTIP_PRICE_ASOF_SQL,
    "price_ewma": PRICE_EWMA_SQL,
    "price_outliers": PRICE_OUTLIERS_SQL,
    "fee_tier_inversions": FEE_TIER_INVERSIONS_SQL,
    "fee_trend_fit": FEE_TREND_FIT_SQL,
    "validate_landed_tables": VALIDATE_LANDED_TABLES_SQL,
}
