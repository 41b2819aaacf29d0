"""Jobs over the landed tables ``mempool_price``, ``mempool_blocktip`` and ``mempool_fee``
found in a folder as ``<folder>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.feeds import BLOCKTIP, COMMON_COLUMNS, FEED_BY_TABLE, FEES, PRICE
from feedweave.operators import landed as L
from feedweave.operators import market as M
from feedweave.sources.tables import read_table, read_tables


def _price(spark, folder):
    return read_table(spark, folder, PRICE)


def _blocktip(spark, folder):
    return read_table(spark, folder, BLOCKTIP)


def _fee(spark, folder):
    return read_table(spark, folder, FEES)


def latest_row_per_feed(spark: SparkSession, folder: str) -> DataFrame:
    """When each table last received an observation, and how many rows share that time."""
    return L.latest_row_per_feed(read_tables(spark, folder))


def row_counts_per_table(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the three tables and rows with a NULL payload column."""
    payload = {t: f.column_names for t, f in FEED_BY_TABLE.items()}
    return L.row_counts_per_table(read_tables(spark, folder), payload)


def hourly_rollup_all_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour across the three feeds: rows per feed, mean price and fastest fee, highest block."""
    return L.hourly_rollup_all_feeds(_price(spark, folder), _blocktip(spark, folder), _fee(spark, folder))


def hourly_price_with_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly mean price joined to hourly mean fee tiers."""
    return L.hourly_price_with_fees(_price(spark, folder), _fee(spark, folder))


def fee_rollup_day_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean fees by day and hour of day, with day subtotals and a grand total."""
    return L.fee_rollup_day_hour(_fee(spark, folder))


def daily_price_ohlc(spark: SparkSession, folder: str) -> DataFrame:
    """Daily open, high, low and close price."""
    return L.daily_price_ohlc(_price(spark, folder))


def approx_fee_quantiles_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate hourly median and 90th percentile of the fastest fee."""
    return L.approx_fee_quantiles_hourly(_fee(spark, folder))


def approx_distinct_hashes_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct block hashes per day."""
    return L.approx_distinct_hashes_per_day(_blocktip(spark, folder))


def first_sighting_per_block_height(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sighting, sightings and distinct hashes per block height."""
    return L.first_sighting_per_block_height(_blocktip(spark, folder))


def new_blocks_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Block heights first seen per day."""
    return L.new_blocks_per_day(_blocktip(spark, folder))


def conflicting_block_hashes(spark: SparkSession, folder: str) -> DataFrame:
    """Heights reported with more than one hash."""
    return L.conflicting_block_hashes(_blocktip(spark, folder))


def missing_block_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Ranges of heights never observed between the lowest and highest seen."""
    return L.missing_block_heights(_blocktip(spark, folder))


def stale_tip_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive observations reporting the same height."""
    return L.stale_tip_runs(_blocktip(spark, folder))


def feed_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Silences longer than fifteen minutes per table."""
    return L.feed_gap_report(read_tables(spark, folder))


def price_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Observation times whose price moved 2% or more since the previous one."""
    return L.price_jump_alerts(_price(spark, folder))


def price_moving_average_24h(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour mean price at every observation time."""
    return L.price_moving_average_24h(_price(spark, folder))


def blocktip_price_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Each block-tip observation with the latest price known at that moment."""
    return L.blocktip_price_asof(_blocktip(spark, folder), _price(spark, folder))


def market_state_every_five_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Price, block height and fees as known at every five-minute mark, without gaps."""
    return M.market_state(read_tables(spark, folder))


def market_per_block(spark: SparkSession, folder: str) -> DataFrame:
    """For each block, how long it was the chain's tip, and mean price and fastest fee meanwhile."""
    return M.market_per_block(_price(spark, folder), _blocktip(spark, folder), _fee(spark, folder))


def price_ewma(spark: SparkSession, folder: str) -> DataFrame:
    """Exponentially smoothed hourly price."""
    return L.price_ewma(_price(spark, folder))


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Prices more than 5% away from their hour's median."""
    return L.price_outliers(_price(spark, folder))


def fee_tier_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Fee rows whose tiers are out of order, with the first broken pair."""
    return L.fee_tier_inversions(_fee(spark, folder))


def fee_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares trend per fee tier, per day."""
    return L.fee_trend_fit(_fee(spark, folder))


def validate_landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of the declared schemas and ingest rules, per table and rule.

    Required columns and feed tags come from the declared-columns catalog
    ``table_columns``; payload columns are the table's non-envelope columns.
    """
    decl = spark.read.parquet(f"{folder}/table_columns.parquet").where(F.col("namespace") == "mempool")
    rows = decl.collect()
    tables = read_tables(spark, folder)
    required = {t: [r["column_name"] for r in rows if r["table_name"] == t and r["required"]] for t in tables}
    tags = {t: next((r["feed_tag"] for r in rows if r["table_name"] == t), FEED_BY_TABLE[t].tag) for t in tables}
    common = {n for n, _ in COMMON_COLUMNS}
    payload = {t: [c for c in tables[t].columns if c not in common] for t in tables}
    return L.validate_landed_tables(tables, tags, required, payload)


def scan_tables(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of the three landed tables in one layout, tagged with their table name."""
    from feedweave.operators.flatten import to_union_layout

    parts = [to_union_layout(df, name) for name, df in read_tables(spark, folder).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def block_interval_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Time between consecutive blocks' first sightings, per day."""
    return L.block_interval_stats(_blocktip(spark, folder))
