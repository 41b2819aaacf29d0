"""Ordered scans over a whole table without a single-task window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one task.
These helpers compute the same results - the previous row, the last non-null
value so far, running sums - at any scale:

1. cut the order key into contiguous, balanced buckets at approximate quantiles
   (one bounded summary pass, ``approxQuantile``); the bucket of a row is a pure
   function of its key (a balanced tree of comparisons, compiled into the stage),
   so every branch of the plan agrees on it;
2. compute the result inside each bucket with an ordinary window (one shuffle);
3. summarise each bucket (its last row, last non-null value, totals) - one row
   per bucket, so that table is bounded by the bucket count and is broadcast -
   and carry the summaries of earlier buckets into later ones.

Callers first reduce to distinct order keys (pre-aggregating repeats), so no key
is hot and the quantile buckets split the work evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedweave.functions.time import epoch_micros_of
from feedweave.session import materialize

_BUCKET = "_seq_bucket"


def _numeric_key(df: DataFrame, col: str) -> Column:
    dt = df.schema[col].dataType
    if isinstance(dt, (T.TimestampNTZType, T.TimestampType)):
        return epoch_micros_of(F.col(col)).cast("double")
    if isinstance(dt, T.DateType):
        return F.datediff(F.col(col), F.lit("1970-01-01").cast("date")).cast("double")
    return F.col(col).cast("double")


def bucket_bounds(df: DataFrame, key: Column, buckets: int, rel_error: float = 0.001) -> list[float]:
    """Approximate quantile cut points of ``key`` splitting ``df`` into ``buckets`` parts."""
    if buckets <= 1:
        return []
    probs = [i / buckets for i in range(1, buckets)]
    qs = df.select(key.alias("_k")).where(F.col("_k").isNotNull()).approxQuantile("_k", probs, rel_error)
    return sorted(set(q for q in qs if q is not None))


def bucket_of(key: Column, bounds: list[float]) -> Column:
    """Number of cut points ``<= key``, as a balanced tree of comparisons (depth log2 of the count)."""

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(key >= F.lit(bounds[mid]), build(mid + 1, hi)).otherwise(build(lo, mid))

    return F.coalesce(build(0, len(bounds)), F.lit(0))


def _default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def bucketed(df: DataFrame, order_cols: list[str], buckets: int | None = None) -> DataFrame:
    """``df`` with a bucket column that is non-decreasing along ``order_cols``.

    A frame that already carries the bucket column (from an earlier scan over the same
    order, kept with ``keep_bucket=True``) is returned as it is, so chained scans share
    one stored input, one quantile pass and one shuffle.
    """
    if _BUCKET in df.columns:
        # A chained scan: its input is built on an already stored frame, so re-reading
        # it for the passes below is cheap.
        return df
    # The input is read three times (cut points, per-bucket windows, bucket summaries);
    # storing it once keeps its upstream aggregation from running three times.
    stored = materialize(df, "ordered-scan")
    keyed = stored.withColumn("_seq_key", _numeric_key(stored, order_cols[0]))
    bounds = bucket_bounds(keyed, F.col("_seq_key"), buckets or _default_buckets(stored))
    # The key is a column of its own, so the comparison tree reads it instead of
    # re-evaluating the conversion at every node.
    return keyed.withColumn(_BUCKET, bucket_of(F.col("_seq_key"), bounds)).drop("_seq_key")


def _keep(df: DataFrame, keep_bucket: bool) -> list[str]:
    cols = [c for c in df.columns if c != _BUCKET]
    return cols + [_BUCKET] if keep_bucket else cols


def _order(order_cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_cols]


def with_previous(
    df: DataFrame, order_cols: list[str], value_cols: list[str], prefix: str = "prev_", buckets: int | None = None, keep_bucket: bool = False
) -> DataFrame:
    """Add ``prefix + c`` for every order and value column: that column on the previous row
    in the global order (NULL on the first row)."""
    cols = list(dict.fromkeys(order_cols + value_cols))
    r = bucketed(df, order_cols, buckets)
    w = Window.partitionBy(_BUCKET).orderBy(*_order(order_cols))
    local = r.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in cols], F.row_number().over(w).alias("_rn"))
    last = r.groupBy(_BUCKET).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_last"))
    carry = last.select(_BUCKET, F.lag("_last").over(Window.orderBy(_BUCKET)).alias("_carry"))
    joined = local.join(F.broadcast(carry), _BUCKET, "left")
    return joined.select(
        *_keep(df, keep_bucket),
        *[F.when(F.col("_rn") == 1, F.col("_carry")[c]).otherwise(F.col(prefix + c)).alias(prefix + c) for c in cols],
    )


def forward_fill(
    df: DataFrame, order_cols: list[str], value_cols: list[str], prefix: str = "last_", buckets: int | None = None, keep_bucket: bool = False
) -> DataFrame:
    """Add ``prefix + c``: the last non-null value of ``c`` at or before each row in the global order."""
    r = bucketed(df, order_cols, buckets)
    w = Window.partitionBy(_BUCKET).orderBy(*_order(order_cols)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.select("*", *[F.last(c, ignorenulls=True).over(w).alias("_l_" + c) for c in value_cols])
    summary = r.groupBy(_BUCKET).agg(
        *[
            F.max(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order_cols], F.col(c).alias("v")))).alias("_s_" + c)
            for c in value_cols
        ]
    )
    prior = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(_BUCKET, *[F.last(F.col("_s_" + c)["v"], ignorenulls=True).over(prior).alias("_c_" + c) for c in value_cols])
    joined = local.join(F.broadcast(carry), _BUCKET, "left")
    return joined.select(*_keep(df, keep_bucket), *[F.coalesce(F.col("_l_" + c), F.col("_c_" + c)).alias(prefix + c) for c in value_cols])


def _running(df: DataFrame, order_cols: list[str], value_cols: list[str], total, prefix: str, buckets: int | None, keep_bucket: bool):
    r = bucketed(df, order_cols, buckets)
    w = Window.partitionBy(_BUCKET).orderBy(*_order(order_cols)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.select("*", *[total(c).over(w).alias("_l_" + c) for c in value_cols])
    totals = r.groupBy(_BUCKET).agg(*[total(c).alias("_t_" + c) for c in value_cols])
    prior = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(_BUCKET, *[total("_t_" + c).over(prior).alias("_c_" + c) for c in value_cols])
    joined = local.join(F.broadcast(carry), _BUCKET, "left")
    return joined, [*_keep(df, keep_bucket)], [(prefix + c, F.col("_l_" + c), F.col("_c_" + c)) for c in value_cols]


def running_sum(
    df: DataFrame, order_cols: list[str], value_cols: list[str], prefix: str = "cum_", buckets: int | None = None, keep_bucket: bool = False
) -> DataFrame:
    """Add ``prefix + c``: the inclusive running sum of ``c`` in the global order."""
    joined, kept, values = _running(df, order_cols, value_cols, F.sum, prefix, buckets, keep_bucket)
    return joined.select(*kept, *[(here + F.coalesce(before, F.lit(0))).alias(name) for name, here, before in values])


def running_max(
    df: DataFrame, order_cols: list[str], value_cols: list[str], prefix: str = "max_", buckets: int | None = None, keep_bucket: bool = False
) -> DataFrame:
    """Add ``prefix + c``: the greatest ``c`` at or before each row in the global order."""
    joined, kept, values = _running(df, order_cols, value_cols, F.max, prefix, buckets, keep_bucket)
    return joined.select(*kept, *[F.greatest(here, before).alias(name) for name, here, before in values])


def exponential_smoothing(
    series: DataFrame, order_col: str, value_col: str, alpha: float, out_col: str = "ewma", max_bucket_rows: int = 1000
) -> DataFrame:
    """``s_1 = x_1``, ``s_n = alpha * x_n + (1 - alpha) * s_(n-1)`` over ``series`` in key order.

    Inside a bucket, ``local_k = sum_(i<=k) alpha * beta^(k-i) * x_i`` is a scaled running
    sum (``beta = 1 - alpha``); buckets hold at most about ``max_bucket_rows`` rows so
    ``beta^-k`` stays finite.  The true value is ``local_k + beta^k * s_in`` where ``s_in``
    is the smoothed value before the bucket; those are chained over the bucket
    summaries, which are one row per bucket.
    """
    beta = 1.0 - alpha
    # The series is read by several passes (count, cut points, summaries, result);
    # storing it once keeps the source table from being aggregated again for each.
    series = materialize(series, "smoothing-input")
    n = series.count()
    buckets = max(1, -(-n // max_bucket_rows))
    r = bucketed(series, [order_col], buckets)
    w = Window.partitionBy(_BUCKET).orderBy(order_col)
    local = (
        r.withColumn("_k", F.row_number().over(w))
        .withColumn(
            "_acc",
            F.sum(F.lit(alpha) * F.pow(F.lit(beta), -F.col("_k")) * F.col(value_col)).over(
                w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .withColumn("_local", F.pow(F.lit(beta), F.col("_k")) * F.col("_acc"))
    )
    summary = (
        local.groupBy(_BUCKET)
        .agg(F.max(F.struct("_k", "_local")).alias("_last"), F.min(F.struct(F.col(order_col), F.col(value_col).alias("v"))).alias("_first"))
        .orderBy(_BUCKET)
        .collect()
    )
    carry_rows, incoming = [], None
    for row in summary:  # one iteration per bucket, not per row
        if incoming is None:
            incoming = float(row["_first"]["v"])  # makes the first smoothed value equal the first value
        carry_rows.append((int(row[_BUCKET]), incoming))
        incoming = float(row["_last"]["_local"]) + (beta ** int(row["_last"]["_k"])) * incoming
    spark = series.sparkSession
    carry = spark.createDataFrame(carry_rows, f"{_BUCKET} int, _in double")
    return local.join(F.broadcast(carry), _BUCKET).select(
        *series.columns, (F.col("_local") + F.pow(F.lit(beta), F.col("_k")) * F.col("_in")).alias(out_col)
    )
