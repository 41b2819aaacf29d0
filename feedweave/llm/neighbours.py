"""The rows next to each row in a whole table's order, without a window over the whole table.

The order key's range is cut where ``repartitionByRange`` cuts it, into one part per shuffle
partition.  Each part also gets a copy of its neighbours' first and last rows, marked as
guests, so an ordinary window or scan within the part sees every neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedweave.llm.storage import tasks

PART, GUEST = "_part", "_guest"


def in_parts(df: DataFrame, key: str, ring: bool = False) -> DataFrame:
    """``df`` with ``PART`` and ``GUEST``: -1 for the last row before a part, 0 for its own, 1 for the next.

    Parts follow the order of ``key``.  With ``ring``, the very first row is also the next of
    the last part.  Rows with a null key form a part of their own.  If several rows share a
    key at the end of a part, all of them are guests.  Only each part's first and last key
    pass through the driver.
    """
    ends = (
        df.where(F.col(key).isNotNull())
        .select(key)
        .repartitionByRange(tasks(df), key)
        .groupBy(F.spark_partition_id())
        .agg(F.min(key).alias("first"), F.max(key).alias("last"))
        .collect()
    )
    if not ends:
        return df.withColumn(PART, F.lit(0)).withColumn(GUEST, F.lit(0))
    firsts = sorted(r["first"] for r in ends)
    lasts = sorted(r["last"] for r in ends)
    n = len(firsts)
    starts, stops = F.lit(firsts), F.lit(lasts)
    steps = F.lit([1 << k for k in reversed(range(n.bit_length()))])
    part = F.aggregate(
        steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step - 1) <= F.col(key), at + step).otherwise(at)
    )
    own = df.withColumn("_own", part)
    places = F.array(F.struct(F.col("_own").alias(PART), F.lit(0).alias(GUEST)))
    is_first = F.get(starts, F.col("_own") - 1) == F.col(key)
    is_last = F.get(stops, F.col("_own") - 1) == F.col(key)
    before = F.when((F.col("_own") == 1) & F.lit(ring), F.lit(n)).otherwise(F.col("_own") - 1)
    none = F.slice(places, 1, 0)
    places = F.concat(
        places,
        F.when(is_first & (before > 0), F.array(F.struct(before.alias(PART), F.lit(1).alias(GUEST)))).otherwise(none),
        F.when(
            is_last & (F.col("_own") < n), F.array(F.struct((F.col("_own") + 1).alias(PART), F.lit(-1).alias(GUEST)))
        ).otherwise(none),
    )
    return own.select(*df.columns, F.inline(places))
