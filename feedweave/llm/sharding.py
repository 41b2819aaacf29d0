"""Shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone: no ring or table is kept,
and appending a shard moves just the keys that the new shard takes over.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedweave.llm.storage import tasks


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key among ``shards`` (Lamping and Veach, 2014)."""
    state = keys.astype(np.uint64)
    shard, target = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = target[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(float) + 1
        target[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[target[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number of a key column of any type; null keys share one shard."""

    @F.arrow_udf("int")
    def jump(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards), pa.int32())

    return jump(F.xxhash64(key))


def into_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Every document's shard and place in it, and its shard if one more were appended.

    ``slot`` numbers the rows of a shard from 0 without gaps, in a fixed order.  The rows are
    numbered within parts of a shard, and each part starts where the parts before it end, so
    no task sees a whole shard.  Repeated rows get a slot each; a null text has size 1.
    """
    parts = tasks(docs)
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    ).select(
        "*",
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).alias("part"),
    )
    starts = (
        placed.groupBy("shard", "part")
        .count()
        .select(
            "shard",
            "part",
            (F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")).alias("start"),
        )
    )
    order = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        placed.withColumn("place", F.row_number().over(order))
        .join(F.broadcast(starts), ["shard", "part"])
        .select(
            "doc_id", "size", "text_crc32", "law", "shard",
            (F.col("start") + F.col("place") - 1).cast("long").alias("slot"),
            "grown_shard",
        )
    )
