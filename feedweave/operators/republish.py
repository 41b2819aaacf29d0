"""Turn landed table rows back into topic envelopes, to replay history through the ingest.

Payloads are written in each feed's wire format with NULL columns as JSON
``null`` (never dropped); the block height travels as a string, as the block-tip
API sends it.  Decoding the envelope with the ingest returns the original row,
except that NULLs come back as 0 (hash ``null``) and the hour key is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.functions.envelope import envelope, json_object
from feedweave.functions.time import epoch_ms_of


def price_payload() -> Column:
    return json_object(("bitcoin", F.struct(F.col("usd_price").alias("usd"))))


def blocktip_payload() -> Column:
    return json_object(("height", F.col("block_height").cast("string")), ("hash", F.col("block_hash")))


def fee_payload() -> Column:
    return json_object(
        ("fastestFee", F.col("fastest_fee")),
        ("halfHourFee", F.col("half_hour_fee")),
        ("hourFee", F.col("hour_fee")),
        ("economyFee", F.col("economy_fee")),
        ("minimumFee", F.col("minimum_fee")),
    )


_PAYLOADS = {"mempool_price": price_payload, "mempool_blocktip": blocktip_payload, "mempool_fee": fee_payload}


def republish(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for name, df in tables.items():
        rows = df.select(
            F.col("source").alias("msg_key"),
            epoch_ms_of(F.col("event_time")).alias("timestamp_ms"),
            _PAYLOADS[name]().alias("payload"),
        )
        parts.append(rows.withColumn("msg_value", envelope(F.col("msg_key"), F.col("timestamp_ms"), F.col("payload"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
