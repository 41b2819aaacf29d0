"""Laws: long-format flatten pivots back to the feed rows; decoding inverts encoding."""

import json
import random

from pyspark.sql import functions as F

from feedweave.feeds import FEEDS
from feedweave.functions.envelope import envelope
from feedweave.operators import decode as D
from feedweave.operators import flatten as FL
from feedweave.sources.topic import read_topic, unique_records


def test_declared_flatten_pivots_back(spark, sf001):
    recs = unique_records(read_topic(spark, f"{sf001}/feed_messages.parquet"))
    cls = D.classify(recs).cache()
    decls = spark.read.parquet(f"{sf001}/table_columns.parquet")
    long = FL.flatten_by_declared_columns(cls, decls).cache()
    for feed in FEEDS:
        mine = long.where(F.col("table_name") == feed.table)
        pivoted = mine.groupBy("msg_partition", "msg_offset").pivot("column_name", feed.column_names).agg(
            F.first(F.coalesce(F.col("int_value").cast("string"), F.col("text_value")))
        )
        wide = FL.ok_records(cls, feed.tag).select(
            "msg_partition", "msg_offset", *[FL.coerce(F.col("payload_json"), c).cast("string").alias(c.name) for c in feed.columns]
        )
        assert pivoted.exceptAll(wide).count() == 0 and wide.exceptAll(pivoted).count() == 0, feed.table
    cls.unpersist()
    long.unpersist()


def _random_payload(rnd):
    # Made-up payload text for the test: JSON with escapes, non-ASCII and nesting.
    value = {
        "bitcoin": {"usd": rnd.choice([rnd.uniform(-1e6, 1e6), rnd.randint(-5, 5), "1.5", None, True])},
        "note": "".join(rnd.choice(['"', "\\", "\n", "é", "ボ", "a", "{", "}", " "]) for _ in range(rnd.randint(0, 12))),
    }
    return json.dumps(value, ensure_ascii=rnd.random() < 0.5)


def test_decode_inverts_encode(spark):
    rnd = random.Random(11)
    rows = [
        (i, rnd.choice(["price", "blocktip", "fees"]), rnd.choice([0, -1, 1704067200000, rnd.randint(-10**12, 4 * 10**12)]), _random_payload(rnd))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "msg_offset bigint, tag string, ms bigint, sent string")
    msgs = df.select(
        F.lit(0).alias("msg_partition"), "msg_offset", "tag", "ms", "sent",
        envelope(F.col("tag"), F.col("ms"), F.col("sent")).alias("msg_value"),
    )
    back = D.classify(msgs).collect()
    assert len(back) == len(rows)
    for r in back:
        assert (r["outcome"], r["source"], r["timestamp_ms"], r["payload"]) == ("ok", r["tag"], r["ms"], r["sent"])
