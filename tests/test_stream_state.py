"""What a stream remembers of the offsets it has seen."""

import numpy as np
from pyspark.sql import functions as F

from feedweave.sources.topic import read_topic, read_topic_stream
from feedweave.streaming.seen import first_sightings, merge_seen


def test_ranges_against_a_set():
    chance = np.random.default_rng(2)
    starts = stops = np.empty(0, np.int64)
    seen = set()
    for size in (0, 1, 50, 400, 3, 700):
        new = chance.integers(0, 600, size)
        fresh, starts, stops = merge_seen(starts, stops, new)
        assert sorted(new[fresh]) == sorted(set(new.tolist()) - seen)
        seen |= set(new.tolist())
        assert [i for a, b in zip(starts, stops) for i in range(a, b)] == sorted(seen)
        assert (starts[1:] > stops[:-1]).all()


def test_state_does_not_grow_with_records(spark, sf0001, scratch):
    topic = read_topic(spark, f"{sf0001}/feed_messages.parquet")
    topic.repartition(3, F.rand(1)).write.parquet(f"{scratch}/topic")  # copies arrive in other batches
    records = first_sightings(read_topic_stream(spark, f"{scratch}/topic", 1))
    writer = records.writeStream.format("parquet").option("path", f"{scratch}/out")
    query = writer.option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    landed, expected = spark.read.parquet(f"{scratch}/out"), topic.distinct()
    assert landed.exceptAll(expected).count() == expected.exceptAll(landed).count() == 0
    state = spark.read.format("statestore").load(f"{scratch}/checkpoint")
    ranges = state.select(F.size("value.groupState.starts").alias("n")).agg(F.sum("n"), F.count("*")).first()
    assert ranges[0] < expected.count() / 50
