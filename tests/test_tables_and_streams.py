"""Table provisioning, appends, replay-safe commits, rewrites, and stream-equals-batch laws."""

import os

import pytest
from pyspark.sql import functions as F

from feedweave.feeds import FEEDS
from feedweave.plans import ingest, streams, topic
from feedweave.sources.tables import TABLE_NAMES, TableStore
from feedweave.sources.topic import read_topic, unique_records
from feedweave.streaming.ingest import UndecodableRecord, batch_ingest, read_union, run_ingest_to_end, write_ingest_batch


def _topic_folder(spark, sf_dir, target, pieces=4):
    read_topic(spark, f"{sf_dir}/feed_messages.parquet").repartition(pieces, "msg_offset").write.parquet(target)
    return target


def test_provision_twice_keeps_data(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "t"), "mempool_test_provision")
    assert set(store.provision(TABLE_NAMES)) == set(TABLE_NAMES)
    rows = spark.createDataFrame([("price", None, 2024010100, 5)], "source string, event_time timestamp_ntz, event_hour int, usd_price int")
    rows = rows.withColumn("event_time", F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))
    store.append("mempool_price", rows)
    assert store.provision(TABLE_NAMES) == []
    assert store.read("mempool_price").count() == 1
    store.append("mempool_price", rows)
    assert store.read("mempool_price").count() == 2
    assert [f.name for f in spark.table("mempool_test_provision.mempool_price").schema.fields] == ["source", "event_time", "event_hour", "usd_price"]


def _prices(spark, *prices):
    rows = spark.createDataFrame([(p,) for p in prices], "usd_price int")
    return rows.selectExpr("'price' as source", "timestamp_ntz'2024-01-01 00:00:00' as event_time", "2024010100 as event_hour", "usd_price")


def test_rows_appended_after_a_swap_reach_every_reader(spark, scratch):
    first = TableStore(spark, os.path.join(scratch, "a"), "swap_test")
    first.provision()
    first.append("mempool_price", _prices(spark, 1, 1, 2))
    first.replace("mempool_price", first.read("mempool_price").distinct())
    second = TableStore(spark, os.path.join(scratch, "b"), "swap_test")
    assert second.provision() == []
    second.append("mempool_price", _prices(spark, 3))
    third = TableStore(spark, os.path.join(scratch, "c"), "swap_test")
    for rows in (third.read("mempool_price"), first.read("mempool_price"), spark.sql("SELECT * FROM swap_test.mempool_price")):
        assert sorted(r["usd_price"] for r in rows.collect()) == [1, 2, 3]


def test_a_commit_is_seen_whole_or_not_at_all(spark, scratch):
    store = TableStore(spark, scratch, "commit_test")
    store.provision()
    staging = store.stage(_prices(spark, 1, 2).withColumn("table_name", F.lit("mempool_price")))
    assert store.read("mempool_price").count() == 0
    store.publish(staging, "s-1")
    assert store.read("mempool_price").count() == 2
    store.publish(store.stage(_prices(spark, 1, 2).withColumn("table_name", F.lit("mempool_price"))), "s-1")
    assert store.read("mempool_price").count() == 2


def test_tables_follow_their_declared_columns(spark, scratch):
    columns = [
        ("mempool_price", "mempool", 1, "source", "STRING", True),
        ("mempool_price", "mempool", 2, "usd_price", "DOUBLE", False),
        ("other", "elsewhere", 1, "x", "INT", True),
    ]
    names = "table_name string, namespace string, field_id int, column_name string, data_type string, required boolean"
    spark.createDataFrame(columns + columns[:1], names).write.parquet(f"{scratch}/table_columns.parquet")
    for _ in range(2):
        got = ingest.provision_mempool_tables(spark, scratch, "declared_test").collect()
        assert sorted(map(tuple, got)) == [
            ("mempool_price", 1, "source", "STRING", True), ("mempool_price", 2, "usd_price", "DOUBLE", False)
        ]
    assert spark.table("declared_test.mempool_price").dtypes == [("source", "string"), ("usd_price", "double")]


def test_ingest_fills_the_named_tables_with_few_files(spark, sf0001):
    for job in (ingest.mempool_stream_ingest, ingest.mempool_batch_backfill):
        namespace = f"{job.__name__}_test"
        returned = job(spark, sf0001, namespace)
        for table in TABLE_NAMES + ("mempool_quarantine",):
            rows = spark.table(f"{namespace}.{table}")
            assert rows.count() > 0 and len(rows.inputFiles()) == 1
            if table in TABLE_NAMES:
                assert rows.count() == returned.where(F.col("table_name") == table).count()
        again = job(spark, sf0001, namespace)
        assert again.exceptAll(returned).count() == 0 and returned.exceptAll(again).count() == 0
        assert spark.table(f"{namespace}.mempool_fee").count() == 2 * again.where("table_name = 'mempool_fee'").count()


def test_replayed_commit_leaves_one_copy(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "r"), None)
    recs = unique_records(read_topic(spark, f"{sf0001}/feed_messages.parquet"))
    write_ingest_batch(store, recs, "s1-000000000001")
    once = read_union(store).collect()
    write_ingest_batch(store, recs, "s1-000000000001")
    assert sorted(map(tuple, read_union(store).collect()), key=repr) == sorted(map(tuple, once), key=repr)
    write_ingest_batch(store, recs, "s2-000000000001")
    assert read_union(store).count() == 2 * len(once)


def test_strict_mode_raises_before_writing(spark, sf0001, scratch):
    store = TableStore(spark, os.path.join(scratch, "s"), None)
    recs = unique_records(read_topic(spark, f"{sf0001}/feed_messages.parquet"))
    with pytest.raises(UndecodableRecord):
        write_ingest_batch(store, recs, "x-1", quarantine=False)
    assert read_union(store).count() == 0


def test_stream_equals_batch_and_quarantine_law(spark, sf0001, scratch):
    topic_dir = _topic_folder(spark, sf0001, os.path.join(scratch, "topic"))
    streamed = TableStore(spark, os.path.join(scratch, "stream"), None)
    run_ingest_to_end(spark, topic_dir, streamed, os.path.join(scratch, "ckpt"), max_files_per_trigger=1)
    batch = TableStore(spark, os.path.join(scratch, "batch"), None)
    batch_ingest(batch, unique_records(read_topic(spark, f"{sf0001}/feed_messages.parquet")))
    a, b = read_union(streamed), read_union(batch)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    routes = {r["route"]: r["records"] for r in topic.route_by_source(spark, sf0001).collect()}
    assert streamed.read("mempool_quarantine").count() == routes.get("bad", 0)
    assert a.count() == sum(v for k, v in routes.items() if k in ("price", "blocktip", "fees"))
    # A restart on the same checkpoint with nothing new changes nothing.
    run_ingest_to_end(spark, topic_dir, streamed, os.path.join(scratch, "ckpt"))
    assert read_union(streamed).count() == a.count()


def test_append_adds_rows(spark, sf0001):
    before = sum(spark.read.parquet(f"{sf0001}/{t}.parquet").count() for t in TABLE_NAMES)
    new = ingest.mempool_batch_backfill(spark, sf0001).count()
    assert ingest.append_to_landed_tables(spark, sf0001).count() == before + new


def test_dedupe_and_rewrite(spark, sf0001):
    for f in FEEDS:
        src = spark.read.parquet(f"{sf0001}/{f.table}.parquet")
        deduped = ingest.dedupe_landed_tables(spark, sf0001).where(F.col("table_name") == f.table)
        assert deduped.count() == src.distinct().count()
    by_day = ingest.partitioned_rewrite_by_day(spark, sf0001)
    assert by_day.where(F.col("event_day") != F.to_date("event_time")).count() == 0
    total = sum(spark.read.parquet(f"{sf0001}/{f.table}.parquet").count() for f in FEEDS)
    assert by_day.count() == total


def test_republish_round_trip(spark, sf0001):
    from feedweave.operators import decode as D
    from feedweave.operators import flatten as FL
    from feedweave.functions.time import hour_key

    env = ingest.republish_landed_rows(spark, sf0001)
    assert env.where(F.col("msg_value").isNull()).count() == 0
    recs = env.select(F.lit(0).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"), "msg_value")
    cls = D.classify(recs)
    assert cls.where(F.col("outcome") != "ok").count() == 0
    for f in FEEDS:
        src = spark.read.parquet(f"{sf0001}/{f.table}.parquet")
        exp = src.select(
            "source", "event_time", hour_key(F.col("event_time")).alias("event_hour"),
            *[F.coalesce(F.col(c.name), F.lit("null" if c.data_type == "STRING" else 0).cast(c.data_type)).alias(c.name) for c in f.columns],
        )
        got = FL.flatten_feed(cls, f)
        assert got.exceptAll(exp).count() == 0 and exp.exceptAll(got).count() == 0, f.table


def test_stream_rollups_match_batch(spark, sf0001):
    stats = streams.stream_hourly_price_stats(spark, sf0001)
    assert sorted(spark.sql("SELECT * FROM hourly_price_stats").collect()) == sorted(stats.collect())
    assert stats.drop("avg_usd_price").exceptAll(topic.hourly_price_range(spark, sf0001)).count() == 0
    counts = streams.stream_hourly_feed_counts(spark, sf0001)
    assert counts.agg(F.sum("records")).first()[0] == topic.records(spark, sf0001).count()
    recs = streams.read_topic_stream(spark, sf0001)
    assert recs.count() == topic.records(spark, sf0001).count()


def test_poller_sessions_match_pandas(spark, sf0001):
    got = {(r["producer_id"], r["session_start"]): (r["session_end"], r["records"]) for r in streams.stream_poller_sessions(spark, sf0001).collect()}
    pdf = topic.records(spark, sf0001).toPandas()
    pdf = pdf[pdf.producer_id.notna()].sort_values(["producer_id", "broker_time"])
    exp = {}
    for pid, g in pdf.groupby("producer_id"):
        start = prev = None
        n = 0
        for t in g.broker_time:
            if prev is not None and (t - prev).total_seconds() >= 900:
                exp[(pid, start.to_pydatetime())] = (prev.to_pydatetime(), n)
                start, n = None, 0
            start = t if start is None else start
            prev = t
            n += 1
        exp[(pid, start.to_pydatetime())] = (prev.to_pydatetime(), n)
    assert got == exp


def test_backfill_is_the_union_of_feed_rows(spark, sf0001):
    from feedweave.operators import flatten as FL

    backfill = ingest.mempool_batch_backfill(spark, sf0001)
    union = None
    for f, job in ((FEEDS[0], topic.price_rows), (FEEDS[1], topic.blocktip_rows), (FEEDS[2], topic.fee_rows)):
        part = FL.to_union_layout(job(spark, sf0001), f.table)
        union = part if union is None else union.unionByName(part)
    assert backfill.exceptAll(union).count() == 0 and union.exceptAll(backfill).count() == 0
    conformed = topic.conformed_rows(spark, sf0001)
    assert conformed.exceptAll(backfill).count() == 0 and backfill.exceptAll(conformed).count() == 0


def test_poll_to_tables_ingests_every_published_message(spark, sf0001):
    from feedweave.operators import decode as D
    from feedweave.plans import producer

    msgs = producer.poll_and_publish(spark, sf0001)
    cls = D.classify(msgs.selectExpr("cast(poll_id as int) as msg_partition", "poll_id as msg_offset", "msg_value"))
    ok = cls.where("outcome = 'ok'").count()
    rows = producer.poll_to_tables(spark, sf0001)
    assert rows.count() == ok
    assert rows.groupBy("table_name").count().count() <= 3


def test_stream_reads_a_table_folder_named_like_a_file(spark, sf0001, scratch):
    folder = os.path.join(scratch, "as-folder")
    read_topic(spark, f"{sf0001}/feed_messages.parquet").repartition(3).write.parquet(f"{folder}/feed_messages.parquet")
    got = streams.read_topic_stream(spark, folder).count()
    assert got == topic.records(spark, sf0001).count()
