"""Tables that change while they are in use: appends, new columns, compaction, recovered records, monthly commits."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedweave.feeds import FEEDS
from feedweave.functions.time import epoch_ms_of
from feedweave.operators import decode as D
from feedweave.plans import ingest, topic
from feedweave.sources.tables import QUARANTINE_TABLE, TABLE_NAMES, TableStore, read_tables
from feedweave.streaming.ingest import batch_ingest, read_union, reprocess_quarantine


def same(a, b):
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def files(store, table):
    return {f: spark_file_time(store, f) for f in store.read(table).inputFiles()}


def spark_file_time(store, file):
    path = store.spark._jvm.org.apache.hadoop.fs.Path(file)
    return path.getFileSystem(store.spark._jsc.hadoopConfiguration()).getFileStatus(path).getModificationTime()


def test_append_leaves_history_and_its_files(spark, sf0001):
    store = ingest.tables_in_use(spark, sf0001, "append-test")
    before = {t: files(store, t) for t in TABLE_NAMES}
    batch_ingest(store, topic.read_topic(spark, f"{sf0001}/feed_messages.parquet"))
    for feed in FEEDS:
        expected = read_tables(spark, sf0001)[feed.table].unionByName(topic.feed_rows(spark, sf0001, feed))
        assert same(store.read(feed.table), expected)
        assert before[feed.table].items() <= files(store, feed.table).items()
        assert same(spark.newSession().table(store.qualified(feed.table)), store.read(feed.table))


def test_backfill_gives_each_task_a_bounded_share(spark, scratch, monkeypatch):
    monkeypatch.setattr("feedweave.streaming.ingest.RECORDS_PER_TASK", 200, raising=False)
    price = '{"source":"price","timestamp":1704067271216,"data":"{\\"bitcoin\\":{\\"usd\\":1}}"}'  # made up
    records = spark.range(2000).selectExpr(
        "id as msg_offset", "0 as msg_partition", "'price' as msg_key", f"r'{price}' as msg_value",
        "timestamp_ntz'2024-01-01 00:01:12' as broker_time", "'p' as producer_id",
    )
    store = TableStore(spark, scratch, None)
    batch_ingest(store, records.unionAll(records))
    in_files = [n for _, n in store.read("mempool_price").groupBy(F.input_file_name()).count().collect()]
    assert sum(in_files) == 2000
    assert max(in_files) < 200


def test_new_column_is_null_for_history_only(spark, sf0001):
    table = ingest.add_euro_price_column(spark, sf0001)
    assert table.columns == ["source", "event_time", "event_hour", "usd_price", "eur_price"]
    history = read_tables(spark, sf0001)["mempool_price"]
    assert same(table.where("eur_price is null").drop("eur_price"), history)
    assert same(table.where("eur_price is not null").drop("eur_price"), topic.price_rows(spark, sf0001))


def test_exact_prices_are_filled_once(spark, sf0001):
    first = ingest.fill_exact_price_table(spark, sf0001, "bitcoin_test").count()
    rows = ingest.fill_exact_price_table(spark, sf0001, "bitcoin_test")
    assert rows.count() == first == spark.table("bitcoin_test.price_usd_exact").count()
    landed = read_tables(spark, sf0001)["mempool_price"]
    assert first == landed.count() + topic.price_rows_with_cents(spark, sf0001).count()


def test_compaction_keeps_rows(spark, scratch):
    store = TableStore(spark, scratch, "compact_test")
    store.provision()
    for price in range(4):
        rows = spark.createDataFrame([("price", price), ("price", price), ("price", None)], "source string, usd_price int")
        store.append("mempool_price", rows.selectExpr("source", "timestamp_ntz'2024-01-01' event_time", "1 event_hour", "usd_price"))
    before = store.read("mempool_price").toPandas()
    for _ in range(2):
        store.compact("mempool_price")
        after = store.read("mempool_price")
        assert len(after.inputFiles()) == 1
        pd.testing.assert_frame_equal(*(d.sort_values("usd_price", ignore_index=True) for d in (before, after.toPandas())))
    store.compact("mempool_price", file_bytes=1000)
    assert store.read("mempool_price").count() == 12


def test_recovered_records_move_once(spark, sf0001, scratch):
    store = TableStore(spark, scratch, "recover_test")
    messages = topic.read_topic(spark, f"{sf0001}/feed_messages.parquet")
    batch_ingest(store, messages)
    held, landed = store.read(QUARANTINE_TABLE).toPandas(), read_union(store).count()
    publish = store.publish

    def stop_after_publishing(*args, **kwargs):
        publish(*args, **kwargs)
        raise RuntimeError("made-up failure between tables and quarantine")

    store.publish = stop_after_publishing
    with pytest.raises(RuntimeError):
        reprocess_quarantine(store)
    store.publish = publish
    recovered = reprocess_quarantine(store).toPandas()
    remaining = store.read(QUARANTINE_TABLE).toPandas()
    assert len(recovered) + len(remaining) == len(held) and len(recovered) > 0
    assert set(recovered.merge(held, on=["msg_partition", "msg_offset"]).reason) == {"no_timestamp"}
    assert read_union(store).count() == landed + len(recovered)
    ok = D.classify(messages, epoch_ms_of("broker_time")).where("outcome = 'ok'").select("msg_partition", "msg_offset").distinct()
    assert read_union(store).count() == ok.count()
    assert reprocess_quarantine(store).count() == 0
    assert read_union(store).count() == ok.count() and store.read(QUARANTINE_TABLE).count() == len(remaining)


def test_a_month_that_fails_half_way(spark, sf0001, scratch):
    store = TableStore(spark, scratch, "monthly_test")

    def stop(table, commit_id):
        if commit_id == "month-2024-02-01" and table == "mempool_price":
            raise RuntimeError("made-up failure between two tables")

    with pytest.raises(RuntimeError):
        ingest.backfill_month_by_month(spark, sf0001, store, stop)
    report = ingest.backfill_month_by_month(spark, sf0001, store).toPandas()
    assert same(read_union(store), topic.conformed_rows(spark, sf0001))
    last = report[report.month == report.month.max()].set_index("table_name").rows_visible
    assert last.to_dict() == {t: store.read(t).count() for t in TABLE_NAMES}


def test_quarantined_records_are_stored(spark, sf0001):
    stored = ingest.store_bad_messages(spark, sf0001, "bad_test")
    assert same(stored, topic.quarantine_bad_messages(spark, sf0001))
    assert same(stored, spark.table(f"bad_test.{QUARANTINE_TABLE}"))


def test_median_lag_against_pandas(spark, sf0001):
    columns = ("source", "timestamp_ms", "broker_time", "producer_id")
    records = topic.classified(spark, sf0001, columns, topic.IS_OK)
    lag = epoch_ms_of("broker_time") - F.col("timestamp_ms")
    lags = records.select("producer_id", F.to_date("broker_time").alias("day"), lag.alias("lag")).toPandas()
    expected = lags.groupby(["producer_id", "day"], dropna=False).lag.agg(["size", "median"]).reset_index()
    expected = {(None if pd.isna(p) else p, d): (n, m) for p, d, n, m in expected.itertuples(index=False)}
    got = topic.ingest_lag_by_poller(spark, sf0001).collect()
    assert {(r["producer_id"], r["day"]): (r["records"], r["median_lag_ms"]) for r in got} == expected
