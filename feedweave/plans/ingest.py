"""Ingest jobs: stream and batch ingest of the topic dump, table provisioning and upkeep.

Every job that writes works in a new folder under the shared root (see
:mod:`feedweave.session`) and returns what it wrote, read back from storage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.feeds import FEEDS, NAMESPACE, PRICE, PayloadColumn
from feedweave.functions.time import epoch_ms_of
from feedweave.operators import flatten as FL
from feedweave.operators import republish as RP
from feedweave.plans.topic import feed_rows, price_rows_with_cents, quarantine_bad_messages
from feedweave.session import new_work_dir
from feedweave.sources.tables import (
    QUARANTINE_TABLE,
    TABLE_NAMES,
    TableStore,
    declared_schemas,
    read_table,
    read_tables,
)
from feedweave.sources.topic import read_topic
from feedweave.streaming.ingest import (
    batch_ingest,
    landing_tasks,
    read_union,
    reprocess_quarantine,
    run_ingest_to_end,
    stream_identity,
    write_ingest_batch,
)

TOPIC_TABLE = "feed_messages"


def topic_path(folder: str) -> str:
    return f"{folder}/{TOPIC_TABLE}.parquet"


def mempool_stream_ingest(spark: SparkSession, folder: str, namespace: str = NAMESPACE) -> DataFrame:
    """Stream the topic into the namespace's tables (quarantine on) and return the rows that this run appended."""
    work = new_work_dir(spark, "stream-ingest")
    store, checkpoint = TableStore(spark, f"{work}/tables", namespace), f"{work}/checkpoint"
    run_ingest_to_end(spark, topic_path(folder), store, checkpoint, quarantine=True)
    return read_union(store, stream_identity(spark, checkpoint))


def mempool_batch_backfill(spark: SparkSession, folder: str, namespace: str = NAMESPACE) -> DataFrame:
    """Append the whole topic dump to the namespace's tables in one batch; returns the rows that this run appended."""
    store = TableStore(spark, new_work_dir(spark, "backfill"), namespace)
    return read_union(store, batch_ingest(store, read_topic(spark, topic_path(folder))))


def tables_in_use(spark: SparkSession, folder: str, purpose: str) -> TableStore:
    """The three tables in a namespace of this run, holding the history landed in ``folder`` as one commit."""
    work = new_work_dir(spark, purpose)
    store = TableStore(spark, work, work.rpartition("/")[2].replace("-", "_"))
    store.provision()
    history = [FL.to_union_layout(rows, name) for name, rows in read_tables(spark, folder).items()]
    store.publish(store.stage(reduce(DataFrame.unionByName, history)), "history")
    return store


def append_to_landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Append the topic's rows to tables that hold history, and return all rows by the tables' names."""
    store = tables_in_use(spark, folder, "append")
    batch_ingest(store, read_topic(spark, topic_path(folder)))
    return read_union(store)


def add_euro_price_column(spark: SparkSession, folder: str) -> DataFrame:
    """Give the price table in use a euro column, ingest the topic's prices into it and return the table.

    History has null for the euro price; new rows have 0 if their payload has no usable one.
    """
    store = tables_in_use(spark, folder, "euro-price")
    euro = PayloadColumn("eur_price", "bitcoin.eur", "INT")
    store.add_column(PRICE.table, euro.name, euro.data_type)
    store.append(PRICE.table, feed_rows(spark, folder, replace(PRICE, columns=(*PRICE.columns, euro))))
    return store.read(PRICE.table)


def fill_exact_price_table(spark: SparkSession, folder: str, namespace: str = "bitcoin") -> DataFrame:
    """Fill the table of prices with cents with all landed prices and those of the topic.

    Commits are named after the folder, so filling from it again adds nothing.  Returns the
    rows that the table has from this folder.
    """
    table = "price_usd_exact"
    schemas = declared_schemas(spark.read.parquet(f"{folder}/table_columns.parquet"), "bitcoin")
    store = TableStore(spark, new_work_dir(spark, "exact-prices"), namespace, schemas)
    store.provision((table,))
    landed = read_table(spark, folder, PRICE).select(
        "source", epoch_ms_of("event_time").alias("timestamp_ms"), F.col("usd_price").cast("double").alias("bitcoin_usd")
    )
    commit_id = hashlib.sha256(folder.encode()).hexdigest()[:16]
    rows = landed.unionByName(price_rows_with_cents(spark, folder)).withColumn("table_name", F.lit(table))
    store.publish(store.stage(rows), commit_id, tables=(table,))
    return store.read(table, commit_id)


def store_bad_messages(spark: SparkSession, folder: str, namespace: str = NAMESPACE) -> DataFrame:
    """Append every record that cannot be decoded to the quarantine table; returns the rows appended."""
    store = TableStore(spark, new_work_dir(spark, "quarantine"), namespace)
    store.provision((QUARANTINE_TABLE,))
    return store.read(QUARANTINE_TABLE, store.append(QUARANTINE_TABLE, quarantine_bad_messages(spark, folder)))


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the topic, then recover the quarantined records that only lack a time."""
    work = new_work_dir(spark, "reprocess")
    store = TableStore(spark, work, work.rpartition("/")[2].replace("-", "_"))
    batch_ingest(store, read_topic(spark, topic_path(folder)))
    return reprocess_quarantine(store)


def backfill_month_by_month(
    spark: SparkSession, folder: str, store: TableStore | None = None, on_table_written: Callable[[str, str], None] | None = None
) -> DataFrame:
    """Backfill the tables a month of broker time at a time; each month is one commit per table.

    Run again after a failure with the same ``store``, it adds only what is missing.  Returns
    per month and table the rows added and those that a reader in another session then finds.
    """
    if store is None:
        work = new_work_dir(spark, "monthly")
        store = TableStore(spark, work, work.rpartition("/")[2].replace("-", "_"))
    store.provision()
    topic = read_topic(spark, topic_path(folder))
    starts = topic.select(F.make_date(F.year("broker_time"), F.month("broker_time"), F.lit(1)).alias("month")).distinct()
    reader, seen, report = spark.newSession(), dict.fromkeys(TABLE_NAMES, 0), []
    for (month,) in starts.orderBy("month").collect():
        after = (month.replace(day=28) + timedelta(days=4)).replace(day=1)
        within = (F.col("broker_time") >= F.lit(str(month)).cast("timestamp_ntz")) & (
            F.col("broker_time") < F.lit(str(after)).cast("timestamp_ntz")
        )
        records = topic.where(within)
        write_ingest_batch(
            store, records, f"month-{month}", on_table_written=on_table_written, tasks=landing_tasks(records)
        )
        for table in TABLE_NAMES:
            reader.catalog.refreshTable(store.qualified(table))
            visible = reader.table(store.qualified(table)).count()
            report.append((month, table, visible - seen[table], visible))
            seen[table] = visible
    return spark.createDataFrame(report, "month date, table_name string, rows_added bigint, rows_visible bigint")


def dedupe_landed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each landed table without exact repeated rows, swapping contents atomically.

    The folder's tables are registered in a namespace of this run, which then serves the
    rewritten rows; the folder's own files stay as they are.
    """
    work = new_work_dir(spark, "dedupe")
    store = TableStore(spark, work, work.rpartition("/")[2].replace("-", "_"))
    for t in TABLE_NAMES:
        store.adopt(t, f"{folder}/{t}.parquet")
        store.replace(t, store.read(t).distinct())
    return read_union(store)


def partitioned_rewrite_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each landed table partitioned by the UTC day of event_time."""
    work = new_work_dir(spark, "by-day")
    store = TableStore(spark, work, None)
    parts = []
    for feed in FEEDS:
        rows = read_table(spark, folder, feed)
        written = store.write_partitioned_by_day(feed.table, rows, f"{work}/{feed.table}-by-day")
        parts.append(FL.to_union_layout(written, feed.table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def provision_mempool_tables(spark: SparkSession, folder: str, namespace: str = NAMESPACE) -> DataFrame:
    """Create the namespace and its tables from the columns declared for them, where absent.

    Returns the columns of these tables as they stand in the catalog: position, name, type
    and whether they are required.
    """
    schemas = declared_schemas(spark.read.parquet(f"{folder}/table_columns.parquet"), NAMESPACE)
    store = TableStore(spark, new_work_dir(spark, "provision"), namespace, schemas)
    store.provision(tuple(schemas))
    columns = [c for t in schemas for c in store.columns(t)]
    return spark.createDataFrame(
        columns, "table_name string, field_id int, column_name string, data_type string, required boolean"
    )


def republish_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows turned back into topic envelopes for replay."""
    tables = read_tables(spark, folder)
    return RP.republish(tables)
