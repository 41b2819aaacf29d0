"""The stream ingest: topic -> decode once -> route -> flatten -> three tables.

Each micro-batch (``foreachBatch``) is decoded and written in one pass: every feed's
rows in their table's columns (required columns enforced), bad records for the
quarantine table.  Only when all of it is stored do the tables take it in, as that
batch's commit; in strict mode a bad record stops the stream before that.  A commit is
named after the stream's identity and the batch id, and a table takes it in once, so a
batch retried after a failure - even one that stopped between two tables - leaves one
copy.  The identity is stored next to the checkpoint: a restart reuses it, a new
checkpoint gets a new one, so streams never mix up their commits.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedweave.feeds import FEEDS, UNION_COLUMNS
from feedweave.functions.time import epoch_ms_of
from feedweave.operators import decode as D
from feedweave.operators import flatten as FL
from feedweave.sources.tables import QUARANTINE_SCHEMA, QUARANTINE_TABLE, TABLE_NAMES, TableStore
from feedweave.sources.topic import stream_records

_IDENTITY_DIR = "feedweave-stream-identity"
DEFAULT_FILES_PER_BATCH = 256  # bounds each micro-batch of a file topic, also when draining with availableNow
#: Neighbouring offsets of a topic partition whose rows go to the same file of a table.
OFFSETS_PER_FILE = 100_000
#: Records of a backfill that one task frees of copies and writes: usually, and at most on average.
RECORDS_PER_TASK, MOST_PER_TASK = 200_000, 1_000_000
#: By default Spark writes shuffles of up to so many partitions without first sorting them in memory.
UNSORTED_PARTITIONS = 200


class UndecodableRecord(RuntimeError):
    """Strict mode met a record it cannot decode; the batch was not written."""


def stream_identity(spark: SparkSession, checkpoint: str) -> str:
    """The identity of the stream checkpointed at ``checkpoint``, created on first use."""
    path = f"{checkpoint.rstrip('/')}/{_IDENTITY_DIR}"
    try:
        rows = spark.read.text(path).collect()
        if rows:
            return rows[0][0].strip()
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
    ident = uuid.uuid4().hex[:16]
    spark.createDataFrame([(ident,)], "value string").coalesce(1).write.mode("errorifexists").text(path)
    return spark.read.text(path).collect()[0][0].strip()


def landing_tasks(records: DataFrame) -> int:
    """How many tasks land ``records``, so that the memory of each does not grow with their number."""
    n = records.count()
    return max(1, min(-(-n // RECORDS_PER_TASK), UNSORTED_PARTITIONS), -(-n // MOST_PER_TASK))


def landing_rows(records: DataFrame, time_if_missing: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Rows for the tables and the quarantine, told apart by ``table_name``, in one pass over ``records``.

    Copies of a record give one row.  They are removed after decoding, so only the texts of
    bad records pass through the shuffle.  ``record`` says which partition and offset a row is
    from; it is stored with the rows, but not a column of the tables.

    ``tasks`` share the records evenly.  Without it, as in a micro-batch, which is not counted
    first, neighbouring offsets of a table stay together, for few files.
    """
    is_bad = F.col("outcome") == D.BAD
    table, *columns = FL.shared_columns()
    kept = [F.when(is_bad, F.col(f.name)).alias(f.name) for f in QUARANTINE_SCHEMA.fields]
    rows = D.classify(records, time_if_missing).where(F.col("outcome").isin(D.OK, D.BAD))
    rows = rows.select(
        F.when(is_bad, F.lit(QUARANTINE_TABLE)).otherwise(table).alias("table_name"),
        *columns,
        *kept,
        F.floor(F.col("msg_offset") / OFFSETS_PER_FILE).alias("offsets"),
        F.struct("msg_partition", "msg_offset").alias("record"),
    )
    dealt = rows.repartition(tasks, "record") if tasks else rows.repartition("table_name", "offsets")
    return dealt.distinct().drop("offsets")


def write_ingest_batch(
    store: TableStore,
    records: DataFrame,
    commit_id: str,
    quarantine: bool = True,
    on_table_written: Callable[[str, str], None] | None = None,
    tasks: int | None = None,
) -> None:
    """Decode ``records`` once and land every feed's rows plus the quarantine as commit ``commit_id``.

    Strict mode (``quarantine=False``) raises :class:`UndecodableRecord` before any table
    takes in a row when the batch holds a bad record.  ``on_table_written`` is called after
    each table with ``(table, commit_id)`` (metrics, tracing).  ``tasks`` is for large batches,
    see :func:`landing_tasks`.
    """
    staging = store.stage(landing_rows(records, tasks=tasks))
    bad = None if quarantine else store.staged(staging, QUARANTINE_TABLE)
    if bad is not None:
        r = bad.orderBy("msg_partition", "msg_offset").first()
        raise UndecodableRecord(
            f"undecodable record at partition {r['msg_partition']} offset {r['msg_offset']}: {r['reason']}"
        )
    store.publish(staging, commit_id, on_table_written)


def start_ingest(
    spark: SparkSession,
    topic_path: str,
    store: TableStore,
    checkpoint: str,
    quarantine: bool = True,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
    on_table_written: Callable[[str, str], None] | None = None,
):
    """Start the stream ingest of a topic folder into ``store``; returns the ``StreamingQuery``.

    ``trigger`` defaults to ``{"processingTime": "10 seconds"}``; pass
    ``{"availableNow": True}`` to drain what is there and stop.
    """
    records = stream_records(spark, topic_path, max_files_per_trigger or DEFAULT_FILES_PER_BATCH)
    return start_ingest_from(records, store, checkpoint, quarantine, trigger, on_table_written)


def start_ingest_from(
    records: DataFrame,
    store: TableStore,
    checkpoint: str,
    quarantine: bool = True,
    trigger: dict | None = None,
    on_table_written: Callable[[str, str], None] | None = None,
):
    """Start the ingest over any streaming DataFrame of topic records (a folder, Kafka, ...).

    ``records`` needs ``msg_partition, msg_offset, msg_value`` and, for the quarantine,
    ``msg_key`` and ``broker_time``; one row per record.
    """
    spark = records.sparkSession
    store.provision()
    ident = stream_identity(spark, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        write_ingest_batch(store, batch, f"{ident}-{batch_id:012d}", quarantine, on_table_written)

    writer = records.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def run_ingest_to_end(spark: SparkSession, topic_path: str, store: TableStore, checkpoint: str, **kwargs) -> None:
    """Drain everything currently in the topic folder and stop."""
    q = start_ingest(spark, topic_path, store, checkpoint, trigger={"availableNow": True}, **kwargs)
    try:
        q.awaitTermination()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def batch_ingest(store: TableStore, records: DataFrame, quarantine: bool = True, run_id: str | None = None) -> str:
    """The same decode, route and flatten as one batch over a whole topic dump (a backfill).

    ``records`` may hold copies of a record.  Returns the commit id used.
    """
    store.provision()
    commit_id = f"backfill-{run_id or uuid.uuid4().hex}"
    write_ingest_batch(store, records, commit_id, quarantine, tasks=landing_tasks(records))
    return commit_id


def read_union(store: TableStore, commits: str = "") -> DataFrame:
    """The three tables in the shared layout, tagged with their table name.

    ``commits`` narrows them to commits whose id begins so: those of one stream or backfill.
    """
    parts = [FL.to_union_layout(store.read(f.table, commits), f.table).select(*dict(UNION_COLUMNS)) for f in FEEDS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reprocess_quarantine(store: TableStore) -> DataFrame:
    """Decode quarantined records again, taking the broker's time where the envelope has none.

    Records that are ok now move to the three tables; the others stay, with their present
    reason.  The tables take the recovered rows in under a name made from what the quarantine
    held, so a run that stopped half-way can be repeated without doubling a row.  Run it while
    nothing writes to the quarantine.  Returns the rows recovered, with their ``record``.
    """
    held = hashlib.sha256("\n".join(store.commits(QUARANTINE_TABLE)).encode()).hexdigest()[:16]
    commit_id = f"recovered-{held}"
    quarantined = store.read(QUARANTINE_TABLE)
    records = quarantined.drop("reason")
    staging = store.stage(landing_rows(records, epoch_ms_of("broker_time"), landing_tasks(records)))
    remaining = store.staged(staging, QUARANTINE_TABLE)
    store.publish(staging, commit_id, tables=TABLE_NAMES)
    store.replace(QUARANTINE_TABLE, quarantined.limit(0) if remaining is None else remaining)
    record = "record struct<msg_partition: int, msg_offset: bigint>"
    parts = [FL.to_union_layout(store.read(f.table, commit_id, record), f.table) for f in FEEDS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select("record.*", *dict(UNION_COLUMNS))
