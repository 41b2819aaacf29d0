"""Landed tables: read, provision, append, replay-safe batch writes and rewrites.

The three tables ``mempool_price``, ``mempool_blocktip`` and ``mempool_fee`` are
append-only, keyless, unpartitioned Parquet tables.  Readers always pass the
declared schema, so files are never inferred.

A batch of rows for several tables is written in one pass to a staging folder,
whose name hides it from readers.  When all files are there, each table's part is
renamed into the table as ``commit-<id>``, so readers see all of a commit's rows of a
table or none.  A commit that is already in the table is not written again, which
makes retries safe without a bookkeeping column.  Renaming a folder is one step on
HDFS and local disks; on object stores, where it is not, use a catalog with commits
of its own (:func:`append_to_catalog_table`).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedweave.feeds import FEED_BY_TABLE, FEEDS, FeedSpec, spark_type, table_schema
from feedweave.sources.files import matches, move_folder, stored_bytes

TABLE_NAMES = tuple(f.table for f in FEEDS)
QUARANTINE_TABLE = "mempool_quarantine"
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("broker_time", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)
ALL_TABLES = TABLE_NAMES + (QUARANTINE_TABLE,)
_REQUIRED = "required_columns"
#: Bytes that a file of a compacted table may hold.
FILE_BYTES = 128 << 20


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, feed: FeedSpec) -> DataFrame:
    """Read one landed table from ``folder/<table>.parquet`` with its declared column types."""
    return spark.read.schema(_nullable(table_schema(feed))).parquet(f"{folder}/{feed.table}.parquet")


def read_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {f.table: read_table(spark, folder, f) for f in FEEDS}


def register_tables(spark: SparkSession, folder: str) -> None:
    """Register the three landed tables of ``folder`` as temporary views for SQL."""
    for name, df in read_tables(spark, folder).items():
        df.createOrReplaceTempView(name)


def declared_schemas(table_columns: DataFrame, namespace: str) -> dict[str, T.StructType]:
    """Schemas of a namespace's tables from declarations: one row per column, in order of ``field_id``."""
    rows = (
        table_columns.where(F.col("namespace") == namespace)
        .select("table_name", "field_id", "column_name", "data_type", "required")
        .distinct()
        .orderBy("table_name", "field_id")
        .collect()
    )
    schemas: dict[str, T.StructType] = {}
    for r in rows:
        schema = schemas.setdefault(r["table_name"], T.StructType())
        schema.add(r["column_name"], spark_type(r["data_type"]), not r["required"])
    return schemas


class TableStore:
    """The landed tables of one namespace; those it creates are stored under ``root``.

    With ``namespace=None`` nothing is registered in the catalog and tables are folders of
    ``root``.  Otherwise the catalog says where each table lies, so every store object and
    every SQL user sees the same rows.  ``schemas`` replaces the built-in table schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str | None = "mempool",
        schemas: dict[str, T.StructType] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._schemas = schemas or {}

    # -- layout ------------------------------------------------------------------------

    def location(self, table: str) -> str:
        """Where the table's files lie: the catalog knows, unless the table is only a folder."""
        if not self.exists(table):
            return f"{self.root}/{table}"
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
        return details.where("col_name = 'Location'").first()["data_type"]

    def schema(self, table: str) -> T.StructType:
        """The table's columns: those in the catalog, where columns may have been added, or the declared ones."""
        if self.exists(table):
            return self.spark.table(self.qualified(table)).schema
        if table in self._schemas:
            return self._schemas[table]
        return QUARANTINE_SCHEMA if table == QUARANTINE_TABLE else table_schema(FEED_BY_TABLE[table])

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    # -- provisioning --------------------------------------------------------------------

    def exists(self, table: str) -> bool:
        return self.namespace is not None and self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def provision(self, tables: tuple[str, ...] = ALL_TABLES) -> list[str]:
        """Create the namespace and every absent table; existing tables are left exactly as they are.

        Returns the tables that were created.  Parquet tables do not keep NOT NULL, so the
        required columns are named in a table property and enforced when rows are written.
        """
        if self.namespace is None:
            return []
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")
        created = [t for t in tables if not self.exists(t)]
        for t in created:
            self._create(t, f"{self.root}/{t}")
        return created

    def _create(self, table: str, location: str) -> None:
        schema = self.schema(table)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        required = ",".join(f.name for f in schema.fields if not f.nullable)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({columns}) USING parquet "
            f"OPTIONS (recursiveFileLookup 'true') LOCATION '{location}' TBLPROPERTIES ('{_REQUIRED}' = '{required}')"
        )

    def adopt(self, table: str, location: str) -> None:
        """Register files that already lie at ``location`` as an absent table, without copying them."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{self.namespace}`")
        self._create(table, location)

    def add_column(self, table: str, name: str, data_type: str) -> None:
        """Give a table in use one more optional column, last; one that is there already stays as it is.

        Stored files are left alone.  Their rows have null in the new column.
        """
        if name not in self.schema(table).names:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS (`{name}` {data_type})")

    def columns(self, table: str) -> list[tuple[str, int, str, str, bool]]:
        """The table's columns as the catalog has them: table, position, name, type and whether required."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()
        required = {p["key"]: p["value"] for p in properties}.get(_REQUIRED, "").split(",")
        fields = self.spark.table(self.qualified(table)).schema.fields
        return [
            (table, i, f.name, f.dataType.simpleString().upper(), f.name in required) for i, f in enumerate(fields, 1)
        ]

    # -- reads ---------------------------------------------------------------------------

    def read(self, table: str, commits: str = "", also: str = "") -> DataFrame:
        """All rows of ``table`` in its columns, or those of commits whose id begins with ``commits``.

        ``also`` names and types further columns that were written with these commits.
        """
        if self.exists(table) and not commits:
            self.spark.catalog.refreshTable(self.qualified(table))
            return self.spark.table(self.qualified(table))
        found = matches(self.spark, f"{self.location(table)}/commit-{commits}*")
        schema = _nullable(self.schema(table))
        schema = T.StructType([*schema.fields, *(T.StructType.fromDDL(also).fields if also else [])])
        return self.spark.read.schema(schema).parquet(*found) if found else self.spark.createDataFrame([], schema)

    def commits(self, table: str) -> list[str]:
        """Folders of everything committed to ``table`` since its contents were last replaced."""
        return sorted(matches(self.spark, f"{self.location(table)}/commit-*"))

    # -- writes --------------------------------------------------------------------------

    def _typed(self, table: str, rows: DataFrame) -> DataFrame:
        return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema(table).fields])

    def stage(self, rows: DataFrame) -> str:
        """Write rows of several tables, told apart by ``table_name``, where no reader sees them yet."""
        staging = f"{self.root}/_staging-{uuid.uuid4().hex}"
        rows.write.partitionBy("table_name").parquet(staging)
        return staging

    def staged(self, staging: str, table: str) -> DataFrame | None:
        """The staged rows of one table, or None if there are none."""
        found = matches(self.spark, f"{staging}/table_name={table}")
        return self.spark.read.schema(_nullable(self.schema(table))).parquet(*found) if found else None

    def publish(
        self,
        staging: str,
        commit_id: str,
        on_table_written: Callable[[str, str], None] | None = None,
        tables: tuple[str, ...] = (),
    ) -> None:
        """Make staged rows part of their tables as commit ``commit_id``; tables that have it keep what they have.

        Only ``tables`` take in rows, or all that the store knows.
        """
        for table in tables or dict.fromkeys((*ALL_TABLES, *self._schemas)):
            target = f"{self.location(table)}/commit-{commit_id}"
            staged = matches(self.spark, f"{staging}/table_name={table}")
            if staged and not matches(self.spark, target):
                move_folder(self.spark, staged[0], target)
                if self.exists(table):
                    self.spark.catalog.refreshTable(self.qualified(table))
            if on_table_written:
                on_table_written(table, commit_id)

    def append(self, table: str, rows: DataFrame) -> str:
        """Append ``rows`` as a new commit; appending the same rows twice doubles them."""
        commit_id = f"append-{uuid.uuid4().hex}"
        self.publish(self.stage(self._typed(table, rows).withColumn("table_name", F.lit(table))), commit_id)
        return commit_id

    def replace(self, table: str, rows: DataFrame) -> None:
        """Replace the contents of a catalog table in one metadata step.

        The new rows go to a fresh location; the table is then pointed there, so readers see
        either the old or the new contents, never a mix.  The old files are left in place.
        """
        location = f"{self.root}/{table}-{uuid.uuid4().hex}"
        self._typed(table, rows).write.parquet(f"{location}/commit-rewrite")
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self.qualified(table))

    def compact(self, table: str, file_bytes: int = FILE_BYTES) -> None:
        """Merge a table's small files into as few of about ``file_bytes`` as its size needs, in one step.

        Neighbouring files are joined without a shuffle.  Run it while nothing writes to the
        table: rows committed in the meantime would stay behind with the old files.
        """
        files = max(1, -(-stored_bytes(self.spark, self.location(table)) // file_bytes))
        self.replace(table, self.read(table).coalesce(files))

    def write_partitioned_by_day(self, table: str, rows: DataFrame, location: str) -> DataFrame:
        """Write ``rows`` under ``location`` partitioned by ``event_day`` (UTC date of event_time)."""
        out = self._typed(table, rows).withColumn("event_day", F.to_date("event_time"))
        # Range partitioning on (day, time) splits a busy day over several tasks while
        # keeping each task's files within few day folders.
        out.repartitionByRange("event_day", "event_time").write.partitionBy("event_day").parquet(location)
        schema = _nullable(self.schema(table)).add("event_day", T.DateType())
        return self.spark.read.schema(schema).parquet(location)


def append_to_catalog_table(rows: DataFrame, qualified_name: str) -> None:
    """Append ``rows`` to a table of a DataSource V2 catalog (for example an Iceberg catalog).

    Such catalogs commit each append atomically, so no commit folders are needed;
    the columns are matched by name.  This path needs the catalog's connector on the
    classpath and is not exercised by the tests here.
    """
    target = rows.sparkSession.table(qualified_name)
    rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields]).writeTo(qualified_name).append()
