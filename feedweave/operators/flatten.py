"""Flatten decoded records into typed table rows, one generic transform for every feed.

A feed's payload columns are declared as ``(column, json path, type)``; the
flatten reads each path from the already-parsed payload and coerces it with the
lenient rules of :mod:`feedweave.functions.json_coerce`, so payload columns are
never NULL.  ``event_time`` and ``event_hour`` come from the envelope time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.feeds import COMMON_COLUMNS, FEEDS, PRICE, UNION_COLUMNS, FeedSpec, PayloadColumn
from feedweave.functions.json_coerce import json_double, json_number, json_text
from feedweave.functions.time import epoch_ms_to_timestamp, hour_key
from feedweave.operators.decode import OK


def coerce(payload: Column, column: PayloadColumn) -> Column:
    """The coercion of one declared payload column."""
    t = column.data_type.upper()
    if t in ("INT", "BIGINT"):
        return json_number(payload, column.json_path, t.lower())
    if t == "DOUBLE":
        return json_double(payload, column.json_path)
    if t == "STRING":
        return json_text(payload, column.json_path)
    raise ValueError(f"unsupported payload type {column.data_type!r}")


def ok_records(classified: DataFrame, tag: str) -> DataFrame:
    return classified.where((F.col("outcome") == OK) & (F.col("source") == tag))


def flatten_feed(classified: DataFrame, feed: FeedSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of ``feed``'s table from classified records: source, event_time, event_hour, payload columns.

    Columns named in ``keep`` stay in front.
    """
    rows = ok_records(classified, feed.tag).withColumn("event_time", epoch_ms_to_timestamp(F.col("timestamp_ms")))
    return rows.select(
        *keep,
        F.lit(feed.tag).alias("source"),
        "event_time",
        hour_key(F.col("event_time")).alias("event_hour"),
        *[coerce(F.col("payload_json"), c).alias(c.name) for c in feed.columns],
    )


def price_rows_with_cents(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The alternative price layout: epoch milliseconds and the dollar amount with cents."""
    return ok_records(classified, PRICE.tag).select(
        *keep,
        F.lit(PRICE.tag).alias("source"),
        F.col("timestamp_ms"),
        json_double(F.col("payload_json"), "bitcoin.usd").alias("bitcoin_usd"),
    )


def conform_to_schema(rows: DataFrame, feed: FeedSpec) -> DataFrame:
    """Columns in the table's order and types; required columns fail the job when NULL."""
    out = []
    for name, t in COMMON_COLUMNS:
        c = F.col(name).cast(t)
        out.append(F.coalesce(c, F.raise_error(F.lit(f"{feed.table}.{name} is required")).cast(t)).alias(name))
    out += [F.col(c.name).cast(c.data_type).alias(c.name) for c in feed.columns]
    return rows.select(*out)


def to_union_layout(rows: DataFrame, table_name: str) -> DataFrame:
    """Widen a table's rows to the shared layout of all three tables (missing columns NULL)."""
    have = set(rows.columns)
    cols = []
    for name, t in UNION_COLUMNS:
        if name == "table_name":
            cols.append(F.lit(table_name).alias(name))
        elif name in have:
            cols.append(F.col(name).cast(t).alias(name))
        else:
            cols.append(F.lit(None).cast(t).alias(name))
    extra = [c for c in rows.columns if c not in dict(UNION_COLUMNS)]
    return rows.select(*cols, *extra)


def shared_columns() -> list[Column]:
    """The shared columns of a classified record's row, required ones enforced; all NULL unless it is ok."""
    is_ok = F.col("outcome") == OK
    time = epoch_ms_to_timestamp(F.when(is_ok, F.col("timestamp_ms")))
    tables = [F.when(F.col("source") == f.tag, F.lit(f.table)) for f in FEEDS]
    values = {"table_name": F.coalesce(*tables), "source": F.col("source"), "event_time": time, "event_hour": hour_key(time)}
    for name, t in COMMON_COLUMNS:
        needed = F.raise_error(F.lit(f"{name} is required")).cast(t)
        values[name] = F.coalesce(values[name].cast(t), needed)
    for feed in FEEDS:
        for c in feed.columns:
            values[c.name] = F.when(F.col("source") == feed.tag, coerce(F.col("payload_json"), c).cast(c.data_type))
    return [F.when(is_ok, values[name]).alias(name) for name, _ in UNION_COLUMNS]


def flatten_all(classified: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All feeds' rows in the shared layout, tagged with their table name, in one pass over the records."""
    return classified.where(F.col("outcome") == OK).select(*keep, *shared_columns())


def declared_payload_columns(table_columns: DataFrame, namespace: str = "mempool") -> DataFrame:
    """Declared payload columns: rows of the namespace whose json_path is a payload path."""
    return table_columns.where(
        (F.col("namespace") == namespace)
        & (F.col("json_path") != "")
        & ~F.col("json_path").isin("$source", "$timestamp")
        & (F.col("feed_tag") != "")
    ).select("table_name", "feed_tag", "column_name", "data_type", "json_path")


def declared_values(classified: DataFrame, table_columns: DataFrame, namespace: str = "mempool") -> DataFrame:
    """Each ok record's ``values`` for the columns declared for its feed.

    The declaration table is a small catalog (a few rows per table) that is turned into
    one native expression per declared column, so the records are scanned once.
    """
    decls = declared_payload_columns(table_columns, namespace)
    rows = decls.orderBy("table_name", "column_name").collect()
    ok = classified.where(F.col("outcome") == OK)
    entries = []
    for r in rows:
        col = PayloadColumn(r["column_name"], r["json_path"], r["data_type"])
        is_text = r["data_type"].upper() == "STRING"
        value = coerce(F.col("payload_json"), col)
        entries.append(
            F.when(
                F.col("source") == r["feed_tag"],
                F.struct(
                    F.lit(r["table_name"]).alias("table_name"),
                    F.lit(r["column_name"]).alias("column_name"),
                    (F.lit(None).cast("bigint") if is_text else value.cast("bigint")).alias("int_value"),
                    (value if is_text else F.lit(None).cast("string")).alias("text_value"),
                ),
            )
        )
    none = F.array().cast(
        "array<struct<table_name: string, column_name: string, int_value: bigint, text_value: string>>"
    )
    values = F.filter(F.array(*entries), lambda e: e.isNotNull()) if entries else none
    return ok.select("msg_partition", "msg_offset", values.alias("values"))


def one_row_per_value(declared: DataFrame) -> DataFrame:
    """The values of :func:`declared_values` in long format: one row per record and declared column."""
    return declared.select("msg_partition", "msg_offset", F.explode("values").alias("d")).select(
        "d.table_name", "msg_partition", "msg_offset", "d.column_name", "d.int_value", "d.text_value"
    )


def flatten_by_declared_columns(classified: DataFrame, table_columns: DataFrame, namespace: str = "mempool") -> DataFrame:
    """Long-format flatten driven by a declared-columns table: one row per ok record and column of its feed."""
    return one_row_per_value(declared_values(classified, table_columns, namespace))
