"""Decode topic envelopes and route them by feed tag.

An envelope is ``{"source": TAG, "timestamp": EPOCH_MS, "data": PAYLOAD}`` where the
payload is JSON *inside a JSON string*.  Each record is classified:

``bad`` (with a reason, checked in this order)
    ``null_value``   the record value is null (a tombstone);
    ``not_object``   the value is not a JSON object: invalid, empty, truncated,
                     single-quoted, an array or scalar, or an object with duplicate keys;
    ``no_source``    the object has no ``source`` key;
    ``no_timestamp`` a known tag without a ``timestamp`` key;
    ``no_data``      a known tag without a ``data`` key;
    ``bad_payload``  a known tag whose ``data`` is a non-empty string that is not JSON.
``dropped``
    ``source`` is JSON null or anything but exactly one of the known tags
    (case, spaces and accents count).  Other fields of such records are never read.
``ok``
    a known tag; ``timestamp_ms`` is the timestamp coerced to a long (0 when
    unusable) and ``payload`` is ``data``'s string value, or ``''`` when ``data`` is
    not a string.

The envelope is parsed once into a ``VARIANT`` column, and the payload once more;
both parsed values travel with the row, so routing and flattening all three feeds
reuse them instead of re-parsing.  No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedweave.feeds import KNOWN_TAGS
from feedweave.functions.json_coerce import json_long

OK, DROPPED, BAD = "ok", "dropped", "bad"
REASONS = ("null_value", "not_object", "no_source", "no_timestamp", "no_data", "bad_payload", "bad_time")

#: Envelope times, in epoch milliseconds, whose UTC hour fits the integer ``YYYYMMDDHH``: years 1 to 2147.
FIRST_TIME_MS, LAST_TIME_MS = -62135596800000, 5617123199999


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def classify(records: DataFrame, time_if_missing: Column | None = None) -> DataFrame:
    """Add the decode columns to topic records, keeping every input column.

    ``time_if_missing`` gives epoch milliseconds for envelopes without a ``timestamp`` key,
    which are bad otherwise.

    Added: ``outcome``, ``reason``, ``source`` (ok rows), ``timestamp_ms`` (ok rows),
    ``payload`` (ok rows), ``source_tag`` (the envelope's source as text for any
    record that has one: strings as written, other JSON as its text, JSON null as
    NULL), ``envelope_source`` (the source when it is a JSON string) and
    ``payload_json`` (the parsed payload, a ``VARIANT``; NULL when empty or not JSON).
    """
    # Each stage computes its values once; later stages refer to them by column, so
    # no parse or path lookup is repeated where a value is used twice.
    env = records.withColumn("_env", F.try_parse_json("msg_value"))
    step = env.select(
        "*",
        (F.col("_env").isNotNull() & F.col("msg_value").rlike(r"^[ \t\r\n]*\{")).alias("_is_object"),
        F.variant_get("_env", "$.source", "variant").alias("_src"),
        F.variant_get("_env", "$.data", "variant").alias("_data"),
        F.variant_get("_env", "$.timestamp", "variant").alias("_ts_v"),
    )
    step = step.select(
        "*",
        F.col("_src").isNotNull().alias("_has_source"),
        _kind(F.col("_src")).alias("_src_kind"),
        F.col("_data").isNotNull().alias("_has_data"),
        _kind(F.col("_data")).alias("_data_kind"),
    )
    step = step.select(
        "*",
        F.when(F.col("_src_kind") == "STRING", F.try_variant_get("_src", "$", "string")).alias("envelope_source"),
        F.when(F.col("_data_kind") == "STRING", F.try_variant_get("_data", "$", "string")).alias("_data_str"),
    )
    step = step.select(
        "*",
        F.when(F.is_variant_null("_src"), F.lit(None).cast("string"))
        .when(F.col("_src_kind") == "STRING", F.col("envelope_source"))
        .otherwise(F.to_json("_src"))
        .alias("source_tag"),
        F.coalesce(F.col("envelope_source").isin(*KNOWN_TAGS) & F.col("_is_object"), F.lit(False)).alias("_known"),
    )
    read_time = F.when(F.col("_ts_v").isNotNull(), json_long(F.col("_ts_v"), "$"))
    if time_if_missing is not None:
        read_time = read_time.otherwise(time_if_missing)
    step = step.select(
        "*",
        F.try_parse_json(F.when(F.col("_known"), F.col("_data_str"))).alias("payload_json"),
        F.when(F.col("_known"), read_time).alias("_ts"),
    )
    bad_payload = (
        F.col("_data_str").isNotNull() & (F.col("_data_str") != "") & F.col("payload_json").isNull()
    )
    reason = (
        F.when(F.col("msg_value").isNull(), F.lit("null_value"))
        .when(~F.col("_is_object"), F.lit("not_object"))
        .when(~F.col("_has_source"), F.lit("no_source"))
        .when(F.col("_known") & F.col("_ts").isNull(), F.lit("no_timestamp"))
        .when(F.col("_known") & ~F.col("_has_data"), F.lit("no_data"))
        .when(F.col("_known") & bad_payload, F.lit("bad_payload"))
        .when(F.col("_known") & ~F.col("_ts").between(FIRST_TIME_MS, LAST_TIME_MS), F.lit("bad_time"))
    )
    step = step.withColumn("reason", reason).withColumn(
        "outcome",
        F.when(F.col("reason").isNotNull(), F.lit(BAD)).when(F.col("_known"), F.lit(OK)).otherwise(F.lit(DROPPED)),
    )
    is_ok = F.col("outcome") == OK
    decoded = F.struct(
        F.col("outcome"),
        F.col("reason"),
        F.when(is_ok, F.col("envelope_source")).alias("source"),
        F.when(is_ok, F.col("_ts")).alias("timestamp_ms"),
        F.when(is_ok, F.coalesce(F.col("_data_str"), F.lit(""))).alias("payload"),
        F.when(F.col("outcome") != BAD, F.col("source_tag")).alias("source_tag"),
        F.when(F.col("_is_object"), F.col("envelope_source")).alias("envelope_source"),
        F.when(is_ok, F.col("payload_json")).alias("payload_json"),
    )
    # The decode columns leave through a one-row generator.  Filters on them (routing,
    # outcome checks) then stay above it instead of being pushed down and inlined,
    # which would re-run the JSON parse once for every use.
    out = step.select(*records.columns, F.inline(F.array(decoded)))
    return out


DECODE_COLUMNS = ("msg_partition", "msg_offset", "outcome", "reason", "source", "timestamp_ms", "payload")


def decode_envelopes(records: DataFrame) -> DataFrame:
    """Per record: outcome, reason and, for ok records, tag, epoch milliseconds and payload text."""
    return classify(records).select(*DECODE_COLUMNS)


def may_carry_tag(tag: str) -> Column:
    """A cheap text test that every record decoding to ``tag`` passes.

    An envelope whose source is ``tag`` contains the tag literally, unless the JSON
    text spells it with ``\\u`` escapes; records with any escape are kept too.  Used
    before de-duplication, it keeps other feeds out of the shuffle without changing
    which records decode to ``tag``.
    """
    v = F.col("msg_value")
    return (F.instr(v, tag) > 0) | (F.instr(v, "\\u") > 0)


def route_column() -> Column:
    """The route of a classified record: its tag when ok, else ``dropped`` or ``bad``."""
    return F.when(F.col("outcome") == OK, F.col("source")).otherwise(F.col("outcome"))


def route_counts(classified: DataFrame) -> DataFrame:
    """Records per route; routed, dropped and bad records add up to the input."""
    return classified.groupBy(route_column().alias("route")).agg(F.count(F.lit(1)).alias("records"))


def quarantine(classified: DataFrame) -> DataFrame:
    """The records the decoder cannot accept, unchanged, with the reason."""
    return classified.where(F.col("outcome") == BAD).select(
        "msg_partition", "msg_offset", "msg_key", "msg_value", "broker_time", "reason"
    )


def unknown_source_tags(classified: DataFrame) -> DataFrame:
    """Tags the router drops, as written in the envelope, with record counts and first/last broker time."""
    return (
        classified.where(F.col("outcome") == DROPPED)
        .groupBy(F.col("source_tag").alias("tag"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def key_tag_mismatch(classified: DataFrame) -> DataFrame:
    """Records whose topic key differs from the string source inside their envelope."""
    return classified.where(
        F.col("msg_key").isNotNull() & F.col("envelope_source").isNotNull() & (F.col("msg_key") != F.col("envelope_source"))
    ).select("msg_partition", "msg_offset", "msg_key", "envelope_source", "producer_id")


def raise_on_bad(classified: DataFrame) -> DataFrame:
    """Strict mode: fail the job at the first record that cannot be decoded.

    The record's partition, offset and reason appear in the error, and since the
    failing batch is never committed a restart meets the same record again.
    """
    msg = F.concat(
        F.lit("undecodable record at partition "),
        F.col("msg_partition").cast("string"),
        F.lit(" offset "),
        F.col("msg_offset").cast("string"),
        F.lit(": "),
        F.col("reason"),
    )
    guard = F.when(F.col("outcome") == BAD, F.raise_error(msg)).otherwise(F.lit(None))
    return classified.where(F.coalesce(guard.cast("boolean"), F.lit(True)))
