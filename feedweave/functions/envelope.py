"""Envelope text: ``{"source":TAG,"timestamp":EPOCH_MS,"data":PAYLOAD_AS_JSON_STRING}``.

The payload is embedded as a JSON *string* (escaped), exactly as pollers publish
it.  ``to_json`` writes compact JSON with standard escaping; NULL fields are kept
as JSON ``null`` rather than dropped, since a missing key means something else to
the decoder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEEP_NULLS = {"ignoreNullFields": "false"}


def envelope(source: Column, timestamp_ms: Column, payload: Column) -> Column:
    return F.to_json(
        F.struct(source.alias("source"), timestamp_ms.cast("bigint").alias("timestamp"), payload.alias("data")), _KEEP_NULLS
    )


def json_object(*fields: tuple[str, Column]) -> Column:
    """Compact JSON object text with NULL fields written as ``null``."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields]), _KEEP_NULLS)
