"""Column expressions used by every transform; all run inside the JVM."""

from feedweave.functions.envelope import envelope, json_object
from feedweave.functions.json_coerce import json_double, json_int, json_long, json_number, json_text, json_value
from feedweave.functions.time import (
    epoch_micros_of,
    epoch_ms_of,
    epoch_ms_to_timestamp,
    hour_key,
    hour_start,
    micros_between,
    utc_day,
)

__all__ = [
    "envelope",
    "json_object",
    "json_double",
    "json_int",
    "json_long",
    "json_number",
    "json_text",
    "json_value",
    "epoch_micros_of",
    "epoch_ms_of",
    "epoch_ms_to_timestamp",
    "hour_key",
    "hour_start",
    "micros_between",
    "utc_day",
]
