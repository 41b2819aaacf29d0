"""A plain-Python decoder that states the envelope and coercion rules directly.

It is deliberately written without Spark, row at a time, so the Spark decoder can
be compared with an independent implementation of the same rules.
"""

from __future__ import annotations

import json
import math
from datetime import datetime, timedelta

KNOWN = ("price", "blocktip", "fees")
INT_RANGE = (-(2**31), 2**31 - 1)
LONG_RANGE = (-(2**63), 2**63 - 1)
MISSING = object()


class DuplicateKey(ValueError):
    pass


def _no_dupes(pairs):
    d = {}
    for k, v in pairs:
        if k in d:
            raise DuplicateKey(k)
        d[k] = v
    return d


def parse(text):
    """Parse JSON text; None when invalid (duplicate keys count as invalid). Returns (ok, value)."""
    if text is None:
        return False, None
    try:
        return True, json.loads(text, object_pairs_hook=_no_dupes, parse_float=lambda s: float(s))
    except (ValueError, RecursionError):
        return False, None


def _spark_like_number_text(s: str):
    t = s.strip(" \t\n\r\x0b\x0c")
    try:
        return int(t, 10) if t.lstrip("+-").isdigit() else float(t)
    except ValueError:
        return None


def to_number(value, rng):
    """Coerce a JSON value to an integer in ``rng``; unusable gives 0."""
    if value is MISSING or value is None or isinstance(value, (dict, list)):
        return 0
    if isinstance(value, bool):
        return 1 if value else 0
    if isinstance(value, str):
        value = _spark_like_number_text(value)
        if value is None:
            return 0
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return 0
        value = math.trunc(value)
    return value if rng[0] <= value <= rng[1] else 0


def to_double(value):
    if value is MISSING or value is None or isinstance(value, (dict, list)):
        return 0.0
    if isinstance(value, bool):
        return 1.0 if value else 0.0
    if isinstance(value, str):
        value = _spark_like_number_text(value)
        if value is None:
            return 0.0
    f = float(value)
    return 0.0 if (math.isnan(f) or math.isinf(f)) else f


def get_path(obj, dotted):
    cur = obj
    for key in dotted.split("."):
        if not isinstance(cur, dict) or key not in cur:
            return MISSING
        cur = cur[key]
    return cur


def decode(msg_value):
    """Return (outcome, reason, source, timestamp_ms, payload, payload_obj_or_MISSING)."""
    if msg_value is None:
        return "bad", "null_value", None, None, None, MISSING
    ok, env = parse(msg_value)
    if not ok or not isinstance(env, dict):
        return "bad", "not_object", None, None, None, MISSING
    if "source" not in env:
        return "bad", "no_source", None, None, None, MISSING
    src = env["source"]
    known = isinstance(src, str) and src in KNOWN
    if known and "timestamp" not in env:
        return "bad", "no_timestamp", None, None, None, MISSING
    if known and "data" not in env:
        return "bad", "no_data", None, None, None, MISSING
    if not known:
        return "dropped", None, None, None, None, MISSING
    data = env["data"]
    payload = data if isinstance(data, str) else ""
    payload_obj = MISSING
    if payload != "":
        pok, payload_obj = parse(payload)
        if not pok:
            return "bad", "bad_payload", None, None, None, MISSING
    ts = to_number(env["timestamp"], LONG_RANGE)
    return "ok", None, src, ts, payload, payload_obj


def event_time(ms: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(milliseconds=ms)


def hour_key(t: datetime) -> int:
    return t.year * 1000000 + t.month * 10000 + t.day * 100 + t.hour


def text_of(value):
    if value is MISSING or isinstance(value, (dict, list)):
        return ""
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return value
    return None  # numbers: formatting is compared loosely by the tests
