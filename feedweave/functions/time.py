"""Time helpers that never depend on the session time zone.

Feed times are epoch milliseconds.  Tables keep them as ``TIMESTAMP_NTZ`` holding
the UTC wall clock, and the hour key is the integer ``YYYYMMDDHH`` of that wall
clock.  Working on NTZ values keeps every result identical in any session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a UTC wall-clock ``TIMESTAMP_NTZ`` (0 is 1970-01-01 00:00:00)."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH_NTZ))


def epoch_micros_of(ts: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` (UTC wall clock) to epoch microseconds.

    The wall-clock fields are read back as a UTC instant; differences of NTZ values
    taken directly can shift by an hour around daylight-saving changes of the
    session time zone, this cannot.
    """
    t = _col(ts)
    instant = F.make_timestamp(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.date_part(F.lit("SECOND"), t), F.lit("UTC"))
    return F.unix_micros(instant)


def epoch_ms_of(ts: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` (UTC wall clock) to epoch milliseconds, rounding down."""
    return F.floor(epoch_micros_of(ts) / 1000).cast("bigint")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end`` (both UTC wall-clock ``TIMESTAMP_NTZ``)."""
    return epoch_micros_of(end) - epoch_micros_of(start)


def hour_key(ts: Column | str) -> Column:
    """The UTC hour of a ``TIMESTAMP_NTZ`` as the integer ``YYYYMMDDHH``."""
    t = _col(ts)
    return F.year(t) * 1000000 + F.month(t) * 10000 + F.dayofmonth(t) * 100 + F.hour(t)


def utc_day(ts: Column | str) -> Column:
    """The calendar date of a ``TIMESTAMP_NTZ`` UTC wall-clock value."""
    return F.to_date(_col(ts))


def hour_start(ts: Column | str) -> Column:
    """The ``TIMESTAMP_NTZ`` at the start of the UTC hour of ``ts``.

    Built from the wall-clock fields, so it does not move inside a daylight-saving
    gap of the session time zone the way ``date_trunc`` does.
    """
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
