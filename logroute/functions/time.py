"""Calendar days of epoch times, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MS_PER_DAY = 86_400_000
_US_PER_DAY = 86_400_000_000

# Epoch milliseconds of 0001-01-02 and 9999-12-30 UTC: event times outside this
# span have no eight-digit calendar day in every zone, so their day is NULL
# (and a single absurd value cannot overflow and fail a whole job).
_MIN_MS = -62_135_510_400_000
_MAX_MS = 253_402_128_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def event_day(ts_ms: Column | str, tz: str = "UTC") -> Column:
    """Local calendar day of epoch milliseconds in ``tz`` as ``yyyyMMdd`` text.

    The zone's offset at that instant is added to the epoch value and the day is
    counted from the epoch, so the result never depends on the session time zone.
    A time exactly at local midnight belongs to the new day.
    """
    ts_ms = _c(ts_ms)
    in_span = ts_ms.between(F.lit(_MIN_MS), F.lit(_MAX_MS))
    safe_ms = F.when(in_span, ts_ms)
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        local_ms = safe_ms
    else:
        local_ms = F.unix_millis(F.from_utc_timestamp(F.timestamp_millis(safe_ms), tz))
    days = F.floor(local_ms / F.lit(_MS_PER_DAY)).try_cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyyMMdd")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a TIMESTAMP as ``yyyy-MM-dd`` text."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(_US_PER_DAY)).try_cast("int")
    return F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd")


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of a TIMESTAMP, in UTC."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(_US_PER_DAY)).try_cast("int")
