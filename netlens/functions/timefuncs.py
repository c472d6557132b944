"""Time bucket expressions.

Hour and day buckets are computed from epoch microseconds, so they are UTC
buckets whatever the session time zone is, and they stay plain arithmetic
inside generated code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_MICROS = {
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_start(col, resolution: str) -> Column:
    """UTC start of the ``resolution`` bucket (second, minute, hour or day)."""
    us = F.unix_micros(_c(col))
    step = UNIT_MICROS[resolution]
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def bucket_end(col, resolution: str) -> Column:
    return F.timestamp_micros(F.unix_micros(bucket_start(col, resolution)) + F.lit(UNIT_MICROS[resolution]))


def utc(ts: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from 'YYYY-MM-DD HH:MM[:SS]' text or a datetime."""
    if isinstance(ts, dt.datetime):
        return ts if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)
    return dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)


def ts_lit(ts: str | dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    value = utc(ts)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def truncate(ts: str | dt.datetime, resolution: str) -> dt.datetime:
    """Python-side bucket start of a UTC instant (for parameters such as ``now``)."""
    value = utc(ts)
    step = UNIT_MICROS[resolution]
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    start = micros - micros % step
    return dt.datetime.fromtimestamp(start / 1_000_000, tz=dt.timezone.utc)


def bucket_key(col, resolution: str) -> Column:
    """Compact text partition key of a bucket, e.g. '2026030514' for an hour."""
    if resolution == "day":  # cheaper than the date formatter
        days = (F.unix_seconds(bucket_start(col, "day")) / 86_400).cast("int")
        return F.replace(F.date_from_unix_date(days).cast("string"), F.lit("-"), F.lit(""))
    fmt = {"hour": "yyyyMMddHH", "minute": "yyyyMMddHHmm"}[resolution]
    utc_wall = F.convert_timezone(None, F.lit("UTC"), bucket_start(col, resolution).cast("timestamp_ntz"))
    return F.date_format(utc_wall, fmt)
