"""Event-time helpers computed from epoch microseconds, so they are UTC and
independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

_UNITS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": MICROS_PER_DAY}


def interval_micros(size: str | int) -> int:
    """``"1 minute"``, ``"5 minutes"``, ``"1 hour"`` ... or seconds as an int."""
    if isinstance(size, int):
        return size * 1_000_000
    n, unit = size.split()
    unit = unit.rstrip("s")
    if unit not in _UNITS:
        raise ValueError(f"unsupported window unit in {size!r}")
    return int(n) * _UNITS[unit]


def bucket_of(ts: Column | str, micros: int) -> Column:
    """Index of the ``micros``-long bucket holding ``ts``, counted from the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    x = F.unix_micros(ts)
    return ((x - F.pmod(x, F.lit(micros))) / F.lit(micros)).cast("long")


def window_start(ts: Column | str, size: str | int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size`` holding ``ts``."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    x = F.unix_micros(ts)
    return F.timestamp_micros(x - F.pmod(x, F.lit(interval_micros(size))))


def window_end(start: Column | str, size: str | int) -> Column:
    start = F.col(start) if isinstance(start, str) else start
    return F.timestamp_micros(F.unix_micros(start) + F.lit(interval_micros(size)))


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of ``ts`` (NULL for NULL)."""
    return F.date_from_unix_date(bucket_of(ts, MICROS_PER_DAY).cast("int"))
