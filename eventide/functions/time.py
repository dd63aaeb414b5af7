"""Event-time expressions on epoch-millisecond ``bigint`` columns.

Window bounds are integer arithmetic, so they do not depend on the session
time zone and never go through floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts_ms, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the epoch-aligned, half-open window ``[start, start + size)``.

    ``offset_ms`` shifts the grid; it is reduced modulo the size, so a 1-day
    window with a -8 h offset starts at 16:00 UTC (calendar days of UTC+8).
    """
    if size_ms <= 0:
        raise ValueError("window size must be positive")
    ts = _col(ts_ms)
    offset = offset_ms % size_ms
    if offset == 0:
        return ts - F.pmod(ts, F.lit(size_ms))
    return ts - F.pmod(ts - F.lit(offset), F.lit(size_ms))


def window_end(ts_ms, size_ms: int, offset_ms: int = 0) -> Column:
    return window_start(ts_ms, size_ms, offset_ms) + F.lit(size_ms)


def event_time(ts_ms) -> Column:
    """Epoch milliseconds as a ``timestamp`` (an instant, independent of time zone)."""
    return F.timestamp_millis(_col(ts_ms))


def to_millis(ts) -> Column:
    """A ``timestamp`` column back to epoch milliseconds."""
    return F.unix_millis(_col(ts))
