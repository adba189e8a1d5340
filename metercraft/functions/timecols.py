"""Column expressions for event time, billing windows and billing months.

Windows are computed with integer arithmetic on epoch milliseconds, so they
are epoch-aligned and half-open for negative times as well, and then turned
into timestamps. Labels are rendered with the session time zone, which the
jobs pin to UTC; other zones are read through ``from_utc_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00.000 UTC and 9999-12-31 23:59:59.999 UTC,
# the range of event times that can be billed.
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999

# Window start label, e.g. 2026-01-05 10:20:00.000.
LABEL_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Billing month, e.g. 01-2026.
CYCLE_FORMAT = "MM-yyyy"


def in_billable_range(timestamp_ms: Column) -> Column:
    """True when epoch milliseconds fall within years 1 to 9999 UTC."""
    return timestamp_ms.between(MIN_EVENT_MS, MAX_EVENT_MS)


def instant(timestamp_ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, null outside the billable range."""
    return F.when(in_billable_range(timestamp_ms), F.timestamp_millis(timestamp_ms))


def window_start_ms(timestamp_ms: Column, length_ms: int) -> Column:
    """Start of the epoch-aligned window of the given length holding a time."""
    return timestamp_ms - F.pmod(timestamp_ms, F.lit(length_ms))


def millis(ts: Column) -> Column:
    """Epoch milliseconds of a timestamp, truncating sub-millisecond digits."""
    return F.unix_millis(ts)


def local_time(ts: Column, zone: str) -> Column:
    """Wall-clock time of an instant in a zone, for formatting in a UTC session."""
    if zone.upper() == "UTC":
        return ts
    return F.from_utc_timestamp(ts, zone)


def label(ts: Column, zone: str = "UTC") -> Column:
    """Window label ``yyyy-MM-dd HH:mm:ss.SSS`` of an instant in a zone."""
    return F.date_format(local_time(ts, zone), LABEL_FORMAT)


def billing_cycle(ts: Column, zone: str = "UTC") -> Column:
    """Billing month ``MM-yyyy`` of an instant in a zone."""
    return F.date_format(local_time(ts, zone), CYCLE_FORMAT)


def month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month of an instant."""
    return F.date_trunc("month", ts)


def plus_ms(ts: Column, ms: int) -> Column:
    """A timestamp moved by a whole number of milliseconds, exactly."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(ms * 1000))
