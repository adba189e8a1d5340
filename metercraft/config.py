"""Settings shared by every metering and billing job.

Every value the billing rules depend on lives here with its default, so a
deployment changes prices, windows or lateness in one place and passes the
settings object to the jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# Unit price charged per billed event when no negotiated rate applies.
DEFAULT_UNIT_COST = Decimal("1050.0000")

MINUTE_MS = 60_000
DAY_MS = 24 * 60 * MINUTE_MS


@dataclass(frozen=True)
class BillingSettings:
    """Parameters of the billing rules.

    window_ms: length of the live billing window in event time. It has to divide
        a day, so that no window has events of two billing months.
    lateness_ms: how long after a window's end (on the message-time clock)
        an event is still accepted into that window's bill.
    short_window_ms: length of the short billing window in message time.
    revision_ms: length of the message-time slices in which revisions of a
        bill are published.
    month_lateness_ms: how long after a calendar month's end an event is still
        accepted into that month's invoice.
    unit_cost: default price per event.
    table_prefix: prefix of output table names.
    state_partitions: how many parts a new stream's state, or its table of
        message ids, is split into. A stream keeps this number for life, so set it
        for the traffic to come.
    """

    window_ms: int = 10 * MINUTE_MS
    lateness_ms: int = 10 * MINUTE_MS
    short_window_ms: int = 2 * MINUTE_MS
    revision_ms: int = 2 * MINUTE_MS
    month_lateness_ms: int = 3 * DAY_MS
    unit_cost: Decimal = field(default=DEFAULT_UNIT_COST)
    table_prefix: str = "metering"
    state_partitions: int = 16

    def __post_init__(self) -> None:
        if self.window_ms <= 0 or DAY_MS % self.window_ms:
            raise ValueError(f"a billing window of {self.window_ms} ms does not divide a day")


DEFAULTS = BillingSettings()
