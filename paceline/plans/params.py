"""Default parameters of the scheduled jobs.

Reports are computed as of a fixed instant rather than the wall clock, so that a
rerun gives the same answer. Pass ``as_of`` explicitly for live runs.
"""

from __future__ import annotations

import datetime as dt

# Instant the scheduled reports are computed for when none is given.
DEFAULT_AS_OF = "2025-06-28 12:00:00"
# Trailing days of the weekly report and the daily view.
REPORT_DAYS = 7
# Trailing days of the status statistics (the service allows 1 to 365).
STATUS_DAYS = 30
MAX_STATUS_DAYS = 365
# Default listing bounds and size (the service allows 1 to 1000 rows).
LISTING_START = "2025-01-01"
LISTING_END = "2025-06-30"
LISTING_LIMIT = 100
MAX_LISTING_LIMIT = 1000


def as_of_datetime(as_of: str) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of)


def as_of_date(as_of: str) -> dt.date:
    return as_of_datetime(as_of).date()


def check_range(name: str, value: int, lo: int, hi: int) -> int:
    if not lo <= value <= hi:
        raise ValueError(f"{name} must be between {lo} and {hi}, got {value}")
    return value
