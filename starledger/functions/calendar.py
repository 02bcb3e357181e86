"""Date helpers shared by facts and queries.

Timestamps are ``TIMESTAMP_NTZ`` holding UTC wall-clock time, so the
calendar date never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(ts: Column | str = "event_timestamp") -> Column:
    """Calendar date of a timestamp; null stays null."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(ts)


def epoch_micros(ts: Column | str = "event_timestamp") -> Column:
    """Microseconds since 1970 of a wall-clock timestamp, whatever the session's time zone."""
    at = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.datediff(F.to_date(at), F.lit(dt.date(1970, 1, 1))).cast("long") * 86400 + F.hour(at) * 3600 + F.minute(at) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), at) * 1_000_000).cast("long")


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(ts), "month")


def as_date(value: str | dt.date) -> dt.date:
    """Accept ``YYYY-MM-DD`` text or a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


def date_lit(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def dated_segment(day: str | dt.date) -> str:
    """``year/month/day`` path segment with unpadded numbers (2024/1/5)."""
    d = as_date(day)
    return f"{d.year}/{d.month}/{d.day}"
