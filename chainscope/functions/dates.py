"""Date helpers: epoch seconds to UTC days, period buckets and epoch ranges.

Day arithmetic goes through ``unix_date`` so results never depend on the
session time zone, and date filters on the raw epoch column stay plain range
predicates that Parquet can push down.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

GRANULARITIES = ("daily", "weekly", "monthly", "yearly")
SECONDS_PER_DAY = 86400


def check_granularity(granularity: str) -> str:
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {GRANULARITIES}, got {granularity!r}")
    return granularity


def epoch_day(epoch_seconds: Column | str) -> Column:
    """The UTC calendar day of an epoch-seconds column, as a DATE."""
    col = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(F.floor(col / SECONDS_PER_DAY).cast("int"))


def bucket(day: Column, granularity: str) -> Column:
    """Truncate a DATE to the start of its daily, weekly (Monday), monthly or yearly bucket."""
    check_granularity(granularity)
    if granularity == "daily":
        return day
    if granularity == "weekly":
        return F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    if granularity == "monthly":
        return F.trunc(day, "month")
    return F.trunc(day, "year")


def to_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)[:10])


def midnight_epoch(value: str | dt.date) -> int:
    """Epoch seconds of a date's UTC midnight."""
    d = to_date(value)
    return int(calendar.timegm(d.timetuple()))


def add_period(value: str | dt.date, granularity: str) -> dt.date:
    """One period after a date; months and years clamp to the month end."""
    check_granularity(granularity)
    d = to_date(value)
    if granularity == "daily":
        return d + dt.timedelta(days=1)
    if granularity == "weekly":
        return d + dt.timedelta(days=7)
    months = 1 if granularity == "monthly" else 12
    y, m = divmod(d.month - 1 + months, 12)
    year, month = d.year + y, m + 1
    return dt.date(year, month, min(d.day, calendar.monthrange(year, month)[1]))


def month_range(year: int, month: int) -> tuple[int, int]:
    """[start, end) epoch seconds of a UTC calendar month."""
    start = dt.date(year, month, 1)
    end = dt.date(year + (month == 12), month % 12 + 1, 1)
    return midnight_epoch(start), midnight_epoch(end)


def day_range(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """Days from start inclusive to end exclusive."""
    a, b = to_date(start), to_date(end)
    return [a + dt.timedelta(days=i) for i in range((b - a).days)]
