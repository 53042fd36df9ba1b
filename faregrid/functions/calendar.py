"""Calendar ranges, durations and month sequences on ``TIMESTAMP_NTZ`` columns.

Calendar filters are written as half-open ranges on the raw column, never as
``to_date(ts) = d`` or ``date_trunc``, so that they reach the Parquet scan as
pushed filters and prune row groups and partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text ('2024-11-18', '2024-11-18 10:00:00')."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    text = str(value).strip()
    if len(text) == 7:  # yyyy-MM
        text += "-01"
    return dt.datetime.fromisoformat(text)


def ntz(value) -> Column:
    """A ``TIMESTAMP_NTZ`` literal, built from text so that no time zone can shift it."""
    return F.lit(as_datetime(value).isoformat(sep=" ")).cast("timestamp_ntz")


def in_window(column: Column | str, start, end) -> Column:
    """``start <= column < end``; a null column is outside every window."""
    col = F.col(column) if isinstance(column, str) else column
    return (col >= ntz(start)) & (col < ntz(end))


def on_day(column: Column | str, day) -> Column:
    """Rows whose timestamp falls on one calendar day."""
    start = as_datetime(day).replace(hour=0, minute=0, second=0, microsecond=0)
    return in_window(column, start, start + dt.timedelta(days=1))


def month_bounds(month) -> tuple[dt.datetime, dt.datetime]:
    """First instant of a month and of the month after it."""
    first = as_datetime(month).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    nxt = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return first, nxt


def in_month(column: Column | str, month) -> Column:
    """Rows whose timestamp falls in one calendar month."""
    first, nxt = month_bounds(month)
    return in_window(column, first, nxt)


def between_days(column: Column | str, first_day, last_day) -> Column:
    """Calendar date of the timestamp within [first_day, last_day], both inclusive."""
    start = as_datetime(first_day).replace(hour=0, minute=0, second=0, microsecond=0)
    end = as_datetime(last_day).replace(hour=0, minute=0, second=0, microsecond=0) + dt.timedelta(days=1)
    return in_window(column, start, end)


def epoch_seconds(column: Column | str) -> Column:
    """Whole seconds since 1970-01-01 of a wall-clock time, independent of the session zone."""
    col = F.col(column) if isinstance(column, str) else column
    return F.unix_timestamp(col)


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Difference of whole epoch seconds, divided by 3600 (fractions of a second dropped)."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def months_of_window(start: Column | str, end: Column | str) -> Column:
    """Array of month starts (DATE) from the month of ``start`` to that of ``end`` minus one day.

    Empty when ``end <= start`` or when that last month precedes the first;
    ``sequence`` itself raises on reversed bounds, so the guard comes first.
    """
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    first = F.trunc(F.to_date(s), "MM")
    last = F.trunc(F.date_sub(F.to_date(e), 1), "MM")
    return (F.when((e > s) & (last >= first), F.sequence(first, last, F.expr("interval 1 month")))
            .otherwise(F.array().cast("array<date>")))
