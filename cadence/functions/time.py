"""Epoch and calendar helpers; all values are read in the session zone, which jobs set to UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp truncated to whole seconds (milliseconds dropped)."""
    ms = _col(ts)
    return F.timestamp_millis(ms - ms % 1000)


def epoch_ms_to_timestamp_exact(ts: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(_col(ts))


def epoch_ms_to_date(ts: Column | str) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.to_date(F.timestamp_millis(_col(ts)))


def weekday_index(ts: Column | str) -> Column:
    """Day of week 0-6 with Sunday 0 and Saturday 6."""
    return F.dayofweek(_col(ts)) - 1


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """hour, day of month, ISO week, month, calendar year and weekday (Sunday 0) of a timestamp."""
    t = _col(ts)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
        "weekday": weekday_index(t),
    }


def date_in_text(text: Column | str) -> Column:
    """The first ``YYYY-MM-DD`` date found in a text such as a file name."""
    return F.to_date(F.regexp_extract(_col(text), r"(\d{4}-\d{2}-\d{2})", 1))
