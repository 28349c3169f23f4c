"""Calendar helpers, both as plain Python (for anchors fixed while building a
plan) and as Spark Column expressions (for per-row work)."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")
_MICROS_PER_DAY = 86_400_000_000
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def as_date(value) -> dt.date:
    """Accept a date, a datetime or a ``yyyy-MM-dd`` string and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        text = value.strip().strip("'")
        if _ISO_DAY.match(text):
            return dt.date.fromisoformat(text)
    raise ValueError(f"not a date or yyyy-MM-dd text: {value!r}")


def is_iso_day(text: str | None) -> bool:
    """True when ``text`` is a real calendar date written ``yyyy-MM-dd``."""
    if text is None or not _ISO_DAY.match(text):
        return False
    try:
        dt.date.fromisoformat(text)
    except ValueError:
        return False
    return True


def add_months(day: dt.date, months: int) -> dt.date:
    """Shift by calendar months, clamping the day to the end of the month."""
    index = day.year * 12 + day.month - 1 + months
    year, month = divmod(index, 12)
    month += 1
    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, min(day.day, last))


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def month_index(day: dt.date) -> int:
    """Months since year 0; differences give calendar-month lags."""
    return day.year * 12 + day.month - 1


def shift(day: dt.date, periods: int, mode: str) -> dt.date:
    """Move ``periods`` days or calendar months (negative goes back)."""
    if mode == "daily":
        return day + dt.timedelta(days=periods)
    if mode == "monthly":
        return add_months(day, periods)
    raise ValueError(f"mode must be 'monthly' or 'daily', not {mode!r}")


def snapshot_anchors(base: dt.date, n: int) -> list[dt.date]:
    """Anchors ``base`` minus 0..n-1 calendar months, each derived from ``base``."""
    return [add_months(base, -i) for i in range(n)]


def utc_timestamp_micros(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def utc_instant(value: dt.datetime) -> Column:
    """A timestamp literal for a UTC wall-clock time, whatever the session zone."""
    return F.timestamp_micros(F.lit(utc_timestamp_micros(value)))


# ---- Column expressions -------------------------------------------------


def col_month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "MM")


def col_month_index(c: Column) -> Column:
    d = F.to_date(c)
    return F.year(d) * 12 + F.month(d) - 1


def col_utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def col_iso(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")
