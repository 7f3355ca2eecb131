"""Report clocks.

Operators never read the wall clock: they take ``as_of``, a UTC instant.  ``T``
is midnight of its date and ``M`` the first day of its month.  All derived
bounds are computed here once, in Python, so they reach Spark as literals that
Catalyst can fold and push down to the Parquet scan."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_instant(as_of) -> dt.datetime:
    """``as_of`` as an aware UTC datetime; accepts text, a date or a datetime."""
    if isinstance(as_of, dt.datetime):
        return as_of.replace(tzinfo=UTC) if as_of.tzinfo is None else as_of.astimezone(UTC)
    if isinstance(as_of, dt.date):
        return dt.datetime(as_of.year, as_of.month, as_of.day, tzinfo=UTC)
    text = str(as_of).strip().replace("T", " ").removesuffix("Z").removesuffix(" UTC")
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def report_day(as_of) -> dt.date:
    """T: the UTC date of ``as_of``."""
    return as_instant(as_of).date()


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month's last day."""
    idx = day.year * 12 + day.month - 1 + months
    year, month = divmod(idx, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=UTC)


def lit_day(day: dt.date) -> Column:
    return F.lit(day)


def lit_instant(ts: dt.datetime) -> Column:
    """A timestamp literal that does not depend on the Python process time zone."""
    return F.lit(ts.astimezone(UTC).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")


def created_since(day: dt.date) -> Column:
    """Rows created on ``day`` or later; a null ``created_day`` is read from ``created_at``.

    Both columns are compared as stored, so the filter reaches the Parquet scan."""
    known = F.col("created_day")
    return (known >= lit_day(day)) | (known.isNull() & (F.col("created_at") >= lit_instant(midnight(day))))


def utc_day(col: str | Column) -> Column:
    """UTC calendar day of a timestamp (the session clock is UTC)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def utc_month(col: str | Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(col), "month")


def interval_start(day: dt.date, interval: str) -> dt.date:
    """Start of a look-back window ending at ``day``: 1W, 1M, 3M, 6M or 1Y; other values mean 1M."""
    if interval == "1W":
        return day - dt.timedelta(days=7)
    months = {"1M": 1, "3M": 3, "6M": 6, "1Y": 12}.get(interval, 1)
    return add_months(day, -months)


def price_window_start(as_of, price_period: str) -> dt.datetime:
    """Start of a price window ending at the ``as_of`` instant: 1W a week, 1M a month, otherwise 24 hours."""
    ts = as_instant(as_of)
    if price_period == "1W":
        return ts - dt.timedelta(days=7)
    if price_period == "1M":
        d = add_months(ts.date(), -1)
        return ts.replace(year=d.year, month=d.month, day=d.day)
    return ts - dt.timedelta(hours=24)
