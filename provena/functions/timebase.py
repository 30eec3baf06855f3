"""Time bases of the feeds.

POS sale times are UTC with the business day at UTC + 330 minutes; telemetry uses the device
clock (one firmware runs fast); warehouse scans are already site-local. Timestamps land as
strings and are read as zoneless timestamps so results never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A zoneless timestamp literal from ``YYYY-MM-DD[ HH:MM:SS]`` text, independent of the
    session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return ntz("1970-01-01 00:00:00")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zoneless(c: str | Column) -> Column:
    """Read an ISO string (``2025-01-01T04:30:00Z`` or ``2025-01-01 04:30:00``) as timestamp_ntz.

    A trailing ``Z`` is dropped without shifting; text that cannot be read gives NULL.
    """
    return _col(c).try_cast("timestamp_ntz")


def as_date(c: str | Column) -> Column:
    """Read ``YYYY-MM-DD`` text as a date; unreadable text gives NULL."""
    return _col(c).try_cast("date")


def plus_minutes(ts: str | Column, minutes: int) -> Column:
    return _col(ts) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def business_date(ts_utc: str | Column, offset_minutes: int = 330) -> Column:
    """Local business date of a UTC time: the date of ``ts + offset``."""
    return F.to_date(plus_minutes(ts_utc, offset_minutes))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or zoneless timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start_monday(c: str | Column) -> Column:
    """The Monday on or before a date."""
    return F.trunc(_col(c), "week")


def anchored_bucket(c: str | Column, anchor: str | dt.date, days: int = 7) -> Column:
    """First day of the ``days``-long bucket holding a date, buckets counted from ``anchor``.

    ``anchor + floor((date - anchor) / days) * days``; dates before the anchor fall in earlier
    buckets (2024-12-31 maps to 2024-12-25 for a 2025-01-01 anchor).
    """
    anchor_col = F.lit(dt.date.fromisoformat(str(anchor)))
    offset = F.datediff(_col(c), anchor_col)
    return F.date_add(anchor_col, (F.floor(offset / F.lit(days)) * F.lit(days)).cast("int"))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zoneless timestamp, as a bigint."""
    return F.timestamp_diff("MICROSECOND", _epoch(), _col(ts))


def day_bounds_filter(ts: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """``start 00:00 <= ts <= end 00:00``: a timestamp compared to two bound dates.

    The end day after midnight is left out, as the catalogued metrics define their ranges.
    """
    lo = ntz(f"{dt.date.fromisoformat(str(start)).isoformat()} 00:00:00")
    hi = ntz(f"{dt.date.fromisoformat(str(end)).isoformat()} 00:00:00")
    return (_col(ts) >= lo) & (_col(ts) <= hi)


def date_range_filter(c: str | Column, start: str | dt.date, end: str | dt.date) -> Column:
    """Inclusive date range."""
    return _col(c).between(F.lit(dt.date.fromisoformat(str(start))), F.lit(dt.date.fromisoformat(str(end))))
