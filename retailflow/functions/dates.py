"""Date and time expressions.

Source times are zoned timestamps holding instants; outputs are zone-less
UTC wall times.  The session zone must be UTC (``session.ensure_utc``),
which makes the casts below exact.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "UTC"


def time_literal(time: datetime | str) -> Column:
    """An instant given as a UTC wall time, or as a ``datetime`` with a zone."""
    if isinstance(time, datetime):
        if time.tzinfo is not None:
            time = time.astimezone(timezone.utc).replace(tzinfo=None)
        time = time.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(time).cast("timestamp_ntz").cast("timestamp")


def utc_wall_time(ts: Column) -> Column:
    """A zoned timestamp as a zone-less UTC wall time."""
    return ts.cast("timestamp_ntz")


def local_date(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """The calendar date of instant ``ts`` in ``zone``."""
    if zone == DEFAULT_ZONE:
        return ts.cast("date")
    return F.convert_timezone(F.lit(DEFAULT_ZONE), F.lit(zone), ts.cast("timestamp_ntz")).cast("date")


def next_day(ts: Column, zone: str = DEFAULT_ZONE) -> Column:
    """Midnight of the calendar day after ``ts``'s date in ``zone``, zone-less.

    NULL stays NULL.
    """
    return F.date_add(local_date(ts, zone), 1).cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """The first day of the calendar month of ``ts``, as a date."""
    return F.trunc(ts.cast("date"), "month")


def whole_months_between(start: Column, end: Column) -> Column:
    """Whole calendar months from month ``start`` to month ``end`` (both dates)."""
    return ((F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)).cast("int")
