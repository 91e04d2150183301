"""Month arithmetic for report periods, on Python dates and on columns."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(d):
    """First day of the month of ``d`` (a date or a date column)."""
    if isinstance(d, Column):
        return F.trunc(d, "MM")
    return d.replace(day=1)


def month_end(d):
    """Last day of the month of ``d`` (a date or a date column)."""
    if isinstance(d, Column):
        return F.last_day(d)
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every month from the month of ``first`` to that of ``last``."""
    out, m = [], month_start(first)
    while m <= last:
        out.append(m)
        m = (m + dt.timedelta(days=32)).replace(day=1)
    return out


def as_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)
