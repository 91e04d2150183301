"""Versioned dimensions: rows valid over a date range, inclusive at both ends.

A NULL end date is never valid, as in SQL ``BETWEEN``. Helpers here attach
"valid on d" rows without range joins: a dimension row is expanded into the
report dates (or the days) it covers, clipped to the requested range, and
then joined on equality.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.operators.comparison import surplus_rows


def valid_on(start: str | Column, end: str | Column, d: Column) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return (s <= d) & (d <= e)


def rows_valid_on(dim: DataFrame, d: dt.date, start: str, end: str) -> DataFrame:
    """Dimension rows valid on one date (a filter that reaches the scan)."""
    return dim.where(valid_on(start, end, F.lit(d)))


def expand_to_report_dates(
    dim: DataFrame, dates: Sequence[dt.date], start: str, end: str, out: str = "d"
) -> DataFrame:
    """One row per dimension row and report date on which it is valid.

    ``dates`` is a short list (one date per reported month); each row keeps
    only the dates inside its own range, so the output holds exactly the
    valid pairs and no cross product is formed.
    """
    arr = F.array(*[F.lit(x) for x in dates])
    lo, hi = min(dates), max(dates)
    trimmed = dim.where((F.col(start) <= F.lit(hi)) & (F.col(end) >= F.lit(lo)))
    return trimmed.withColumn(out, F.explode(F.filter(arr, lambda x: valid_on(start, end, x))))


def expand_to_days(dim: DataFrame, first: dt.date, last: dt.date, start: str, end: str, out: str) -> DataFrame:
    """One row per dimension row and day of [first, last] on which it is valid.

    Meant for short versions such as daily exchange rates; open-ended
    versions are clipped to the range, so the output is bounded by the
    number of versions times the days of the range. A version that ends before
    it starts has no days.
    """
    trimmed = dim.where((F.col(start) <= F.lit(last)) & (F.col(end) >= F.lit(first)) & (F.col(start) <= F.col(end)))
    days = F.sequence(F.greatest(F.col(start), F.lit(first)), F.least(F.col(end), F.lit(last)))
    return trimmed.withColumn(out, F.explode(days))


def changed_validity(old: DataFrame, new: DataFrame, values: Sequence[str], start: str, end: str) -> DataFrame:
    """Spans of days on which other rows are valid in ``new`` than in ``old``: ``values``, first_day, last_day.

    Where a version only got another end date, the span is the days between both
    ends, so closing an open version doesn't touch the days before.
    """
    changed = surplus_rows(old.select(*values, start, end), new.select(*values, start, end)).where(F.col(start) <= F.col(end))
    spans = changed.groupBy(*values, start).agg(
        F.min(end).alias("shorter"), F.max(end).alias("last_day"), F.count("*").alias("rows"), F.sum(F.sign("surplus")).alias("net")
    )
    moved_end = (F.col("rows") == 2) & (F.col("net") == 0)
    first_day = F.when(moved_end, F.date_add("shorter", 1)).otherwise(F.col(start))
    return spans.select(*values, first_day.alias("first_day"), "last_day")
