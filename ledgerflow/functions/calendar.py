"""Dates: parameters, month bounds and day sequences.

Dates are passed to plans as literals so that Catalyst folds the month bounds
and pushes the comparisons into the Parquet scans.  Month arithmetic uses
``trunc`` and ``last_day``; ``date_trunc`` would return a timestamp.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}")


def parse_date(value: str | dt.date) -> dt.date:
    """A date given as ``YYYY-MM-DD`` text (or already a date); other text is rejected."""
    if isinstance(value, dt.datetime):
        raise TypeError("expected a date, not a timestamp")
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not _ISO_DATE.fullmatch(value):
        raise ValueError(f"date must be written YYYY-MM-DD, got {value!r}")
    return dt.date.fromisoformat(value)


def month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def month_end(d: dt.date) -> dt.date:
    following = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return following - dt.timedelta(days=1)


def previous_month_end(d: dt.date) -> dt.date:
    return month_start(d) - dt.timedelta(days=1)


def next_month_start(d: dt.date) -> dt.date:
    return month_end(d) + dt.timedelta(days=1)


def months_between(first: dt.date, last: dt.date) -> list[dt.date]:
    """First days of every calendar month from ``first``'s to ``last``'s, inclusive."""
    out, cur = [], month_start(first)
    while cur <= month_start(last):
        out.append(cur)
        cur = next_month_start(cur)
    return out


def date_text(c: Column) -> Column:
    """A date written ``yyyy-MM-dd``."""
    return F.date_format(c, "yyyy-MM-dd")
