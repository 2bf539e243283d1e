"""Validity of date-versioned rows.

A version is in force on day ``x`` when ``start <= x <= end``, both bounds set;
a NULL bound never matches and overlapping versions each count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def valid_on_col(day: Column | dt.date, start: str, end: str) -> Column:
    """Column predicate: the row's ``[start, end]`` holds ``day``."""
    d = F.lit(day) if isinstance(day, dt.date) else day
    return F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= d) & (d <= F.col(end))


def valid_on(df: DataFrame, day: dt.date, start: str = "data_actual_date", end: str = "data_actual_end_date") -> DataFrame:
    """Rows in force on ``day``; repeats and overlapping versions are kept."""
    return df.where(valid_on_col(day, start, end))


def overlapping(df: DataFrame, first: dt.date, last: dt.date, start: str, end: str) -> DataFrame:
    """Rows whose validity intersects ``[first, last]``: a pruning filter before a range join.

    A version that ends before it starts is never in force.
    """
    return df.where((F.col(start) <= F.col(end)) & (F.col(start) <= F.lit(last)) & (F.col(end) >= F.lit(first)))


def opened_in_month_col(day: Column, start: str = "data_actual_date") -> Column:
    """The version starts within the calendar month of ``day``."""
    return (F.col(start) >= F.trunc(day, "month")) & (F.col(start) <= F.last_day(day))


def expand_daily(df: DataFrame, first: dt.date, last: dt.date, start: str, end: str, day: str = "day") -> DataFrame:
    """One row per version and day it is in force within ``[first, last]``.

    Used for dimensions of fixed size (rates, currencies, ledger accounts): the
    output is bounded by rows times days in the range, and turns a range join
    into an equi-join on ``(key, day)``.
    """
    clipped = overlapping(df, first, last, start, end)
    return clipped.withColumn(
        day,
        F.explode(
            F.sequence(
                F.greatest(F.col(start), F.lit(first)),
                F.least(F.col(end), F.lit(last)),
                F.expr("interval 1 day"),
            )
        ),
    )
