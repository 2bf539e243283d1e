"""Exact money arithmetic.

``decimal(23,8) * decimal(14,8)`` is an exact ``decimal(38,16)``.  Literals
meeting a rate are cast to the rate type first: an integer 1 in
``coalesce(rate, 1)`` would widen the type and cut the product to 12 places.
Sums are rounded once, half away from zero, when they are stored as
``decimal(23,8)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import MONEY, RATE

ROUBLE_CODES = ("643", "810")  # currency codes of the rouble, old and new
PRODUCT = "decimal(38,16)"
COUNT = "decimal(10,0)"


def _one() -> Column:
    return F.lit(1).cast(RATE)


def money(c: Column) -> Column:
    """Round to the stored money type, half away from zero."""
    return c.cast(MONEY)


def rate_or_one(rate: Column) -> Column:
    """``coalesce(rate, 1)``: credits and balances without a rate stay in their amount."""
    return F.coalesce(rate, _one())


def rate_unless_one(rate: Column) -> Column:
    """``nullif(rate, 1)``: the debit rule, giving NULL without a rate or at a rate of exactly 1."""
    return F.when(rate != _one(), rate)


def times_rate(amount: Column, rate: Column) -> Column:
    """Exact product of a ``decimal(23,8)`` amount and a ``decimal(14,8)`` rate."""
    return (amount.cast(MONEY) * rate.cast(RATE)).cast(PRODUCT)


def times_count(amount: Column, count: Column) -> Column:
    """An amount repeated ``count`` times, kept at 8 places."""
    return money(amount.cast(MONEY) * count.cast(COUNT))


def is_rouble(code: Column) -> Column:
    """True for rouble codes, False for other codes, NULL for a NULL code."""
    return code.isin(*ROUBLE_CODES)


def currency_class(code: Column) -> Column:
    """``'rub'``, ``'val'`` or NULL for a NULL code; codes compare exactly, spaces included."""
    return F.when(is_rouble(code), F.lit("rub")).when(code.isNotNull(), F.lit("val"))
