"""A small hand-worked ledger: three accounts, one unknown account, one chapter.

Report date 2018-01-15; versions run 2018-01-01 to 2050-12-31 unless stated.
Account 3 has a version opened in 2017, so its legs are left out of the daily
turnover (versions must start in the posting's month) but it is in the report.
The values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import SparkSession

from ledgerflow.sources import schemas
from ledgerflow.sources.tables import LedgerSources

OPEN = dt.date(2018, 1, 1)
END = dt.date(2050, 12, 31)
ALWAYS = (dt.date(1990, 1, 1), END)


def ledger_fixture(spark: SparkSession) -> LedgerSources:
    ts = dt.datetime(2018, 1, 11, 9, 0)
    postings = spark.createDataFrame(
        [
            (dt.date(2018, 1, 9), 1, 2, D("30"), D("15"), ts),
            (dt.date(2018, 1, 10), 2, 1, D("4"), D("8"), ts),
            (dt.date(2018, 1, 10), 3, 99, D("5"), None, ts),
        ],
        schemas.POSTING,
    )
    accounts = spark.createDataFrame(
        [
            (1, "10001810000000000001", "A", 1, OPEN, END),
            (2, "10002840000000000002", "P", 2, OPEN, END),
            (3, "10003810000000000003", "A", 1, dt.date(2017, 6, 1), END),
        ],
        schemas.ACCOUNT,
    )
    currencies = spark.createDataFrame([(1, "643", *ALWAYS), (2, "840", *ALWAYS)], schemas.CURRENCY)
    rates = spark.createDataFrame([(2, D("2"), *ALWAYS)], schemas.EXCHANGE_RATE)
    balances = spark.createDataFrame(
        [(dt.date(2017, 12, 31), 1, D("100")), (dt.date(2017, 12, 31), 2, D("10")), (dt.date(2017, 12, 31), 3, D("7"))],
        schemas.BALANCE,
    )
    ledger = spark.createDataFrame(
        [(10001, "А", *ALWAYS), (10002, "А", *ALWAYS), (10003, "А", *ALWAYS)], schemas.LEDGER_ACCOUNT
    )
    return LedgerSources(postings, balances, accounts, currencies, rates, ledger)


def dec(value) -> D | None:
    return None if value is None else D(value)
