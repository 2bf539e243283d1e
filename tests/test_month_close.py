"""The month close on the hand-worked ledger."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from ledgerflow.plans.closing import close_months
from ledgerflow.sources.marts import Warehouse
from tests.fixtures import ledger_fixture

JAN = dt.date(2018, 1, 1)


def test_no_postings_close_no_month(spark, tmp_path):
    src = ledger_fixture(spark)
    empty = replace(src, postings=src.postings.limit(0))
    assert close_months(empty, Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "out")).count() == 0
