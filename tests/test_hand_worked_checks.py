"""Account, balance and report checks on the small made-up ledger, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

from ledgerflow.operators.accounts import account_number_check, account_version_overlaps, unmapped_accounts
from ledgerflow.operators.analytics import balance_rollforward_check, daily_balance_rollforward, dormant_accounts, fx_revaluation
from ledgerflow.operators.trial_balance import report_month_continuity
from ledgerflow.sources import schemas
from tests.fixtures import ALWAYS, END, OPEN, ledger_fixture

DAY = dt.date(2018, 1, 15)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _with_accounts(spark, *rows):
    src = ledger_fixture(spark)
    return replace(src, accounts=src.accounts.unionByName(spark.createDataFrame([(*r, OPEN, END) for r in rows], schemas.ACCOUNT)))


def test_month_end_balance_is_compared_with_opening_and_postings(spark):
    src = ledger_fixture(spark)
    closing = spark.createDataFrame([(dt.date(2018, 1, 31), 1, D(80)), (dt.date(2018, 1, 31), 2, D(5))], schemas.BALANCE)
    got = balance_rollforward_check(replace(src, balances=src.balances.unionByName(closing)), DAY)
    names = ["account_rk", "opening", "credit_total", "debit_total", "expected", "closing", "difference"]
    assert _rows(got.select(*names)) == [(1, D(100), D(30), D(8), D(78), D(80), D(2)), (2, D(10), D(4), D(15), D(-1), D(5), D(6))]


def test_balances_roll_forward_over_every_day(spark):
    got = {(r.account_rk, r.day.day): r.balance for r in daily_balance_rollforward(ledger_fixture(spark), DAY).collect()}
    assert len(got) == 3 * 31
    assert [got[1, d] for d in (1, 8, 9, 10, 31)] == [D(100), D(100), D(70), D(78), D(78)]
    assert [got[2, d] for d in (8, 9, 10)] == [D(10), D(-5), D(-1)]
    assert [got[3, d] for d in (9, 10)] == [D(7), D(2)]


def test_foreign_openings_are_revalued_by_the_change_of_the_rate(spark):
    src = ledger_fixture(spark)
    rates = [(2, D(2), ALWAYS[0], DAY), (2, D("2.5"), dt.date(2018, 1, 16), END)]
    moved = replace(src, rates=spark.createDataFrame(rates, schemas.EXCHANGE_RATE))
    assert _rows(fx_revaluation(moved, DAY)) == [(2, "840", D(10), D(2), D("2.5"), D(5))]


def test_account_numbers_must_fit_their_currency(spark):
    wrong = (4, "10001840000000000004", "A", 1)
    src = _with_accounts(spark, wrong, wrong, (5, "1000181000000000005", "A", 1), (6, "10001810000000000006", "A", 9))
    got = account_number_check(src.accounts, src.currencies).select("account_rk", "reason")
    assert _rows(got) == [(4, "currency_mismatch"), (4, "currency_mismatch"), (5, "bad_format"), (6, "unknown_currency")]


def test_days_with_several_account_versions_are_counted_once(spark):
    day = lambda n: dt.date(2018, 1, n)
    spans = [(1, day(1), day(10)), (1, day(8), day(12)), (1, day(9), day(9)), (1, day(20), None), (2, day(1), day(5)), (2, day(6), day(9))]
    versions = spark.createDataFrame([(rk, "n", "A", 1, a, b) for rk, a, b in spans], schemas.ACCOUNT)
    assert _rows(account_version_overlaps(versions)) == [(1, 3, 3, day(8))]


def test_accounts_that_the_report_cannot_place_are_named(spark):
    src = _with_accounts(spark, (4, "99999810000000000004", "A", 9), (5, "10001810000000000005", "A", 9), (6, "10001810000000000006", "A", 1))
    assert _rows(unmapped_accounts(src, DAY).select("account_rk", "reason")) == [(4, "no_ledger"), (5, "no_currency")]


def test_accounts_without_a_leg_in_the_month_are_dormant(spark):
    src = _with_accounts(spark, (4, "10001810000000000004", "A", 1))
    assert _rows(dormant_accounts(src.postings, src.accounts, DAY)) == [(4,)]
    assert len(_rows(dormant_accounts(src.postings, src.accounts, dt.date(2018, 3, 1)))) == 4


def test_closing_totals_meet_the_next_opening_totals(spark):
    line = "chapter string, ledger_account string, characteristic string"
    earlier = spark.createDataFrame([("А", "10001", "A", D(5)), ("А", "10003", "A", D(4))], f"{line}, balance_out_total decimal(23,8)")
    later = spark.createDataFrame([("А", "10001", "A", D(7)), (None, "10002", "P", D(1))], f"{line}, balance_in_total decimal(23,8)")
    assert _rows(report_month_continuity(earlier, later)) == sorted([
        ("А", "10001", "A", D("5.00000000"), D("7.00000000"), D("2.00000000")), ("А", "10003", "A", D("4.00000000"), None, D("-4.00000000")),
        (None, "10002", "P", None, D("1.00000000"), D("1.00000000"))], key=str)
