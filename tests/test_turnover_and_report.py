"""Daily turnover and Form 101 on the hand-worked ledger, plus their laws and plans."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.trial_balance import trial_balance
from ledgerflow.operators.turnover import account_turnover, account_turnover_day, dropped_legs, posting_legs_converted
from ledgerflow.plans.closing import close_months
from ledgerflow.sources.marts import Warehouse
from ledgerflow.sources.tables import read_sources
from tests.fixtures import ledger_fixture

JAN = (dt.date(2018, 1, 1), dt.date(2018, 2, 1))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_turnover_rules(spark):
    src = ledger_fixture(spark)
    t = account_turnover(src.postings, src.accounts, src.rates, *JAN)
    got = _rows(t, "on_date", "account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")
    assert got == [
        (dt.date(2018, 1, 9), 1, D("30"), D("30"), None, None),
        (dt.date(2018, 1, 9), 2, None, None, D("15"), D("30")),
        # a rouble debit has no rate, so nullif(rate, 1) makes it NULL in roubles
        (dt.date(2018, 1, 10), 1, None, None, D("8"), None),
        (dt.date(2018, 1, 10), 2, D("4"), D("8"), None, None),
    ]
    assert t.schema["credit_amount_rub"].dataType.simpleString() == "decimal(23,8)"


def test_symmetric_and_all_valid_options(spark):
    src = ledger_fixture(spark)
    t = account_turnover(src.postings, src.accounts, src.rates, *JAN, symmetric_fx=True, all_valid_accounts=True)
    got = {(r.on_date, r.account_rk): (r.credit_amount_rub, r.debet_amount_rub) for r in t.collect()}
    assert got[(dt.date(2018, 1, 10), 1)] == (None, D("8"))
    assert got[(dt.date(2018, 1, 10), 3)] == (D("5"), None)


def test_dropped_legs_reasons(spark):
    src = ledger_fixture(spark)
    got = _rows(dropped_legs(src.postings, src.accounts), "oper_date", "side", "account_rk", "reason")
    assert got == [
        (dt.date(2018, 1, 10), "credit", 3, "not_opened_in_month"),
        (dt.date(2018, 1, 10), "debit", 99, "no_account"),
    ]


def test_converted_legs(spark):
    """Each kept leg with its rate; account 3 opened in an earlier month and account 99 is unknown."""
    src = ledger_fixture(spark)
    columns = ("account_rk", "credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")
    found = {tuple(r[c] for c in columns) for d in (9, 10) for r in posting_legs_converted(src.postings, src.accounts, src.rates, dt.date(2018, 1, d)).collect()}
    assert found == {(1, D(30), D(30), None, None), (2, None, None, D(15), D(30)), (2, D(4), D(8), None, None), (1, None, None, D(8), None)}


def test_report_fan_out_and_closing(spark):
    src = ledger_fixture(spark)
    t = account_turnover(src.postings, src.accounts, src.rates, *JAN)
    r = {row.ledger_account: row for row in trial_balance(src, t, dt.date(2018, 1, 15)).collect()}
    a, p, old = r["10001"], r["10002"], r["10003"]
    # two turnover rows, so the opening balance counts twice
    assert (a.balance_in_rub, a.balance_in_val, a.balance_in_total) == (D("200"), D("0"), D("200"))
    assert (a.turn_deb_rub, a.turn_deb_val, a.turn_deb_total) == (None, D("0"), D("0"))
    assert (a.turn_cre_rub, a.turn_cre_total) == (D("30"), D("30"))
    assert (a.balance_out_rub, a.balance_out_val, a.balance_out_total) == (D("170"), D("0"), D("170"))
    assert (p.balance_in_rub, p.balance_in_val, p.balance_in_total) == (D("0"), D("40"), D("40"))
    assert (p.turn_deb_val, p.turn_cre_val, p.balance_out_val, p.balance_out_total) == (D("30"), D("8"), D("18"), D("18"))
    assert (old.balance_in_total, old.turn_cre_rub, old.balance_out_total) == (D("7"), None, D("7"))
    assert old.chapter == "А" and old.r_balance_in_rub is None


def test_report_opening_once(spark):
    src = ledger_fixture(spark)
    t = account_turnover(src.postings, src.accounts, src.rates, *JAN)
    r = {row.ledger_account: row for row in trial_balance(src, t, dt.date(2018, 1, 15), opening_once=True).collect()}
    assert r["10001"].balance_in_total == D("100")
    assert r["10002"].balance_in_val == D("20")


def test_backfill_equals_union_of_days(spark, sf0001):
    src = read_sources(spark, sf0001)
    whole = account_turnover(src.postings, src.accounts, src.rates, *JAN)
    days = None
    for i in range(31):
        d = JAN[0] + dt.timedelta(days=i)
        one = account_turnover_day(src.postings, src.accounts, src.rates, d)
        days = one if days is None else days.unionByName(one)
    assert whole.exceptAll(days).count() == 0 and days.exceptAll(whole).count() == 0


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_dates_and_avoid_python_and_nested_loops(spark, sf0001):
    src = read_sources(spark, sf0001)
    t = account_turnover(src.postings, src.accounts, src.rates, *JAN)
    r = trial_balance(src, t, dt.date(2018, 1, 15))
    for df in (t, r):
        plan = _plan(df)
        assert "GreaterThanOrEqual(oper_date,2018-01-01)" in plan
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan


def test_months_share_one_plan(spark, sf0001):
    from ledgerflow.operators.trial_balance import trial_balance_on

    src = read_sources(spark, sf0001)
    months = [dt.date(2017, 10, 15)] + [dt.date(2017 + (m > 12), (m - 1) % 12 + 1, 15) for m in range(11, 19)]
    t = account_turnover(src.postings, src.accounts, src.rates, dt.date(2017, 10, 1), dt.date(2018, 7, 1))
    plan = _plan(trial_balance_on(src, t, months))
    for table in ("ft_posting_f", "ft_balance_f"):
        assert plan.count(f"{table}.parquet") == 1, table
    assert plan.count("md_account_d.parquet") == 2  # once for turnover versions, once for report versions


def test_a_rate_version_that_ends_before_it_starts_never_matches(spark, sf0001):
    src = read_sources(spark, sf0001)
    bad = src.rates.limit(1).withColumn("data_actual_date", F.lit(dt.date(2018, 1, 20))).withColumn("data_actual_end_date", F.lit(dt.date(2018, 1, 10)))
    plain = account_turnover(src.postings, src.accounts, src.rates, *JAN)
    odd = account_turnover(src.postings, src.accounts, src.rates.unionByName(bad), *JAN)
    assert plain.exceptAll(odd).count() == 0 and odd.exceptAll(plain).count() == 0


def test_one_stray_date_clears_and_fills_no_other_day(spark, scratch):
    """A posting dated 1900 adds one month to close, not a century."""
    src, wh = ledger_fixture(spark), Warehouse(spark, scratch)
    stray = src.postings.limit(1).withColumn("oper_date", F.lit(dt.date(1900, 5, 5)))
    odd = src.__class__(src.postings.unionByName(stray), src.balances, src.accounts, src.currencies, src.rates, src.ledger)
    months = close_months(odd, wh, f"{scratch}/out").select("from_date").sort("from_date").collect()
    assert [r.from_date for r in months] == [dt.date(1900, 5, 1), dt.date(2018, 1, 1)]
    assert wh.audit_log().where("message = 'insert'").count() == 31 + 31 + 2
