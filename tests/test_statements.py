"""Statements, rebuilt balances, ledger correspondence, merged versions and mart drift on the hand-worked ledger."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow.operators.accounts import merge_account_versions
from ledgerflow.operators.analytics import posting_amount_quantiles
from ledgerflow.operators.statements import account_statements, ledger_correspondence, rebuild_missing_balances
from ledgerflow.operators.turnover import account_turnover, turnover_drift
from ledgerflow.sources import schemas
from tests.fixtures import ledger_fixture

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_statement_lines_carry_the_running_balance(spark):
    got = _rows(account_statements(ledger_fixture(spark)).select("account_rk", "line_no", "side", "counterparty_rk", "amount", "balance"))
    assert got == [
        (1, 1, "credit", 2, D(30), D(70)), (1, 2, "debit", 2, D(8), D(78)),
        (2, 1, "debit", 1, D(15), D(-5)), (2, 2, "credit", 1, D(4), D(-1)),
        (3, 1, "credit", 99, D(5), D(2)),
    ]


def test_balances_keep_all_eight_places(spark):
    src = ledger_fixture(spark)
    tiny = replace(src, postings=src.postings.withColumn("credit_amount", F.lit(D("0.00000001")).cast("decimal(23,8)")))
    assert _rows(account_statements(tiny).where("account_rk = 1").select("balance")) == [(D("99.99999999"),), (D("107.99999999"),)]
    later = spark.createDataFrame([(dt.date(2018, 2, 1), 3, None)], schemas.BALANCE)
    rebuilt = rebuild_missing_balances(replace(tiny, balances=src.balances.unionByName(later)))
    assert _rows(rebuilt.select("account_rk", "balance_out")) == [(1, D("107.99999999")), (2, D("-4.99999999")), (3, D("6.99999999"))]


def test_repeated_postings_are_lines_of_their_own_and_unsure_openings_have_no_statement(spark):
    src = ledger_fixture(spark)
    twice = replace(src, postings=src.postings.unionByName(src.postings), balances=src.balances.unionByName(src.balances.where("account_rk = 2")))
    got = _rows(account_statements(twice).select("account_rk", "line_no", "balance"))
    assert got == [(1, 1, D(70)), (1, 2, D(40)), (1, 3, D(48)), (1, 4, D(56)), (3, 1, D(2)), (3, 2, D(-3))]


def test_missing_month_ends_are_rebuilt_from_the_last_sure_snapshot(spark):
    src = ledger_fixture(spark)
    more = spark.createDataFrame([
        (dt.date(2018, 1, 9), 1, D(50)),  # includes the 30 of that day
        (dt.date(2018, 1, 10), 2, D(1)), (dt.date(2018, 1, 10), 2, D(2)),  # conflicting, passed over
        (dt.date(2018, 1, 31), 3, None), (dt.date(2018, 2, 15), 3, D(9)),
    ], schemas.BALANCE)
    end, old = dt.date(2018, 1, 31), dt.date(2017, 12, 31)
    assert _rows(rebuild_missing_balances(replace(src, balances=src.balances.unionByName(more)))) == [
        (1, end, dt.date(2018, 1, 9), D(58)), (2, end, old, D(-1)), (3, end, old, D(2))]


def test_the_timeline_is_sorted_and_not_merged_in_memory(spark):
    plan = rebuild_missing_balances(ledger_fixture(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert plan[: plan.index("Union")].count("Aggregate") == 1  # that of the account types


def test_ledger_correspondence_converts_at_the_credited_currency(spark):
    src = ledger_fixture(spark)
    assert _rows(ledger_correspondence(src)) == [(JAN, "10001", "10002", 1, D(8)), (JAN, "10002", "10001", 1, D(30))]
    doubled = replace(src, accounts=src.accounts.unionByName(src.accounts.where("account_rk = 1")))
    assert _rows(ledger_correspondence(doubled)) == [(JAN, "10001", "10002", 2, D(16)), (JAN, "10002", "10001", 2, D(60))]


def test_versions_merge_over_touching_days_only(spark):
    day = lambda n: dt.date(2018, 1, n)
    rows = [(1, "n", "A", None, day(1), day(9)), (1, "n", "A", None, day(2), day(3)), (1, "n", "A", None, day(10), day(12)),
            (1, "n", "A", None, day(14), day(15)), (1, "n ", "A", None, day(13), day(13)), (1, "n", "A", None, day(13), None), (1, "n", "A", None, day(14), day(13))]
    merged = merge_account_versions(spark.createDataFrame(rows, schemas.ACCOUNT))
    assert _rows(merged.select("account_number", "data_actual_date", "data_actual_end_date", "versions")) == [
        ("n", day(1), day(12), 3), ("n", day(14), day(15), 1), ("n ", day(13), day(13), 1)]


def test_drift_names_missing_stale_and_changed_rows(spark):
    src = ledger_fixture(spark)
    fresh = account_turnover(src.postings, src.accounts, src.rates, JAN, FEB)
    assert turnover_drift(fresh, fresh).count() == 0
    late = F.col("oper_date") == dt.date(2018, 1, 10)
    before = account_turnover(src.postings.where(~late), src.accounts, src.rates, JAN, FEB)
    names = lambda a, b: _rows(turnover_drift(a, b).select("account_rk", "drift"))
    assert names(before, fresh) == [(1, "missing"), (2, "missing")]
    assert names(fresh, before) == [(1, "stale"), (2, "stale")]
    assert names(before, before.withColumn("debet_amount", F.lit(D(1)).cast("decimal(23,8)"))) == [(1, "changed"), (2, "changed")]


def test_quantiles_are_stored_amounts_to_the_last_digit(spark):
    amount = D("1234567890.12345678")
    src = ledger_fixture(spark)
    found = posting_amount_quantiles(src.postings.withColumn("credit_amount", F.lit(amount).cast("decimal(23,8)")))
    assert {tuple(r)[2:] for r in found.collect()} == {(amount,) * 3}
