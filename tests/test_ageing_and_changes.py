"""Ages of balances against a plain first-in-first-out ledger, and report changes against the reports themselves."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerflow.operators.ageing import balance_ageing
from ledgerflow.operators.report_changes import report_line_changes
from ledgerflow.operators.trial_balance import trial_balance_on
from ledgerflow.operators.turnover import account_turnover
from ledgerflow.sources import schemas
from tests.fixtures import ledger_fixture

LOADED = dt.datetime(2018, 7, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _latest_increases(balance, increases, end):
    """Ages of a balance made of the latest increases, taken one by one from the newest."""
    parts = [D(0)] * 4
    for day, amount in sorted(increases, reverse=True):
        if day <= end and amount > 0:
            taken, age = min(amount, balance), (end - day).days
            parts[(age > 30) + (age > 90) + (age > 180)] += taken
            balance -= taken
    parts[3] += balance
    return parts


def test_ages_come_from_running_totals(spark):
    """No day is repeated for each month end that it counts for, which would be summed in memory."""
    plan = balance_ageing(ledger_fixture(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" in plan and "sequence(" not in plan


def test_ages_equal_a_plain_first_in_first_out_ledger(spark):
    rng, src = random.Random(5), ledger_fixture(spark)
    day = lambda: dt.date(2018, 1, 1) + dt.timedelta(days=rng.randrange(330))
    amount = lambda: rng.choice([None, D(-3), D(0), D(rng.randrange(1, 900)) / 8])
    postings = [(day(), rng.choice([1, 2, None]), rng.choice([1, 2]), amount(), amount(), LOADED) for _ in range(120)]
    postings += postings[:9] + [(None, 1, 2, D(5), D(5), LOADED)]
    ends = [dt.date(2018, m, 1) - dt.timedelta(days=1) for m in range(2, 13)]
    balances = [(e, rk, D(rng.randrange(1, 6000)) / 4) for e in ends for rk in (1, 2)]
    got = balance_ageing(replace(
        src, postings=spark.createDataFrame(postings, schemas.POSTING), balances=spark.createDataFrame(balances, schemas.BALANCE)))
    increases = defaultdict(list)
    for on, credit, debit, cre, deb, _ in postings:
        if on and deb is not None:
            increases[debit, "A"].append((on, deb))
        if on and cre is not None:
            increases[credit, "P"].append((on, cre))
    assert _rows(got) == sorted((rk, e, b, *_latest_increases(b, increases[rk, "A" if rk == 1 else "P"], e)) for e, rk, b in balances)


def test_only_sure_positive_month_ends_are_aged(spark):
    src, end = ledger_fixture(spark), dt.date(2018, 1, 31)
    balances = [(end, 1, D(9)), (end, 1, D(9)), (end, 1, None), (end, 2, D(1)), (end, 2, D(2)), (end, 3, D(0)), (end, 99, D(4)), (dt.date(2018, 1, 30), 3, D(5))]
    aged = balance_ageing(replace(src, balances=spark.createDataFrame(balances, schemas.BALANCE)))
    assert _rows(aged) == [(1, end, D(9), D(8), D(0), D(0), D(1))]
    both = src.accounts.unionByName(src.accounts.where("account_rk = 1").withColumn("char_type", F.lit("P")))
    assert balance_ageing(replace(src, accounts=both, balances=spark.createDataFrame(balances, schemas.BALANCE))).count() == 0


def _two_months(spark):
    src = ledger_fixture(spark)
    number = F.when(F.col("account_rk") == 3, F.lit("10001810000000000003")).otherwise(F.col("account_number"))
    february = spark.createDataFrame([(dt.date(2018, 2, 3), 3, 1, D(2), D(6), LOADED), (dt.date(2018, 5, 3), 3, 1, D(2), D(6), LOADED)], schemas.POSTING)
    snapshots = spark.createDataFrame([(dt.date(2018, 1, 31), 1, D(70)), (dt.date(2018, 1, 31), 2, D(5))], schemas.BALANCE)
    return replace(src, accounts=src.accounts.withColumn("account_number", number),
                   postings=src.postings.unionByName(february), balances=src.balances.unionByName(snapshots))


def test_changes_add_up_to_the_change_of_the_report(spark):
    src = _two_months(spark)
    jan, feb = dt.date(2018, 1, 15), dt.date(2018, 2, 15)
    changes = report_line_changes(src)
    turnover = account_turnover(src.postings, src.accounts, src.rates, dt.date(2018, 1, 1), dt.date(2018, 3, 1))
    totals = defaultdict(D)
    for r in trial_balance_on(src, turnover, [jan, feb]).collect():
        totals[r.ledger_account] += r.balance_out_total if r.from_date.month == 2 else -r.balance_out_total
    summed = defaultdict(D)
    for r in changes.collect():
        assert r.from_date == dt.date(2018, 2, 1) and r.change == r.current_part - r.previous_part != 0
        summed[r.ledger_account] += r.change
    assert dict(summed) == {k: v for k, v in totals.items() if v}
    # account 1 in January: 100 for each of two days of turnover, less the credit of 30; its debit has no rate, so no roubles
    assert _rows(changes.where("ledger_account = '10001'").select("change_rank", "account_rk", "previous_part", "current_part")) == [
        (1, 1, D(170), D(70)), (2, 3, D(7), D(0))]


def test_without_neighbouring_months_nothing_is_compared(spark):
    src = ledger_fixture(spark)
    assert report_line_changes(src).count() == 0
    assert report_line_changes(replace(src, postings=src.postings.limit(0))).columns[-1] == "change_rank"
