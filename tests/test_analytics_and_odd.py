"""Approximate queries against brute force, rate history rules, and every query on odd data."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal as D

import pytest

from ledgerflow.operators import analytics, quality, rates
from ledgerflow.plans import standard
from ledgerflow.sources import schemas
from ledgerflow.sources.tables import read_sources
from tests.conftest import data_root


def test_quantiles_are_day_values_within_rank_error(spark, sf001):
    src = read_sources(spark, sf001)
    got = {r.oper_date: r for r in analytics.posting_amount_quantiles(src.postings).collect()}
    amounts = {}
    for r in src.postings.where("oper_date is not null and credit_amount is not null").select(
        "oper_date", "credit_amount"
    ).collect():
        amounts.setdefault(r.oper_date, []).append(r.credit_amount)
    assert set(got) == set(amounts)
    for day, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[day]
        assert row.amounts == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, f"{v} is not an amount of {day}"
            assert min(abs(rk - q * n) for rk in ranks) <= max(1.0, 0.01 * n) + 1


def test_active_accounts_within_five_percent(spark, sf001):
    src = read_sources(spark, sf001)
    got = {r.oper_date: r for r in analytics.approx_active_accounts(src.postings).collect()}
    exact, counts = {}, {}
    for r in src.postings.where("oper_date is not null").collect():
        exact.setdefault(r.oper_date, set()).update(a for a in (r.credit_account_rk, r.debet_account_rk) if a is not None)
        counts[r.oper_date] = counts.get(r.oper_date, 0) + 1
    for day, accounts in exact.items():
        assert got[day].postings == counts[day]
        assert abs(got[day].active_accounts - len(accounts)) <= max(1, math.ceil(0.05 * len(accounts)))


def test_trend_fit_matches_least_squares(spark):
    daily = spark.createDataFrame(
        [(dt.date(2018, 1, 1), "10001", "A", D("1"), None), (dt.date(2018, 1, 3), "10001", "A", D("2"), D("3"))],
        "on_date date, ledger_account string, chapter string, credit_amount_rub decimal(23,8), debet_amount_rub decimal(23,8)",
    )
    fit = analytics.turnover_trend_fit(daily, dt.date(2018, 1, 1), dt.date(2018, 1, 5)).collect()[0]
    xs, ys = [0, 1, 2, 3], [1.0, 0.0, 5.0, 0.0]
    mx, my = sum(xs) / 4, sum(ys) / 4
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert math.isclose(fit.slope, slope) and math.isclose(fit.intercept, my - slope * mx) and fit.days == 4


def test_rate_history_rules(spark):
    # made-up rate versions: a gap on the 3rd and 4th, two versions on the 6th
    rows = [
        (1, D("10"), dt.date(2018, 1, 1), dt.date(2018, 1, 2)),
        (1, D("12"), dt.date(2018, 1, 5), dt.date(2018, 1, 6)),
        (1, D("13"), dt.date(2018, 1, 6), dt.date(2018, 1, 6)),
        (1, D("99"), dt.date(2018, 1, 3), None),
    ]
    r = spark.createDataFrame(rows, schemas.EXCHANGE_RATE)
    first, last = dt.date(2018, 1, 1), dt.date(2018, 1, 7)
    daily = {x.day.day: (x.rate, x.carried) for x in rates.rate_as_of_daily(r, first, last).collect()}
    assert daily[2] == (D("10"), False) and daily[3] == (D("10"), True) and daily[6] == (D("13"), False)
    assert daily[7] == (D("13"), True)
    gaps = sorted((g.gap_start.day, g.gap_end.day, g.gap_days) for g in rates.rate_coverage_gaps(r, first, last).collect())
    assert gaps == [(3, 4, 2), (7, 7, 1)]
    over = [(o.day.day, o.versions) for o in rates.rate_overlaps(r, first, last).collect()]
    assert over == [(6, 2)]


def test_quarantine_rule_order(spark):
    # made-up postings for the test, one per rule and one valid
    t = dt.datetime(2018, 1, 2)
    rows = [
        (None, None, 2, None, None, t),
        (dt.date(2018, 1, 1), None, 2, D("1"), D("1"), t),
        (dt.date(2018, 1, 1), 1, 2, None, None, t),
        (dt.date(2018, 1, 1), 1, 1, D("-1"), D("1"), t),
        (dt.date(2018, 1, 1), 1, 1, D("1"), D("1"), t),
        (dt.date(2018, 1, 1), 1, 2, D("1"), None, t),
    ]
    bad, good = quality.split_quarantine(spark.createDataFrame(rows, schemas.POSTING))
    assert [r.reason for r in bad.collect()] == ["no_date", "no_account", "no_amount", "negative_amount", "same_account"]
    assert good.count() == 1


def test_hot_accounts_share(spark):
    # made-up postings for the test: account 1 is the credit side of every posting
    t = dt.datetime(2018, 1, 2)
    rows = [(dt.date(2018, 1, 1), 1, a, D("1"), D("1"), t) for a in range(2, 202)]
    hot = analytics.hot_accounts(spark.createDataFrame(rows, schemas.POSTING)).collect()
    assert [(h.account_rk, h.legs) for h in hot] == [(1, 200)] and math.isclose(hot[0].share, 0.5)


QUERY_NAMES = sorted(
    n for n in dir(standard)
    if not n.startswith("_") and callable(getattr(standard, n)) and getattr(getattr(standard, n), "__module__", "") == standard.__name__
    and n not in {"run_warehouse"}
)


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_every_query_runs_on_odd_tables(spark, name):
    odd = os.path.join(data_root(), "odd")
    df = getattr(standard, name)(spark, odd)
    df.collect()
    assert len(df.columns) == len(set(df.columns))


def test_anomaly_scores_match_brute_force(spark):
    # made-up postings for the test: account 1 posts mostly small amounts to account 2
    t = dt.datetime(2018, 1, 2)
    rows = [(dt.date(2018, 1, 1), 1, 2, D(str(a)), D(str(a)), t) for a in (10, 12, 11, 9, 10)]
    rows.append((dt.date(2018, 1, 1), 1, 3, D("5000"), D("5000"), t))
    postings = spark.createDataFrame(rows, schemas.POSTING)
    accounts = spark.createDataFrame(
        [(1, "1", "A", 1, dt.date(2017, 1, 1), dt.date(2050, 12, 31)), (2, "2", "P", 1, dt.date(2017, 1, 1), dt.date(2050, 12, 31))],
        schemas.ACCOUNT,
    )
    got = {float(r.credit_amount): r for r in analytics.posting_anomaly_scores(postings, accounts).collect()}
    logs = [math.log1p(float(r[3])) for r in rows]
    mean = sum(logs) / len(logs)
    sd = math.sqrt(sum((x - mean) ** 2 for x in logs) / len(logs))
    big = got[5000.0]
    assert math.isclose(big.amount_z, (math.log1p(5000) - mean) / sd)
    assert math.isclose(big.pair_share, 1 / 6) and big.unknown_accounts == 1
    assert math.isclose(big.score, abs(big.amount_z) - math.log(1 / 6) + 3)
    assert max(got.values(), key=lambda r: r.score) is big
    plan = analytics.posting_anomaly_scores(postings, accounts)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") <= 6  # three for the pairs, and one of the postings with them, split by hot pairs
