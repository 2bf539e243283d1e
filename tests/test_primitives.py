"""Building blocks against brute force: hot-key joins, two-phase top-k, schema checks, mart guards."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from ledgerflow.operators.analytics import top_k_per_group
from ledgerflow.operators.joins import skew_split_join
from ledgerflow.sources import schemas
from ledgerflow.sources.marts import Warehouse
from ledgerflow.sources.tables import readable_as


def _key(row) -> tuple:
    return tuple((v is None, v) for v in row)


def test_skew_split_join_equals_plain_join(spark):
    # made-up rows for the test: key 1 holds most rows, some keys are NULL, key 9 has no partner
    big = spark.createDataFrame(
        [(1, i) for i in range(3000)] + [(k, i) for k in (2, 3, 9) for i in range(5)] + [(None, i) for i in range(4)],
        "k bigint, v bigint",
    )
    small = spark.createDataFrame([(1, "one"), (2, "two"), (3, "three"), (None, "none")], "sk bigint, name string")
    split = skew_split_join(big, small, ["k"], ["sk"], "left", hot_share=0.1)
    plain = big.join(small, big.k.eqNullSafe(small.sk), "left")
    assert sorted(map(_key, split.collect())) == sorted(map(_key, plain.collect()))
    inner = skew_split_join(big, small, ["k"], ["sk"], "inner", hot_share=0.1, extra=F.col("v") < 3)
    expected = big.join(small, big.k.eqNullSafe(small.sk) & (F.col("v") < 3), "inner")
    assert sorted(map(_key, inner.collect())) == sorted(map(_key, expected.collect()))


def test_two_phase_top_k_equals_full_ranking(spark):
    rows = [(g, a, (a * 37) % 11) for g in ("x", "y") for a in range(200)] + [("z", 1, 5)]
    df = spark.createDataFrame(rows, "g string, a bigint, v bigint")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("a").asc()], "a", 10, "rank", buckets=7).collect()
    expected = []
    for g in ("x", "y", "z"):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, i + 1, r[1], r[2]) for i, r in enumerate(ranked)]
    assert sorted((r.g, r.rank, r.a, r.v) for r in got) == sorted(expected)


def test_readable_widenings():
    assert readable_as(IntegerType(), LongType())
    assert readable_as(DecimalType(20, 8), DecimalType(23, 8))
    assert not readable_as(DecimalType(23, 10), DecimalType(23, 8))
    assert not readable_as(DecimalType(38, 8), DecimalType(23, 8))
    assert not readable_as(StringType(), LongType())


def test_replace_rejects_rows_outside_the_periods(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.create_marts()
    row = (dt.date(2018, 1, 2), 1, D("1"), D("1"), None, None)
    df = spark.createDataFrame([row], schemas.TURNOVER)
    with pytest.raises(ValueError):
        wh.replace_days(df, [dt.date(2018, 1, 1)])
    assert wh.replace_days(df, [dt.date(2018, 1, 1), dt.date(2018, 1, 2)]) == {dt.date(2018, 1, 1): 0, dt.date(2018, 1, 2): 1}
    assert [tuple(r) for r in wh.turnover().collect()] == [row]


def test_only_days_without_new_rows_are_cleared(spark, scratch, monkeypatch):
    wh, days = Warehouse(spark, scratch), [dt.date(2018, 1, d) for d in (1, 2, 3)]
    row = lambda day, account: (day, account, *[D(1)] * 4)
    wh.replace_days(spark.createDataFrame([row(d, 1) for d in days], schemas.TURNOVER), days)
    cleared, clear = [], wh.clear_partitions
    monkeypatch.setattr(wh, "clear_partitions", lambda *args: (cleared.extend(args[-1]), clear(*args)))
    counts = wh.replace_days(spark.createDataFrame([row(d, 2) for d in days[:2]], schemas.TURNOVER), days)
    assert counts == {days[0]: 1, days[1]: 1, days[2]: 0} and cleared == days[2:]
    assert sorted((r.on_date, r.account_rk) for r in wh.turnover().collect()) == [(d, 2) for d in days[:2]]
