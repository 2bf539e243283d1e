"""Stream jobs: replays change nothing, a restart resumes, and the result equals the batch job."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerflow.operators.extremes import extremes_all_dates
from ledgerflow.operators.quality import late_postings
from ledgerflow.operators.trial_balance import trial_balance, trial_balance_lines
from ledgerflow.operators.turnover import account_turnover
from ledgerflow.sources import schemas
from ledgerflow.sources.marts import Warehouse
from ledgerflow.sources.tables import read_sources
from ledgerflow.streaming import postings as stream


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_turnover_batch_replay_changes_nothing(spark, sf0001, scratch):
    src = read_sources(spark, sf0001)
    wh = Warehouse(spark, scratch)
    wh.create_marts()
    handle = stream.turnover_batch_handler(src, wh, stream.LegSumStore(wh))
    batch = src.postings.where(F.col("oper_date") < F.lit(dt.date(2017, 11, 1)))
    handle(batch, 0)
    first = wh.turnover().collect()
    log = wh.audit_log().select("record_id", "message").sort("record_id").collect()
    handle(batch, 0)
    assert log and wh.audit_log().select("record_id", "message").sort("record_id").collect() == log
    assert sorted(map(tuple, wh.turnover().collect())) == sorted(map(tuple, first))
    expected = account_turnover(batch, src.accounts, src.rates, dt.date(2017, 10, 1), dt.date(2017, 11, 1))
    assert _same(wh.turnover(), expected)


def test_the_sums_of_a_batch_are_not_kept_in_memory(spark, sf0001, scratch, monkeypatch):
    postings = read_sources(spark, sf0001).postings
    monkeypatch.setattr(type(postings), "persist", lambda *_: (_ for _ in ()).throw(AssertionError("kept in memory")))
    days = stream.LegSumStore(Warehouse(spark, scratch)).land(postings, 0)
    assert len(days) == postings.where("oper_date is not null").select("oper_date").distinct().count()


def test_only_touched_lines_are_computed(spark, sf0001):
    src, d = read_sources(spark, sf0001), dt.date(2018, 1, 15)
    t = account_turnover(src.postings, src.accounts, src.rates, dt.date(2018, 1, 1), dt.date(2018, 2, 1))
    whole = trial_balance(src, t, d)
    some = sorted({r.ledger_account for r in whole.collect()})[:3]
    lines = trial_balance_lines(src, t, d, some)
    assert _same(lines, whole.where(F.col("ledger_account").isin(some)))
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("LeftSemi") == 2 and f"substring(account_number" in plan and f"IN ({','.join(some)})" in plan


def test_streams_resume_and_equal_batch(spark, sf0001, scratch):
    src = read_sources(spark, sf0001)
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    landing = os.path.join(scratch, "landing")
    loaded = F.to_date("loaded_at")
    first_half = src.postings.where(loaded < F.lit(dt.date(2018, 1, 1)))
    first_half.write.parquet(os.path.join(landing, "a"))

    def run_all():
        for start in (
            lambda s: stream.start_extremes_stream(s, wh, os.path.join(scratch, "ck-ext"), available_now=True),
            lambda s: stream.start_late_alerts(s, wh, os.path.join(scratch, "ck-late"), available_now=True),
        ):
            start(stream.read_posting_stream(spark, os.path.join(landing, "*"), files_per_batch=1)).awaitTermination()

    run_all()
    partial = wh.read(stream.extremes_path(wh), schemas.EXTREMES)
    assert _same(partial, extremes_all_dates(first_half))
    src.postings.where(loaded >= F.lit(dt.date(2018, 1, 1))).write.parquet(os.path.join(landing, "b"))
    run_all()
    assert _same(wh.read(stream.extremes_path(wh), schemas.EXTREMES), extremes_all_dates(src.postings))
    alerts = stream.read_sink(spark, stream.late_alerts_path(wh), schemas.LATE_POSTING)
    assert _same(alerts, late_postings(src.postings))


def test_dedup_keeps_the_earliest_arrival_whatever_the_batches(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    landing = os.path.join(scratch, "landing")
    # one made-up posting, whose later copy arrives first, and one with NULLs
    for name, hour in (("a", 9), ("b", 3)):
        rows = [(dt.date(2018, 1, 5), 1, 2, None, None, dt.datetime(2018, 1, 6, hour)),
                (None, None, 2, None, None, dt.datetime(2018, 1, 7, hour))]
        spark.createDataFrame(rows, "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), "
                              "debet_amount decimal(23,8), loaded_at timestamp_ntz").select(*schemas.POSTING.names).write.parquet(os.path.join(landing, name))
        postings = stream.read_posting_stream(spark, os.path.join(landing, "*"))
        stream.start_posting_dedup(postings, wh, os.path.join(scratch, "ck"), available_now=True).awaitTermination()
    found = {(r.oper_date, r.loaded_at) for r in stream.deduplicated_postings(wh).collect()}
    assert found == {(dt.date(2018, 1, 5), dt.datetime(2018, 1, 6, 3)), (None, dt.datetime(2018, 1, 7, 3))}


def test_known_postings_are_not_written_again(spark, scratch):
    wh, landing, ck = Warehouse(spark, os.path.join(scratch, "wh")), os.path.join(scratch, "landing"), os.path.join(scratch, "ck")
    # made-up postings: the second batch repeats both of the first and brings a new one
    known = [(dt.date(2018, 1, 5), 1), (None, 1)]
    for hour, keys in ((1, known), (2, [*known, (dt.date(2018, 1, 5), 3)])):
        rows = [(day, account, 2, None, None, dt.datetime(2018, 1, 6, hour)) for day, account in keys]
        spark.createDataFrame(rows, "oper_date date, credit_account_rk long, debet_account_rk long, credit_amount decimal(23,8), "
                              "debet_amount decimal(23,8), loaded_at timestamp_ntz").write.parquet(os.path.join(landing, str(hour)))
        stream.start_posting_dedup(stream.read_posting_stream(spark, os.path.join(landing, "*")), wh, ck, available_now=True).awaitTermination()
    written = wh.read(stream.dedup_path(wh), stream.SEEN_POSTING)
    assert sorted((r.batch_id, r.credit_account_rk) for r in written.collect()) == [(0, 1), (0, 1), (1, 3)]
    assert not os.path.exists(os.path.join(ck, "state"))  # executors hold no posting in memory between batches
