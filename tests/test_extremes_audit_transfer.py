"""Extremes, audit chunks and ids, CSV transfers and upload parsing."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import parse_date
from ledgerflow.operators import audit, extremes
from ledgerflow.operators.sequence import number_rows
from ledgerflow.sources import schemas
from ledgerflow.sources.tables import SourceSchemaError, read_table
from tests.fixtures import ledger_fixture


def test_extremes_one_row_even_without_postings(spark):
    src = ledger_fixture(spark)
    row = extremes.posting_extremes(src.postings, dt.date(2018, 1, 10)).collect()
    assert [tuple(r) for r in row] == [(dt.date(2018, 1, 10), D("4"), D("5"), D("0"), D("8"))]
    empty = extremes.posting_extremes(src.postings, dt.date(2018, 1, 11)).collect()
    assert [tuple(r) for r in empty] == [(dt.date(2018, 1, 11), None, None, None, None)]


def test_sql_table_function_matches_operator(spark):
    src = ledger_fixture(spark)
    extremes.register_min_max_info(spark, src.postings, "fixture_postings")
    for d in (dt.date(2018, 1, 9), dt.date(2018, 1, 11)):
        assert extremes.min_max_info(spark, d).collect() == extremes.posting_extremes(src.postings, d).collect()


def test_date_text_is_validated():
    assert parse_date("2018-01-16") == dt.date(2018, 1, 16)
    for bad in ("2018-1-16", "2018-01-16'; drop table x; --", "16.01.2018"):
        with pytest.raises(ValueError):
            parse_date(bad)


def test_chunk_boundaries_and_rejoin(spark):
    # made-up requests for the test: lengths 0, NULL, blank, 4000, 4001 and emoji at a boundary
    emoji = "\U0001F4B1"
    rows = [
        (1, dt.datetime(2018, 1, 1), "", 1),
        (2, dt.datetime(2018, 1, 1), None, 1),
        (3, dt.datetime(2018, 1, 1), "  ", 2),
        (4, dt.datetime(2018, 1, 2), "a" * 4000, 3),
        (5, dt.datetime(2018, 1, 3), "b" * 3999 + emoji + "c", 4),
        (5, dt.datetime(2018, 1, 3), "b" * 3999 + emoji + "c", 4),
    ]
    req = spark.createDataFrame(rows, schemas.LOG_REQUEST)
    chunks = audit.chunk_messages(req).collect()
    per = {}
    for c in chunks:
        per.setdefault(c.request_id, []).append(c)
    assert sorted(per) == [3, 4, 5]
    assert [c.chunk_length for c in per[4]] == [4000]
    five = sorted(per[5], key=lambda c: c.chunk_no)
    assert [c.chunk_length for c in five] == [4000, 1]
    assert five[0].chunk.endswith(emoji) and "".join(c.chunk for c in five) == rows[4][2]


def test_log_ids_continue_after_stored_maximum(spark):
    req = spark.createDataFrame(
        [(10, dt.datetime(2018, 1, 2), "x" * 8001, 1), (11, dt.datetime(2018, 1, 1), "y", 1)], schemas.LOG_REQUEST
    )
    stored = spark.createDataFrame([(41,) + (None,) * 9], schemas.AUDIT_LOG)
    rows = audit.request_chunks_for_log(req, stored).orderBy("record_id").collect()
    assert [r.record_id for r in rows] == [42, 43, 44, 45]
    assert rows[0].message == "y" and all(r.message_type == 1 for r in rows)


def test_running_numbers_match_brute_force(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"))
    got = number_rows(df, ["k"], "n", 100).orderBy("k").collect()
    assert [r.n for r in got] == list(range(100, 5100))


def test_reassembly_of_split_messages(spark):
    # made-up audit rows for the test
    t = dt.datetime(2018, 1, 1, 12)
    log = spark.createDataFrame(
        [(1, t, 7, "ab"), (2, t, 7, "cd"), (3, t, 8, "ef"), (4, t, 7, "gh"), (5, None, None, None), (6, None, None, "z")],
        "record_id bigint, date_time timestamp_ntz, pid bigint, message string",
    )
    got = sorted(tuple(r) for r in audit.reassemble_messages(log).collect())
    assert got == [(1, 7, t, 2, "abcd"), (3, 8, t, 1, "ef"), (4, 7, t, 1, "gh"), (5, None, None, 2, "z")]


def test_mistyped_source_fails(spark, scratch):
    bad = spark.createDataFrame([("x", 1)], "on_date string, account_rk bigint").withColumn(
        "balance_out", F.lit(1.5)
    )
    bad.write.parquet(os.path.join(scratch, "ft_balance_f.parquet"))
    with pytest.raises(SourceSchemaError):
        read_table(spark, scratch, "ft_balance_f", schemas.BALANCE)
