"""Named ledger queries over a folder of source tables.

Every function here takes ``(spark, source_dir)``, reads the sources it needs
from ``source_dir`` and runs one job with the standard parameters below: the
January 2018 showcase month, the report date 2018-01-15 and the extremes date
2018-01-16.  Jobs that store marts or logs write them to a fresh warehouse
folder under the session's checkpoint folder (``spark.checkpoint.dir``), so
runs never interfere and executors can be lost without losing written periods.

Use the operator and job modules directly for other dates or storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_end, month_start, next_month_start
from ledgerflow.operators import accounts as acc
from ledgerflow.operators import ageing
from ledgerflow.operators import analytics as an
from ledgerflow.operators import audit as au
from ledgerflow.operators import extremes as ex
from ledgerflow.operators import quality as qa
from ledgerflow.operators import rates as rt
from ledgerflow.operators import report_changes
from ledgerflow.operators import statements as st
from ledgerflow.operators import trial_balance as tb
from ledgerflow.operators import turnover as to
from ledgerflow.operators import upload as up
from ledgerflow.operators.audit import fill_messages
from ledgerflow.plans import closing, jobs, transfer
from ledgerflow.session import checkpoint_root
from ledgerflow.sources import schemas
from ledgerflow.sources.marts import Warehouse
from ledgerflow.sources.tables import LedgerSources, read_sources, read_table

REPORT_DATE = dt.date(2018, 1, 15)
NEXT_REPORT_DATE = dt.date(2018, 2, 15)
TURNOVER_DAY = dt.date(2018, 1, 15)
BACKFILL_START = dt.date(2018, 1, 1)
BACKFILL_END = dt.date(2018, 2, 1)
EXTREMES_DATE = dt.date(2018, 1, 16)
HISTORY_FIRST = dt.date(2017, 10, 1)
HISTORY_LAST = dt.date(2018, 6, 30)
SNAPSHOT_DATE = dt.date(2017, 12, 31)


def run_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse for one run, under the session's checkpoint folder."""
    return Warehouse(spark, f"{checkpoint_root(spark)}/ledgerflow/{label}-{uuid.uuid4().hex[:12]}")


def _src(spark: SparkSession, source_dir: str) -> LedgerSources:
    return read_sources(spark, source_dir)


# -- turnover ---------------------------------------------------------------


def account_turnover_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill one day of the turnover mart and return the stored day."""
    wh = run_warehouse(spark, "turnover-day")
    end = TURNOVER_DAY + dt.timedelta(days=1)
    jobs.fill_turnover(_src(spark, source_dir), wh, TURNOVER_DAY, end)
    return jobs.turnover_days(wh, TURNOVER_DAY, end)


def turnover_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill every day of January 2018 in one plan and return the stored range."""
    wh = run_warehouse(spark, "turnover-backfill")
    jobs.fill_turnover(_src(spark, source_dir), wh, BACKFILL_START, BACKFILL_END)
    return jobs.turnover_days(wh, BACKFILL_START, BACKFILL_END)


def turnover_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """One day of turnover with symmetric conversion and every account version in force."""
    src = _src(spark, source_dir)
    return to.account_turnover_day(
        src.postings, src.accounts, src.rates, TURNOVER_DAY, symmetric_fx=True, all_valid_accounts=True
    )


def posting_legs_converted(spark: SparkSession, source_dir: str) -> DataFrame:
    """The converted legs of one day before they are summed."""
    src = _src(spark, source_dir)
    return to.posting_legs_converted(src.postings, src.accounts, src.rates, TURNOVER_DAY)


def dropped_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Legs daily turnover leaves out, over all posting days."""
    src = _src(spark, source_dir)
    return to.dropped_legs(src.postings, src.accounts)


def account_month_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per account, the report month's daily turnover rows with their count."""
    src = _src(spark, source_dir)
    t = to.account_turnover(src.postings, src.accounts, src.rates, month_start(REPORT_DATE), next_month_start(REPORT_DATE))
    return t.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("turnover_rows"),
        F.sum("credit_amount_rub").cast("decimal(23,8)").alias("credit_amount_rub"),
        F.sum("debet_amount_rub").cast("decimal(23,8)").alias("debet_amount_rub"),
    )


def fill_audit_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four messages each daily fill of January 2018 writes, with its row count."""
    src = _src(spark, source_dir)
    t = to.account_turnover(src.postings, src.accounts, src.rates, BACKFILL_START, BACKFILL_END)
    counts = t.groupBy(F.col("on_date").alias("c_day")).agg(F.count(F.lit(1)).alias("rows"))
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(BACKFILL_START), F.lit(BACKFILL_END - dt.timedelta(days=1)))).alias("run_date")
    )
    per_day = days.join(counts, F.col("run_date") == F.col("c_day"), "left").select(
        "run_date", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
    return fill_messages(per_day)


# -- Form 101 ---------------------------------------------------------------


def trial_balance_f101(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill the month's turnover, then the report month; return the stored month."""
    wh = run_warehouse(spark, "f101")
    jobs.fill_report(_src(spark, source_dir), wh, REPORT_DATE)
    return jobs.report_month(wh, REPORT_DATE)


def _report(spark: SparkSession, source_dir: str, d: dt.date) -> DataFrame:
    src = _src(spark, source_dir)
    t = to.account_turnover(src.postings, src.accounts, src.rates, month_start(d), next_month_start(d))
    return tb.trial_balance(src, t, d)


def trial_balance_corrected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 with symmetric conversion, all valid accounts and each opening counted once."""
    src = _src(spark, source_dir)
    t = to.account_turnover(
        src.postings,
        src.accounts,
        src.rates,
        month_start(REPORT_DATE),
        next_month_start(REPORT_DATE),
        symmetric_fx=True,
        all_valid_accounts=True,
    )
    return tb.trial_balance(src, t, REPORT_DATE, opening_once=True)


def trial_balance_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form 101 for every month from October 2017 to June 2018, each on its 15th."""
    wh = run_warehouse(spark, "f101-months")
    jobs.fill_report_months(_src(spark, source_dir), wh, HISTORY_FIRST, HISTORY_LAST)
    return wh.report().where(
        (F.col("from_date") >= F.lit(month_start(HISTORY_FIRST))) & (F.col("to_date") <= F.lit(month_end(HISTORY_LAST)))
    )


def month_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill and export every month's report, and account for the turnover it leaves out or repeats."""
    wh = run_warehouse(spark, "month-close")
    return closing.close_months(_src(spark, source_dir), wh, wh.path("export/f101"))


def chapter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report totals per chapter and characteristic for the report month."""
    return tb.chapter_totals(_report(spark, source_dir, REPORT_DATE))


def asset_liability_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closing asset and liability totals per chapter for the report month."""
    return tb.asset_liability_totals(_report(spark, source_dir, REPORT_DATE))


def report_month_continuity(spark: SparkSession, source_dir: str) -> DataFrame:
    """January 2018 closing totals against February 2018 opening totals, both months in one plan."""
    src = _src(spark, source_dir)
    t = to.account_turnover(src.postings, src.accounts, src.rates, month_start(REPORT_DATE), next_month_start(NEXT_REPORT_DATE))
    both = tb.trial_balance_on(src, t, [REPORT_DATE, NEXT_REPORT_DATE])
    return tb.report_month_continuity(
        both.where(F.col("from_date") == F.lit(month_start(REPORT_DATE))),
        both.where(F.col("from_date") == F.lit(month_start(NEXT_REPORT_DATE))),
    )


# -- extremes ---------------------------------------------------------------


def posting_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Smallest and largest credit and debit amounts of 2018-01-16."""
    return ex.posting_extremes(_src(spark, source_dir).postings, EXTREMES_DATE)


def extremes_all_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting extremes of every date that has postings."""
    return ex.extremes_all_dates(_src(spark, source_dir).postings)


def posting_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct operation dates of the postings."""
    return ex.posting_dates(_src(spark, source_dir).postings)


def extremes_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extremes of the date given as text, written as CSV and read back from the file."""
    wh = run_warehouse(spark, "extremes-export")
    return transfer.extremes_export(
        wh, _src(spark, source_dir).postings, EXTREMES_DATE.isoformat(), wh.path("export/posting_extremes.csv")
    )


def extremes_sql_function(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extremes through the SQL table function ``min_max_info``."""
    ex.register_min_max_info(spark, _src(spark, source_dir).postings)
    return ex.min_max_info(spark, EXTREMES_DATE)


# -- account versions --------------------------------------------------------


def account_snapshot_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions in force on the report date, repeats kept."""
    return acc.account_snapshot_as_of(_src(spark, source_dir).accounts, REPORT_DATE)


def accounts_opened_in_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions starting in the report date's month."""
    return acc.accounts_opened_in_month(_src(spark, source_dir).accounts, REPORT_DATE)


def account_currency_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rouble or foreign class of each account version in force on the report date."""
    src = _src(spark, source_dir)
    return acc.account_currency_class(src.accounts, src.currencies, REPORT_DATE)


def account_ledger_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger account and chapter of each account version in force on the report date."""
    src = _src(spark, source_dir)
    return acc.account_ledger_map(src.accounts, src.ledger, REPORT_DATE)


def opening_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Opening snapshot of each account version in force on the report date."""
    src = _src(spark, source_dir)
    return acc.opening_balances(src.accounts, src.balances, REPORT_DATE)


def unmapped_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions the report drops for lack of a ledger or currency match."""
    return acc.unmapped_accounts(_src(spark, source_dir), REPORT_DATE)


def missing_opening_balances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts in the report without a snapshot on the day before the month."""
    return acc.missing_opening_balances(_src(spark, source_dir), REPORT_DATE)


def account_version_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts whose versions cover some day more than once."""
    return acc.account_version_overlaps(_src(spark, source_dir).accounts)


def account_number_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions with a malformed number or one that disagrees with the currency."""
    src = _src(spark, source_dir)
    return acc.account_number_check(src.accounts, src.currencies)


# -- rates -------------------------------------------------------------------


def rate_as_of_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate in force on every day of the posting history, carried over gaps."""
    return rt.rate_as_of_daily(_src(spark, source_dir).rates, HISTORY_FIRST, HISTORY_LAST)


def rate_daily_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-over-day change of each currency's rate in force."""
    return rt.rate_daily_changes(_src(spark, source_dir).rates, HISTORY_FIRST, HISTORY_LAST)


def rate_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which a currency has no rate in force."""
    return rt.rate_coverage_gaps(_src(spark, source_dir).rates, HISTORY_FIRST, HISTORY_LAST)


def rate_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a currency has several rate versions in force."""
    return rt.rate_overlaps(_src(spark, source_dir).rates, HISTORY_FIRST, HISTORY_LAST)


# -- data quality --------------------------------------------------------------


def posting_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store invalid postings apart from valid ones, in one pass, and return the invalid ones."""
    path = run_warehouse(spark, "posting-quarantine").path("dds/ft_posting_f_checked")
    flagged = qa.flagged_postings(_src(spark, source_dir).postings)
    checked = flagged.withColumn("outcome", F.when(F.col("reason").isNull(), "valid").otherwise("quarantined"))
    checked.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(checked.schema).parquet(path).where("outcome = 'quarantined'").drop("outcome")


def duplicate_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of repeated postings with their copy count and arrival times."""
    return qa.duplicate_postings(_src(spark, source_dir).postings)


def late_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings loaded two or more days after their operation day."""
    return qa.late_postings(_src(spark, source_dir).postings)


def source_load_validate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row, repeat and NULL counts of the six sources, read with their declared schemas."""
    return qa.source_profiles(_src(spark, source_dir))


# -- analytics -------------------------------------------------------------------


def account_activity_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last posting day and leg counts per account."""
    return an.account_activity_span(_src(spark, source_dir).postings)


def dormant_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts in force on the report date without a leg in its month."""
    src = _src(spark, source_dir)
    return an.dormant_accounts(src.postings, src.accounts, REPORT_DATE)


def daily_posting_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting count and amount totals per operation day."""
    return an.daily_posting_stats(_src(spark, source_dir).postings)


def posting_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate credit amount percentiles per operation day."""
    return an.posting_amount_quantiles(_src(spark, source_dir).postings)


def approx_active_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate number of distinct posting accounts per operation day."""
    return an.approx_active_accounts(_src(spark, source_dir).postings)


def counterparty_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly flows per credit and debit account pair."""
    return an.counterparty_flows(_src(spark, source_dir).postings)


def hot_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts carrying at least one percent of all posting legs."""
    return an.hot_accounts(_src(spark, source_dir).postings)


def _posting_span(src: LedgerSources) -> tuple[dt.date, dt.date] | None:
    first, last = src.postings.agg(F.min("oper_date"), F.max("oper_date")).first()
    return (first, last + dt.timedelta(days=1)) if first is not None else None


def top_accounts_by_turnover(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten accounts with the largest rouble turnover per month, over every posting day."""
    src = _src(spark, source_dir)
    span = _posting_span(src)
    start, end = span if span else (BACKFILL_START, BACKFILL_START)
    return an.top_accounts_by_turnover(to.account_turnover(src.postings, src.accounts, src.rates, start, end))


def currency_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances on the snapshot date per currency code, native and in roubles."""
    return an.currency_exposure(_src(spark, source_dir), SNAPSHOT_DATE)


def fx_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revaluation of foreign opening balances over the report month."""
    return an.fx_revaluation(_src(spark, source_dir), REPORT_DATE)


def ledger_turnover_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily rouble turnover per ledger account and chapter in January 2018."""
    src = _src(spark, source_dir)
    t = to.account_turnover(src.postings, src.accounts, src.rates, BACKFILL_START, BACKFILL_END)
    return an.ledger_turnover_daily(src, t)


def turnover_trend_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of daily rouble turnover per ledger line in January 2018."""
    src = _src(spark, source_dir)
    t = to.account_turnover(src.postings, src.accounts, src.rates, BACKFILL_START, BACKFILL_END)
    return an.turnover_trend_fit(an.ledger_turnover_daily(src, t), BACKFILL_START, BACKFILL_END)


def balance_rollforward_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end balance against opening plus the month's postings."""
    return an.balance_rollforward_check(_src(spark, source_dir), REPORT_DATE)


def daily_balance_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each eligible account's balance on every day of the report month."""
    return an.daily_balance_rollforward(_src(spark, source_dir), REPORT_DATE)


# -- CSV transfers and uploads ------------------------------------------------------


def _upload(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "f101_upload")


def csv_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the stored report month to CSV and import it into a fresh copy table."""
    wh = run_warehouse(spark, "csv-round-trip")
    jobs.fill_report(_src(spark, source_dir), wh, REPORT_DATE)
    original = jobs.report_month(wh, REPORT_DATE)
    return transfer.csv_round_trip(
        wh, original, wh.path("export/dm_f101_round_f.csv"), wh.path("dma/dm_f101_round_f_v2")
    )


def transfer_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transfer log after one export-then-import round trip on an empty log."""
    wh = run_warehouse(spark, "transfer-log")
    jobs.fill_report(_src(spark, source_dir), wh, REPORT_DATE)
    transfer.csv_round_trip(
        wh, jobs.report_month(wh, REPORT_DATE), wh.path("export/dm_f101_round_f.csv"), wh.path("dma/dm_f101_round_f_v2")
    )
    return wh.transfer_log()


def f101_upload_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of the edited upload that differ from the computed report month."""
    wh = run_warehouse(spark, "upload-reconcile")
    src = _src(spark, source_dir)
    jobs.fill_report(src, wh, REPORT_DATE)
    return transfer.reconcile_upload(
        wh,
        _upload(spark, source_dir),
        jobs.report_month(wh, REPORT_DATE),
        wh.path("dma/dm_f101_round_f_v2"),
        wh.path("dma/dm_f101_round_f_v2_quarantine"),
    )


def _typed_with_quarantine(spark: SparkSession, label: str, parsed: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Write the quarantined upload rows of this run and return the typed rows."""
    typed, quarantined = parsed
    wh = run_warehouse(spark, label)
    quarantined.write.mode("overwrite").parquet(wh.path("dma/f101_upload_quarantine"))
    return typed


def upload_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fill's fourteen columns of the upload in the full report schema; bad rows quarantined."""
    return _typed_with_quarantine(spark, "upload-conform", up.upload_conform(_upload(spark, source_dir)))


def upload_value_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unreadable upload cells counted per column and text."""
    return up.upload_value_errors(_upload(spark, source_dir))


def closing_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed upload rows whose stated closing balances do not follow; bad rows quarantined."""
    typed = _typed_with_quarantine(spark, "closing-mismatches", up.parse_upload(_upload(spark, source_dir)))
    return up.closing_mismatches(typed)


# -- audit ---------------------------------------------------------------------------


def _requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "log_requests", schemas.LOG_REQUEST)


def _stored_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "lg_messages", schemas.AUDIT_LOG)


def message_chunks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Requested audit messages split into chunks of at most 4,000 characters."""
    return au.chunk_messages(_requests(spark, source_dir))


def audit_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the requested messages' chunks to a copy of the stored audit log; return the new rows."""
    wh = run_warehouse(spark, "audit-append")
    wh.create_marts()
    wh.append(_stored_log(spark, source_dir), wh.audit_path, schemas.AUDIT_LOG)
    new_rows = au.request_chunks_for_log(_requests(spark, source_dir), wh.audit_log())
    staged = wh.stage(new_rows.select(*schemas.AUDIT_LOG.names), "audit")
    wh.append(staged, wh.audit_path, schemas.AUDIT_LOG)
    return staged


def message_reassembly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored audit chunks rejoined into whole messages."""
    return au.reassemble_messages(_stored_log(spark, source_dir))


def posting_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every posting scored for how unusual its amount and account pair are."""
    src = _src(spark, source_dir)
    return an.posting_anomaly_scores(src.postings, src.accounts)


def balance_snapshot_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account and date pairs with more than one balance snapshot."""
    return qa.balance_snapshot_conflicts(_src(spark, source_dir).balances)


def opening_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each account's opening balance enters the report month of the report date."""
    src = _src(spark, source_dir)
    t = to.account_turnover(src.postings, src.accounts, src.rates, month_start(REPORT_DATE), next_month_start(REPORT_DATE))
    return tb.opening_weights(src, t, REPORT_DATE)


def missing_month_end_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month ends without a balance snapshot inside each account's snapshot history."""
    return qa.missing_month_end_snapshots(_src(spark, source_dir).balances)


def currency_code_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies whose code changed across versions, with each code's span."""
    return qa.currency_code_changes(_src(spark, source_dir).currencies)


# -- accounts through time --------------------------------------------------


def account_statements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly statement of every account, line by line with the running balance."""
    return st.account_statements(_src(spark, source_dir))


def missing_balances_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-end balances that the snapshots lack, rebuilt from the last snapshot and the postings since."""
    return st.rebuild_missing_balances(_src(spark, source_dir))


def ledger_correspondence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly roubles between each debited and each credited ledger account."""
    return st.ledger_correspondence(_src(spark, source_dir))


def account_versions_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Account versions with those merged that changed nothing."""
    return acc.merge_account_versions(_src(spark, source_dir).accounts)


def balance_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every month-end balance, split by the age of the postings that it consists of."""
    return ageing.balance_ageing(_src(spark, source_dir))


def report_line_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which accounts moved each Form 101 line's closing balance since the month before."""
    return report_changes.report_line_changes(_src(spark, source_dir))
