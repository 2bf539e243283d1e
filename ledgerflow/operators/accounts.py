"""Account versions as of a date: snapshots, classes, ledger mapping and checks.

Validity is inclusive at both ends with both bounds set; overlapping versions
and repeated rows each count, as they do in the Form 101 joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_end, month_start, previous_month_end
from ledgerflow.functions.money import ROUBLE_CODES, currency_class
from ledgerflow.functions.validity import valid_on, valid_on_col
from ledgerflow.operators.trial_balance import ledger_digits, ledger_prefix, mapped_accounts
from ledgerflow.sources.schemas import ACCOUNT
from ledgerflow.sources.tables import LedgerSources


def account_snapshot_as_of(accounts: DataFrame, d: dt.date) -> DataFrame:
    """Every account version in force on ``d``, unchanged, repeats kept."""
    return valid_on(accounts, d).select(*ACCOUNT.names)


def accounts_opened_in_month(accounts: DataFrame, d: dt.date) -> DataFrame:
    """Account versions starting within ``d``'s calendar month; the end date plays no part."""
    return accounts.where(
        (F.col("data_actual_date") >= F.lit(month_start(d))) & (F.col("data_actual_date") <= F.lit(month_end(d)))
    ).select(*ACCOUNT.names)


def account_currency_class(accounts: DataFrame, currencies: DataFrame, d: dt.date) -> DataFrame:
    """Each pair of account and currency versions in force on ``d``, with the rouble/foreign class."""
    acc = valid_on(accounts, d).select("account_rk", "currency_rk")
    cur = valid_on(currencies, d).select(F.col("currency_rk").alias("c_currency_rk"), "currency_code")
    return acc.join(cur, F.col("currency_rk") == F.col("c_currency_rk"), "inner").select(
        "account_rk", "currency_rk", "currency_code", currency_class(F.col("currency_code")).alias("currency_class")
    )


def account_ledger_map(accounts: DataFrame, ledger: DataFrame, d: dt.date) -> DataFrame:
    """Ledger account and chapter of each account version in force on ``d``, by number prefix."""
    acc = valid_on(accounts, d).select("account_rk", "account_number", "char_type")
    led = valid_on(ledger, d, "start_date", "end_date").select(
        ledger_digits(F.col("ledger_account")).alias("ledger_digits"), "chapter"
    )
    return acc.join(led, ledger_prefix(F.col("account_number")) == F.col("ledger_digits"), "inner").select(
        "account_rk",
        F.col("ledger_digits").alias("ledger_account"),
        "chapter",
        F.col("char_type").alias("characteristic"),
    )


def opening_balances(accounts: DataFrame, balances: DataFrame, d: dt.date) -> DataFrame:
    """Snapshot of each account version in force on ``d``, dated the day before ``d``'s month.

    One row per matching snapshot row, or one row with a NULL balance; no older
    snapshot is used.
    """
    day = previous_month_end(d)
    acc = valid_on(accounts, d).select("account_rk")
    snap = balances.where(F.col("on_date") == F.lit(day)).select(
        F.col("account_rk").alias("b_account_rk"), "balance_out"
    )
    return acc.join(snap, F.col("account_rk") == F.col("b_account_rk"), "left").select(
        "account_rk", F.lit(day).alias("on_date"), "balance_out"
    )


def unmapped_accounts(src: LedgerSources, d: dt.date) -> DataFrame:
    """Account versions in force on ``d`` that the Form 101 drops, with the reason.

    ``no_ledger``: no ledger version in force matches the number's prefix;
    otherwise ``no_currency``: no currency version in force has its currency.
    """
    acc = valid_on(src.accounts, d).select("account_rk", "account_number", "currency_rk")
    ledgers = (
        valid_on(src.ledger, d, "start_date", "end_date")
        .select(ledger_digits(F.col("ledger_account")).alias("ledger_digits"))
        .distinct()
    )
    currencies = valid_on(src.currencies, d).select(F.col("currency_rk").alias("c_currency_rk")).distinct()
    flagged = acc.join(ledgers, ledger_prefix(F.col("account_number")) == F.col("ledger_digits"), "left").join(
        currencies, F.col("currency_rk") == F.col("c_currency_rk"), "left"
    )
    reason = F.when(F.col("ledger_digits").isNull(), F.lit("no_ledger")).when(
        F.col("c_currency_rk").isNull(), F.lit("no_currency")
    )
    return flagged.select("account_rk", "account_number", "currency_rk", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def missing_opening_balances(src: LedgerSources, d: dt.date) -> DataFrame:
    """Accounts the Form 101 for ``d`` includes that have no snapshot on the day before the month."""
    included = mapped_accounts(src, d).select("account_rk", "ledger_account").distinct()
    snap = src.balances.where(F.col("on_date") == F.lit(previous_month_end(d))).select(
        F.col("account_rk").alias("b_account_rk")
    )
    return included.join(snap, F.col("account_rk") == F.col("b_account_rk"), "left_anti")


def account_version_overlaps(accounts: DataFrame) -> DataFrame:
    """Accounts whose versions cover some day twice or more.

    A sweep over each account's version boundaries: +1 where a version starts,
    -1 the day after it ends; between consecutive boundaries the running sum is
    the number of versions covering those days.  Work per account is bounded
    by its number of versions.
    """
    dated = accounts.where(F.col("data_actual_date").isNotNull() & F.col("data_actual_end_date").isNotNull())
    versions = dated.groupBy("account_rk").agg(F.count(F.lit(1)).alias("versions"))
    covering = dated.where(F.col("data_actual_date") <= F.col("data_actual_end_date"))
    events = (
        covering.select(
            "account_rk",
            F.inline(
                F.array(
                    F.struct(F.col("data_actual_date").alias("at"), F.lit(1).alias("delta")),
                    F.struct(F.date_add(F.col("data_actual_end_date"), 1).alias("at"), F.lit(-1).alias("delta")),
                )
            ),
        )
        .groupBy("account_rk", "at")
        .agg(F.sum("delta").alias("delta"))
    )
    w = Window.partitionBy("account_rk").orderBy("at")
    segments = events.withColumn("depth", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "until", F.lead("at").over(w)
    )
    doubled = segments.where((F.col("depth") >= 2) & F.col("until").isNotNull())
    per_account = doubled.groupBy("account_rk").agg(
        F.sum(F.datediff(F.col("until"), F.col("at"))).cast("bigint").alias("overlap_days"),
        F.min("at").alias("first_overlap_day"),
    )
    return per_account.join(versions, "account_rk", "inner").select(
        "account_rk", "versions", "overlap_days", "first_overlap_day"
    )


def merge_account_versions(accounts: DataFrame) -> DataFrame:
    """One row per unbroken period in which an account keeps its number, type and currency.

    ``versions`` counts the rows merged.  Rows that are never in force are left
    out; periods with different attributes stay apart even where they overlap.
    """
    keys = ["account_rk", "account_number", "char_type", "currency_rk"]
    in_order = Window.partitionBy(*keys).orderBy("data_actual_date", "data_actual_end_date")
    covered_until = F.max("data_actual_end_date").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after_gap = F.coalesce(F.datediff("data_actual_date", covered_until) > 1, F.lit(True))
    return (
        accounts.where(F.col("data_actual_date") <= F.col("data_actual_end_date"))
        .withColumn("_after_gap", after_gap.cast("int"))
        .withColumn("_period", F.sum("_after_gap").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*keys, "_period")
        .agg(
            F.min("data_actual_date").alias("data_actual_date"),
            F.max("data_actual_end_date").alias("data_actual_end_date"),
            F.count(F.lit(1)).alias("versions"),
        )
        .drop("_period")
    )


def account_number_check(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Account versions whose number is malformed or disagrees with the account's currency.

    ``bad_format``: not exactly 20 ASCII digits; ``unknown_currency``: no
    currency version of its currency is in force on the version's start date;
    ``currency_mismatch``: characters 6 to 8 differ from the expected code
    (``810`` for rouble codes, otherwise the code itself).  Repeated rows are
    checked once and emitted as often as they occur.
    """
    counted = accounts.groupBy(*ACCOUNT.names).agg(F.count(F.lit(1)).alias("copies"))
    cur = currencies.select(
        F.col("currency_rk").alias("c_currency_rk"),
        F.col("data_actual_date").alias("c_start"),
        F.col("data_actual_end_date").alias("c_end"),
        F.when(F.col("currency_code").isin(*ROUBLE_CODES), F.lit("810"))
        .otherwise(F.col("currency_code"))
        .alias("expected_code"),
    )
    cond = (F.col("currency_rk") == F.col("c_currency_rk")) & valid_on_col(F.col("data_actual_date"), "c_start", "c_end")
    checked = (
        counted.join(cur, cond, "left")
        .groupBy(*ACCOUNT.names, "copies")
        .agg(
            F.count("c_currency_rk").alias("currency_versions"),
            F.max((F.substring("account_number", 6, 3) == F.col("expected_code")).cast("int")).alias("matches"),
        )
    )
    well_formed = F.col("account_number").rlike("^[0-9]{20}$") & (F.length("account_number") == 20)
    reason = (
        F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("bad_format"))
        .when(F.col("currency_versions") == 0, F.lit("unknown_currency"))
        .when(F.coalesce(F.col("matches"), F.lit(0)) == 0, F.lit("currency_mismatch"))
    )
    flagged = checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return flagged.select(
        "account_rk",
        "account_number",
        "currency_rk",
        "data_actual_date",
        "reason",
        F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int"))).alias("_copy"),
    ).drop("_copy")
