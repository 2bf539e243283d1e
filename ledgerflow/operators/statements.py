"""Statements, rebuilt balances and ledger correspondence: postings followed through time.

All of them first reduce postings per account and day, so that a clearing
account that carries a large share of all legs is a few hundred rows when it
meets its balances and versions.  Every sum is brought back to the money type,
since wider decimals would lose places when they are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, money, rate_or_one, times_rate
from ledgerflow.functions.validity import valid_on_col
from ledgerflow.operators.trial_balance import ledger_digits, ledger_prefix
from ledgerflow.operators.turnover import daily_rates, posting_legs
from ledgerflow.sources.tables import LedgerSources


def _growth(char_type: Column, debits: Column, credits: Column) -> Column:
    """What debits and credits add to a balance: assets grow by debits, liabilities by credits."""
    return F.when(char_type == "A", debits - credits).when(char_type == "P", credits - debits)


def sole_type(accounts: DataFrame, wanted: DataFrame, day: Column, *, one_version: bool) -> DataFrame:
    """``wanted`` with the ``char_type`` that the account's versions in force on ``day`` agree on, ``A`` or ``P``.

    Rows without such a type are left out; ``one_version`` also asks for a single version.
    """
    versions = accounts.select(F.col("account_rk").alias("v_account_rk"), F.col("char_type"), "data_actual_date", "data_actual_end_date")
    in_force = (F.col("account_rk") == F.col("v_account_rk")) & valid_on_col(day, "data_actual_date", "data_actual_end_date")
    known = F.coalesce(F.col("char_type").isin("A", "P"), F.lit(False))
    found = wanted.join(versions, in_force).groupBy(*wanted.columns).agg(
        F.min("char_type").alias("char_type"), F.max("char_type").alias("_other"), F.min(known).alias("_known"), F.count("*").alias("_versions"))
    agreed = F.col("_known") & (F.col("char_type") == F.col("_other"))
    return found.where(agreed & (F.col("_versions") == 1) if one_version else agreed).drop("_other", "_known", "_versions")


def account_statements(src: LedgerSources) -> DataFrame:
    """Every posting leg of a month in order, with its counterparty and the balance after it.

    An account has a statement for a month if it has exactly one balance
    snapshot on the day before, and exactly one version on the month's last day.
    Lines are numbered and summed within a day, and start from the totals of the
    days before; the busiest account thus spreads over as many tasks as it has days.
    """
    sides = [("credit", "credit_account_rk", "debet_account_rk", "credit_amount"), ("debit", "debet_account_rk", "credit_account_rk", "debet_amount")]
    legs = src.postings.where("oper_date is not null").select("oper_date", "loaded_at", F.inline(F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(own).alias("account_rk"), F.col(other).alias("counterparty_rk"), F.col(amount).alias("amount"))
        for side, own, other, amount in sides]))).where("account_rk is not null")
    of_side = lambda side: F.when(F.col("side") == side, F.coalesce("amount", F.lit(0).cast(MONEY))).otherwise(F.lit(0).cast(MONEY))

    days = legs.groupBy("account_rk", "oper_date").agg(
        F.count("*").alias("lines"), money(F.sum(of_side("debit"))).alias("debits"), money(F.sum(of_side("credit"))).alias("credits"),
    ).withColumn("month_start", F.trunc("oper_date", "month"))
    opening = (src.balances.where(F.col("on_date") == F.last_day("on_date"))
               .groupBy("account_rk", F.date_add("on_date", 1).alias("month_start"))
               .agg(F.count("*").alias("n"), F.max("balance_out").alias("opening")).where("n = 1 and opening is not null").drop("n"))
    eligible = sole_type(src.accounts, opening, F.last_day("month_start"), one_version=True)
    before = Window.partitionBy("account_rk", "month_start").orderBy("oper_date").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.join(eligible, ["account_rk", "month_start"]).select(
        "account_rk", "oper_date", "month_start", "char_type", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("lines_before"),
        F.col("opening"), F.coalesce(money(F.sum(_growth(F.col("char_type"), F.col("debits"), F.col("credits"))).over(before)), F.lit(0)).alias("moved_before"))

    in_order = Window.partitionBy("account_rk", "oper_date").orderBy("loaded_at", "side", "counterparty_rk", "amount")
    so_far = money(F.sum(_growth(F.col("char_type"), of_side("debit"), of_side("credit"))).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return legs.join(starts, ["account_rk", "oper_date"]).select(
        "account_rk", "month_start", (F.col("lines_before") + F.row_number().over(in_order)).alias("line_no"),
        "oper_date", "side", "counterparty_rk", "amount", money(F.col("opening") + F.col("moved_before") + so_far).alias("balance"))


def rebuild_missing_balances(src: LedgerSources) -> DataFrame:
    """Month-end balances that the snapshots lack, from the last sure snapshot and the legs since.

    A snapshot is sure if its day has one distinct balance.  Snapshots, day
    totals of legs and wanted month ends form one timeline per account, at most
    one row of each per day, that is read once in order.  Rows of a day count
    together without being merged, which would keep them all in memory.
    """
    last = src.balances.agg(F.max("on_date")).first()[0]
    snapshots = src.balances.groupBy("account_rk", "on_date").agg(F.min("balance_out").alias("least"), F.max("balance_out").alias("most"))
    months = F.sequence(F.trunc("first", "month"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    month_ends = (src.balances.groupBy("account_rk").agg(F.min("on_date").alias("first"))
                  .select("account_rk", "first", F.explode(F.transform(months, lambda m: F.last_day(m))).alias("on_date"))
                  .where((F.col("on_date") > F.col("first")) & (F.col("on_date") <= F.lit(last))))
    nothing, zero = F.lit(None).cast(MONEY), F.lit(0).cast(MONEY)
    net = F.coalesce("debet_amount", zero) - F.coalesce("credit_amount", zero)
    movements = (posting_legs(src.postings).where("account_rk is not null and oper_date is not null")
                 .groupBy("account_rk", F.col("oper_date").alias("on_date")).agg(money(F.sum(net)).alias("net")))
    timeline = (
        snapshots.select("account_rk", "on_date", zero.alias("net"), "least", "most", F.lit(False).alias("month_end"))
        .unionByName(movements.select("account_rk", "on_date", "net", nothing.alias("least"), nothing.alias("most"), F.lit(False).alias("month_end")))
        .unionByName(month_ends.select("account_rk", "on_date", zero.alias("net"), nothing.alias("least"), nothing.alias("most"), F.lit(True).alias("month_end"))))
    so_far = Window.partitionBy("account_rk").orderBy("on_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    sure = F.when(F.col("least") == F.col("most"), F.struct("on_date", F.col("least").alias("balance"), "moved"))
    known = F.when(F.col("least").isNotNull(), F.col("on_date"))
    wanted = (timeline.withColumn("moved", money(F.sum("net").over(so_far)))
              .withColumns({"base": F.last(sure, ignorenulls=True).over(so_far), "known": F.max(known).over(so_far)})
              .where("month_end and known < on_date and base is not null")
              .select("account_rk", "on_date", F.col("base.on_date").alias("base_date"), F.col("base.balance").alias("balance"),
                      (F.col("moved") - F.col("base.moved")).alias("since")))
    typed = sole_type(src.accounts, wanted, F.col("on_date"), one_version=False)
    return typed.select("account_rk", "on_date", "base_date",
                        money(F.col("balance") + _growth(F.col("char_type"), F.col("since"), F.lit(0))).alias("balance_out"))


def ledger_correspondence(src: LedgerSources) -> DataFrame:
    """Monthly roubles and entries between each debited and each credited ledger account.

    Every version of an account, its ledger account and its rate in force on the
    day counts.  Accounts are mapped once per day, and joined by day and account.
    """
    pairs = (src.postings.where("oper_date is not null and credit_account_rk is not null and debet_account_rk is not null")
             .groupBy("oper_date", "debet_account_rk", "credit_account_rk")
             .agg(F.count("*").alias("entries"), money(F.sum("credit_amount")).alias("amount")))
    first, last = src.postings.agg(F.min("oper_date"), F.max("oper_date")).first()
    ledger = src.ledger.select(ledger_digits(F.col("ledger_account")).alias("ledger"), "start_date", "end_date")
    versions = src.accounts.join(ledger, ledger_prefix(F.col("account_number")) == F.col("ledger"))

    def mapped(side: str) -> DataFrame:
        active = src.postings.select("oper_date", F.col(f"{side}_account_rk").alias("account_rk")).distinct()
        in_force = valid_on_col(F.col("oper_date"), "data_actual_date", "data_actual_end_date") & valid_on_col(F.col("oper_date"), "start_date", "end_date")
        return active.join(versions, "account_rk").where(in_force).select(
            "oper_date", F.col("account_rk").alias(f"{side}_account_rk"), F.col("ledger").alias(f"{side}_ledger"), F.col("currency_rk").alias(f"{side}_currency"))

    totals = [F.sum("entries").alias("entries"), money(F.sum("amount")).alias("amount")]
    by_debit = pairs.join(mapped("debet"), ["oper_date", "debet_account_rk"]).groupBy("oper_date", "debet_ledger", "credit_account_rk").agg(*totals)
    by_both = by_debit.join(mapped("credit"), ["oper_date", "credit_account_rk"]).groupBy("oper_date", "debet_ledger", "credit_ledger", "credit_currency").agg(*totals)
    rates = daily_rates(src.rates, first, last)
    at_rate = (F.col("credit_currency") == F.col("r_currency_rk")) & (F.col("oper_date") == F.col("rate_day"))
    return by_both.join(rates, at_rate, "left").groupBy(
        F.trunc("oper_date", "month").alias("month_start"), F.col("debet_ledger").alias("debit_ledger"), "credit_ledger",
    ).agg(F.sum("entries").alias("entries"), money(F.sum(times_rate(F.col("amount"), rate_or_one(F.col("reduced_cource"))))).alias("amount_rub"))
