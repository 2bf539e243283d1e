"""Closing of every month: turnover, Form 101, its export, and where the turnover went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import money, times_count
from ledgerflow.operators.trial_balance import turnover_weights_on
from ledgerflow.plans import jobs, transfer
from ledgerflow.sources.marts import Warehouse
from ledgerflow.sources.tables import LedgerSources


def _total(amount: Column | str) -> Column:
    return money(F.coalesce(F.sum(amount), F.lit(0)))


def close_months(src: LedgerSources, warehouse: Warehouse, export_path: str) -> DataFrame:
    """Fill and export the reports of all months with postings; one row per month explains its turnover.

    The report leaves out turnover of accounts that it cannot place, and repeats
    that of accounts with several versions, snapshots or rates in force.  In
    every month ``turnover - unreported + repeated = report``, for debits and
    credits.  Each month is exported to its own folder ``month=yyyy-MM`` of
    ``export_path``.  Without any dated posting nothing is filled and no row returned.
    """
    month = lambda day: F.trunc(day, "month")
    months = sorted(r[0] for r in src.postings.where("oper_date is not null").select(month("oper_date")).distinct().collect())
    warehouse.create_marts()
    jobs.fill_reports(src, warehouse, months)
    report = warehouse.report().where(F.col("from_date").isin(months))
    by_month = report.withColumn("month", F.date_format("from_date", "yyyy-MM")).repartition("month")
    transfer.export_table(warehouse, by_month, export_path, "month")

    postings = src.postings.where("oper_date is not null").groupBy(month("oper_date").alias("from_date")).agg(F.count("*").alias("postings"))
    per_account = warehouse.turnover().groupBy(month("on_date").alias("from_date"), "account_rk").agg(
        F.count("*").alias("rows"), _total("debet_amount_rub").alias("deb"), _total("credit_amount_rub").alias("cre"))
    if months:
        weights = turnover_weights_on(src, [m.replace(day=15) for m in months])
        weights = weights.select(month("report_date").alias("from_date"), "account_rk", "weight")
        per_account = per_account.join(weights, ["from_date", "account_rk"], "left")
    else:
        per_account = per_account.withColumn("weight", F.lit(None).cast("bigint"))
    sides = ("deb", "cre")
    turnover = per_account.groupBy("from_date").agg(
        F.sum("rows").alias("turnover_rows"),
        *[_total(s).alias(f"turnover_{s}") for s in sides],
        *[_total(F.when(F.col("weight").isNull(), F.col(s))).alias(f"unreported_{s}") for s in sides],
        *[_total(F.when(F.col("weight") > 1, times_count(F.col(s), F.col("weight") - 1))).alias(f"repeated_{s}") for s in sides],
    )
    reported = report.groupBy("from_date").agg(
        F.count("*").alias("report_rows"), *[_total(f"turn_{s}_total").alias(f"report_{s}") for s in sides])
    joined = postings.join(turnover, "from_date", "left").join(reported, "from_date", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    amounts = [f"{part}_{s}" for part in ("turnover", "unreported", "repeated", "report") for s in sides]
    return joined.select("from_date", count("postings"), count("turnover_rows"), count("report_rows"),
                         *[money(F.coalesce(a, F.lit(0))).alias(a) for a in amounts])
