"""Why a Form 101 line's closing balance moved since the month before, account by account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import next_month_start
from ledgerflow.functions.money import MONEY, money
from ledgerflow.operators.sequence import number_rows
from ledgerflow.operators.trial_balance import LINE_KEYS, account_parts_on
from ledgerflow.operators.turnover import account_turnover
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.tables import LedgerSources

_COLUMNS = (
    "from_date date, chapter string, ledger_account string, characteristic string, account_rk bigint, "
    "previous_part decimal(23,8), current_part decimal(23,8), change decimal(23,8), change_rank int"
)


def report_line_changes(src: LedgerSources) -> DataFrame:
    """Accounts whose part of a report line changed from one month to the next, ranked by the size of the change.

    Compared are months with dated postings that follow such a month.  An
    account's part is what it adds to the line's closing total; it is 0 where the
    account is not in the line.  Equal changes are ranked by account.  Without two such months there is no row.

    A line can hold most accounts of the bank, so ranks do not come from one
    task for each line: all rows are numbered in order across tasks, and each
    line's first number is taken off.
    """
    spark = src.postings.sparkSession
    checkpoint_root(spark)
    dated = src.postings.where("oper_date is not null")
    months = {r[0] for r in dated.select(F.trunc("oper_date", "month")).distinct().collect()}
    compared = sorted(next_month_start(m) for m in months if next_month_start(m) in months)
    if not compared:
        return spark.createDataFrame([], _COLUMNS)
    read = sorted(set(compared) | {m for m in months if next_month_start(m) in months})
    turnover = account_turnover(src.postings, src.accounts, src.rates, read[0], next_month_start(read[-1]))
    parts = account_parts_on(src, turnover, [m.replace(day=15) for m in read])

    # every part is the current one of its month and the previous one of the next
    none = F.lit(0).cast(MONEY)
    now = parts.withColumn("previous_part", none).withColumnRenamed("part", "current_part")
    then = parts.withColumn("from_date", F.add_months("from_date", 1)).withColumn("current_part", none).withColumnRenamed("part", "previous_part")
    line = ["from_date", *LINE_KEYS]
    changes = (
        now.unionByName(then).where(F.col("from_date").isin(compared)).groupBy(*line, "account_rk")
        .agg(*[money(F.sum(p)).alias(p) for p in ("previous_part", "current_part")])
        .withColumn("change", money(F.col("current_part") - F.col("previous_part"))).where("change <> 0")
        .withColumn("_smallness", -F.abs("change"))
    )
    numbered = number_rows(changes, [*line, "_smallness", "account_rk"], "_number")
    first = numbered.groupBy(*[F.col(k).alias(f"_{k}") for k in line]).agg(F.min("_number").alias("_first"))
    own_line = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in line])
    return numbered.join(first, own_line).select(
        *line, "account_rk", "previous_part", "current_part", "change", (F.col("_number") - F.col("_first") + 1).cast("int").alias("change_rank"))
