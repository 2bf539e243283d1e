"""How old the money in each account's month-end balance is.

Decreases use up the oldest money first, so a balance consists of the latest
increases.  What was added within an age band is the difference of two running
totals of the account's increases.  Postings are reduced to one row per account
and day first; these are read once in order, so that a task sorts
few narrow rows and keeps no table of sums in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, money
from ledgerflow.operators.statements import sole_type
from ledgerflow.operators.turnover import posting_legs
from ledgerflow.sources.tables import LedgerSources

#: Age bands in days, both ends included; what is older than the last goes to ``age_over_180``.
BANDS = ((0, 30), (31, 90), (91, 180))


def balance_ageing(src: LedgerSources) -> DataFrame:
    """Every month-end balance above 0, split by the age in days of the postings that it consists of.

    Assets grow by debit legs, liabilities by credit legs; only amounts above 0
    count, repeated postings each time.  ``age_over_180`` also takes what no posting
    explains.  A month end with several different balances, or with account versions
    that do not agree on one of the types ``A`` and ``P``, has no row; repeated and NULL balances are passed over.
    """
    ends = (
        src.balances.where(F.col("on_date") == F.last_day("on_date"))
        .groupBy("account_rk", "on_date")
        .agg(F.min("balance_out").alias("balance_out"), F.max("balance_out").alias("_most"))
        .where("balance_out = _most and balance_out > 0")
        .drop("_most")
    )
    typed = sole_type(src.accounts, ends, F.col("on_date"), one_version=False)
    nothing, zero = F.lit(None).cast(MONEY), F.lit(0).cast(MONEY)
    days = (
        posting_legs(src.postings)
        .where("account_rk is not null and oper_date is not null")
        .groupBy("account_rk", F.col("oper_date").alias("day"))
        .agg(*[money(F.sum(F.greatest(amount, zero))).alias(kind) for kind, amount in (("A", "debet_amount"), ("P", "credit_amount"))])
        .where("A > 0 or P > 0")
    )
    # the totals wanted for each balance: up to its day, and up to the day before each band
    limits = [BANDS[0][0], *[last + 1 for _, last in BANDS]]
    marks = typed.withColumn("limit", F.explode(F.array(*map(F.lit, limits)))).withColumn("day", F.expr("date_sub(on_date, `limit`)"))
    timeline = days.unionByName(marks.withColumns({"A": nothing, "P": nothing}), allowMissingColumns=True)
    so_far = Window.partitionBy("account_rk").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.when(F.col("char_type") == "A", F.col("_A")).otherwise(F.col("_P"))
    totals = (
        timeline.withColumns({f"_{kind}": F.sum(kind).over(so_far) for kind in "AP"})
        .where("on_date is not null")
        .groupBy("account_rk", "on_date", "balance_out")
        .agg(*[F.coalesce(F.max(F.when(F.col("limit") == limit, total)), zero).alias(f"_to_{limit}") for limit in limits])
    )

    def increase(first: int, last: int) -> Column:
        return money(F.col(f"_to_{first}") - F.col(f"_to_{last + 1}"))

    aged = totals.withColumn("_left", F.col("balance_out"))
    for first, last in BANDS:
        part = f"age_{first}_{last}"
        aged = aged.withColumn(part, F.least("_left", increase(first, last))).withColumn("_left", money(F.col("_left") - F.col(part)))
    return aged.select("account_rk", "on_date", "balance_out", *[f"age_{first}_{last}" for first, last in BANDS], F.col("_left").alias("age_over_180"))
