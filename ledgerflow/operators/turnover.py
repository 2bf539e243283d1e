"""Daily account turnover from double-entry postings.

Each posting gives a credit leg and a debit leg.  A leg is kept once per
version of its account in force on the operation day (by default only versions
that start in that day's month), and converted to roubles at every rate
version of the account's currency in force that day: credits at
``coalesce(rate, 1)``, debits at ``nullif(rate, 1)`` unless ``symmetric_fx``.

Plan shape, chosen for skewed, very large posting tables:

1. one scan of the posting range produces both legs (``inline`` of two structs);
2. legs are summed per ``(oper_date, account_rk)`` *before* any join, so the
   partial aggregate absorbs the clearing account that carries a tenth of all
   legs and the shuffle moves one row per account, day and map task;
3. the day sums join the account versions on ``account_rk`` with the validity
   range as a residual condition;
4. rates are expanded to one row per ``(currency_rk, day)`` over the range only
   (a fixed-size table), so the rate lookup is an equi-join Spark broadcasts
   when its measured size allows;
5. the final sum per ``(on_date, account_rk)`` reuses the join's partitioning.

Because amounts are exact decimals, summing legs first and multiplying by each
rate version afterwards equals converting every leg and summing, digit for digit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY, money, rate_or_one, rate_unless_one, times_rate
from ledgerflow.functions.validity import expand_daily, opened_in_month_col, overlapping, valid_on_col
from ledgerflow.operators.joins import count_keys, skew_split_join
from ledgerflow.sources.schemas import TURNOVER


def _null_money():
    return F.lit(None).cast(MONEY)


def posting_legs(postings: DataFrame) -> DataFrame:
    """Both legs of every posting from a single scan.

    Columns: ``oper_date, side, account_rk, credit_amount, debet_amount``; the
    other side's amount is a typed NULL.
    """
    return postings.select(
        "oper_date",
        F.inline(
            F.array(
                F.struct(
                    F.lit("credit").alias("side"),
                    F.col("credit_account_rk").alias("account_rk"),
                    F.col("credit_amount").alias("credit_amount"),
                    _null_money().alias("debet_amount"),
                ),
                F.struct(
                    F.lit("debit").alias("side"),
                    F.col("debet_account_rk").alias("account_rk"),
                    _null_money().alias("credit_amount"),
                    F.col("debet_amount").alias("debet_amount"),
                ),
            )
        ),
    )


def postings_in_range(postings: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Postings with ``start <= oper_date < end``; the bounds reach the Parquet scan."""
    return postings.where((F.col("oper_date") >= F.lit(start)) & (F.col("oper_date") < F.lit(end)))


def leg_sums(postings: DataFrame) -> DataFrame:
    """Credit and debit leg sums per ``(oper_date, account_rk)``; NULL accounts drop."""
    legs = posting_legs(postings.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"))
    return (
        legs.where(F.col("account_rk").isNotNull())
        .groupBy("oper_date", "account_rk")
        .agg(
            money(F.sum("credit_amount")).alias("credit_sum"),
            money(F.sum("debet_amount")).alias("debet_sum"),
        )
    )


def _kept_versions(
    keyed: DataFrame,
    accounts: DataFrame,
    start: dt.date,
    last: dt.date,
    all_valid_accounts: bool,
    *,
    split_hot: bool = False,
) -> DataFrame:
    """Join rows keyed by ``(oper_date, account_rk)`` to the account versions that keep them.

    With ``split_hot`` (for unaggregated legs, where one account may carry a
    large share of the rows) the rows of the heaviest accounts are dealt to several tasks.
    """
    acc = overlapping(accounts, start, last, "data_actual_date", "data_actual_end_date").select(
        F.col("account_rk").alias("v_account_rk"),
        "currency_rk",
        "data_actual_date",
        "data_actual_end_date",
    )
    in_force = valid_on_col(F.col("oper_date"), "data_actual_date", "data_actual_end_date")
    if not all_valid_accounts:
        in_force = in_force & opened_in_month_col(F.col("oper_date"))
    if split_hot:
        joined = skew_split_join(keyed, acc, ["account_rk"], ["v_account_rk"], "inner", extra=in_force)
    else:
        joined = keyed.join(acc, (F.col("account_rk") == F.col("v_account_rk")) & in_force, "inner")
    return joined.drop("v_account_rk", "data_actual_date", "data_actual_end_date")


def daily_rates(rates: DataFrame, start: dt.date, last: dt.date) -> DataFrame:
    """Every rate version in force per ``(currency_rk, day)`` within ``[start, last]``."""
    return expand_daily(rates, start, last, "data_actual_date", "data_actual_end_date", "rate_day").select(
        F.col("currency_rk").alias("r_currency_rk"), "rate_day", "reduced_cource"
    )


def _with_rates(kept: DataFrame, rates: DataFrame, start: dt.date, last: dt.date) -> DataFrame:
    r = daily_rates(rates, start, last)
    cond = (F.col("currency_rk") == F.col("r_currency_rk")) & (F.col("oper_date") == F.col("rate_day"))
    return kept.join(r, cond, "left").drop("r_currency_rk", "rate_day")


def account_turnover(
    postings: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
    **options: bool,
) -> DataFrame:
    """Turnover per ``(on_date, account_rk)`` for every day of ``[start, end)``.

    Each day uses itself as the as-of date for account validity, the opening
    month and rates, so the result equals running the days one by one.
    ``options`` are those of ``turnover_of_sums``.
    """
    if end <= start:
        return postings.sparkSession.createDataFrame([], TURNOVER)
    return turnover_of_sums(leg_sums(postings_in_range(postings, start, end)), accounts, rates, start, end, **options)


def turnover_of_sums(
    sums: DataFrame,
    accounts: DataFrame,
    rates: DataFrame,
    start: dt.date,
    end: dt.date,
    *,
    symmetric_fx: bool = False,
    all_valid_accounts: bool = False,
) -> DataFrame:
    """The same from leg sums as ``leg_sums`` gives them, all within ``[start, end)``."""
    last = end - dt.timedelta(days=1)
    kept = _kept_versions(sums, accounts, start, last, all_valid_accounts)
    conv = _with_rates(kept, rates, start, last)
    debit_rate = rate_or_one(F.col("reduced_cource")) if symmetric_fx else rate_unless_one(F.col("reduced_cource"))
    return conv.groupBy(F.col("oper_date").alias("on_date"), "account_rk").agg(
        money(F.sum("credit_sum")).alias("credit_amount"),
        money(F.sum(times_rate(F.col("credit_sum"), rate_or_one(F.col("reduced_cource"))))).alias("credit_amount_rub"),
        money(F.sum("debet_sum")).alias("debet_amount"),
        money(F.sum(times_rate(F.col("debet_sum"), debit_rate))).alias("debet_amount_rub"),
    )


def account_turnover_day(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, d: dt.date, **options: bool
) -> DataFrame:
    """Turnover for the single day ``d``."""
    return account_turnover(postings, accounts, rates, d, d + dt.timedelta(days=1), **options)


def posting_legs_converted(
    postings: DataFrame, accounts: DataFrame, rates: DataFrame, d: dt.date, *, all_valid_accounts: bool = False
) -> DataFrame:
    """Every kept leg of day ``d`` with each matching rate version, converted but not summed."""
    legs = posting_legs(postings.where(F.col("oper_date") == F.lit(d))).where(F.col("account_rk").isNotNull())
    kept = _kept_versions(legs, accounts, d, d, all_valid_accounts, split_hot=True)
    conv = _with_rates(kept, rates, d, d)
    rate = F.col("reduced_cource")
    return conv.select(
        F.col("oper_date").alias("on_date"),
        "account_rk",
        "credit_amount",
        F.when(F.col("side") == "credit", times_rate(F.col("credit_amount"), rate_or_one(rate))).alias(
            "credit_amount_rub"
        ),
        "debet_amount",
        F.when(F.col("side") == "debit", times_rate(F.col("debet_amount"), rate_unless_one(rate))).alias(
            "debet_amount_rub"
        ),
    )


def dropped_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs that daily turnover leaves out, each with its reason.

    ``no_account``: no version of the account is in force on the posting day
    (a NULL account included); ``not_opened_in_month``: versions are in force
    but none starts in that month.  The postings are read twice: once to count the
    legs of every ``(oper_date, account_rk)``, for which the reason is decided,
    and once to join the legs with those that have a reason.
    """
    legs = posting_legs(postings.where(F.col("oper_date").isNotNull()).select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"
    ))
    counts = count_keys(legs, ["oper_date", "account_rk"])
    acc = accounts.select(
        F.col("account_rk").alias("v_account_rk"), "data_actual_date", "data_actual_end_date"
    )
    cond = (F.col("account_rk") == F.col("v_account_rk")) & valid_on_col(
        F.col("oper_date"), "data_actual_date", "data_actual_end_date"
    )
    opened = F.max(F.when(F.col("v_account_rk").isNotNull(), opened_in_month_col(F.col("oper_date")).cast("int")))
    dropped = (
        counts.join(acc, cond, "left")
        .groupBy("oper_date", "account_rk")
        .agg(opened.alias("opened"))
        .where(F.coalesce(F.col("opened"), F.lit(0)) == 0)
        .select(
            F.col("oper_date").alias("f_oper_date"),
            F.col("account_rk").alias("f_account_rk"),
            "opened",
        )
    )
    joined = skew_split_join(
        legs, dropped, ["oper_date", "account_rk"], ["f_oper_date", "f_account_rk"], "inner", counts=counts
    )
    return joined.select(
        "oper_date",
        "side",
        "account_rk",
        F.when(F.col("side") == "credit", F.col("credit_amount")).otherwise(F.col("debet_amount")).alias("amount"),
        F.when(F.col("opened").isNull(), F.lit("no_account")).otherwise(F.lit("not_opened_in_month")).alias("reason"),
    )


def turnover_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored turnover rows that differ from freshly computed ones, with the amounts of both.

    ``drift`` is ``missing`` without a stored row, ``stale`` without a fresh one,
    else ``changed``.  The days listed need another fill.
    """
    keys = ["on_date", "account_rk"]
    amounts = [c for c in TURNOVER.names if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.lit(True).alias(f"in_{name}"), *[F.col(c).alias(f"{name}_{c}") for c in amounts])

    both = side(stored, "stored").join(side(fresh, "fresh"), keys, "full")
    equal = reduce(and_, [F.col(f"stored_{c}").eqNullSafe(F.col(f"fresh_{c}")) for c in amounts])
    drift = (
        F.when(F.col("in_stored").isNull(), "missing").when(F.col("in_fresh").isNull(), "stale").when(~equal, "changed")
    )
    return both.withColumn("drift", drift).where("drift is not null").select(
        *keys, "drift", *[f"{name}_{c}" for name in ("stored", "fresh") for c in amounts]
    )
