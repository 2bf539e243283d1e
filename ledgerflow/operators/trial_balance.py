"""Form 101: the monthly trial balance per chapter, ledger account and characteristic.

For report date ``d`` in month ``M`` every combination, in force on ``d``, of a
ledger version, an account version whose number starts with the ledger digits
and the account's currency version is joined to

* the account's balance snapshots dated the day before ``M`` (none: one NULL row),
* the currency's rate versions in force on ``d`` (none: one NULL row),
* the account's daily turnover rows in ``M`` (none: one NULL row),

and summed into rouble, foreign and total columns.  Because the turnover rows
are joined before summing, an opening balance counts once per turnover row of
its account; ``opening_once`` counts it once instead.

Rather than materialising that fan-out, balances and turnover are reduced to one
row per account first, carrying their row counts, and the counts multiply the
sums.  With exact decimals the result is identical, and the shuffles move one
row per account instead of one per account and day.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_end, month_start, previous_month_end
from ledgerflow.functions.money import MONEY, is_rouble, money, rate_or_one, times_count, times_rate
from ledgerflow.functions.validity import overlapping, valid_on
from ledgerflow.sources.schemas import REPORT_COLUMNS, REPORT_VALUE_COLUMNS
from ledgerflow.sources.tables import LedgerSources

#: What tells the lines of one month's report apart.
LINE_KEYS = ["chapter", "ledger_account", "characteristic"]


def ledger_prefix(number: Column) -> Column:
    """The five-character ledger prefix of an account number."""
    return F.substring(number, 1, 5)


def ledger_digits(ledger_account: Column) -> Column:
    """A ledger account number written as plain decimal digits."""
    return ledger_account.cast("string")


def _dates_array(dates: list[dt.date]) -> Column:
    return F.array(*[F.lit(d) for d in sorted(set(dates))])


def _in_force_on(dates: list[dt.date], start: str, end: str) -> Column:
    """The report dates (a small literal array) that fall within ``[start, end]``, both set."""
    return F.filter(
        _dates_array(dates),
        lambda x: F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(start) <= x) & (x <= F.col(end)),
    )


def _versions_on(df: DataFrame, dates: list[dt.date], start: str, end: str) -> DataFrame:
    """Each version row once per report date it is in force on, as column ``report_date``."""
    pruned = overlapping(df, min(dates), max(dates), start, end)
    return pruned.withColumn("report_date", F.explode(_in_force_on(dates, start, end)))


def mapped_accounts_on(src: LedgerSources, dates: list[dt.date]) -> DataFrame:
    """Account versions in force on each report date with their ledger and currency versions in force then.

    Ledger and currency tables have a fixed size, so their joins are broadcast
    by the planner; account versions stay partitioned.
    """
    ledger = _versions_on(src.ledger, dates, "start_date", "end_date").select(
        F.col("report_date").alias("l_date"), ledger_digits(F.col("ledger_account")).alias("ledger_digits"), "chapter"
    )
    acc = _versions_on(src.accounts, dates, "data_actual_date", "data_actual_end_date").select(
        "report_date", "account_rk", "account_number", "char_type", "currency_rk"
    )
    cur = _versions_on(src.currencies, dates, "data_actual_date", "data_actual_end_date").select(
        F.col("report_date").alias("c_date"), F.col("currency_rk").alias("c_currency_rk"), "currency_code"
    )
    return (
        acc.join(
            ledger,
            (F.col("report_date") == F.col("l_date")) & (ledger_prefix(F.col("account_number")) == F.col("ledger_digits")),
            "inner",
        )
        .join(cur, (F.col("report_date") == F.col("c_date")) & (F.col("currency_rk") == F.col("c_currency_rk")), "inner")
        .select(
            "report_date",
            "account_rk",
            "currency_rk",
            "currency_code",
            "chapter",
            F.col("ledger_digits").alias("ledger_account"),
            F.col("char_type").alias("characteristic"),
        )
    )


def mapped_accounts(src: LedgerSources, d: dt.date) -> DataFrame:
    """Account versions in force on ``d`` with their ledger and currency versions in force on ``d``."""
    return mapped_accounts_on(src, [d]).drop("report_date")


def _opening_on(src: LedgerSources, dates: list[dt.date]) -> DataFrame:
    """Balance snapshots of the day before each report month, reduced per report date and account."""
    days = sorted({previous_month_end(d) for d in dates})
    matching = F.filter(_dates_array(dates), lambda x: F.date_sub(F.trunc(x, "month"), 1) == F.col("on_date"))
    return (
        src.balances.where(F.col("on_date").isin(days))
        .withColumn("b_date", F.explode(matching))
        .groupBy("b_date", F.col("account_rk").alias("b_account_rk"))
        .agg(F.count(F.lit(1)).alias("n_bal"), money(F.sum("balance_out")).alias("sum_bal"))
    )


def _month_turnover_on(turnover: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Turnover rows of each report month, reduced per report date and account with their count."""
    first, last = min(month_start(d) for d in dates), max(month_end(d) for d in dates)
    matching = F.filter(_dates_array(dates), lambda x: F.trunc(x, "month") == F.trunc(F.col("on_date"), "month"))
    return (
        turnover.where((F.col("on_date") >= F.lit(first)) & (F.col("on_date") <= F.lit(last)))
        .withColumn("t_date", F.explode(matching))
        .groupBy("t_date", F.col("account_rk").alias("t_account_rk"))
        .agg(
            F.count(F.lit(1)).alias("n_turn"),
            money(F.sum("credit_amount_rub")).alias("sum_cre"),
            money(F.sum("debet_amount_rub")).alias("sum_deb"),
        )
    )


def closing_columns(df: DataFrame) -> DataFrame:
    """Derive ``balance_out_*`` from opening and turnover, treating NULL parts as 0.

    Assets: in - credit + debit; liabilities: in + credit - debit; any other
    characteristic gives NULL parts and a total of 0.
    """
    def part(cls: str) -> Column:
        bal, deb, cre = (F.coalesce(F.col(f"{m}_{cls}"), F.lit(0)) for m in ("balance_in", "turn_deb", "turn_cre"))
        return money(
            F.when(F.col("characteristic") == "A", bal - cre + deb).when(F.col("characteristic") == "P", bal + cre - deb)
        )

    rub, val = part("rub"), part("val")
    return df.withColumns(
        {
            "balance_out_rub": rub,
            "balance_out_val": val,
            "balance_out_total": money(F.coalesce(val, F.lit(0)) + F.coalesce(rub, F.lit(0))),
        }
    )


def to_report_layout(df: DataFrame) -> DataFrame:
    """All 29 report columns in report order; missing value columns become typed NULLs."""
    present = set(df.columns)
    return df.select(
        [F.col(c) for c in REPORT_COLUMNS[:5]]
        + [F.col(c).cast(MONEY).alias(c) if c in present else F.lit(None).cast(MONEY).alias(c) for c in REPORT_VALUE_COLUMNS]
    )


def trial_balance_on(
    src: LedgerSources, turnover: DataFrame, dates: list[dt.date], *, opening_once: bool = False
) -> DataFrame:
    """Form 101 for the month of every date in ``dates`` (at most one per month), in one plan.

    Each report uses its own date for validity and rates, its month for
    turnover and the day before its month for opening balances, exactly as a
    report run alone; months are told apart by ``from_date`` and ``to_date``.
    """
    return to_report_layout(_report_lines_on(src, turnover, dates, opening_once=opening_once))


def account_parts_on(src: LedgerSources, turnover: DataFrame, dates: list[dt.date]) -> DataFrame:
    """``from_date, chapter, ledger_account, characteristic, account_rk, part``: what each account adds to the closing total of a line."""
    parts = _report_lines_on(src, turnover, dates, "account_rk")
    return parts.select("from_date", *LINE_KEYS, "account_rk", F.col("balance_out_total").alias("part"))


def _report_lines_on(
    src: LedgerSources, turnover: DataFrame, dates: list[dt.date], *also_by: str, opening_once: bool = False
) -> DataFrame:
    """Opening, turnover and closing sums of each month and line, or of finer groups if ``also_by`` names more columns."""
    if len({month_start(d) for d in dates}) != len(dates):
        raise ValueError("give at most one report date per month")
    rates = _versions_on(src.rates, dates, "data_actual_date", "data_actual_end_date").select(
        F.col("report_date").alias("r_date"), F.col("currency_rk").alias("r_currency_rk"), "reduced_cource"
    )
    facts = (
        mapped_accounts_on(src, dates)
        .join(
            _opening_on(src, dates),
            (F.col("report_date") == F.col("b_date")) & (F.col("account_rk") == F.col("b_account_rk")),
            "left",
        )
        .join(
            _month_turnover_on(turnover, dates),
            (F.col("report_date") == F.col("t_date")) & (F.col("account_rk") == F.col("t_account_rk")),
            "left",
        )
        .join(rates, (F.col("report_date") == F.col("r_date")) & (F.col("currency_rk") == F.col("r_currency_rk")), "left")
    )
    n_bal = F.greatest(F.coalesce(F.col("n_bal"), F.lit(0)), F.lit(1))
    n_turn = F.greatest(F.coalesce(F.col("n_turn"), F.lit(0)), F.lit(1))
    balance = times_count(F.col("sum_bal"), F.lit(1) if opening_once else n_turn)
    converted = times_rate(balance, rate_or_one(F.col("reduced_cource")))
    deb = times_count(F.col("sum_deb"), n_bal)
    cre = times_count(F.col("sum_cre"), n_bal)
    rub = is_rouble(F.col("currency_code"))
    val = ~rub
    zero = F.lit(0)
    sums = {
        "balance_in_rub": F.when(rub, balance).otherwise(zero),
        "balance_in_val": F.when(val, converted).otherwise(zero),
        "balance_in_total": F.when(rub, balance).otherwise(converted),
        "turn_deb_rub": F.when(rub, deb).otherwise(zero),
        "turn_deb_val": F.when(val, deb).otherwise(zero),
        "turn_deb_total": F.coalesce(deb, zero),
        "turn_cre_rub": F.when(rub, cre).otherwise(zero),
        "turn_cre_val": F.when(val, cre).otherwise(zero),
        "turn_cre_total": F.coalesce(cre, zero),
    }
    report = facts.groupBy("report_date", *LINE_KEYS, *also_by).agg(
        *[money(F.sum(expr)).alias(name) for name, expr in sums.items()]
    )
    report = report.withColumns(
        {"from_date": F.trunc("report_date", "month"), "to_date": F.last_day("report_date")}
    )
    return closing_columns(report)


def trial_balance(src: LedgerSources, turnover: DataFrame, d: dt.date, *, opening_once: bool = False) -> DataFrame:
    """The 29-column Form 101 for the month holding ``d``, from ``turnover`` rows of that month."""
    return trial_balance_on(src, turnover, [d], opening_once=opening_once)


def trial_balance_lines(src: LedgerSources, turnover: DataFrame, d: dt.date, ledger_accounts: list[str]) -> DataFrame:
    """The lines of ``trial_balance`` for some ledger accounts; of the others no account, balance or turnover is summed."""
    accounts = src.accounts.where(ledger_prefix(F.col("account_number")).isin(ledger_accounts))
    own = lambda df: df.join(accounts.select("account_rk"), "account_rk", "left_semi")
    part = replace(
        src, accounts=accounts, balances=own(src.balances), ledger=src.ledger.where(ledger_digits(F.col("ledger_account")).isin(ledger_accounts))
    )
    return trial_balance(part, own(turnover), d)


def turnover_weights_on(src: LedgerSources, dates: list[dt.date]) -> DataFrame:
    """``report_date, account_rk, weight``: how many times a report adds each turnover row of an account.

    That is once for every combination of its versions, opening snapshots and
    rates in force.  Accounts that a report leaves out have no row.
    """
    rates = (
        _versions_on(src.rates, dates, "data_actual_date", "data_actual_end_date")
        .groupBy("report_date", "currency_rk")
        .agg(F.count(F.lit(1)).alias("n_rate"))
    )
    snapshots = _opening_on(src, dates).select(
        F.col("b_date").alias("report_date"), F.col("b_account_rk").alias("account_rk"), "n_bal"
    )
    times = F.coalesce(F.col("n_bal"), F.lit(1)) * F.coalesce(F.col("n_rate"), F.lit(1))
    return (
        mapped_accounts_on(src, dates)
        .join(rates, ["report_date", "currency_rk"], "left")
        .join(snapshots, ["report_date", "account_rk"], "left")
        .groupBy("report_date", "account_rk")
        .agg(F.sum(times).alias("weight"))
    )


_MONEY_SUMS = [f"{m}_{c}" for m in ("balance_in", "turn_deb", "turn_cre", "balance_out") for c in ("rub", "val", "total")]


def chapter_totals(report: DataFrame) -> DataFrame:
    """Sums of the twelve value columns per month, chapter and characteristic."""
    return report.groupBy("from_date", "chapter", "characteristic").agg(
        *[money(F.sum(c)).alias(c) for c in _MONEY_SUMS]
    )


def asset_liability_totals(report: DataFrame) -> DataFrame:
    """Closing totals of asset and liability lines per chapter, and their difference."""
    out = report.groupBy("chapter").agg(
        money(F.coalesce(F.sum(F.when(F.col("characteristic") == "A", F.col("balance_out_total"))), F.lit(0))).alias(
            "assets"
        ),
        money(F.coalesce(F.sum(F.when(F.col("characteristic") == "P", F.col("balance_out_total"))), F.lit(0))).alias(
            "liabilities"
        ),
    )
    return out.withColumn("difference", money(F.col("assets") - F.col("liabilities")))


def report_month_continuity(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Closing total of each line in one month against its opening total in the next."""
    keys = ["chapter", "ledger_account", "characteristic"]
    a = earlier.groupBy(*keys).agg(F.sum("balance_out_total").alias("prev_out_total"))
    b = later.groupBy(*keys).agg(F.sum("balance_in_total").alias("next_in_total"))
    a = a.select(*[F.col(k).alias(f"a_{k}") for k in keys], "prev_out_total")
    b = b.select(*[F.col(k).alias(f"b_{k}") for k in keys], "next_in_total")
    cond = [F.col(f"a_{k}").eqNullSafe(F.col(f"b_{k}")) for k in keys]
    joined = a.join(b, cond, "full")
    return joined.select(
        *[F.coalesce(F.col(f"a_{k}"), F.col(f"b_{k}")).alias(k) for k in keys],
        money(F.col("prev_out_total")).alias("prev_out_total"),
        money(F.col("next_in_total")).alias("next_in_total"),
        money(F.coalesce(F.col("next_in_total"), F.lit(0)) - F.coalesce(F.col("prev_out_total"), F.lit(0))).alias("gap"),
    )


def opening_weights(src: LedgerSources, turnover: DataFrame, d: dt.date) -> DataFrame:
    """How many times each account's opening balance enters the Form 101 for ``d``.

    An opening balance is repeated once per turnover row of the month and per
    rate version in force (each at least once); this lists the factors per
    account version in the report so that inflated lines can be explained.
    """
    rates = (
        valid_on(src.rates, d)
        .groupBy(F.col("currency_rk").alias("r_currency_rk"))
        .agg(F.count(F.lit(1)).alias("rate_versions"))
    )
    joined = (
        mapped_accounts(src, d)
        .join(_month_turnover_on(turnover, [d]).drop("t_date"), F.col("account_rk") == F.col("t_account_rk"), "left")
        .join(rates, F.col("currency_rk") == F.col("r_currency_rk"), "left")
    )
    n_turn = F.coalesce(F.col("n_turn"), F.lit(0))
    n_rate = F.coalesce(F.col("rate_versions"), F.lit(0))
    return joined.select(
        "account_rk",
        "ledger_account",
        n_turn.alias("turnover_rows"),
        n_rate.alias("rate_versions"),
        (F.greatest(n_turn, F.lit(1)) * F.greatest(n_rate, F.lit(1))).alias("opening_weight"),
    )
