"""Analytics over postings, balances and turnover.

Aggregations group first and join afterwards wherever the result allows it, so
heavily used accounts are reduced map-side before any shuffle.  Per-group
rankings use a two-phase top-k (per group and hash bucket, then per group), so
no task ever holds all accounts of a month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import month_end, month_start, previous_month_end
from ledgerflow.functions.money import MONEY, ROUBLE_CODES, money, rate_or_one, times_rate
from ledgerflow.functions.validity import valid_on, valid_on_col
from ledgerflow.operators.joins import count_keys, skew_split_join
from ledgerflow.operators.trial_balance import ledger_digits, ledger_prefix
from ledgerflow.operators.turnover import posting_legs
from ledgerflow.sources.tables import LedgerSources


def _legs(postings: DataFrame) -> DataFrame:
    return posting_legs(
        postings.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
    ).where(F.col("account_rk").isNotNull())


def account_activity_span(postings: DataFrame) -> DataFrame:
    """First and last posting day and leg counts of every account in the postings."""
    return _legs(postings).groupBy("account_rk").agg(
        F.min("oper_date").alias("first_oper_date"),
        F.max("oper_date").alias("last_oper_date"),
        F.count(F.when(F.col("side") == "credit", F.lit(1))).alias("credit_legs"),
        F.count(F.when(F.col("side") == "debit", F.lit(1))).alias("debit_legs"),
    )


def dormant_accounts(postings: DataFrame, accounts: DataFrame, d: dt.date) -> DataFrame:
    """Accounts in force on ``d`` with no posting leg in ``d``'s month."""
    in_force = valid_on(accounts, d).select("account_rk").distinct()
    month = postings.where(
        (F.col("oper_date") >= F.lit(month_start(d))) & (F.col("oper_date") <= F.lit(month_end(d)))
    )
    active = _legs(month).select(F.col("account_rk").alias("a_account_rk")).distinct()
    return in_force.join(active, F.col("account_rk") == F.col("a_account_rk"), "left_anti")


def daily_posting_stats(postings: DataFrame) -> DataFrame:
    """Posting count, amount totals and rows with a NULL amount per operation day."""
    return postings.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("postings"),
        money(F.sum("credit_amount")).alias("credit_amount"),
        money(F.sum("debet_amount")).alias("debet_amount"),
        F.count(F.when(F.col("credit_amount").isNull() | F.col("debet_amount").isNull(), F.lit(1))).alias(
            "null_amounts"
        ),
    )


def posting_amount_quantiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of credit amounts per day.

    ``percentile_approx`` finds an amount of the day whose rank is within
    ``n / accuracy`` of the exact rank; its sketches merge map-side but hold
    doubles, so a second pass looks up the stored amount behind each.  The
    quantiles are one row per day, which bounds their broadcast.
    """
    amounts = postings.where(F.col("oper_date").isNotNull() & F.col("credit_amount").isNotNull()).select(
        "oper_date", "credit_amount", F.col("credit_amount").cast("double").alias("_double")
    )
    q = F.percentile_approx("_double", [0.5, 0.9, 0.99], accuracy)
    days = amounts.groupBy("oper_date").agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q"))
    return amounts.join(F.broadcast(days), "oper_date").groupBy("oper_date", "amounts").agg(
        *[
            F.min(F.when(F.col("_double") == F.col("_q")[i], F.col("credit_amount"))).cast(MONEY).alias(name)
            for i, name in enumerate(["p50", "p90", "p99"])
        ]
    )


def approx_active_accounts(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Posting count and approximate number of distinct accounts posting per day (HyperLogLog++)."""
    dated = postings.where(F.col("oper_date").isNotNull())
    legs = posting_legs(
        dated.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
    )
    return legs.groupBy("oper_date").agg(
        F.count(F.when(F.col("side") == "credit", F.lit(1))).alias("postings"),
        F.approx_count_distinct("account_rk", rsd).alias("active_accounts"),
    )


def counterparty_flows(postings: DataFrame) -> DataFrame:
    """Monthly count and sums of postings per credit and debit account pair."""
    both = postings.where(
        F.col("oper_date").isNotNull() & F.col("credit_account_rk").isNotNull() & F.col("debet_account_rk").isNotNull()
    )
    return both.groupBy(
        F.trunc("oper_date", "month").alias("month_start"), "credit_account_rk", "debet_account_rk"
    ).agg(
        F.count(F.lit(1)).alias("postings"),
        money(F.sum("credit_amount")).alias("credit_amount"),
        money(F.sum("debet_amount")).alias("debet_amount"),
    )


def hot_account_legs(postings: DataFrame) -> DataFrame:
    """Non-NULL legs per account."""
    return _legs(postings).groupBy("account_rk").agg(F.count(F.lit(1)).alias("legs"))


def hot_accounts(postings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts carrying at least ``min_share`` of all non-NULL posting legs."""
    per_account = hot_account_legs(postings)
    total = per_account.agg(F.sum("legs")).first()[0] or 0
    if total == 0:
        return per_account.where(F.lit(False)).select("account_rk", "legs", F.lit(0.0).alias("share"))
    return per_account.where(F.col("legs") >= F.lit(min_share * total)).select(
        "account_rk", "legs", (F.col("legs") / F.lit(float(total))).alias("share")
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order: list[Column],
    spread_col: str,
    k: int,
    rank_col: str,
    buckets: int | None = None,
) -> DataFrame:
    """Rows ranked 1..k within each group, ranked in two phases.

    Phase one ranks within ``(group, hash(spread_col) % buckets)`` and keeps the
    top k of each bucket; phase two ranks those at most ``k * buckets`` rows per
    group.  The top k of a group are always among its buckets' top k.  By
    default there are as many buckets as shuffle partitions (at least 64), so
    a large group is spread over the whole cluster in phase one.
    """
    if buckets is None:
        buckets = max(64, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    bucket = F.pmod(F.xxhash64(F.col(spread_col)), F.lit(buckets))
    first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    pre = (
        df.withColumn("_bucket", bucket)
        .withColumn("_r", F.row_number().over(first))
        .where(F.col("_r") <= k)
        .drop("_r", "_bucket")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return pre.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


def top_accounts_by_turnover(turnover: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest rouble turnover per calendar month."""
    per = turnover.groupBy(F.trunc("on_date", "month").alias("month_start"), "account_rk").agg(
        money(
            F.sum(F.coalesce(F.col("credit_amount_rub"), F.lit(0)) + F.coalesce(F.col("debet_amount_rub"), F.lit(0)))
        ).alias("turnover_rub")
    )
    ranked = top_k_per_group(
        per, ["month_start"], [F.col("turnover_rub").desc(), F.col("account_rk").asc()], "account_rk", k, "rank"
    )
    return ranked.select("month_start", "rank", "account_rk", "turnover_rub")


def currency_exposure(src: LedgerSources, s: dt.date) -> DataFrame:
    """Balances on snapshot date ``s`` per currency code, native and in roubles at the rate of ``s``."""
    bal = src.balances.where(F.col("on_date") == F.lit(s)).select("account_rk", "balance_out")
    acc = valid_on(src.accounts, s).select(F.col("account_rk").alias("a_account_rk"), "currency_rk")
    cur = valid_on(src.currencies, s).select(F.col("currency_rk").alias("c_currency_rk"), "currency_code")
    rate = valid_on(src.rates, s).select(F.col("currency_rk").alias("r_currency_rk"), "reduced_cource")
    joined = (
        bal.join(acc, F.col("account_rk") == F.col("a_account_rk"), "inner")
        .join(cur, F.col("currency_rk") == F.col("c_currency_rk"), "inner")
        .join(rate, F.col("currency_rk") == F.col("r_currency_rk"), "left")
    )
    return joined.groupBy("currency_code").agg(
        F.countDistinct(F.when(F.col("balance_out").isNotNull(), F.col("account_rk"))).alias("accounts"),
        money(F.sum("balance_out")).alias("balance_native"),
        money(F.sum(times_rate(F.col("balance_out"), rate_or_one(F.col("reduced_cource"))))).alias("balance_rub"),
    )


def _one_per_key(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Keys with exactly one row, with that row's values."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in value_cols])
        .where(F.col("_n") == 1)
        .drop("_n")
    )


def fx_revaluation(src: LedgerSources, d: dt.date) -> DataFrame:
    """Revaluation of foreign-currency opening balances over ``d``'s month from rate changes."""
    s0, s1 = previous_month_end(d), month_end(d)
    acc = _one_per_key(valid_on(src.accounts, s1), "account_rk", ["currency_rk"])
    cur = _one_per_key(
        valid_on(src.currencies, s1).select("currency_rk", "currency_code"), "currency_rk", ["currency_code"]
    ).where(F.col("currency_code").isNotNull() & ~F.col("currency_code").isin(*ROUBLE_CODES))
    r0 = _one_per_key(valid_on(src.rates, s0), "currency_rk", ["reduced_cource"]).select(
        F.col("currency_rk").alias("r0_currency_rk"), F.col("reduced_cource").alias("rate_start")
    )
    r1 = _one_per_key(valid_on(src.rates, s1), "currency_rk", ["reduced_cource"]).select(
        F.col("currency_rk").alias("r1_currency_rk"), F.col("reduced_cource").alias("rate_end")
    )
    bal = _one_per_key(
        src.balances.where((F.col("on_date") == F.lit(s0)) & F.col("balance_out").isNotNull()),
        "account_rk",
        ["balance_out"],
    ).select(F.col("account_rk").alias("b_account_rk"), F.col("balance_out").alias("balance"))
    joined = (
        acc.join(cur, "currency_rk", "inner")
        .join(r0, F.col("currency_rk") == F.col("r0_currency_rk"), "inner")
        .join(r1, F.col("currency_rk") == F.col("r1_currency_rk"), "inner")
        .join(bal, F.col("account_rk") == F.col("b_account_rk"), "inner")
    )
    return joined.select(
        "account_rk",
        "currency_code",
        "balance",
        "rate_start",
        "rate_end",
        money(times_rate(F.col("balance"), (F.col("rate_end") - F.col("rate_start")).cast("decimal(14,8)"))).alias(
            "revaluation"
        ),
    )


def ledger_turnover_daily(src: LedgerSources, turnover: DataFrame) -> DataFrame:
    """Daily rouble turnover per ledger account and chapter, from turnover rows.

    Each row joins its account's versions and the ledger versions in force on
    its day whose digits equal the number's prefix; every combination counts.
    """
    acc = src.accounts.select(
        F.col("account_rk").alias("a_account_rk"), "account_number", "data_actual_date", "data_actual_end_date"
    )
    led = src.ledger.select(
        ledger_digits(F.col("ledger_account")).alias("ledger_account"), "chapter", "start_date", "end_date"
    )
    joined = turnover.join(
        acc,
        (F.col("account_rk") == F.col("a_account_rk"))
        & valid_on_col(F.col("on_date"), "data_actual_date", "data_actual_end_date"),
        "inner",
    ).join(
        led,
        (ledger_prefix(F.col("account_number")) == F.col("ledger_account"))
        & valid_on_col(F.col("on_date"), "start_date", "end_date"),
        "inner",
    )
    return joined.groupBy("on_date", "ledger_account", "chapter").agg(
        money(F.sum("credit_amount_rub")).alias("credit_amount_rub"),
        money(F.sum("debet_amount_rub")).alias("debet_amount_rub"),
    )


def turnover_trend_fit(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Least-squares line through each ledger line's daily rouble turnover over ``[start, end)``.

    Days without a row count as 0, so the sums over ``x`` have closed forms and
    only the rows present are aggregated.
    """
    n = (end - start).days
    sx = n * (n - 1) / 2.0
    sxx = (n - 1) * n * (2 * n - 1) / 6.0
    y = (F.coalesce(F.col("credit_amount_rub"), F.lit(0)) + F.coalesce(F.col("debet_amount_rub"), F.lit(0))).cast("double")
    x = F.datediff(F.col("on_date"), F.lit(start)).cast("double")
    sums = daily.where((F.col("on_date") >= F.lit(start)) & (F.col("on_date") < F.lit(end))).groupBy(
        "ledger_account", "chapter"
    ).agg(F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"))
    denom = n * sxx - sx * sx
    slope = (F.lit(float(n)) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    return sums.select(
        "ledger_account",
        "chapter",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.lit(sx)) / F.lit(float(n))).alias("intercept"),
        F.lit(n).cast("int").alias("days"),
    )


def _rollforward_eligible(src: LedgerSources, d: dt.date, *, need_closing: bool) -> DataFrame:
    s0, s1 = previous_month_end(d), month_end(d)
    versions = _one_per_key(valid_on(src.accounts, s1), "account_rk", ["char_type"]).where(
        F.col("char_type").isin("A", "P")
    )

    def snapshot(day: dt.date, name: str) -> DataFrame:
        rows = src.balances.where(F.col("on_date") == F.lit(day))
        return _one_per_key(rows, "account_rk", ["balance_out"]).where(F.col("balance_out").isNotNull()).select(
            F.col("account_rk").alias(f"{name}_rk"), F.col("balance_out").alias(name)
        )

    eligible = versions.join(snapshot(s0, "opening"), F.col("account_rk") == F.col("opening_rk"), "inner")
    if need_closing:
        eligible = eligible.join(snapshot(s1, "closing"), F.col("account_rk") == F.col("closing_rk"), "inner")
    return eligible


def _month_legs(postings: DataFrame, d: dt.date) -> DataFrame:
    month = postings.where(
        (F.col("oper_date") >= F.lit(month_start(d))) & (F.col("oper_date") <= F.lit(month_end(d)))
    )
    return _legs(month)


def balance_rollforward_check(src: LedgerSources, d: dt.date) -> DataFrame:
    """Month-end balance against opening balance plus the month's postings, per eligible account."""
    sums = _month_legs(src.postings, d).groupBy(F.col("account_rk").alias("l_account_rk")).agg(
        money(F.sum(F.coalesce(F.col("credit_amount"), F.lit(0)))).alias("credit_total"),
        money(F.sum(F.coalesce(F.col("debet_amount"), F.lit(0)))).alias("debit_total"),
    )
    joined = _rollforward_eligible(src, d, need_closing=True).join(
        sums, F.col("account_rk") == F.col("l_account_rk"), "left"
    )
    credit = F.coalesce(F.col("credit_total"), F.lit(0).cast(MONEY))
    debit = F.coalesce(F.col("debit_total"), F.lit(0).cast(MONEY))
    expected = money(
        F.when(F.col("char_type") == "A", F.col("opening") - credit + debit).otherwise(F.col("opening") + credit - debit)
    )
    return joined.select(
        "account_rk",
        "opening",
        credit.alias("credit_total"),
        debit.alias("debit_total"),
        expected.alias("expected"),
        "closing",
        money(F.col("closing") - expected).alias("difference"),
    )


def daily_balance_rollforward(src: LedgerSources, d: dt.date) -> DataFrame:
    """Each eligible account's balance on every day of ``d``'s month, rolled forward by its legs."""
    eligible = _rollforward_eligible(src, d, need_closing=False)
    signed = F.when(
        F.col("char_type") == "A",
        F.coalesce(F.col("debet_amount"), F.lit(0)) - F.coalesce(F.col("credit_amount"), F.lit(0)),
    ).otherwise(F.coalesce(F.col("credit_amount"), F.lit(0)) - F.coalesce(F.col("debet_amount"), F.lit(0)))
    kinds = eligible.select(F.col("account_rk").alias("k_account_rk"), F.col("char_type").alias("k_type"))
    per_day = (
        _month_legs(src.postings, d)
        .groupBy("oper_date", "account_rk")
        .agg(
            money(F.sum(F.coalesce(F.col("credit_amount"), F.lit(0)))).alias("credit_amount"),
            money(F.sum(F.coalesce(F.col("debet_amount"), F.lit(0)))).alias("debet_amount"),
        )
        .join(kinds, F.col("account_rk") == F.col("k_account_rk"), "inner")
        .withColumn("char_type", F.col("k_type"))
        .select(F.col("account_rk").alias("m_account_rk"), F.col("oper_date").alias("m_day"), signed.alias("movement"))
    )
    grid = eligible.select(
        "account_rk",
        "opening",
        F.explode(F.sequence(F.lit(month_start(d)), F.lit(month_end(d)), F.expr("interval 1 day"))).alias("day"),
    )
    w = Window.partitionBy("account_rk").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rolled = grid.join(
        per_day, (F.col("account_rk") == F.col("m_account_rk")) & (F.col("day") == F.col("m_day")), "left"
    ).withColumn("moved", F.sum(F.coalesce(F.col("movement"), F.lit(0))).over(w))
    return rolled.select("account_rk", "day", money(F.col("opening") + F.col("moved")).alias("balance"))


def posting_anomaly_scores(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Score every posting for review: unusual amount, rare account pair, unknown accounts.

    * ``amount_z``: z-score of ``ln(1 + |credit_amount|)`` against all postings
      of the same credit account (0 when the account has one posting or no spread);
    * ``pair_share``: share of the credit account's postings that go to this
      debit account (rare pairs score high through ``-ln(pair_share)``);
    * ``unknown_accounts``: legs (0 to 2) whose account has no version in force
      on the operation day.

    ``score = |amount_z| + -ln(pair_share) + 3 * unknown_accounts``.  Statistics
    and version periods belong to an account, so they are put together for each
    distinct account pair, and the postings are shuffled once, to meet their
    pair; the rows of hot pairs are dealt to several tasks.
    """
    amount = F.log1p(F.abs(F.col("credit_amount").cast("double")))
    base = postings.withColumn("_amount", amount)
    pairs = count_keys(postings, ["credit_account_rk", "debet_account_rk"])
    periods = (
        accounts.where("data_actual_date is not null and data_actual_end_date is not null")
        .groupBy(F.col("account_rk").alias("v_account"))
        .agg(F.collect_set(F.struct("data_actual_date", "data_actual_end_date")).alias("_periods"))
    )
    per_account = (
        base.groupBy(F.col("credit_account_rk").alias("s_account"))
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("_amount").alias("_mean"), F.stddev_pop("_amount").alias("_sd"))
        .join(periods.withColumnRenamed("_periods", "_c_periods"), F.col("s_account") == F.col("v_account"), "left")
        .drop("v_account")
    )
    features = (
        pairs.select(F.col("credit_account_rk").alias("p_credit"), F.col("debet_account_rk").alias("p_debit"), F.col("n").alias("_pair_n"))
        .join(per_account, F.col("p_credit").eqNullSafe(F.col("s_account")), "left")
        .join(periods.withColumnRenamed("_periods", "_d_periods"), F.col("p_debit") == F.col("v_account"), "left")
        .drop("s_account", "v_account")
    )
    scored = skew_split_join(
        base, features, ["credit_account_rk", "debet_account_rk"], ["p_credit", "p_debit"], counts=pairs
    )

    def unknown_on_day(periods: str) -> Column:
        in_force = F.exists(periods, lambda p: F.col("oper_date").between(p["data_actual_date"], p["data_actual_end_date"]))
        return F.when(in_force, 0).otherwise(1)

    z = F.when((F.col("_sd") > 0) & F.col("_amount").isNotNull(), (F.col("_amount") - F.col("_mean")) / F.col("_sd")).otherwise(
        F.lit(0.0)
    )
    share = (F.col("_pair_n") / F.col("_n")).cast("double")
    unknown = (unknown_on_day("_c_periods") + unknown_on_day("_d_periods")).cast("int")
    return scored.select(
        "oper_date",
        "credit_account_rk",
        "debet_account_rk",
        "credit_amount",
        "debet_amount",
        "loaded_at",
        z.alias("amount_z"),
        share.alias("pair_share"),
        unknown.alias("unknown_accounts"),
        (F.abs(z) - F.log(share) + F.lit(3.0) * unknown).alias("score"),
    )
