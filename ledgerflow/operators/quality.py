"""Checks on the source data: invalid, repeated and late postings, load profiles.

Groupings over all posting columns rely on partial aggregation, so a group of
exact copies holding a large share of the rows still reduces map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.sources.schemas import POSTING, SOURCE_SCHEMAS
from ledgerflow.sources.tables import LedgerSources

POSTING_KEY = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount"]


def quarantine_reason():
    """The first validity rule a posting breaks, or NULL when it passes."""
    c, d = F.col("credit_amount"), F.col("debet_amount")
    return (
        F.when(F.col("oper_date").isNull(), F.lit("no_date"))
        .when(F.col("credit_account_rk").isNull() | F.col("debet_account_rk").isNull(), F.lit("no_account"))
        .when(c.isNull() & d.isNull(), F.lit("no_amount"))
        .when(F.coalesce(c < 0, F.lit(False)) | F.coalesce(d < 0, F.lit(False)), F.lit("negative_amount"))
        .when(F.col("credit_account_rk") == F.col("debet_account_rk"), F.lit("same_account"))
    )


def flagged_postings(postings: DataFrame) -> DataFrame:
    """Postings with the ``reason`` for which they fail, NULL for valid ones."""
    return postings.select(*POSTING.names, quarantine_reason().alias("reason"))


def split_quarantine(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(quarantined, passed)``: failing postings with their reason, and the rest unchanged."""
    flagged = flagged_postings(postings)
    quarantined = flagged.where(F.col("reason").isNotNull())
    passed = flagged.where(F.col("reason").isNull()).drop("reason")
    return quarantined, passed


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Groups of two or more equal postings (NULL equal to NULL; ``loaded_at`` ignored)."""
    return (
        postings.groupBy(*POSTING_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("copies") >= 2)
    )


def late_postings(postings: DataFrame, min_days: int = 2) -> DataFrame:
    """Postings loaded ``min_days`` or more calendar days after their operation day."""
    loaded_day = F.to_date(F.col("loaded_at"))
    late = F.datediff(loaded_day, F.col("oper_date")).cast("int")
    return postings.where(F.col("oper_date").isNotNull() & (late >= min_days)).select(
        *POSTING.names,
        late.alias("late_days"),
        (loaded_day > F.last_day(F.col("oper_date"))).alias("after_month_end"),
    )


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """Row count, repeated rows (NULL equal to NULL) and NULL cells of one table, as one row."""
    nulls = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("bigint") for c in df.columns])
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"), F.first(nulls).alias("_nulls"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum(F.col("_n") - F.lit(1)), F.lit(0)).cast("bigint").alias("repeated_rows"),
        F.coalesce(F.sum(F.col("_n") * F.col("_nulls")), F.lit(0)).cast("bigint").alias("null_cells"),
    ).select(F.lit(name).alias("table_name"), "*")


def source_profiles(src: LedgerSources) -> DataFrame:
    """One profile row per source table, in declared order."""
    frames = src.by_name()
    profiles = [table_profile(frames[name], name) for name in SOURCE_SCHEMAS]
    return reduce(DataFrame.unionByName, profiles)


def balance_snapshot_conflicts(balances: DataFrame) -> DataFrame:
    """Account and date pairs with more than one balance snapshot.

    Such pairs are summed by the Form 101 opening balance, so they inflate it;
    the check lists them with their row count and balance spread.
    """
    return (
        balances.groupBy("account_rk", "on_date")
        .agg(
            F.count(F.lit(1)).alias("snapshots"),
            F.countDistinct("balance_out").alias("distinct_balances"),
            F.min("balance_out").alias("min_balance"),
            F.max("balance_out").alias("max_balance"),
        )
        .where(F.col("snapshots") >= 2)
    )


def missing_month_end_snapshots(balances: DataFrame) -> DataFrame:
    """Month ends without a snapshot inside each account's run of month-end snapshots.

    For every account with a snapshot on some month's last day, each month end
    between its first and last such snapshot that has no snapshot is listed.
    The Form 101 has no fallback to an older snapshot, so such a gap makes the
    next month's opening balance NULL.
    """
    month_ends = balances.where(F.col("on_date") == F.last_day(F.col("on_date")))
    spans = month_ends.groupBy("account_rk").agg(F.min("on_date").alias("_first"), F.max("on_date").alias("_last"))
    grid = spans.select(
        "account_rk",
        F.explode(F.sequence(F.trunc("_first", "month"), F.trunc("_last", "month"), F.expr("interval 1 month"))).alias(
            "_month"
        ),
    ).select("account_rk", F.last_day("_month").alias("month_end"))
    present = month_ends.select(F.col("account_rk").alias("p_account_rk"), F.col("on_date").alias("p_day")).distinct()
    return grid.join(
        present, (F.col("account_rk") == F.col("p_account_rk")) & (F.col("month_end") == F.col("p_day")), "left_anti"
    )


def currency_code_changes(currencies: DataFrame) -> DataFrame:
    """Currencies whose versions carry more than one code, with each code's validity span.

    Codes compare exactly (a leading space is a different code); NULL codes are
    not codes.
    """
    coded = currencies.where(F.col("currency_code").isNotNull())
    changed = (
        coded.groupBy(F.col("currency_rk").alias("x_currency_rk"))
        .agg(F.countDistinct("currency_code").alias("_codes"))
        .where(F.col("_codes") > 1)
    )
    return (
        coded.join(changed, F.col("currency_rk") == F.col("x_currency_rk"), "left_semi")
        .groupBy("currency_rk", "currency_code")
        .agg(
            F.min("data_actual_date").alias("valid_from"),
            F.max("data_actual_end_date").alias("valid_to"),
            F.count(F.lit(1)).alias("versions"),
        )
    )
