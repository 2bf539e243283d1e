"""Exchange-rate history: the rate in force per day, its changes, gaps and overlaps.

The rate table has a fixed size, so the daily views below are bounded by
currencies times days of the requested range; windows run per currency over
at most that many days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.validity import expand_daily


def _calendar(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every currency that has a rate row, times every day of ``[first, last]``."""
    return (
        rates.select("currency_rk")
        .distinct()
        .withColumn("day", F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))))
    )


def rate_as_of_daily(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The rate in force on each day, carrying the last known rate over days without one.

    Among versions in force the one with the latest start wins, ties by the
    larger rate.  ``carried`` marks days that took an earlier day's rate.
    """
    daily = (
        expand_daily(rates, first, last, "data_actual_date", "data_actual_end_date", "day")
        .groupBy(F.col("currency_rk").alias("r_currency_rk"), F.col("day").alias("r_day"))
        .agg(F.max(F.struct("data_actual_date", "reduced_cource")).alias("best"))
        .select("r_currency_rk", "r_day", F.col("best.reduced_cource").alias("in_force"))
    )
    grid = _calendar(rates, first, last).join(
        daily, (F.col("currency_rk") == F.col("r_currency_rk")) & (F.col("day") == F.col("r_day")), "left"
    )
    w = Window.partitionBy("currency_rk").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last("in_force", ignorenulls=True).over(w)
    return grid.select(
        "currency_rk",
        "day",
        F.coalesce(F.col("in_force"), earlier).alias("rate"),
        F.col("in_force").isNull().alias("carried"),
    )


def rate_daily_changes(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Day-over-day change of each currency's rate in force, for every day after ``first``."""
    daily = rate_as_of_daily(rates, first, last)
    w = Window.partitionBy("currency_rk").orderBy("day")
    with_prev = daily.withColumn("prev_rate", F.lag("rate").over(w))
    return with_prev.where(F.col("day") > F.lit(first)).select(
        "currency_rk",
        "day",
        "rate",
        "prev_rate",
        (F.col("rate") - F.col("prev_rate")).cast("decimal(15,8)").alias("change"),
    )


def rate_coverage_gaps(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Maximal runs of days in ``[first, last]`` on which a currency with rates has none in force."""
    covered = (
        expand_daily(rates, first, last, "data_actual_date", "data_actual_end_date", "c_day")
        .select(F.col("currency_rk").alias("c_currency_rk"), "c_day")
        .distinct()
    )
    uncovered = _calendar(rates, first, last).join(
        covered, (F.col("currency_rk") == F.col("c_currency_rk")) & (F.col("day") == F.col("c_day")), "left_anti"
    )
    w = Window.partitionBy("currency_rk").orderBy("day")
    runs = uncovered.withColumn("run", F.date_sub(F.col("day"), F.row_number().over(w).cast("int")))
    return runs.groupBy("currency_rk", "run").agg(
        F.min("day").alias("gap_start"), F.max("day").alias("gap_end"), F.count(F.lit(1)).cast("int").alias("gap_days")
    ).drop("run")


def rate_overlaps(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Days on which a currency has two or more rate versions in force, repeats counted."""
    daily = expand_daily(rates, first, last, "data_actual_date", "data_actual_end_date", "day")
    return (
        daily.groupBy("currency_rk", "day")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("reduced_cource").alias("min_rate"),
            F.max("reduced_cource").alias("max_rate"),
        )
        .where(F.col("versions") >= 2)
    )
