"""Daily posting extremes: smallest and largest credit and debit amounts.

A NULL amount counts as 0.  For one date the result is exactly one row, also
when the date has no postings (then the four values are NULL), because the
aggregate has no grouping key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.functions.money import MONEY


def _extreme_aggs() -> list[Column]:
    credit = F.coalesce(F.col("credit_amount"), F.lit(0).cast(MONEY))
    debit = F.coalesce(F.col("debet_amount"), F.lit(0).cast(MONEY))
    return [
        F.min(credit).alias("min_credit_amount"),
        F.max(credit).alias("max_credit_amount"),
        F.min(debit).alias("min_debit_amount"),
        F.max(debit).alias("max_debit_amount"),
    ]


def posting_extremes(postings: DataFrame, d: dt.date) -> DataFrame:
    """One row for ``d``: ``transaction_date`` and the four extremes of that day's postings."""
    day = postings.where(F.col("oper_date") == F.lit(d)).agg(*_extreme_aggs())
    return day.select(F.lit(d).alias("transaction_date"), "*")


def extremes_all_dates(postings: DataFrame) -> DataFrame:
    """The extremes of every date that has postings; postings without a date are ignored."""
    return (
        postings.where(F.col("oper_date").isNotNull())
        .groupBy(F.col("oper_date").alias("transaction_date"))
        .agg(*_extreme_aggs())
    )


def posting_dates(postings: DataFrame) -> DataFrame:
    """Distinct operation dates, with one NULL row when some posting has no date."""
    return postings.select("oper_date").distinct()


MIN_MAX_INFO_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION min_max_info(input_date DATE)
RETURNS TABLE (
  transaction_date DATE,
  min_credit_amount DECIMAL(23,8),
  max_credit_amount DECIMAL(23,8),
  min_debit_amount DECIMAL(23,8),
  max_debit_amount DECIMAL(23,8)
)
RETURN
  SELECT input_date, e.min_credit_amount, e.max_credit_amount, e.min_debit_amount, e.max_debit_amount
  FROM (
    SELECT MIN(COALESCE(credit_amount, 0)) AS min_credit_amount,
           MAX(COALESCE(credit_amount, 0)) AS max_credit_amount,
           MIN(COALESCE(debet_amount, 0)) AS min_debit_amount,
           MAX(COALESCE(debet_amount, 0)) AS max_debit_amount
    FROM {postings_view}
    WHERE oper_date = input_date
  ) e
"""


def register_min_max_info(spark: SparkSession, postings: DataFrame, postings_view: str = "ft_posting_f") -> None:
    """Register the SQL table function ``min_max_info(date)`` over ``postings``.

    ``SELECT * FROM min_max_info(DATE'2018-01-16')`` then returns that day's
    extremes.  The postings are exposed as the temporary view ``postings_view``.
    """
    postings.createOrReplaceTempView(postings_view)
    spark.sql(MIN_MAX_INFO_DDL.format(postings_view=postings_view))


def min_max_info(spark: SparkSession, d: dt.date) -> DataFrame:
    """Call the registered table function for ``d``, with the date bound as a parameter."""
    return spark.sql("SELECT * FROM min_max_info(:d)", args={"d": d})
