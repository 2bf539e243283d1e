"""Running totals over a global order, computed without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
Here the rows are range-partitioned on the order instead; each partition
computes its own running total, and the totals of the partitions before it
(one small row per partition, so the broadcast is bounded by the partition
count) are added as an offset.  The partitioned rows are checkpointed first so
that both passes see the same partition assignment.

Used for gapless record ids after a stored maximum and for numbering runs of
rows in record order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(
    df: DataFrame, order_cols: list[str], value: Column, out: str, num_partitions: int | None = None
) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows up to and including this one in ``order_cols`` order.

    ``order_cols`` must order the rows totally (ties would make the total depend
    on placement).
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.withColumn("_rt_value", value)
        .repartitionByRange(n, *order_cols)
        .withColumn("_rt_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    upto_here = Window.partitionBy("_rt_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_rt_local", F.sum("_rt_value").over(upto_here))
    before = Window.orderBy("_rt_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_rt_part")
        .agg(F.sum("_rt_value").alias("_rt_size"))
        .withColumn("_rt_offset", F.coalesce(F.sum("_rt_size").over(before), F.lit(0)))
        .select("_rt_part", "_rt_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_rt_part", "inner")
        .withColumn(out, (F.col("_rt_offset") + F.col("_rt_local")).cast("bigint"))
        .drop("_rt_value", "_rt_part", "_rt_local", "_rt_offset")
    )


def number_rows(df: DataFrame, order_cols: list[str], out: str, first: Column | int = 1) -> DataFrame:
    """Gapless numbers ``first, first + 1, ...`` in ``order_cols`` order."""
    start = first if isinstance(first, Column) else F.lit(first)
    numbered = running_total(df, order_cols, F.lit(1), "_rn_pos")
    return numbered.withColumn(out, (start + F.col("_rn_pos") - F.lit(1)).cast("bigint")).drop("_rn_pos")
