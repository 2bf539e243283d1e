"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import checkpoint_root

#: Spark's setting that removes the shuffle files of a query as soon as it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Spark's limit in bytes of the batches that it sends to Python workers.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run, under ``spark.checkpoint.dir``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    This cuts the lineage: whatever follows survives the loss of an executor
    without computing ``df`` again.  Nothing reads the shuffle files of the write
    after it, so they are removed at once.  Python workers get batches of a few MB,
    as long texts would otherwise make them large.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    for_write = {SHUFFLE_CLEANUP: "true", BATCH_BYTES: str(4 << 20)}
    before = {setting: spark.conf.get(setting) for setting in for_write}
    for setting, value in for_write.items():
        spark.conf.set(setting, value)
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    return spark.read.schema(df.schema).parquet(path)
