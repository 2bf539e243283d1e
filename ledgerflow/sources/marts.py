"""Stored marts and logs: partitioned Parquet folders under one warehouse root.

* ``dm_account_turnover_f`` is partitioned by ``on_date``, ``dm_f101_round_f``
  by ``from_date``; a fill replaces whole periods.
* ``lg_messages`` and ``import_export_logs`` are append-only.

Filling periods is two steps, as deleting and inserting would be.  The periods
that the mart holds are cleared by writing an empty partition for each, so a
long range with few stored periods costs little, and a day that has no rows any more ends up
empty rather than stale.  The new rows then follow in one write with dynamic
partition overwrite.  Where both steps are one, as in streams, that write comes
first and only periods without new rows are cleared, so that the number of jobs
does not grow with the periods.  The result of a rerun is the same mart.

One writer per table is assumed; Parquet folders have no transactions.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerflow.operators.audit import audit_rows
from ledgerflow.sources import schemas


#: Periods cleared at the same time; each is a small job of its own.
CLEARED_AT_ONCE = 8
_OUTSIDE = "row outside the periods being replaced"
#: Log rows of stream batches, each batch in a folder of its own.
BATCH_LOG = StructType([*schemas.AUDIT_LOG.fields, StructField("batch", StringType())])


class Warehouse:
    """Locations of the marts and logs under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._created: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def turnover_path(self) -> str:
        return self.path("dma/dm_account_turnover_f")

    @property
    def report_path(self) -> str:
        return self.path("dma/dm_f101_round_f")

    @property
    def audit_path(self) -> str:
        return self.path("dma/lg_messages")

    @property
    def batch_log_path(self) -> str:
        return self.path("dma/lg_messages_of_streams")

    @property
    def transfer_log_path(self) -> str:
        return self.path("dma/import_export_logs")

    def staging_path(self, label: str) -> str:
        return self.path(f"_staging/{label}-{uuid.uuid4().hex}")

    # -- creation ---------------------------------------------------------
    def create_table(self, path: str, schema: StructType, partition_by: str | None = None) -> None:
        """Create an empty table at ``path`` unless one exists (write mode ``ignore``); asked again, nothing runs."""
        if path in self._created:
            return
        writer = self.spark.createDataFrame([], schema).write.mode("ignore")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
        self._created.add(path)

    def create_marts(self) -> None:
        self.create_table(self.turnover_path, schemas.TURNOVER, "on_date")
        self.create_table(self.report_path, schemas.REPORT, "from_date")
        self.create_logs()
        self.create_table(self.transfer_log_path, schemas.TRANSFER_LOG)

    def create_logs(self) -> None:
        """Create the two tables of ``audit_log``."""
        self.create_table(self.audit_path, schemas.AUDIT_LOG)
        self.create_table(self.batch_log_path, BATCH_LOG, "batch")

    # -- reading ----------------------------------------------------------
    def read(self, path: str, schema: StructType) -> DataFrame:
        """Read a stored table with its declared schema and column order."""
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def turnover(self) -> DataFrame:
        return self.read(self.turnover_path, schemas.TURNOVER)

    def report(self) -> DataFrame:
        return self.read(self.report_path, schemas.REPORT)

    def audit_log(self) -> DataFrame:
        """The log rows of all jobs and of all stream batches."""
        return self.read(self.audit_path, schemas.AUDIT_LOG).unionByName(self.read(self.batch_log_path, schemas.AUDIT_LOG))

    def write_batch_log(self, messages: DataFrame, batch: str) -> None:
        """Log the messages of a stream batch, with ids from their ``position``; a replay rewrites the same ids."""
        logged = self.spark.read.schema(BATCH_LOG).parquet(self.batch_log_path).select("record_id", (F.col("batch") == batch).alias("own"))
        others = self.read(self.audit_path, schemas.AUDIT_LOG).select("record_id", F.lit(False).alias("own"))
        first, last = logged.unionByName(others).agg(F.min(F.when(F.col("own"), F.col("record_id"))), F.max("record_id")).first()
        if first is None:
            first = (last or 0) + 1
        rows = audit_rows(messages, ["run_date", "seq"], first, self.spark, offset="position")
        rows.select(*schemas.AUDIT_LOG.names).write.mode("overwrite").parquet(f"{self.batch_log_path}/batch={batch}")

    def transfer_log(self) -> DataFrame:
        return self.read(self.transfer_log_path, schemas.TRANSFER_LOG)

    # -- writing ----------------------------------------------------------
    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` once to a staging folder of this run and read it back."""
        path = self.staging_path(label)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self, staged: DataFrame) -> None:
        """Empty a staging folder this run wrote, once its rows have been committed elsewhere."""
        for path in staged.inputFiles()[:1]:
            folder = path.rsplit("/", 1)[0]
            if "/_staging/" in folder:
                self.spark.createDataFrame([], staged.schema).write.mode("overwrite").parquet(folder)

    def stored_periods(self, path: str, schema: StructType, column: str, periods: list[dt.date]) -> dict[dt.date, int]:
        """Those of ``periods`` that have rows in the table at ``path``, with their number."""
        return {period: n for period, (n, _) in self._stored(path, schema, column, periods).items()}

    def _stored(self, path: str, schema: StructType, column: str, periods: list[dt.date]) -> dict[dt.date, tuple[int, str]]:
        """For each of ``periods`` that has rows: their number and the name of one file; every write gives its files new names."""
        if not periods:
            return {}
        held = self.spark.read.schema(schema).parquet(path).where(F.col(column).isin(periods))
        files = held.groupBy(column, F.col("_metadata.file_name").alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))  # counts need no sort, the least name does
        return {r[0]: (r[1], r[2]) for r in files.groupBy(column).agg(F.sum("_rows"), F.min("_file")).collect()}

    def clear_partitions(self, path: str, schema: StructType, column: str, periods: list[dt.date]) -> None:
        """Leave no row of ``periods`` in the table at ``path``."""
        held = self.stored_periods(path, schema, column, periods)
        rest = StructType([f for f in schema.fields if f.name != column])

        def clear(period: dt.date) -> None:
            self.spark.createDataFrame([], rest).write.mode("overwrite").parquet(f"{path}/{column}={period.isoformat()}")

        with ThreadPoolExecutor(CLEARED_AT_ONCE) as pool:
            list(pool.map(clear, sorted(held)))

    def write_partitions(
        self, df: DataFrame, path: str, schema: StructType, column: str, periods: list[dt.date]
    ) -> dict[dt.date, int]:
        """Write the rows of ``df`` into ``periods``, which must be clear; returns the rows of each period."""
        self._write(df, path, schema, column, periods)
        return {p: 0 for p in sorted(set(periods))} | self.stored_periods(path, schema, column, periods)

    def _write(self, df: DataFrame, path: str, schema: StructType, column: str, periods: list[dt.date]) -> None:
        """Write the rows of ``df`` in place of those that their periods hold.

        Rows of ``df`` outside ``periods`` are rejected.  Rows are dealt to tasks by
        period, small periods together and heavy ones over several tasks, so
        that few files are written.
        """
        if not periods:
            return
        period = F.when(F.col(column).isin(periods), F.col(column)).otherwise(
            F.raise_error(F.concat(F.lit(f"{_OUTSIDE}: "), F.coalesce(F.col(column).cast("string"), F.lit("NULL")))).cast("date"))
        placed = df.select(*schema.names).withColumn(column, period).hint("rebalance", F.col(column))
        try:
            placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)
        except Exception as error:
            if _OUTSIDE in str(error):
                raise ValueError(f"{_OUTSIDE} of {path}") from error
            raise

    def replace_partitions(
        self, df: DataFrame, path: str, schema: StructType, column: str, periods: list[dt.date]
    ) -> dict[dt.date, int]:
        """Replace every period in ``periods`` of the table at ``path`` with the rows of ``df``, which may not read that table."""
        before = self._stored(path, schema, column, periods)
        self._write(df, path, schema, column, periods)
        after = self._stored(path, schema, column, periods)
        stale = [p for p in after if after[p] == before.get(p)]  # no new row has replaced their files
        if stale:
            self.clear_partitions(path, schema, column, stale)
        return {p: 0 for p in sorted(set(periods))} | {p: n for p, (n, _) in after.items() if p not in stale}

    def clear_days(self, days: list[dt.date]) -> None:
        self.create_table(self.turnover_path, schemas.TURNOVER, "on_date")
        self.clear_partitions(self.turnover_path, schemas.TURNOVER, "on_date", days)

    def write_days(self, df: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
        return self.write_partitions(df, self.turnover_path, schemas.TURNOVER, "on_date", days)

    def replace_days(self, df: DataFrame, days: list[dt.date]) -> dict[dt.date, int]:
        self.create_table(self.turnover_path, schemas.TURNOVER, "on_date")
        return self.replace_partitions(df, self.turnover_path, schemas.TURNOVER, "on_date", days)

    def clear_months(self, months: list[dt.date]) -> None:
        self.create_table(self.report_path, schemas.REPORT, "from_date")
        self.clear_partitions(self.report_path, schemas.REPORT, "from_date", months)

    def write_months(self, df: DataFrame, months: list[dt.date]) -> dict[dt.date, int]:
        return self.write_partitions(df, self.report_path, schemas.REPORT, "from_date", months)

    def replace_months(self, df: DataFrame, months: list[dt.date]) -> dict[dt.date, int]:
        self.create_table(self.report_path, schemas.REPORT, "from_date")
        return self.replace_partitions(df, self.report_path, schemas.REPORT, "from_date", months)

    def append(self, df: DataFrame, path: str, schema: StructType) -> None:
        df.select(*schema.names).write.mode("append").parquet(path)

    # -- catalog ----------------------------------------------------------
    def register(self, database: str = "dma") -> None:
        """Expose the marts and logs as tables of ``database`` in the session catalog.

        The tables are external (their data stays in the warehouse folders) and
        their partitions are recovered from the folders, so SQL such as
        ``SELECT * FROM dma.dm_f101_round_f`` reads the stored marts.
        """
        self.create_marts()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.path(f'catalog/{database}.db')}'")
        tables = {
            "dm_account_turnover_f": (self.turnover_path, schemas.TURNOVER, "on_date"),
            "dm_f101_round_f": (self.report_path, schemas.REPORT, "from_date"),
            "lg_messages": (self.audit_path, schemas.AUDIT_LOG, None),
            "import_export_logs": (self.transfer_log_path, schemas.TRANSFER_LOG, None),
        }
        for name, (path, schema, partition) in tables.items():
            ordered = [f for f in schema.fields if f.name != partition] + [f for f in schema.fields if f.name == partition]
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ordered)
            partitioned = f" PARTITIONED BY (`{partition}`)" if partition else ""
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet{partitioned} LOCATION '{path}'"
            )
            if partition:
                self.spark.sql(f"ALTER TABLE {database}.{name} RECOVER PARTITIONS")


def describe_columns(df: DataFrame) -> DataFrame:
    """``(column_name, data_type)`` of a table in column order, as a DataFrame."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "ordinal_position int, column_name string, data_type string")
