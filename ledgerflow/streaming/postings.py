"""Structured Streaming jobs over the posting stream.

Postings arrive as files (or any streaming source with the posting schema) in
``loaded_at`` order, late rows included.  Every job checkpoints its progress
under a checkpoint folder, so it resumes after a stop, and every batch writes
idempotently keyed by its batch id, so a replayed batch changes nothing.

* ``start_turnover_stream``: stores the leg sums of each batch, adds up those of
  all batches for the operation days that the batch touches, and replaces these
  days in the turnover mart.  No posting is read twice.
* ``start_report_refresh``: the same, then recomputes those lines of the report
  month of ``d`` whose accounts the batch touched.
* ``start_extremes_stream``: daily extremes kept in Spark's state store, one row
  per day, and written as a whole after each batch.
* ``start_late_alerts``: a stateless filter into an exactly-once file sink.
* ``start_posting_dedup``: keeps the earliest arrival of each posting.  Every
  posting seen is stored by operation day, and a batch is compared with the
  days that it touches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerflow.functions.calendar import month_start
from ledgerflow.functions.money import money
from ledgerflow.operators.audit import fill_messages
from ledgerflow.operators.extremes import extremes_all_dates
from ledgerflow.operators.quality import POSTING_KEY, late_postings
from ledgerflow.operators.trial_balance import mapped_accounts, trial_balance, trial_balance_lines
from ledgerflow.operators.turnover import leg_sums, turnover_of_sums
from ledgerflow.plans.jobs import period_counts_frame, report_month
from ledgerflow.sources import schemas
from ledgerflow.sources.marts import Warehouse
from ledgerflow.sources.tables import LedgerSources


def read_posting_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Postings arriving as Parquet files under ``path`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(schemas.POSTING)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


class LegSumStore:
    """Credit and debit sums of every batch per operation day and account, which can be added up.

    A batch has a folder of its own within each day, so a replayed batch leaves the
    store as it was, and reading some days lists and opens only theirs.
    """

    SCHEMA = "oper_date date, account_rk bigint, credit_sum decimal(23,8), debet_sum decimal(23,8), batch_id bigint"

    def __init__(self, warehouse: Warehouse, name: str = "dds/leg_sums_stream"):
        self.spark = warehouse.spark
        self.path = warehouse.path(name)

    def land(self, batch: DataFrame, batch_id: int) -> list[dt.date]:
        """Store the sums of a batch; returns the operation days that it touches, in order."""
        legs = batch.where("oper_date is not null and (credit_account_rk is not null or debet_account_rk is not null)")
        days = sorted(r[0] for r in legs.select("oper_date").distinct().collect())
        if days:
            sums = leg_sums(legs).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            (sums.hint("rebalance", F.col("oper_date")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("oper_date", "batch_id").parquet(self.path))
        return days

    def rows(self, days: list[dt.date]) -> DataFrame:
        """The stored sums of some days, one row for each batch and account."""
        folders = [f"{self.path}/oper_date={d.isoformat()}" for d in days]
        return self.spark.read.schema(self.SCHEMA).option("basePath", self.path).parquet(*folders)

    def totals(self, days: list[dt.date]) -> DataFrame:
        """Sums over all batches for some days."""
        return self.rows(days).groupBy("oper_date", "account_rk").agg(
            money(F.sum("credit_sum")).alias("credit_sum"), money(F.sum("debet_sum")).alias("debet_sum"))


def turnover_batch_handler(src: LedgerSources, warehouse: Warehouse, store: LegSumStore):
    """Adds a batch to the store and refreshes the turnover of the days it touches, which it returns; logs one fill per day."""

    def handle(batch: DataFrame, batch_id: int) -> list[dt.date]:
        days = store.land(batch, batch_id)
        if days:
            result = turnover_of_sums(store.totals(days), src.accounts, src.rates, days[0], days[-1] + dt.timedelta(days=1))
            counts = warehouse.replace_days(result, days)
            warehouse.write_batch_log(fill_messages(period_counts_frame(warehouse.spark, counts)), f"turnover-{batch_id}")
        return days

    return handle


def start_turnover_stream(
    postings: DataFrame,
    src: LedgerSources,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Maintain the daily turnover mart from the posting stream."""
    warehouse.create_marts()
    refresh = turnover_batch_handler(src, warehouse, LegSumStore(warehouse))

    def handle(batch: DataFrame, batch_id: int) -> None:
        refresh(batch, batch_id)

    writer = postings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def refresh_report(
    src: LedgerSources, warehouse: Warehouse, d: dt.date, changed: DataFrame | None, batch: str
) -> int | None:
    """Bring the report month of ``d`` up to date with the turnover mart and log it under the batch's name.

    Only the lines of the ledger accounts that hold the ``changed`` accounts are computed; the
    others stay as stored.  Without a stored month all lines are.  None if no line is concerned.
    """
    stored = report_month(warehouse, d)
    if stored.isEmpty():
        report = trial_balance(src, warehouse.turnover(), d)
    else:
        held = mapped_accounts(src, d).join(changed.select("account_rk"), "account_rk", "left_semi") if changed is not None else None
        lines = [r[0] for r in held.select("ledger_account").distinct().collect()] if held is not None else []
        if not lines:
            return None
        fresh = trial_balance_lines(src, warehouse.turnover(), d, lines)
        report = stored.where(~F.col("ledger_account").isin(lines)).unionByName(fresh)
    staged = warehouse.stage(report, "report")
    n = warehouse.replace_months(staged, [month_start(d)])[month_start(d)]
    warehouse.release(staged)
    warehouse.write_batch_log(fill_messages(period_counts_frame(warehouse.spark, {d: n})), batch)
    return n


def start_report_refresh(
    postings: DataFrame,
    src: LedgerSources,
    warehouse: Warehouse,
    d: dt.date,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Keep the report month of ``d`` current while postings stream in.

    The other sources are taken as they are when a line is computed; after a
    change of theirs, fill the month anew.
    """
    warehouse.create_marts()
    store = LegSumStore(warehouse)
    refresh = turnover_batch_handler(src, warehouse, store)

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = [day for day in refresh(batch, batch_id) if month_start(day) == month_start(d)]
        changed = store.rows(days).where(F.col("batch_id") == batch_id) if days else None
        refresh_report(src, warehouse, d, changed, f"report-{batch_id}")

    writer = postings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def extremes_path(warehouse: Warehouse) -> str:
    return warehouse.path("dma/posting_extremes_daily")


def start_extremes_stream(
    postings: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Daily extremes kept in the state store; each batch rewrites the table, which has one row per day."""
    path = extremes_path(warehouse)
    warehouse.create_table(path, schemas.EXTREMES)

    def handle(days: DataFrame, batch_id: int) -> None:
        days.select(*schemas.EXTREMES.names).write.mode("overwrite").parquet(path)

    writer = (
        extremes_all_dates(postings)
        .writeStream.outputMode("complete")
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def late_alerts_path(warehouse: Warehouse) -> str:
    return warehouse.path("dma/late_posting_alerts")


def start_late_alerts(
    postings: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Postings loaded two or more days after their day, appended once each to a file sink."""
    writer = (
        late_postings(postings)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", late_alerts_path(warehouse))
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


#: Postings seen, by the batch that set or lowered their earliest arrival.
SEEN_POSTING = StructType([*schemas.POSTING.fields, StructField("batch_id", LongType())])


def dedup_path(warehouse: Warehouse) -> str:
    return warehouse.path("dds/ft_posting_f_dedup")


def start_posting_dedup(
    postings: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Drop repeated postings, keeping the earliest arrival of each.

    Each batch writes the postings whose earliest arrival it set or lowered to
    a folder of its own, so a replay changes nothing; read them with
    ``deduplicated_postings``.  These folders are also the state: equal postings
    have the same operation day, so a batch reads only its own days of earlier batches.
    """
    path = dedup_path(warehouse)
    warehouse.create_table(path, SEEN_POSTING, "batch_id")

    def handle(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("oper_date").distinct().collect()]
        touched = F.col("oper_date").isin([d for d in days if d is not None])
        seen = warehouse.read(path, SEEN_POSTING).where((F.col("batch_id") < batch_id) & (touched | F.col("oper_date").isNull() if None in days else touched))
        never = F.lit(None).cast("timestamp_ntz")
        arrived = batch.select(*POSTING_KEY, "loaded_at", never.alias("_known"))
        changed = (arrived.unionByName(seen.select(*POSTING_KEY, never.alias("loaded_at"), F.col("loaded_at").alias("_known")))
                   .groupBy(*POSTING_KEY).agg(F.min("loaded_at").alias("loaded_at"), F.min("_known").alias("_known"))
                   .where("loaded_at < _known or (loaded_at is not null and _known is null)").drop("_known"))
        (changed.hint("rebalance", F.col("oper_date")).write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("oper_date").parquet(f"{path}/batch_id={batch_id}"))

    writer = postings.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def deduplicated_postings(warehouse: Warehouse) -> DataFrame:
    """Every posting once, with the earliest arrival that any batch has found."""
    rows = read_sink(warehouse.spark, dedup_path(warehouse), schemas.POSTING)
    return rows.groupBy(*POSTING_KEY).agg(F.min("loaded_at").alias("loaded_at")).select(*schemas.POSTING.names)


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Rows committed by a file sink, in the declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)
