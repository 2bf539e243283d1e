"""Writing requested audit messages to the log as requests stream in.

A request delivered twice counts once, also across batches: the stream keeps
every request id seen in Spark's state store (``dropDuplicates``).  Each batch
chunks its new messages and numbers the chunks after the largest record id
stored by the batches before it, in ``requested_at``, ``request_id``,
``chunk_no`` order.  Rows are written under the batch's own id with overwrite,
so a replayed batch rewrites the same rows and ids instead of adding more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerflow.operators.audit import audit_rows, chunk_rows
from ledgerflow.sources import schemas

INITIAL_BATCH = -1

STREAM_LOG = StructType(list(schemas.AUDIT_LOG.fields) + [
    StructField("request_id", LongType(), True),
    StructField("chunk_no", IntegerType(), True),
    StructField("batch_id", LongType(), True),
])


def read_request_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Log requests arriving as Parquet files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.LOG_REQUEST)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


class StreamAuditLog:
    """An audit log kept as one folder per writing batch, ``batch_id=-1`` holding the stored rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def seed(self, stored: DataFrame) -> None:
        """Store the existing log once as the initial batch (kept if already present)."""
        stored.select(*schemas.AUDIT_LOG.names).withColumn("request_id", F.lit(None).cast("bigint")).withColumn(
            "chunk_no", F.lit(None).cast("int")
        ).write.mode("ignore").parquet(f"{self.path}/batch_id={INITIAL_BATCH}")

    def rows(self) -> DataFrame:
        return self.spark.read.schema(STREAM_LOG).parquet(self.path)

    def max_before(self, batch_id: int) -> int:
        value = self.rows().where(F.col("batch_id") < batch_id).agg(F.max("record_id")).first()[0]
        return int(value) if value is not None else 0

    def write_batch(self, rows: DataFrame, batch_id: int) -> None:
        cols = [c for c in STREAM_LOG.names if c != "batch_id"]
        rows.select(*cols).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")


def start_audit_stream(
    requests: DataFrame,
    log: StreamAuditLog,
    checkpoint: str,
    *,
    available_now: bool = False,
    interval: str = "60 seconds",
) -> StreamingQuery:
    """Chunk streamed requests into the audit log with gapless ids after the stored maximum."""
    once = requests.dropDuplicates(["request_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        chunks = chunk_rows(batch).select(
            "request_id", "requested_at", "chunk_no", F.col("chunk").alias("message")
        )
        base = log.max_before(batch_id) + 1
        rows = audit_rows(chunks, ["requested_at", "request_id", "chunk_no"], base, log.spark)
        log.write_batch(rows, batch_id)

    writer = once.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def streamed_chunks(log: StreamAuditLog) -> DataFrame:
    """The chunks the stream wrote: request, chunk number, record id, message and type."""
    return log.rows().where(F.col("batch_id") > INITIAL_BATCH).select(
        "request_id", "chunk_no", "record_id", "message", "message_type"
    )
