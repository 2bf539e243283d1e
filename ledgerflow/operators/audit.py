"""Audit trail: message chunks, log rows with gapless ids, fill messages, transfer events.

The audit log stores messages in chunks of at most 4,000 characters (Unicode
code points).  Every chunk is written with message type 1, whatever level was
requested, and with details of the writing session.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.calendar import date_text
from ledgerflow.operators.sequence import number_rows
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.schemas import AUDIT_LOG, TRANSFER_LOG

CHUNK_WIDTH = 4000
STORED_MESSAGE_TYPE = 1

# Messages of the transfer log, in the order one export and one import write them.
EXPORT_START = "Starting export operation"
EXPORT_DONE = "Export operation completed"
IMPORT_START = "Starting import operation"
IMPORT_DONE = "Import operation completed"


def chunk_messages(requests: DataFrame, width: int = CHUNK_WIDTH) -> DataFrame:
    """One row per chunk of each requested message: ``request_id, chunk_no, chunk, chunk_length``.

    A request delivered twice counts once.  NULL and empty messages give no
    chunk; blank text is a message.  The chunks of a request, concatenated by
    ``chunk_no``, give the message back unchanged.
    """
    once = requests.dropDuplicates(["request_id"])
    return chunk_rows(once, width).select("request_id", "chunk_no", "chunk", "chunk_length")


def chunk_rows(df: DataFrame, width: int = CHUNK_WIDTH, message: str = "message") -> DataFrame:
    """Explode ``message`` of each row into its chunks, keeping the other columns."""
    n = F.length(F.col(message))
    with_text = df.where(F.col(message).isNotNull() & (n > 0))
    exploded = with_text.withColumn(
        "_k", F.explode(F.sequence(F.lit(0), F.floor((n - F.lit(1)) / F.lit(width)).cast("int")))
    )
    chunk = F.expr(f"substring({message}, _k * {width} + 1, {width})")
    return (
        exploded.withColumn("chunk", chunk)
        .withColumn("chunk_no", (F.col("_k") + F.lit(1)).cast("int"))
        .withColumn("chunk_length", F.length("chunk").cast("int"))
        .drop("_k")
    )


def stored_max(df: DataFrame, column: str) -> int:
    """Largest stored id, 0 for an empty table."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0


def session_columns(spark: SparkSession) -> dict[str, object]:
    """Details of the writing session for audit rows."""
    sc = spark.sparkContext
    return {
        "date_time": F.localtimestamp(),
        "pid": F.lit(os.getpid()).cast("bigint"),
        "usename": F.current_user(),
        "datname": F.current_database(),
        "client_addr": F.lit(sc.getConf().get("spark.driver.host", None)).cast("string"),
        "application_name": F.lit(sc.appName).cast("string"),
        "backend_start": F.lit(dt.datetime.fromtimestamp(sc.startTime / 1000.0, dt.timezone.utc).replace(tzinfo=None)).cast(
            "timestamp_ntz"
        ),
    }


def audit_rows(
    messages: DataFrame, order_cols: list[str], first_id: int, spark: SparkSession, *, offset: str | None = None
) -> DataFrame:
    """Log rows for ``messages`` (a ``message`` column) numbered from ``first_id`` in ``order_cols`` order.

    When the messages already carry their 0-based position in that order in
    column ``offset``, the ids are computed from it directly.
    """
    if offset is not None:
        numbered = messages.withColumn("record_id", (F.lit(first_id) + F.col(offset)).cast("bigint")).drop(offset)
    else:
        numbered = number_rows(messages, order_cols, "record_id", first_id)
    session = session_columns(spark)
    return numbered.select(
        "record_id",
        session["date_time"].alias("date_time"),
        session["pid"].alias("pid"),
        F.col("message").cast("string").alias("message"),
        F.lit(STORED_MESSAGE_TYPE).cast("int").alias("message_type"),
        session["usename"].alias("usename"),
        session["datname"].alias("datname"),
        session["client_addr"].alias("client_addr"),
        session["application_name"].alias("application_name"),
        session["backend_start"].alias("backend_start"),
        *[c for c in numbered.columns if c not in AUDIT_LOG.names and c != "message"],
    )


def request_chunks_for_log(requests: DataFrame, stored_log: DataFrame) -> DataFrame:
    """Chunks of the requests as new audit rows after the stored maximum record id.

    Chunks are numbered by ``requested_at``, then ``request_id``, then ``chunk_no``.
    """
    once = requests.dropDuplicates(["request_id"])
    chunks = chunk_rows(once).select("request_id", "requested_at", "chunk_no", F.col("chunk").alias("message"))
    base = stored_max(stored_log, "record_id") + 1
    return audit_rows(chunks, ["requested_at", "request_id", "chunk_no"], base, requests.sparkSession)


def fill_messages(day_counts: DataFrame, day: str = "run_date", count: str = "rows") -> DataFrame:
    """The four messages of each daily fill: begin, delete, insert, end with the row count."""
    d = date_text(F.col(day))
    n = F.col(count).cast("bigint").cast("string")
    keep = [F.col("pos")] if "pos" in day_counts.columns else []
    out = day_counts.select(
        F.col(day).alias("run_date"),
        *keep,
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("seq"), F.concat(F.lit("[BEGIN] fill(i_OnDate => date '"), d, F.lit("');")).alias("message")),
                F.struct(F.lit(2).alias("seq"), F.concat(F.lit("delete on_date = "), d).alias("message")),
                F.struct(F.lit(3).alias("seq"), F.lit("insert").alias("message")),
                F.struct(F.lit(4).alias("seq"), F.concat(F.lit("[END] inserted "), n, F.lit(" rows.")).alias("message")),
            )
        ),
    )
    cols = ["run_date", F.col("seq").cast("int").alias("seq"), "message", F.lit(STORED_MESSAGE_TYPE).alias("message_type")]
    if keep:
        cols.append(((F.col("pos") * F.lit(4)) + F.col("seq") - F.lit(1)).cast("bigint").alias("position"))
    return out.select(*cols)


def fill_trail(log: DataFrame) -> DataFrame:
    """What every fill left in the log: ``attempt, run_date, seq, message, message_type``.

    ``attempt`` counts the fills of a period.  A fill that failed lacks its last
    messages.  The messages of a period have the ids right after its first one.
    """
    opening = r"^\[BEGIN\] fill\(i_OnDate => date '(\d{4}-\d{2}-\d{2})'\);$"
    starts = log.where(F.col("message").rlike(opening)).select(
        F.col("record_id").alias("_first"), F.to_date(F.regexp_extract("message", opening, 1)).alias("run_date"))
    numbered = starts.withColumn("attempt", F.row_number().over(Window.partitionBy("run_date").orderBy("_first")))
    places = numbered.withColumn("seq", F.explode(F.sequence(F.lit(1), F.lit(4))))
    kind = (F.when(F.col("message").rlike(opening), 1).when(F.col("message").startswith("delete on_date = "), 2)
            .when(F.col("message") == "insert", 3).when(F.col("message").rlike(r"^\[END\] inserted \d+ rows\.$"), 4))
    messages = log.select("record_id", "message", "message_type", kind.alias("_kind"))
    joined = places.join(messages, (F.col("_first") + F.col("seq") - 1 == F.col("record_id")) & (F.col("seq") == F.col("_kind")))
    return joined.select("attempt", "run_date", "seq", "message", "message_type")


def transfer_rows(spark: SparkSession, messages: list[str], first_id: int) -> DataFrame:
    """Transfer-log rows for ``messages`` with ids from ``first_id`` and the current clock."""
    rows = [(first_id + i, m) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "log_id bigint, message string")
    return df.select("log_id", F.localtimestamp().alias("timestamp"), "message").select(*TRANSFER_LOG.names)


def reassemble_messages(log: DataFrame) -> DataFrame:
    """Rejoin stored chunks into whole messages.

    A message is a maximal run of rows adjacent in ``record_id`` order with
    equal ``pid`` and ``date_time`` (NULL equal to NULL).  The rows are dealt to tasks by ranges
    of ``record_id`` and each range finds its own runs; the last row of one range
    and the first of the next then tell whether a run goes on across them.
    """
    checkpoint_root(log.sparkSession)
    ranges = (log.select("record_id", F.struct("pid", "date_time").alias("_session"), "message")
              .repartitionByRange("record_id").withColumn("_range", F.spark_partition_id()).checkpoint())
    order = Window.partitionBy("_range").orderBy("record_id")
    starts = F.when(F.lag("_session").over(order).eqNullSafe(F.col("_session")), 0).otherwise(1)
    runs = ranges.withColumn("_start", starts).withColumn("_run", F.sum("_start").over(order))

    edges = runs.groupBy("_range").agg(F.min_by("_session", "record_id").alias("_first"), F.max_by("_session", "record_id").alias("_last"),
                                       F.sum("_start").alias("_runs"))
    along = Window.orderBy("_range")  # one row for each range
    goes_on = F.lag("_last").over(along).eqNullSafe(F.col("_first")).cast("int")
    before = (edges.withColumn("_joined", goes_on)
              .select("_range", (F.sum("_runs").over(along) - F.col("_runs") - F.sum("_joined").over(along)).alias("_before")))
    ordered = F.array_sort(F.collect_list(F.struct("record_id", "message")))
    numbered = runs.join(F.broadcast(before), "_range").withColumn("_run", F.col("_run") + F.col("_before"))
    return numbered.groupBy("_run").agg(
        F.min("record_id").alias("first_record_id"),
        F.first("_session").alias("_session"),
        F.count(F.lit(1)).cast("int").alias("chunks"),
        F.when(F.count("message") > 0, F.array_join(F.transform(ordered, lambda x: x["message"]), "")).alias("message"),
    ).select("first_record_id", "_session.pid", "_session.date_time", "chunks", "message")
