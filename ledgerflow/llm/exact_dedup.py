"""Exact de-duplication of documents as a stateful stream.

The stream keeps one state row per distinct text, on disk (RocksDB) and without
expiry: the SHA-256 digest of the text, the stable identifier of the document
that stays, the file that holds its content, and the number of copies so far.
Every batch publishes the state rows it changed, so the table of groups is
current after each batch, and a stopped stream goes on from its checkpoint.

A digest that was seen before is only a hit.  ``resolve_copies`` reads the
documents behind the hits and compares all their bytes; texts that share a
digest but differ are separate groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import new_folder, stored

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
GROUP_SCHEMA = "digest binary, keep_id long, content_file string, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text's UTF-8 bytes, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def start_dedup_stream(documents: DataFrame, groups_path: str, checkpoint: str,
                       digest: Callable[[Column], Column] = text_digest):
    """Keep the groups of equal digests current while documents arrive; returns the running query.

    ``documents`` is a streaming DataFrame with ``doc_id`` and ``text`` read
    from files.  Each batch writes its changed groups to a folder of its own
    under ``groups_path``, named by the batch, so a replay changes nothing.
    """
    located = documents.withColumn("_file", F.col("_metadata.file_path"))
    keyed = located.select(digest(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("digest"),
                           F.col("doc_id").cast("long"), "_file")
    newest = F.max(F.struct("doc_id", "_file"))
    state = keyed.groupBy("digest").agg(newest.alias("newest"), F.count("*").alias("group_size"))
    changed = state.select("digest", F.col("newest.doc_id").alias("keep_id"),
                           F.col("newest._file").alias("content_file"), "group_size")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{groups_path}/batch={batch_id}")

    return (changed.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).foreachBatch(publish).start())


def current_groups(spark: SparkSession, groups_path: str) -> DataFrame:
    """The last published row of every digest."""
    rows = spark.read.schema(GROUP_SCHEMA + ", batch long").parquet(groups_path)
    last = F.max_by(F.struct("keep_id", "content_file", "group_size"), "batch")
    return rows.groupBy("digest").agg(last.alias("last")).select("digest", "last.*")


def resolve_copies(docs: DataFrame, groups: DataFrame, digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """``doc_id, digest, keep_id, group_size`` for every row of ``docs``, from the groups of equal digests.

    A text whose digest occurs once is its own group.  The others are compared
    in full with the text of the document that their group keeps; those that
    differ are grouped by the text itself.  Of equal texts the largest
    ``doc_id`` stays.
    """
    repeated = groups.filter("group_size > 1").select("digest", "keep_id", "group_size")
    marked = (_texts(docs).withColumn("digest", digest(F.col("text"))).join(repeated, "digest", "left")
              .withColumn("text", F.when(F.col("group_size").isNotNull(), F.col("text"))))
    marked = stored(marked, "dedup-hits")
    hits = marked.filter("group_size is not null")
    originals = hits.filter("doc_id = keep_id").groupBy("digest").agg(F.max("text").alias("original"))
    compared = hits.join(originals, "digest").withColumn("differs", F.col("text") != F.col("original")).drop("original")
    clashing = stored(compared.filter("differs").select("digest", "text", "doc_id"), "digest-clashes")
    single = (marked.filter("group_size is null")
              .select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")))
    if clashing.isEmpty():
        return single.unionByName(hits.select("doc_id", "digest", "keep_id", "group_size"))
    lost = clashing.groupBy("digest").agg(F.count("*").alias("_lost"))
    same = (compared.filter(~F.col("differs")).join(lost, "digest", "left")
            .select("doc_id", "digest", "keep_id", (F.col("group_size") - F.coalesce("_lost", F.lit(0))).alias("group_size")))
    apart = clashing.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    other = clashing.join(apart, ["digest", "text"]).select("doc_id", "digest", "keep_id", "group_size")
    return single.unionByName(same).unionByName(other)


def deduplicate_files(spark: SparkSession, path: str, digest: Callable[[Column], Column] = text_digest,
                      files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` through the state, then resolve every document.

    Returns one row per input row: ``doc_id, digest, keep_id, group_size,
    kept``.  A NULL text counts as empty; an empty table gives an empty result.
    Rows that repeat the ``doc_id`` and text of the document that stays are all
    marked as kept, as nothing tells them apart.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    # every partition has a store of its own, which would reserve several MB of disk however little it holds
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    docs = spark.read.parquet(path)
    reader = session.readStream.schema(docs.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    groups_path = new_folder(spark, "dedup-groups")
    pattern = f"{path[:-1]}[{path[-1]}]"  # a stream takes a single file only where the path is a pattern
    start_dedup_stream(reader.parquet(pattern), groups_path, new_folder(spark, "dedup-state"), digest).awaitTermination()
    resolved = resolve_copies(docs, current_groups(spark, groups_path), digest)
    return resolved.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))


def deduplicate(docs: DataFrame) -> DataFrame:
    """``deduplicate_files`` for a DataFrame, whose ids and texts are first written to the shared folder."""
    path = new_folder(docs.sparkSession, "dedup-input")
    _texts(docs).write.option("compression", "zstd").parquet(path)
    return deduplicate_files(docs.sparkSession, path)
