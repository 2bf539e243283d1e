"""From raw documents to packed training sequences.

``run(spark, folder)`` applies the stages of ``STAGES`` in order to
``<folder>/documents.parquet``.  Every stage is a function of the session, the
documents that the stage before it kept, and the folder; its result is written
to the shared checkpoint folder before the next stage reads it.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import exact_dedup, language_id, near_duplicates, packing, secret_scan
from ledgerflow.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose language cannot be told, as those without any letter.

    If no document has a label to learn from, only those without a letter go.
    """
    model = language_id.fit_languages(docs)
    if model is None:
        return docs.filter(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language_id.identify_languages(docs, model)
    rejected = found.filter(F.col("lang_pred") == language_id.UNDETERMINED).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of equal texts, keep the document with the largest id, and one row of it if it is repeated."""
    found = exact_dedup.deduplicate(docs)
    copies = found.filter(~F.col("kept")).select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    repeated = stored(found.filter("kept and group_size > 1").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-rows")
    if repeated.isEmpty():
        return left
    once = (left.join(repeated, "doc_id", "left_semi").withColumn("_text", F.coalesce("text", F.lit("")))
            .dropDuplicates(["doc_id", "_text"]).select(docs.columns))
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by sharing four fifths of their five-word shingles, keep the one with the smallest id."""
    groups = near_duplicates.near_duplicates(docs, near_duplicates.Similarity(shingle_words=5, percent=80), count_links=False)
    copies = groups.filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.fit_secret_model(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every piece of every document its place in a sequence of 1024 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.cut_documents(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_sequences(stored(pieces, "pieces"))


STAGES = [
    ("language identification", keep_known_languages),
    ("exact de-duplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("secret redaction", redact_secrets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed layout of ``<folder>/documents.parquet`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
