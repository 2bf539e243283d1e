"""The corpus operators applied to a folder of tables.

Each function reads ``<folder>/<table>.parquet`` with Spark and returns one
DataFrame.  Vocabulary files are taken from the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import (
    byte_codec, exact_dedup, infilling, language_id, lm_scores, near_duplicates, packing, perspectives, repetition, secret_scan, token_files, toxicity, whitening,
)
from ledgerflow.llm.storage import stored


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of byte-for-byte equal texts, and which document of each group stays."""
    found = exact_dedup.deduplicate_files(spark, f"{folder}/documents.parquet")
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes when packed into sequences of 1024 tokens."""
    pieces = packing.cut_documents(_read(spark, folder, "documents"), _vocabulary("byte_bpe_50k.json"), capacity=1024, end_id=2)
    digests = stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return packing.assign_sequences(digests, capacity=1024)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token ids to seekable files, and digest what the files hold."""
    index = token_files.write_token_files(_read(spark, folder, "documents"), _vocabulary("word_bpe_49k.json"), end_id=2)
    return token_files.read_token_files(index).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def byte_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with a multilingual byte-level vocabulary and decode it again."""
    coded = byte_codec.encode_documents(_read(spark, folder, "documents"), _vocabulary("byte_bpe_multi_50k.tiktoken"), with_decoded=True)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, learned from the labelled documents outside the held-out quarter."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.fit_languages(docs.filter(~held_out))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every text, and whether it is worth keeping."""
    found = repetition.measure_repetition(_read(spark, folder, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("repeat_words_5") > 20 * F.col("n_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", F.col("repeat_words_5").alias("n_repeat_words"),
                        failed.alias("base_failed"), (~failed & ~repetition.repeats_too_much()).alias("kept"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every text is, learned from the labels outside the held-out fifth."""
    docs = _read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = _read(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.fit_toxicity(docs, labels)
    found = toxicity.score_toxicity(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every text: counts by rule, all spans, and a digest of those that the rules find."""
    docs = _read(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.fit_secret_model(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_rules = F.filter("spans", lambda s: s["kind"] != "model")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(of_rules), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    similar = near_duplicates.Similarity(shingle_words=3, percent=90)
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), similar)


def speaker_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as chat training text, once for each speaker as the assistant."""
    return perspectives.rotate_perspectives(_read(spark, folder, "conversations"))


def infilled_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every text with its middle lines moved to the end, and the text rebuilt from that."""
    moved = infilling.move_middles(_read(spark, folder, "documents"), seed=7)
    sha = lambda text, name: F.sha2(text, 256).alias(name)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output"), "output_sha256"),
                        sha(infilling.original_text(F.col("output"), F.col("form")), "restored_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every text is, learned from the documents outside the held-out tenth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = lm_scores.score_documents(_read(spark, folder, "documents"), ~held_out, _vocabulary("piece_bpe_32k.model"))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings on their sixteen strongest components, each with variance one."""
    return whitening.whiten_embeddings(_read(spark, folder, "embeddings"))
