"""Language-model scores of documents.

Two models learn from the training documents.  The plain one counts words.  The
other spells words with the subwords of an existing vocabulary and sums over all
spellings (see ``lattice``): the vocabulary's own scores weight the spellings
first, and the pieces that these use in the training words then give the
probabilities.

Every distinct word is counted and scored once, in a table spread over the
cluster.  Words that make up at least one in a million tokens, so at most a
million of them, go to all tasks; the rest meet their documents in a join, where
no word can be frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.lattice import Lattice, Subwords, read_subwords
from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_arrays import LOWER, Texts, run_hashes, text_slices

#: A word with at least this share of all tokens is broadcast.
FREQUENT_SHARE = 1e-6
#: Bytes of words that a task spells at a time, and distinct words for one task.
BLOCK_BYTES, WORDS_PER_TASK = 1 << 19, 200_000
#: Added to the count of every word, seen or not, by the plain model.
SMOOTHING = 0.1


def _tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row, start and end of every word and of one empty run for each row: the end of its text."""
    words, bounds = texts.words, texts.bounds
    starts, ends = np.concatenate([words.starts, bounds[1:]]), np.concatenate([words.ends, bounds[1:]])
    return run_hashes(LOWER[texts.data], starts, ends), np.concatenate([words.row, np.arange(texts.rows)]), starts, ends


def count_words(docs: DataFrame, training: Column) -> DataFrame:
    """``hash, word, n, c`` of each distinct lower-cased word: how often it occurs, and how often in ``training`` rows.

    The empty word is the end of a text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                texts = Texts(rows.column("text"))
                learned = rows.column("learned").to_numpy(zero_copy_only=False)
                hashes, row, starts, ends = _tokens(texts)
                keys, first, which, n = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                whole = LOWER[texts.data].tobytes()
                words = [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                c = np.bincount(which, learned[row], minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(words, pa.binary()), pa.array(n), pa.array(c)], ["hash", "word", "n", "c"])

    rows = docs.select(F.col("text").cast("string"), F.coalesce(training, F.lit(False)).alias("learned"))
    counted = rows.mapInArrow(count, "hash long, word binary, n long, c long")
    return counted.groupBy("hash", "word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def _in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, size = [], 0
    for batch in batches:
        for rows in text_slices(batch, column="word", max_bytes=BLOCK_BYTES):
            held.append(rows)
            size += rows.column("word").nbytes
            if size >= BLOCK_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def fit_subwords(words: DataFrame, vocabulary: Subwords, passes: int = 2) -> Subwords:
    """New probabilities for the vocabulary's pieces, from how ``words`` are spelled with them.

    Each pass sends one number for each piece to the driver.  The old
    probabilities count as much as one use of every piece.
    """
    spark = words.sparkSession
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(vocabulary)

        def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, used = Lattice(shared.value), np.zeros(len(shared.value.pieces) + 1)
            for block in _in_blocks(batches):
                used += lattice.expected_pieces(block.column("word").to_pylist(), block.column("c").to_numpy())
            at = np.flatnonzero(used)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(used[at])], ["piece", "used"])

        found = words.filter("c > 0").select("word", "c").mapInArrow(spell, "piece int, used double").groupBy("piece").agg(F.sum("used")).collect()
        size = len(vocabulary.pieces)
        counts = size * np.exp(np.append(vocabulary.logs, vocabulary.end))
        for piece, used in found:
            counts[piece] += used
        logs = np.log(counts / counts.sum())
        vocabulary = Subwords(vocabulary.pieces, logs[:-1], float(logs[-1]))
    return vocabulary


def _spelled(words: DataFrame, vocabulary: Subwords) -> DataFrame:
    """``hash, n, c, spelling`` of every word: the log10 of its probability over all spellings."""
    shared = words.sparkSession.sparkContext.broadcast(vocabulary)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(shared.value)
        for block in _in_blocks(batches):
            scores = lattice.scores(block.column("word").to_pylist()) / math.log(10)
            yield from block.select(["hash", "n", "c"]).append_column("spelling", pa.array(scores)).combine_chunks().to_batches()

    return words.mapInArrow(spell, "hash long, n long, c long, spelling double")


def score_documents(docs: DataFrame, training: Column, model_path: str, passes: int = 2) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Tokens are the words of a text, A-Z in lower case, and one end.  ``base_score``
    adds up log10 of ``(c + 0.1) / (N + 0.1 (V + 1))`` over them, with a token's count
    ``c`` among the ``N`` training tokens, ``V`` of them distinct.  ``score`` is the log10
    probability of the words, each after a space, and the end under the subwords of the sentencepiece model
    at ``model_path``, summed over all segmentations.

    A NULL or empty text is just its end.  Repeated rows are scored, and learned
    from, once each.  Without training rows the vocabulary's own scores and a
    count of 0 for all words remain.
    """
    spark = docs.sparkSession
    words = stored(count_words(docs, training), "word-counts")
    seen = F.col("c") > 0
    total = words.agg(F.count("*").alias("words"), F.sum("n").alias("n"), F.sum("c").alias("c"), F.count_if(seen).alias("v")).first()
    n_train, tokens = int(total["c"] or 0), int(total["n"] or 0)
    divisor = math.log10(n_train + SMOOTHING * (total["v"] + 1))
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(total["words"] / WORDS_PER_TASK))
    words = words.repartition(tasks)
    vocabulary = fit_subwords(words, read_subwords(model_path), passes)
    known = stored(_spelled(words, vocabulary), "spelled-words")
    known = known.select("hash", "n", seen.cast("long").alias("seen"), (F.log10(F.col("c") + SMOOTHING) - divisor).alias("base"), "spelling")

    often = known.filter(F.col("n") >= FREQUENT_SHARE * tokens).sort("hash").drop("n").toArrow()
    frequent = spark.sparkContext.broadcast([often.column(c).to_numpy() for c in ("hash", "seen", "base", "spelling")])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, *values = frequent.value
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for rows in text_slices(batch):
                hashes, row, _, _ = _tokens(Texts(rows.column("text")))
                hashes, n = hashes.view(np.int64), rows.num_rows
                k = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                hit = keys[k] == hashes if len(keys) else np.zeros(len(hashes), dtype=bool)
                known, base, spelling = (np.bincount(row[hit], v[k[hit]], minlength=n) for v in values)
                order = np.argsort(row[~hit], kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(row[~hit], minlength=n))])
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array(np.arange(number, number + n)), "doc_id": rows.column("doc_id"), "n_tokens": pa.array(np.bincount(row, minlength=n)),
                    "n_known": pa.array(known.astype(np.int64)), "base": pa.array(base, pa.float64()), "spelling": pa.array(spelling, pa.float64()),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[~hit][order]))})
                number += n

    own = "row long, doc_id long, n_tokens long, n_known long, base double, spelling double"
    scored = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(look_up, f"{own}, rare array<long>"), "frequent-words")
    rare = (scored.select("row", F.explode("rare").alias("hash")).join(known.filter(F.col("n") < FREQUENT_SHARE * tokens), "hash")
            .select("row", F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("n_tokens"), F.col("seen").alias("n_known"), "base", "spelling"))
    add = lambda name: F.sum(name).alias(name)
    return (scored.drop("rare").unionByName(rare).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), add("n_tokens"), add("n_known"), add("base"), add("spelling"))
            .select("doc_id", "n_tokens", "n_known", F.lit(n_train).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("spelling").alias("score")))
