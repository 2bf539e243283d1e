"""Packing of documents into training sequences by exact-complement hashing.

Only the number of pieces of each length matters for the plan, so it is made
from a histogram with one count per possible length, however many documents
there are.  Lengths that fill a gap exactly, one, two or three at a time, are
looked up among those still available and consumed as often as all of them
last; what remains goes to the tightest gap.  Spark numbers the pieces within
each length and every number finds its place in the plan.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.byte_codec import ship_file
from ledgerflow.llm.text_arrays import text_slices
from ledgerflow.llm.word_tokens import worker_encoder


def cut_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document in pieces: ``doc_id, piece, start, length, ids``.

    Each text is encoded whole and gets ``end_id`` at its end; a NULL or empty
    text is just that id.  Only documents of more than ``capacity`` ids are
    cut: all pieces are full except perhaps the first.
    """
    file_name = ship_file(docs.sparkSession, tokenizer_path)
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(file_name)
        for batch in batches:
            for rows in text_slices(batch):
                out: tuple[list, ...] = ([], [], [], [], [])
                for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist(), strict=True):
                    ids = (encoder.ids(text) if text else b"") + end
                    n = len(ids) // 4
                    edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                        for column, value in zip(out, (doc_id, piece, a, b - a, ids[4 * a: 4 * b])):
                            column.append(value)
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(out, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


@dataclass
class Filling:
    """``count`` sequences, each holding pieces of these lengths in this order."""

    count: int
    lengths: tuple[int, ...]


def _exact_partner(available: np.ndarray, gap: int, size: int) -> tuple[int, ...] | None:
    """``size`` available lengths that add up to ``gap``, the largest first, or None."""
    if gap < size:
        return None
    if size == 1:
        return (gap,) if available[gap] else None
    if size == 2:
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (available[a] > 0) & (available[gap - a] > (a == gap - a))
        return (int(a[k]), gap - int(a[k])) if fits[k := int(np.argmax(fits))] else None
    for a in (np.flatnonzero(available[: gap - 1])[::-1]).tolist():
        available[a] -= 1
        rest = _exact_partner(available, gap - a, size - 1)
        available[a] += 1
        if rest:
            return (a, *rest)
    return None


def plan_packing(histogram: dict[int, int], capacity: int) -> list[Filling]:
    """Fill as few sequences as possible with ``histogram[length]`` pieces of each length."""
    available = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in histogram.items():
        available[length] = count
    plan = [Filling(int(available[capacity]), (capacity,))] if available[capacity] else []
    available[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        for size in (1, 2, 3):
            while available[length]:
                available[length] -= 1
                partner = _exact_partner(available, capacity - length, size)
                available[length] += 1
                if not partner:
                    break
                lengths = (length, *partner)
                times = min(int(available[x]) // lengths.count(x) for x in set(lengths))
                for x in lengths:
                    available[x] -= times
                plan.append(Filling(times, lengths))
    return plan + _best_fit(available, capacity)


def _best_fit(available: np.ndarray, capacity: int) -> list[Filling]:
    """Longest pieces first, each into the open sequence that it fills most."""
    by_gap: list[list[Filling]] = [[] for _ in range(capacity + 1)]
    for length in range(capacity, 0, -1):
        left = int(available[length])
        while left:
            gap = next((g for g in range(length, capacity) if by_gap[g]), None)
            if gap is None:
                fill = capacity // length
                if left >= fill:
                    by_gap[capacity - fill * length].append(Filling(left // fill, (length,) * fill))
                if left % fill:
                    by_gap[capacity - left % fill * length].append(Filling(1, (length,) * (left % fill)))
                break
            group = by_gap[gap].pop()
            times = min(group.count, left)
            if group.count > times:
                by_gap[gap].append(Filling(group.count - times, group.lengths))
            by_gap[gap - length].append(Filling(times, (*group.lengths, length)))
            left -= times
    return [f for groups in by_gap for f in groups]


def _places(plan: list[Filling], capacity: int) -> dict[str, np.ndarray]:
    """Where pieces go: from the ``first``-th piece of a length on, into consecutive sequences at one offset."""
    used = [0] * (capacity + 1)
    rows, sequence = [], 0
    for filling in plan:
        offset = 0
        for length in filling.lengths:
            rows.append(((length << 44) + used[length], sequence, offset))
            used[length] += filling.count
            offset += length
        sequence += filling.count
    rows.sort()
    table = np.array(rows, dtype=np.int64).reshape(-1, 3)
    return {"first": table[:, 0], "sequence": table[:, 1], "offset": table[:, 2]}


def assign_sequences(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    ``pieces`` must be a stored table, as it is read more than once.  The rank
    of a piece within its length is counted per hash bucket, so a length that
    most pieces share is still spread over many tasks.
    """
    spark = pieces.sparkSession
    buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)).cast("int"))
    counts = dealt.groupBy("length", "_bucket").agg(F.count("*").alias("_n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = _places(plan_packing(histogram, capacity), capacity)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = (dealt.withColumn("_rank", F.row_number().over(order) - 1)
              .join(bases, ["length", "_bucket"])
              .withColumn("_rank", F.col("_rank") + F.col("_base"))
              .drop("_bucket", "_base"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("_rank").to_numpy()
            key = (batch.column("length").to_numpy() << 44) + rank
            k = np.searchsorted(places["first"], key, side="right") - 1
            sequence = places["sequence"][k] + key - places["first"][k]
            kept = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(places["offset"][k])],
                [*kept.schema.names, "sequence_id", "offset"])

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def packed_sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id, ids``, each of at most the packed capacity."""
    part = F.struct("offset", "ids")
    return (pieces.join(layout.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("parts"))
            .select("sequence_id", F.expr("aggregate(parts, X'', (whole, p) -> concat(whole, p.ids))").alias("ids")))
