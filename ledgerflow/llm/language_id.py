"""Language identification with string kernels.

A text is the set of its n-grams of one to three bytes (a blended spectrum,
presence only).  The kernel of two texts is the cosine of their sets.  Some
labelled texts serve as landmarks: kernels against them, whitened by the
landmarks' own kernel matrix (Nyström), are the features of a ridge regression
of each language against the rest.  Scoring a block of documents is two matrix
products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.text_arrays import Texts, text_slices

#: N-grams are hashed to so many dimensions.
DIMENSIONS = 1 << 13
#: Given to texts that have no letter.
UNDETERMINED = "und"


def presence(column: pa.Array) -> np.ndarray:
    """One row per text with 1 where the text has an n-gram of that hash."""
    texts = Texts(pc.utf8_lower(column.fill_null("")))
    found = np.zeros((texts.rows, DIMENSIONS), dtype=np.float32)
    flat = found.reshape(-1)
    base = np.repeat(np.arange(texts.rows, dtype=np.int64) * DIMENSIONS, np.diff(texts.bounds))
    code = np.zeros(len(texts.data), dtype=np.uint32)
    for n in (1, 2, 3):
        code = code[: len(texts.data) - n + 1] << np.uint32(8) | texts.data[n - 1:]
        if not len(code):
            break
        whole = base[: len(code)] == base[n - 1:]
        slot = (code * np.uint32(2654435761) + np.uint32(n * 0x51ED27)) >> np.uint32(19)
        flat[(base[: len(code)] + slot)[whole]] = 1
    return found


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LanguageModel:
    """Landmark texts and the weight of each for every language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray
    sharpness: float = 6.0

    @classmethod
    def fit(cls, texts: np.ndarray, labels: list[str], n_landmarks: int = 128, ridge: float = 1e-2) -> LanguageModel:
        """Fit on presence rows; landmarks are dealt evenly over the languages."""
        languages = sorted(set(labels))
        rows, label = _unit(texts), np.array(labels)
        own = [np.flatnonzero(label == x) for x in languages]
        turn = np.concatenate([np.arange(len(k)) for k in own])
        chosen = np.concatenate(own)[np.argsort(turn, kind="stable")][:n_landmarks]
        landmarks = rows[chosen]
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        whiten = vectors / np.sqrt(np.maximum(values, 1e-6))
        features = (rows @ landmarks.T) @ whiten
        target = np.where(label[:, None] == np.array(languages), 1.0, -1.0)
        share = np.array([1 / len(k) for k in own])[np.searchsorted(languages, label)][:, None] * len(labels) / len(languages)
        gram = features.T @ (share * features) + ridge * len(labels) * np.eye(features.shape[1])
        weights = whiten @ np.linalg.solve(gram, features.T @ (share * target))
        return cls(languages, landmarks.astype(np.float32), weights.astype(np.float32))

    def predict(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its share of the softmax over all."""
        scores = (texts @ self.landmarks.T) / np.maximum(np.linalg.norm(texts, axis=1, keepdims=True), 1e-9) @ self.weights
        best = scores.argmax(axis=1)
        odds = np.exp(self.sharpness * (scores - scores.max(axis=1, keepdims=True)))
        return best, (1 / odds.sum(axis=1)).astype(np.float64)


def fit_languages(labelled: DataFrame, per_language: int = 250) -> LanguageModel | None:
    """Fit on at most ``per_language`` rows of each value of ``lang``; None without any.

    The rows are chosen by a hash of ``doc_id``, and only their presence rows
    (1 KB each) come to the driver.  ``labelled`` has ``doc_id, text, lang``.
    """
    usable = labelled.filter("lang is not null and text is not null").select("doc_id", "lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.withColumn("_k", F.row_number().over(order)).filter(F.col("_k") <= per_language).select("doc_id", "lang")
    sample = labelled.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, max_rows=512):
                bits = [np.packbits(r).tobytes() for r in presence(rows.column("text")) > 0]
                yield pa.RecordBatch.from_arrays([rows.column("lang"), pa.array(bits, pa.binary())], ["lang", "bits"])

    rows = sample.mapInArrow(describe, "lang string, bits binary").sort("lang", "bits").collect()
    if not rows:
        return None
    texts = np.unpackbits(np.frombuffer(b"".join(r["bits"] for r in rows), np.uint8)).reshape(len(rows), -1)
    return LanguageModel.fit(texts.astype(np.float32), [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every whole text.

    ``und`` with score 0 is given to texts that are NULL, empty or without a
    letter, and to all texts if there is no model.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for rows in text_slices(batch, max_bytes=2 << 20, max_rows=512):
                text = rows.column("text")
                letters = pc.match_substring_regex(text, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
                names, score = np.full(len(text), UNDETERMINED, dtype=object), np.zeros(len(text))
                if model and letters.any():
                    best, sure = model.predict(presence(text))
                    names[letters] = np.array(model.languages, dtype=object)[best[letters]]
                    score[letters] = sure[letters]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        identify, "doc_id long, lang_pred string, score double")
