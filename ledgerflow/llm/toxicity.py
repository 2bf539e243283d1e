"""Toxicity scores from a subsequence string kernel.

A text is a set of units: runs between white space, lower-cased, with ASCII
digits and punctuation taken out, and single letters in a row joined, so
``i.d.i.o.t`` and ``i d i o t`` are ``idiot``.  A unit is described by its
subsequences of three letters, which may skip up to two others; each skip
lowers the weight.  The kernel of two units is the squared cosine of these
descriptions, so an insult with letters put in, left out or added at its end
stays close to the plain one.

A support vector machine over kernels with a few landmark units (Nyström) is
trained on labelled documents.  A label covers a whole document, so training
alternates: the unit of each toxic document that looks most toxic is an example
of an insult, and every unit of a clean document is one of harmless text.

Clean documents that had no part in the training show how often harmless units look
toxic.  A document's score tells how surprising its suspicious units would be
in clean text of the same length, so length alone makes no text toxic.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text_arrays import LOWER, SEPARATOR, Texts, run_hashes, text_slices

DIMENSIONS = 1 << 11
#: Steps from the first letter of a subsequence to the second and third, with the weight of their gaps.
STEPS = [(1, 2, 1.0), (1, 3, 0.6), (2, 3, 0.6), (1, 4, 0.36), (2, 4, 0.36), (3, 4, 0.36)]

_LETTER = np.arange(256) >= 0x80
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@dataclass
class Units:
    """Letters of all units one after another, and where each unit starts and ends and its row."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray

    def take(self, which: np.ndarray | slice) -> Units:
        return Units(self.letters, self.starts[which], self.ends[which], self.row[which])

    def distinct(self) -> tuple[Units, np.ndarray, np.ndarray]:
        """Each different unit once, in the order of their hashes; these; and for every unit which of them it is."""
        keys, first, which = np.unique(run_hashes(self.letters, self.starts, self.ends), return_index=True, return_inverse=True)
        return self.take(first), keys, which

    def strings(self) -> list[bytes]:
        whole = self.letters.tobytes()
        return [whole[a:b] for a, b in zip(self.starts.tolist(), self.ends.tolist())]


def units_of(column: pa.Array) -> Units:
    """Units of three or more letters in every text."""
    texts = Texts(pc.utf8_lower(column.fill_null("")))
    words = texts.words
    kept = _LETTER[texts.data] & ~SEPARATOR[texts.data]
    before = np.concatenate([[0], np.cumsum(kept)])
    starts, ends = before[words.starts], before[words.ends]
    filled = ends > starts
    starts, ends, row = starts[filled], ends[filled], words.row[filled]
    single = ends - starts == 1
    joins = np.zeros(len(starts), dtype=bool)
    joins[1:] = single[1:] & single[:-1] & (row[1:] == row[:-1])
    first = np.flatnonzero(~joins)
    starts, row = starts[first], row[first]
    ends = np.append(starts[1:], ends[-1:]) if len(starts) else ends
    long = ends - starts >= 3
    return Units(LOWER[texts.data[kept]], starts[long], ends[long], row[long])


def describe(units: Units) -> np.ndarray:
    """Unit vectors of weighted three-letter subsequences, one row per unit; its start and end count as letters."""
    size = units.ends - units.starts + 2
    n = len(size)
    first = np.cumsum(size) - size
    row = np.repeat(np.arange(n), size)
    at = np.arange(len(row))
    letters = units.letters[np.clip(at - first[row] - 1 + units.starts[row], 0, len(units.letters) - 1)].astype(np.uint32)
    letters[first], letters[first + size - 1] = 1, 2
    left = size[row] - (at - first[row])
    found = np.zeros(n * DIMENSIONS, dtype=np.float32)
    for second, third, weight in STEPS:
        k = np.flatnonzero(left > third)
        code = (letters[k] << np.uint32(16)) | (letters[k + second] << np.uint32(8)) | letters[k + third]
        slot = (code * np.uint32(2654435761)) >> np.uint32(21)
        place = row[k] * DIMENSIONS + slot
        found[place] = np.maximum(found[place], np.float32(weight))
    found = found.reshape(n, DIMENSIONS)
    return found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), np.float32(1e-9))


def kernels(units: Units, landmarks: np.ndarray, block: int = 4096) -> np.ndarray:
    """Kernels of every unit (rows) with every landmark (columns)."""
    out = np.empty((len(units.starts), len(landmarks)), dtype=np.float32)
    for a in range(0, len(out), block):
        out[a: a + block] = (describe(units.take(slice(a, a + block))) @ landmarks.T) ** 2
    return out


def _from_strings(strings: list[bytes]) -> Units:
    ends = np.cumsum([len(s) for s in strings], dtype=np.int64)
    return Units(np.frombuffer(b"".join(strings), np.uint8), np.concatenate([[0], ends[:-1]]).astype(np.int64), ends, np.arange(len(strings)))


def _train_svm(features: np.ndarray, label: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a linear machine with squared hinge loss, by Newton steps; the last one is the bias."""
    rows = np.hstack([features, np.ones((len(features), 1), dtype=features.dtype)])
    w = np.zeros(rows.shape[1])
    for _ in range(15):
        inside = label * (rows @ w) < 1
        active, share = rows[inside], weight[inside, None]
        new = np.linalg.solve(active.T @ (share * active) + penalty * np.eye(len(w)), active.T @ (weight[inside] * label[inside]))
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


@dataclass
class ToxicityModel:
    landmarks: np.ndarray
    weights: np.ndarray
    bias: float
    rates: np.ndarray | None = None
    threshold: float = 0.0
    slope: float = 0.5
    length: float = 1.0
    growth: float = 0.0

    #: Looks from which on units are counted.
    LOOKS = np.linspace(-0.6, 1.0, 17)

    def decide(self, units: Units) -> np.ndarray:
        """How toxic each unit looks."""
        return kernels(units, self.landmarks) @ self.weights + self.bias

    def surprise(self, looks: np.ndarray, row: np.ndarray, n_rows: int) -> np.ndarray:
        """For each row, how unlikely clean text with as many units would have so many that look so toxic.

        The value is a bound on the negative log of the chance, for the level of
        looks where it is largest, less what longer texts are allowed.
        """
        size, most = np.bincount(row, minlength=n_rows), np.zeros(n_rows)
        for level, rate in zip(self.LOOKS, self.rates):
            found, usual = np.bincount(row[looks >= level], minlength=n_rows), np.maximum(size, 1) * rate
            above = found > usual
            value = found[above] * np.log(found[above] / usual[above]) - found[above] + usual[above]
            most[above] = np.maximum(most[above], value)
        return most - self.growth * np.log(np.maximum(size / self.length, 1))

    def score(self, column: pa.Array, decide: Callable[[Units, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
        """A value from 0 to 1 for every text; one half is the learned threshold."""
        units, most = units_of(column), np.zeros(len(column))
        if len(units.starts):
            distinct, keys, which = units.distinct()
            row, unit = np.divmod(np.unique(units.row * len(keys) + which), len(keys))
            looks = decide(distinct, keys) if decide else self.decide(distinct)
            most = self.surprise(looks[unit], row, len(column))
        return 1 / (1 + np.exp(-self.slope * (most - self.threshold)))

    @classmethod
    def fit(cls, toxic: list[list[bytes]], clean: list[list[bytes]], n_landmarks: int = 128, rounds: int = 4) -> ToxicityModel:
        """Fit on the distinct units of toxic and of clean documents, of which two thirds are set aside to learn the threshold."""
        toxic, clean = ([doc for doc in docs if doc] for docs in (toxic, clean))
        clean, aside = clean[::3], [doc for k, doc in enumerate(clean) if k % 3] or clean
        harmless = Counter(u for doc in clean for u in doc)
        suspect = Counter(u for doc in toxic for u in doc)
        odds = {u: n / (1 + 20 * harmless[u]) for u, n in suspect.items()}
        vocabulary = sorted(suspect.keys() | harmless.keys())
        place = {u: k for k, u in enumerate(vocabulary)}
        units = _from_strings(vocabulary)
        bags = [np.array([place[u] for u in doc]) for doc in toxic]
        clean_rows = np.array([place[u] for u in sorted(harmless)], dtype=np.int64)
        looks = np.array([odds.get(u, 0.0) for u in vocabulary])
        for _ in range(rounds):
            picks = Counter(int(bag[looks[bag].argmax()]) for bag in bags)
            usual = [k for k, _ in sorted(picks.items(), key=lambda p: (-p[1], p[0]))][: n_landmarks * 3 // 4]
            other = clean_rows[:: max(1, len(clean_rows) // (n_landmarks - len(usual)))][: n_landmarks - len(usual)]
            chosen = _from_strings([vocabulary[k] for k in [*usual, *other]])
            landmarks = describe(chosen)
            similar = kernels(units, landmarks)
            values, vectors = np.linalg.eigh(((landmarks @ landmarks.T) ** 2).astype(np.float64))
            whiten = vectors / np.sqrt(np.maximum(values, 1e-4))
            examples = np.concatenate([np.array(list(picks)), clean_rows])
            label = np.concatenate([np.ones(len(picks)), -np.ones(len(clean_rows))])
            weight = np.concatenate([np.array(list(picks.values())) / len(bags), np.full(len(clean_rows), 4 / len(clean_rows))])
            w = _train_svm(similar[examples] @ whiten, label, weight)
            model = cls(landmarks, (whiten @ w[:-1]).astype(np.float32), float(w[-1]))
            looks = similar @ model.weights + model.bias
        model._learn_threshold(toxic, aside)
        return model

    def _learn_threshold(self, toxic: list[list[bytes]], clean: list[list[bytes]]) -> None:
        """Learn how often units of clean text look suspicious, and from what surprise on a text is toxic.

        The rates come from one half of ``clean``.  The other half and ``toxic`` set the
        threshold, where a flagged clean document weighs as much as three missed toxic ones.
        Rates are never exact, which tells in long texts: joined clean documents show by how much the
        threshold has to rise with length.
        """
        looks = [[self.decide(_from_strings(doc)) for doc in docs] for docs in (toxic, clean[1::2] or clean, clean[::2])]
        usual = np.concatenate(looks.pop())
        self.rates = np.array([(np.count_nonzero(usual >= level) + 0.5) / len(usual) for level in self.LOOKS])
        self.length = float(np.median([len(doc) for doc in looks[1]]))
        surprise = lambda docs: self.surprise(np.concatenate(docs), np.repeat(np.arange(len(docs)), [len(d) for d in docs]), len(docs))
        rng = np.random.default_rng(5)
        joined = [np.concatenate([looks[1][k] for k in rng.integers(0, len(looks[1]), 100)]) for _ in range(200)]
        self.growth = 0.0
        for _ in range(2):  # the threshold moves a little once it depends on the length
            found = [np.sort(surprise(docs)) for docs in looks]
            cuts = np.unique(np.concatenate(found))
            cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[-1] + 1)
            wrong = np.searchsorted(found[0], cuts) / len(found[0]) + 3 * (1 - np.searchsorted(found[1], cuts) / len(found[1]))
            best = cuts[wrong <= wrong.min() + 1e-9]
            self.threshold = float(best[len(best) // 2])
            above = np.quantile(surprise(joined), 0.98) - self.threshold
            self.growth += max(0.0, float(above)) / np.log(np.mean([len(d) for d in joined]) / self.length)


class SeenUnits:
    """Looks of the units that a worker has met, by their hashes; starts anew beyond ``most`` units."""

    def __init__(self, model: ToxicityModel, most: int = 1_000_000):
        self._model, self._most = model, most
        self._keys, self._looks = np.zeros(0, np.uint64), np.zeros(0)

    def __call__(self, units: Units, keys: np.ndarray) -> np.ndarray:
        """Looks of distinct units, given in the order of their hashes."""
        at = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        known[at < len(self._keys)] = self._keys[at[at < len(self._keys)]] == keys[at < len(self._keys)]
        looks = np.empty(len(keys))
        looks[known] = self._looks[at[known]]
        looks[~known] = self._model.decide(units.take(~known))
        if len(self._keys) + np.count_nonzero(~known) > self._most:
            self._keys, self._looks = keys, looks
        else:
            self._keys = np.insert(self._keys, at[~known], keys[~known])
            self._looks = np.insert(self._looks, at[~known], looks[~known])
        return looks


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 700, units_per_document: int = 4000) -> ToxicityModel | None:
    """Fit on at most ``per_class`` toxic and four times as many clean documents, chosen by a hash of ``doc_id``.

    ``docs`` has ``doc_id, text``, ``labels`` has ``doc_id, toxic``; rows without a label don't
    count.  The ids are chosen from the labels alone, and only the texts with these
    ids are looked at.  Of each, at most ``units_per_document`` distinct units, chosen by their
    hashes, reach the driver.  Repeated rows count once each.  None if either class is missing.
    """
    of_class = lambda value: labels.filter(F.col("toxic") == value).select(F.col("doc_id").cast("long"), F.lit(value).alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = of_class(1).limit(per_class).unionByName(of_class(0).limit(4 * per_class))
    sample = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).filter("doc_id is not null")
              .join(F.broadcast(chosen), "doc_id").select("toxic", "text"))

    def list_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                distinct = units_of(batch.column("text").slice(k, 1)).distinct()[0].take(slice(units_per_document))
                yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic").slice(k, 1), "units": pa.array([b" ".join(distinct.strings())], pa.binary())})

    rows = sorted((r["toxic"], bytes(r["units"])) for r in sample.mapInArrow(list_units, "toxic int, units binary").collect())
    by_class = {k: [units.split() for toxic, units in rows if toxic == k] for k in (0, 1)}
    if not any(by_class[0]) or not any(by_class[1]):
        return None
    return ToxicityModel.fit(by_class[1], by_class[0])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for every whole text; nearly 0 without text, 0 for all without a model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        seen = SeenUnits(model) if model else None
        for batch in batches:
            for rows in text_slices(batch):
                values = model.score(rows.column("text"), seen) if model else np.zeros(rows.num_rows)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(values)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")
