"""Secrets in text: fixed rules, and a small convolutional network for what the rules miss.

The rules find assignments to secret-like names, access key ids and long
hexadecimal strings.  Every other unbroken string of 16 or more characters is a
candidate, unless it is made of words alone.  The network scores it together
with the characters before and after it, long ones in overlapping pieces.  Its filters are trained on made-up keys and
identifiers; how they are weighed is then fitted to these and to every labelled finding in
the documents: those of the rules, and plainly harmless strings.  What else the rules leave in the documents may be secret and is no
example.  The threshold is the highest one that still finds a required share of
other made-up keys of every kind.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored
from ledgerflow.llm.text_arrays import text_slices

#: Rule names in the order in which equal starts are listed; ``model`` marks what the network adds.
KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_WORD = re.compile(r"(?!.*[^aeiouyAEIOUY]{6})(?:[A-Z]?[a-z]+|[A-Z]+)")
#: True for every text in which a rule or a candidate can match; other texts are not looked at again.
_ANYTHING = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"""
             r"""|[A-Za-z0-9+/_=-]{16}""")
#: Characters on each side of a candidate that the network sees, and the most of the candidate that it sees at once.
CONTEXT, PIECE = 16, 200
WIDTH = 5

Span = tuple[int, int, str]
#: What stands before a candidate, the candidate, and what stands after it.
Example = tuple[str, str, str]


def rule_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of every match of the rules, in characters; ends are exclusive."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    return spans + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Strings for the network: those that no rule has touched, with a digit or unlike words."""
    found = [m.span() for m in _CANDIDATE.finditer(text) if any(c.isdigit() for c in m[0]) or not plainly_harmless(m[0])]
    return [(a, b) for a, b in found if not any(a < y and x < b for x, y, _ in known)]


def plainly_harmless(candidate: str) -> bool:
    """Whether a string consists of words and short numbers, as paths and dates do."""
    parts = [p for p in re.split(r"[+/_=-]+", candidate) if p]
    is_word = lambda p: _WORD.fullmatch(p) and 4 * sum(c in "aeiouyAEIOUY" for c in p) >= len(p)
    return all(is_word(p) or p.isdigit() and len(p) <= 8 for p in parts)


def in_context(text: str, start: int, end: int) -> Example:
    return text[max(0, start - CONTEXT): start], text[start:end], text[end: end + CONTEXT]


def _character_classes() -> np.ndarray:
    """Class of each code below 128: 0 other, then the groups in order."""
    groups = ["aeiou", "bcdf", "ghjklmnpqrstvwxyz", string.ascii_uppercase, string.digits, "+/=", "_-", "\"':", " \n\t"]
    table = np.zeros(129, dtype=np.int64)
    for k, group in enumerate(groups, 1):
        table[[ord(c) for c in group]] = k
    return table


_CLASS = _character_classes()
N_CHANNELS = int(_CLASS.max()) + 2


def windows(examples: list[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Input patches of candidates in their context, and which positions lie in the candidate."""
    length = max(len(c) for _, c, _ in examples) + 2 * CONTEXT
    codes = np.full((len(examples), length + WIDTH - 1), 128, dtype=np.int64)
    inside = np.zeros((len(examples), length), dtype=np.float32)
    for k, (before, candidate, after) in enumerate(examples):
        shown = before[-CONTEXT:].rjust(CONTEXT) + candidate + after[:CONTEXT].ljust(CONTEXT)
        codes[k, 2: 2 + len(shown)] = np.minimum(np.frombuffer(shown.encode("utf-32-le", "replace"), "<u4"), 128)
        inside[k, CONTEXT: CONTEXT + len(candidate)] = 1
    channels = np.eye(N_CHANNELS, dtype=np.float32)[_CLASS[codes]]
    channels[:, 2: 2 + length, -1] = inside
    patches = np.lib.stride_tricks.sliding_window_view(channels, WIDTH, axis=1)
    return patches.reshape(len(examples), length, N_CHANNELS * WIDTH), inside


@dataclass
class SecretModel:
    """One convolution, the mean and the largest value of each filter, and a logistic output."""

    filters: np.ndarray
    shift: np.ndarray
    output: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 0.5

    def _forward(self, patches: np.ndarray, inside: np.ndarray):
        active = np.maximum(patches @ self.filters + self.shift, 0)
        count = inside.sum(axis=1, keepdims=True)
        mean = (active * inside[:, :, None]).sum(axis=1) / count
        top = active.argmax(axis=1)
        pooled = np.hstack([mean, np.take_along_axis(active, top[:, None], 1)[:, 0], np.ones((len(mean), 1), np.float32)])
        return active, count, top, pooled, pooled @ self.output

    def pooled(self, examples: list[Example], block: int = 256) -> np.ndarray:
        """What the output weighs for each candidate: the mean and the largest value of each filter, and 1."""
        order = sorted(range(len(examples)), key=lambda k: len(examples[k][1]))  # alike lengths waste no padding
        out = np.empty((len(examples), len(self.output)), np.float32)
        for a in range(0, len(order), block):
            part = order[a: a + block]
            out[part] = self._forward(*windows([examples[k] for k in part]))[-2]
        return out

    def score(self, examples: list[Example]) -> np.ndarray:
        """Calibrated probability that each candidate is a secret."""
        return 1 / (1 + np.exp(-(self.scale[0] * (self.pooled(examples) @ self.output).astype(np.float64) + self.scale[1])))

    @classmethod
    def fit(cls, examples: list[Example], label: np.ndarray, kind: np.ndarray | None = None, recall: float = 0.98, steps: int = 150, n_filters: int = 16, seed: int = 5) -> SecretModel:
        """Train on three quarters of the findings; calibrate and set the threshold on the rest.

        The threshold finds the share ``recall`` of the secrets of each ``kind``.
        Those of a negative kind do not count for it, and make up at most half of
        the training however many they are.
        """
        kind = np.zeros(len(examples), dtype=np.int64) if kind is None else kind
        rng = np.random.default_rng(seed)
        order = rng.permutation(len(examples))
        held, used = order[: len(order) // 4], order[len(order) // 4:]
        other = kind[used] < 0
        weight = np.where(other, min(1.0, (~other).sum() / max(other.sum(), 1)), 1.0)
        weight /= weight.sum()
        model = cls(rng.normal(0, 0.2, (N_CHANNELS * WIDTH, n_filters)).astype(np.float32), np.zeros(n_filters, np.float32),
                    rng.normal(0, 0.2, 2 * n_filters + 1).astype(np.float32))
        moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.filters, model.shift, model.output)]
        for step in range(1, steps + 1):
            batch = rng.choice(used, min(256, len(used)), replace=False, p=weight)
            patches, inside = windows([examples[k] for k in batch])
            active, count, top, pooled, logit = model._forward(patches, inside)
            error = ((1 / (1 + np.exp(-logit)) - label[batch]) / len(batch)).astype(np.float32)
            back = error[:, None] * model.output[None, :-1]
            d_active = (back[:, None, :n_filters] / count[:, :, None]) * inside[:, :, None]
            at = np.arange(len(batch))[:, None], top, np.arange(n_filters)[None]
            d_active[at] += back[:, n_filters:]
            d_active *= active > 0
            slopes = (np.tensordot(patches, d_active, axes=([0, 1], [0, 1])), d_active.sum(axis=(0, 1)), pooled.T @ error)
            for value, slope, moment in zip((model.filters, model.shift, model.output), slopes, moments):
                moment[0] += 0.1 * (slope - moment[0])
                moment[1] += 0.001 * (slope * slope - moment[1])
                value -= 0.02 * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8)
        model._calibrate([examples[k] for k in held], label[held], kind[held], recall)
        return model

    def _calibrate(self, examples: list[Example], label: np.ndarray, kind: np.ndarray, recall: float) -> None:
        raw = self.score(examples).clip(1e-6, 1 - 1e-6)
        logit = np.log(raw / (1 - raw))
        a, b = 1.0, 0.0
        for _ in range(200):
            error = 1 / (1 + np.exp(-(a * logit + b))) - label
            a, b = a - 0.05 * float((error * logit).mean()), b - 0.05 * float(error.mean())
        self.scale = (a, b)
        self.set_threshold(examples, label, kind, recall)

    def set_threshold(self, examples: list[Example], label: np.ndarray, kind: np.ndarray, recall: float = 0.98) -> None:
        """Take the highest threshold that finds the share ``recall`` of the secrets of each kind."""
        score = self.score(examples)
        secrets = [np.sort(score[(label == 1) & (kind == k)]) for k in np.unique(kind[(label == 1) & (kind >= 0)])]
        self.threshold = min((float(s[int((1 - recall) * len(s))]) for s in secrets), default=0.5)


def made_up_findings(per_kind: int = 60, seed: int = 11) -> tuple[list[Example], list[int]]:
    """Invented keys (label 1) and harmless identifiers (label 0) in invented contexts, none of them real."""
    rng = np.random.default_rng(seed)
    draw = lambda alphabet, low, high: "".join(rng.choice(list(alphabet), int(rng.integers(low, high))))
    word = lambda: "".join(draw("bcdfglmnprst", 1, 3) + draw("aeiou", 1, 2) for _ in range(int(rng.integers(1, 4))))
    letters = string.ascii_letters + string.digits
    makers = {
        1: [lambda: draw(letters, 20, 45), lambda: draw(letters + "+/", 24, 64) + "==", lambda: f"{draw('gsx', 2, 4)}_{draw(letters, 30, 40)}",
            lambda: draw(string.ascii_uppercase + string.digits, 20, 33), lambda: draw(string.ascii_letters, 20, 45)],
        0: [lambda: f"{word()}-{word()}-{word()}-{word()}{rng.integers(1, 99)}", lambda: f"{word()}/{word()}/{word()}/{word()}_{rng.integers(1900, 2100)}",
            lambda: f"2024-{rng.integers(10, 13)}-{rng.integers(10, 29)}-{word()}-{word()}", lambda: word() + word() + word() + word() + word() + str(rng.integers(10, 999)),
            lambda: "-" * int(rng.integers(8, 20)) + str(rng.integers(1, 99)) + "-" * int(rng.integers(8, 20)),
            lambda: "_".join([word() + word(), word() + word(), str(rng.integers(1, 999)), word() + word()]).upper(),
            lambda: "-".join(draw(string.digits + "ABCDEF", n, n + 1) for n in (8, 4, 4, 4, 12)),
            lambda: "-".join(draw(string.digits + "abcdef", n, n + 1) for n in (8, 4, 4, 4, 12)),
            lambda: f"{word()}_{word()}{word()}-v{rng.integers(1, 20)}_{rng.integers(2000, 2030)}{rng.integers(10, 13)}{rng.integers(10, 29)}"],
    }
    examples, labels = [], []
    for label, kinds in makers.items():
        for make in kinds:
            for _ in range(per_kind):
                context = str(rng.choice(["key: ", 'auth = "', "Bearer ", "see ", "id ", f"{word()} {word()} "]))
                after = str(rng.choice(["", '"', "\n", f" {word()} {word()}", f", {word()}"]))
                examples.append((context, make(), after))
                labels.append(label)
    return examples, labels


def _newton_sums(pooled: np.ndarray, label: np.ndarray, output: np.ndarray) -> np.ndarray:
    """Slope and curvature of the log likelihood of some findings, in one row."""
    chance = 1 / (1 + np.exp(-(pooled @ output)))
    return np.concatenate([pooled.T @ (label - chance), ((pooled * (chance * (1 - chance))[:, None]).T @ pooled).ravel()])


def fit_secret_model(docs: DataFrame, per_kind: int = 200, passes: int = 8) -> SecretModel:
    """Train the filters on made-up findings, and their weights on these and every labelled finding in ``docs``.

    The weights are those of a logistic regression.  Each of the ``passes`` adds up its slope
    and curvature over all findings with Spark, so the driver gets as many numbers however
    many documents there are.  Together the findings in ``docs`` count at most as much as the made-up ones.
    """
    examples, labels = made_up_findings(per_kind)
    model = SecretModel.fit(examples, np.array(labels, np.float32), np.arange(len(examples)) // per_kind)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label_findings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found, label = [], []
                for text in rows.column("text").take(pa.array(_suspicious(rows))).to_pylist():
                    known = rule_spans(text)
                    spans = [(a, b, 1.0) for a, b, kind in known if kind != "assign"]
                    spans += [(a, b, 0.0) for a, b in candidates(text, known) if plainly_harmless(text[a:b])]
                    found += [in_context(text, a, min(b, a + PIECE)) for a, b, _ in spans]
                    label += [x for *_, x in spans]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(list(shared.value.pooled(found)), pa.list_(pa.float32())), pa.array(label)], ["pooled", "label"])

    findings = stored(docs.select(F.col("text").cast("string")).mapInArrow(label_findings, "pooled array<float>, label double"), "findings")

    def sums_over_findings(output: np.ndarray) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(output) * (len(output) + 1))
            for batch in batches:
                pooled = batch.column("pooled").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(output)).astype(np.float64)
                total += _newton_sums(pooled, batch.column("label").to_numpy(), output)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

        total = np.zeros(len(output) * (len(output) + 1))
        for place, value in findings.mapInArrow(add_up, "place long, value double").groupBy("place").agg(F.sum("value")).collect():
            total[place] = value
        return total

    pooled, label = model.pooled(examples).astype(np.float64), np.array(labels, np.float64)
    output, share = np.zeros(len(model.output)), min(1.0, len(examples) / max(findings.count(), 1))
    for _ in range(passes):
        sums = _newton_sums(pooled, label, output) + share * sums_over_findings(output)
        slope, curvature = sums[: len(output)] - output, sums[len(output):].reshape(len(output), -1) + np.eye(len(output))
        output += np.linalg.solve(curvature, slope)
    fitted = replace(model, output=output.astype(np.float32), scale=(1.0, 0.0))
    others, labels = made_up_findings(60, seed=12)
    fitted.set_threshold(others, np.array(labels), np.arange(len(others)) // 60)
    return fitted


def all_spans(texts: list[str], model: SecretModel) -> list[list[Span]]:
    """Spans of the rules and the network in each text, by start and then in the order of ``KINDS``."""
    spans = [rule_spans(t) for t in texts]
    asked = [(k, a, b) for k, t in enumerate(texts) for a, b in candidates(t, spans[k])]
    if asked:
        starts = [range(a, max(a + 1, b - PIECE // 2), PIECE // 2) for _, a, b in asked]
        scores = model.score([in_context(texts[k], x, min(b, x + PIECE)) for (k, _, b), own in zip(asked, starts) for x in own])
        first = np.cumsum([0] + [len(own) for own in starts[:-1]])
        for (k, a, b), score in zip(asked, np.maximum.reduceat(scores, first)):
            if score >= model.threshold:
                spans[k].append((a, b, "model"))
    return [sorted(s, key=lambda x: (x[0], KINDS.index(x[2]), x[1])) for s in spans]


def _suspicious(rows: pa.RecordBatch) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(rows.column("text"), _ANYTHING).fill_null(False).to_numpy(zero_copy_only=False))


def find_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """``doc_id, spans`` for every whole text; spans are ``kind, start, end`` in characters, none for NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                out: list[list] = [[] for _ in range(rows.num_rows)]
                at = _suspicious(rows)
                for k, found in zip(at.tolist(), all_spans(rows.column("text").take(pa.array(at)).to_pylist(), shared.value)):
                    out[k] = [{"kind": kind, "start": a, "end": b} for a, b, kind in found]
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(out, span)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")


def redact_secrets(docs: DataFrame, model: SecretModel, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and other columns stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                at, texts = _suspicious(rows), rows.column("text").to_pylist()
                for k, found in zip(at.tolist(), all_spans([texts[k] for k in at], shared.value)):
                    text, parts, done = texts[k], [], 0
                    for a, b, _ in found:
                        if a >= done:
                            parts += [text[done:a], mark]
                        done = max(done, b)
                    texts[k] = "".join(parts) + text[done:]
                place = rows.schema.get_field_index("text")
                yield rows.set_column(place, rows.schema.field(place), pa.array(texts, rows.schema.field(place).type))

    return docs.mapInArrow(redact, docs.schema)
