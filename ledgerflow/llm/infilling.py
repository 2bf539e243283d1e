"""Fill-in-the-middle training text: the middle of a document moves to its end.

Where to cut is counted in lines or code points, but texts are handled as UTF-8
bytes.  ``ExceptionIndex`` converts between the two: it records only the
characters of more than one byte, with the bytes they have in excess, so ASCII
text costs nothing and any cut is converted by one binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text_arrays import Texts, text_slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
UNITS = ("line", "char")


class ExceptionIndex:
    """The multibyte characters of some UTF-8 bytes: where they are, and how many bytes they add."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        first = data[self.at]
        excess = 1 + (first >= 0xE0).astype(np.int64) + (first >= 0xF0)
        self.excess = np.concatenate([[0], np.cumsum(excess)])
        self.chars = self.at - self.excess[:-1]

    def chars_before(self, position: np.ndarray) -> np.ndarray:
        """Code points before each byte position, which must start a character or be the end."""
        return position - self.excess[np.searchsorted(self.at, position)]

    def bytes_before(self, char: np.ndarray) -> np.ndarray:
        """Bytes before each code point."""
        return char + self.excess[np.searchsorted(self.chars, char)]


def draws(doc_id: Column, seed: int, count: int = 4) -> list[Column]:
    """Numbers from 0 to 2**32 - 1 that depend only on the seed and the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(count)]


def _cuts(texts: Texts, index: ExceptionIndex, unit: str, draw: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of every text, and the byte positions of its two cuts."""
    first, last = texts.bounds[:-1], texts.bounds[1:]
    if unit == "char":
        before = index.chars_before(texts.bounds)
        n = np.diff(before)
        place = lambda k: index.bytes_before(before[:-1] + k)
    else:
        ends = np.flatnonzero(texts.data == 0x0A) + 1
        before = np.searchsorted(ends, texts.bounds, side="right")
        whole = np.diff(before)
        open_end = last > first
        open_end[open_end] = texts.data[last[open_end] - 1] != 0x0A
        n = whole + open_end
        padded = np.append(ends, 0)
        place = lambda k: np.where(k == 0, first, np.where(k > whole, last, padded[before[:-1] + np.maximum(k, 1) - 1]))
    low, high = (f(draw[0] % (n + 1), draw[1] % (n + 1)) for f in (np.minimum, np.maximum))
    return n, place(low), place(high)


def move_middles(docs: DataFrame, seed: int, unit: str = "line", percent: int = 100, suffix_first_percent: int = 50) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` for every whole text.

    A text of ``n`` units (lines with their line feed, or characters) is cut
    after two numbers of units, drawn by ``seed`` and ``doc_id``.  ``form`` is
    ``psm`` for prefix, suffix, middle; ``spm`` for suffix, prefix, middle; or
    ``plain`` for the text as it is.  Plain are all but ``percent`` % of the
    texts, empty ones (NULL counts as empty) and those that hold one of the marks
    ``<P>``, ``<S>`` and ``<M>``.  Repeated rows give the same result each; rows without
    an id share one draw; other columns are ignored.
    """
    if unit not in UNITS:
        raise ValueError(f"unit is one of {UNITS}")
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                column = rows.column("text")
                texts = Texts(column)
                index = ExceptionIndex(texts.data)
                h = [rows.column(f"h{k}").to_numpy() for k in range(4)]
                n, low, high = _cuts(texts, index, unit, h)
                plain = (n == 0) | (h[2] % 100 >= percent)
                for mark in (PREFIX, SUFFIX, MIDDLE):
                    plain |= pc.match_substring(column, mark).fill_null(False).to_numpy(zero_copy_only=False)
                form = np.where(plain, "plain", np.where(h[3] % 100 < suffix_first_percent, "spm", "psm"))
                whole, output = texts.data.tobytes(), []
                for kind, a, b, c, d in zip(form.tolist(), texts.bounds.tolist(), low.tolist(), high.tolist(), texts.bounds[1:].tolist()):
                    if kind == "plain":
                        output.append(whole[a:d])
                    elif kind == "psm":
                        output.append(b"".join((marks[0], whole[a:b], marks[1], whole[c:d], marks[2], whole[b:c])))
                    else:
                        output.append(b"".join((marks[1], whole[c:d], marks[0], whole[a:b], marks[2], whole[b:c])))
                start, low, high = map(index.chars_before, (texts.bounds[:-1], low, high))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n": pa.array(n, pa.int64()), "form": pa.array(form.tolist(), pa.string()),
                    "prefix_chars": pa.array(low - start, pa.int64(), mask=plain), "middle_chars": pa.array(high - low, pa.int64(), mask=plain),
                    "output": pa.array(output, pa.binary()).cast(pa.string())})

    h = [d.alias(f"h{k}") for k, d in enumerate(draws(F.col("doc_id").cast("long"), seed))]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *h).mapInArrow(
        move, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``move_middles`` started from."""

    def parts(second: str) -> tuple[Column, Column, Column]:
        rest = F.substr(output, F.lit(len(PREFIX) + 1))
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.length(one) + len(second) + 1)
        two = F.substring_index(rest, MIDDLE, 1)
        return one, two, F.substr(rest, F.length(two) + len(MIDDLE) + 1)

    prefix, suffix, middle = parts(SUFFIX)
    late_suffix, late_prefix, late_middle = parts(PREFIX)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix))
            .otherwise(F.concat(late_prefix, late_middle, late_suffix)))
