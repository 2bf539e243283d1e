"""Quality rules from how much of a text repeats itself.

Words and lines are hashed in numpy for many documents at once.  For several
lengths n, the characters inside n-word runs that occur more than once in a
document, and those in repeated lines, are measured as shares of all its word
characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.text_arrays import Texts, mix, run_hashes, text_slices, window_hashes

#: Largest share of characters inside repeated runs of so many words in a document worth keeping.
MAX_REPEATED = {5: 0.20, 7: 0.15, 10: 0.10}
#: The same for characters in lines that occurred before.
MAX_LINE_CHARS = 0.20
SYMBOLS = b"#*$%&|<>"

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it occurs more than once, and whether it occurred before."""
    bits = np.uint64(64 - max(8, int(len(keys)).bit_length() + 1))
    slots = (keys >> bits).astype(np.int64)
    shared = np.flatnonzero(np.bincount(slots, minlength=1)[slots] > 1)  # only these can be equal to another
    order = shared[np.argsort(keys[shared], kind="stable")]
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), dtype=bool)
    later[order[1:][same]] = True
    twice = later.copy()
    twice[order[:-1][same]] = True
    return twice, later


def _measure(column: pa.Array, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    texts = Texts(column)
    words, n_rows = texts.words, texts.rows
    per_row = lambda where, weights=None: np.bincount(where, weights, minlength=n_rows).astype(np.int64)
    chars = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    size = chars[words.ends] - chars[words.starts]
    out = {"n_words": per_row(words.row), "word_chars": per_row(words.row, size),
           "n_symbols": per_row(texts.row_of(np.flatnonzero(_IS_SYMBOL[texts.data])))}

    breaks = np.flatnonzero(texts.data == 0x0A)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    line_row = np.sort(np.concatenate([np.arange(n_rows), texts.row_of(breaks)]), kind="stable")
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - (line_row[1:] == line_row[:-1])
    ends[-1:] = len(texts.data)
    before = lambda position: np.searchsorted(words.starts, position)
    filled = before(ends) > before(starts)
    starts, ends, line_row = starts[filled], ends[filled], line_row[filled]
    salt = mix(np.arange(1, n_rows + 1, dtype=np.uint64))
    _, again = repeats(run_hashes(texts.data, starts, ends) ^ salt[line_row])
    total = np.concatenate([[0], np.cumsum(size)])
    line_chars = total[before(ends)] - total[before(starts)]
    out["n_dup_lines"] = per_row(line_row[again])
    out["dup_line_chars"] = per_row(line_row[again], line_chars[again])

    hashes = run_hashes(texts.data, words.starts, words.ends)
    for n in lengths:
        at, keys = window_hashes(hashes, words.row, n)
        twice, _ = repeats(keys ^ salt[words.row[at]])
        change = np.bincount(at[twice], minlength=len(hashes) + n) - np.bincount(at[twice] + n, minlength=len(hashes) + n)[: len(hashes) + n]
        covered = np.cumsum(change)[: len(hashes)] > 0
        out[f"repeat_words_{n}"] = per_row(words.row[covered])
        out[f"repeat_chars_{n}"] = per_row(words.row[covered], size[covered])
    return out


def measure_repetition(docs: DataFrame, lengths: tuple[int, ...] = tuple(MAX_REPEATED)) -> DataFrame:
    """Counts for every whole text, one row per row of ``docs``.

    ``n_words, word_chars, n_symbols, n_dup_lines, dup_line_chars`` and, for
    each n in ``lengths``, ``repeat_words_n`` and ``repeat_chars_n``: words and
    characters inside runs of n words found at least twice in the text.  All
    are 0 for a NULL or empty text; other columns are ignored.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars",
             *(f"repeat_{kind}_{n}" for n in lengths for kind in ("words", "chars"))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch):
                found = _measure(rows.column("text"), lengths)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(found[n]) for n in names)], ["doc_id", *names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        measure, "doc_id long, " + ", ".join(f"{n} long" for n in names))


def repeats_too_much(limits: Mapping[int, float] = MAX_REPEATED, line_limit: float = MAX_LINE_CHARS):
    """The verdict as a column over ``measure_repetition``: any share above its limit."""
    over = F.col("dup_line_chars") > line_limit * F.col("word_chars")
    for n, limit in limits.items():
        over |= F.col(f"repeat_chars_{n}") > limit * F.col("word_chars")
    return over
