"""Texts of an Arrow batch as numpy arrays: words, lines and their hashes, without a Python loop.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Those are single bytes in UTF-8, so words are
found, compared and hashed as bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

#: True for the bytes that separate words.
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
#: A-Z to a-z; all other bytes stay.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_STEP = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def text_slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = 4 << 20, max_rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``max_bytes`` of text; one longer text stays whole.

    After the last one, memory that Arrow keeps for later goes back to the system:
    an idle worker would hold it while other tasks of the executor need it.
    """
    ends = Texts(batch.column(column)).bounds
    row = 0
    while row < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), batch.num_rows, row + max_rows)
        yield batch.slice(row, stop - row)
        row = stop
    pa.default_memory_pool().release_unused()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse, modulo 2**64."""
    tables = []
    for base in (_STEP, pow(_STEP, -1, 1 << 64)):
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        tables.append(np.cumprod(table, dtype=np.uint64))
    return tables[0], tables[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that gives the 64-bit hashes of these byte runs of ``data``."""
    power, inverse = _powers(1 << max(16, int(len(data) + 1).bit_length()))
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[: len(data)], out=total[1:])
    return lambda starts, ends: mix((total[ends] - total[starts]) * inverse[starts])


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte runs ``data[start:end]``; equal runs have equal hashes anywhere."""
    return run_hasher(data)(starts, ends)


@dataclass
class Words:
    """Words in order: their first and past-the-end bytes, and the row that each belongs to."""

    starts: np.ndarray
    ends: np.ndarray
    row: np.ndarray


class Texts:
    """The bytes of a string column; NULL counts as empty."""

    def __init__(self, column: pa.Array):
        flat = column.fill_null("").cast(pa.large_binary())
        bounds = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset: flat.offset + len(flat) + 1]
        buffer = flat.buffers()[2]
        data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
        self.data = data[bounds[0]: bounds[-1]]
        self.bounds = bounds - bounds[0]
        self.rows = len(flat)

    @cached_property
    def words(self) -> Words:
        inside = ~SEPARATOR[self.data]
        edge = np.zeros(len(inside) + 1, dtype=bool)
        edge[self.bounds] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        starts = np.flatnonzero(first)
        return Words(starts, np.flatnonzero(last) + 1, self.row_of(starts))

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def window_hashes(hashes: np.ndarray, row: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of ``size`` words that lie within one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(row[:n] == row[size - 1:])
    total = hashes[:n].copy()
    for k in range(1, size):
        total *= np.uint64(_STEP)
        total += hashes[k: n + k]
    return at, mix(total[at])
