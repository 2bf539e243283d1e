"""Whitening of embeddings with eigenvectors refined to full double precision.

Vectors are turned into integers, so sums and products over any number of tasks
are exact.  Spark reduces the distinct vectors to one covariance matrix, whose
size depends on the dimensions alone.  Its eigenvectors are found in single
precision and then corrected by matrix products in extended precision (the
iteration of Ogita and Aishima), which doubles the right digits at every step.
Eigenvalues too close to tell apart are solved again among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.storage import stored

#: Larger entries count as this, so that the integers always fit.
LARGEST = float(1 << 40)
#: Entries of the vectors that one task handles at a time.
BLOCK_ENTRIES = 1 << 20


def integer_vector(vector: Column, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` for every entry; NULL for a vector with a NULL or non-finite entry."""
    number = lambda c: c.cast("double")
    sound = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(number(c)) & (F.abs(number(c)) < float("inf")))
    bounded = lambda c: F.greatest(F.least(number(c), F.lit(LARGEST)), F.lit(-LARGEST))
    return F.when(sound, F.transform(vector, lambda c: (F.floor(bounded(c) * scale) + offset).cast("long")))


def refined_eigenvectors(matrix: np.ndarray, max_steps: int = 20) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix, in extended precision."""
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.zeros(size, np.longdouble), np.eye(size, dtype=np.longdouble)
    matrix = matrix.astype(np.longdouble) / scale
    found = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    norm = np.linalg.norm(matrix.astype(np.float64))
    noise = 16 * size * np.finfo(np.longdouble).eps * norm
    for _ in range(max_steps):
        error = np.eye(size) - found.T @ found
        product = found.T @ (matrix @ found)
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(error))
        off = product - np.diag(np.diag(product))
        if np.abs(off).max() <= noise and norm * np.abs(error).max() <= noise:
            break
        apart = values[None] - values[:, None]
        unclear = noise + 2 * (np.sqrt((off ** 2).sum()) + norm * np.sqrt((error ** 2).sum()))
        clear = np.abs(apart) > unclear
        found = found + found @ np.where(clear, (product + values[None] * error) / np.where(clear, apart, 1), error / 2)
        order = np.argsort(values)
        found, values = found[:, order], values[order]
        for cluster in np.split(np.arange(size), np.flatnonzero(np.diff(values) > unclear) + 1):
            inner = found[:, cluster].T @ (matrix @ found[:, cluster] - values[cluster].mean() * found[:, cluster])
            if np.abs(inner - np.diag(np.diag(inner))).max() > noise:
                found[:, cluster] = found[:, cluster] @ _turn(inner)
    order = np.argsort(-values)
    return values[order] * scale, found[:, order]


def _turn(inner: np.ndarray) -> np.ndarray:
    """Eigenvectors of what is left of close eigenvalues once their mean is taken off; small, so double precision tells them apart."""
    inner = (inner / np.abs(inner).max()).astype(np.float64)
    return np.linalg.eigh((inner + inner.T) / 2)[1].astype(np.longdouble)


@dataclass
class Whitener:
    """Sums of the fitted integer vectors about ``centre``, and what their covariance gives."""

    n: int
    centre: np.ndarray
    rest: np.ndarray  # sum of the vectors less n times the centre
    axes: np.ndarray  # one row for each component, already divided by its standard deviation
    explained: np.ndarray

    def from_mean(self, vectors: np.ndarray) -> np.ndarray:
        """``n`` times each vector less the sum of all, exactly."""
        near = vectors - self.centre
        if self.n * int(np.abs(near).max(initial=0)) + int(np.abs(self.rest).max(initial=0)) >= 1 << 62:
            near = near.astype(object)
        return near * self.n - self.rest

    def whiten(self, far: np.ndarray) -> np.ndarray:
        return (far.astype(np.float64) / self.n) @ self.axes.T


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows = max(1, BLOCK_ENTRIES // size)
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            part = batch.slice(at, rows)
            yield part, part.column("x").flatten().to_numpy().reshape(-1, size)


def _exact_products(vectors: np.ndarray) -> np.ndarray:
    """Sum over all rows of the products of every two entries, without rounding."""
    bound = int(np.abs(vectors).max(initial=0)) ** 2 * len(vectors)
    if bound < 1 << 53:
        vectors = vectors.astype(np.float64)
        return (vectors.T @ vectors).astype(np.int64)
    if bound >= 1 << 63:
        vectors = vectors.astype(object)
    return vectors.T @ vectors


def _summed(vectors: DataFrame, size: int, of_block: Callable[[np.ndarray], np.ndarray], kind: str, shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``of_block`` over all blocks; each task sends one number for each cell."""
    to_arrow, number = (pa.decimal128(38), Decimal) if kind.startswith("decimal") else (pa.float64(), float)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, block in _blocks(batches, size):
            part = of_block(block).astype(object if number is Decimal else np.float64)
            total = part if total is None else total + part
        if total is not None:
            cells = [number(int(v)) if number is Decimal else v for v in total.ravel().tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(cells)), pa.int32()), pa.array(cells, to_arrow)], ["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, f"cell int, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    total = np.zeros(int(np.prod(shape)), dtype=object)
    for cell, value in cells:
        total[cell] = int(value) if number is Decimal else value
    return total.reshape(shape)


def fit_whitener(vectors: DataFrame, size: int, n_components: int = 16) -> Whitener:
    """Fit on integer vectors ``x`` of ``size`` entries; directions without any variance are no components."""
    n = vectors.count()
    sums = _summed(vectors, size, lambda block: block.astype(object).sum(axis=0) if np.abs(block).max() > 1 << 40 else block.sum(axis=0), "decimal(38,0)", (size,))
    centre = np.array([round(s / n) for s in sums], dtype=np.int64)
    rest = np.array([s - n * int(c) for s, c in zip(sums, centre)], dtype=object)
    products = _summed(vectors, size, lambda block: _exact_products(block - centre), "decimal(38,0)", (size, size))
    exact = n * products - np.outer(rest, rest)
    covariance = np.array([np.longdouble(int(v)) for v in exact.ravel()], dtype=np.longdouble).reshape(size, size) / (np.longdouble(n) * n)
    values, directions = refined_eigenvectors(covariance)
    total = np.trace(covariance)
    kept = [k for k in range(min(n_components, size)) if values[k] > total * size * np.finfo(np.float64).eps]
    axes = (directions[:, kept] / np.sqrt(values[kept])).T.astype(np.float64)
    return Whitener(n, centre, rest.astype(np.int64), axes, (values[kept] / total).astype(np.float64) if kept else np.zeros(0))


def whiten_embeddings(embeddings: DataFrame, n_components: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of every sound row: ``vec_id, component, n, deviation, whitened, explained, identity_error``.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Entries become integers
    (see ``integer_vector``), and each distinct integer vector counts once in the fit, so copies carry
    no weight.  There is one row for each input row and component, numbered
    from 1 by falling variance.  ``n`` is the number of fitted vectors, ``explained`` the
    component's share of all variance, ``deviation`` the squared length of ``n`` times the vector
    less the sum of all (NULL if too large for a long), and ``identity_error`` how far the
    covariance of the fitted vectors, once whitened, is from the identity at most.

    Left out are vectors that are NULL, empty, or hold NULL or non-finite
    entries, and those that have not the most frequent length.  Directions in
    which all vectors agree are no components, so equal vectors alone, like an empty
    table, give no rows.  Repeated rows are kept.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = embeddings.select(F.col("vec_id").cast("long"), integer_vector(F.col("embedding"), scale, offset).alias("x")).filter("size(x) > 0")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    usual = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], schema)
    size = usual["size"]
    fitted = distinct.filter(F.size("x") == size)
    model = fit_whitener(fitted, size, n_components)
    k = len(model.axes)
    if not k:
        return embeddings.sparkSession.createDataFrame([], schema)

    def products(block: np.ndarray) -> np.ndarray:
        white = model.whiten(model.from_mean(block))
        return white.T @ white

    identity_error = float(np.abs(_summed(fitted, size, products, "double", (k, k)) / model.n - np.eye(k)).max())

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, block in _blocks(batches, size):
            far = model.from_mean(block)
            if int(np.abs(far).max(initial=0)) ** 2 * size >= 1 << 63:
                far = far.astype(object)
            deviation = [d if d < 1 << 63 else None for d in (far * far).sum(axis=1).tolist()]
            repeated = np.repeat(np.arange(len(block)), k)
            yield pa.RecordBatch.from_arrays([
                part.column("vec_id").take(pa.array(repeated)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(block))),
                pa.array(np.full(len(repeated), model.n)), pa.array(deviation, pa.int64()).take(pa.array(repeated)),
                pa.array(model.whiten(far).ravel()), pa.array(np.tile(model.explained, len(block))), pa.array(np.full(len(repeated), identity_error))],
                [c.split()[0] for c in schema.split(", ")])

    return rows.filter(F.size("x") == size).mapInArrow(whiten, schema)
