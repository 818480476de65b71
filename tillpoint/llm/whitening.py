"""Whitening of vectors by shifted Cholesky QR.

Vectors are centred and turned so that their components are uncorrelated and of
variance one.  The covariance itself is never solved for, since that would lose
the small components to rounding.  Instead the centred rows X are made
orthogonal step by step: each pass adds up the Gram matrix of X R^-1 over all rows,
where R are the factors found so far, and its Cholesky factor is the next one.  The
first passes shift the Gram matrix a little, so that a factor exists for any rows.  The
composed factor has the singular values and right vectors of X, which is what
whitening needs.  Only matrices of vector length squared reach the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PASSES = 6  # at most; two or three are the rule
ORTHOGONAL = 1e-9  # how far from orthogonal the rows may be at the end; with very small components rounding leaves more
ROUNDING = np.finfo(float).eps
LEAST = 1e-11  # components with a smaller share of the largest singular value count as constant
ROWS = 4096  # vectors transformed at a time


@dataclass
class Whitening:
    """Mean, components and variances of ``n`` vectors; its size depends on their length only.

    ``sums`` are exact for vectors of integers.  ``components`` has a unit
    vector per column, by falling variance; constant directions are left out.
    """

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    total_variance: float


def usable(vectors: DataFrame, vector_column: str = "embedding") -> DataFrame:
    """Rows whose vector is there, isn't empty and has finite numbers only."""
    limit = float("inf")
    sound = ~F.exists(vector_column, lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == limit))
    return vectors.where(F.coalesce(sound & (F.size(vector_column) > 0), F.lit(False)))


def fit(vectors: DataFrame, vector_column: str = "embedding") -> Whitening:
    """Whitening fitted on every row of ``vectors``, which must be usable and of one length.

    Whoever wants repeated vectors to count once passes distinct ones.  The covariance
    has the number of rows as divisor.  Without rows there are no components.
    """
    rows = vectors.select(F.col(vector_column).alias("vector"))
    exact = rows.schema["vector"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    kind = "decimal(38,0)" if exact else "double"
    added = rows.mapInArrow(_column_sums(exact), f"place int, n long, total {'long' if exact else 'double'}")
    found = added.groupBy("place").agg(F.sum("n").alias("n"), F.sum(F.col("total").cast(kind)).alias("total")).orderBy("place").collect()
    if not found:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    n, sums = found[0]["n"], [int(r["total"]) if exact else r["total"] for r in found]
    if any(r["n"] != n for r in found):
        raise ValueError("vectors differ in length")
    factor, size = np.eye(len(sums)), len(sums)
    for turn in range(PASSES):
        gram = _gram(rows, centred(n, sums), _solved(factor))
        # Rows that vary in few directions only are orthogonal there; the others stay at zero.
        done = turn > 0 and np.abs(gram @ gram - gram).max() < ORTHOGONAL
        largest = np.trace(gram)
        if not largest:
            break
        shift = (100 if turn == 0 else 10) * size * ROUNDING * (largest if turn == 0 else 1)
        factor = np.linalg.cholesky(gram + shift * np.eye(size)).T @ factor
        if done:
            break
    if not largest:
        return Whitening(n, sums, np.zeros((size, 0)), np.zeros(0), 0.0)
    _, values, turned = np.linalg.svd(factor)
    kept = values > LEAST * values[0]
    variances = values**2 / n
    return Whitening(n, sums, turned[kept].T, variances[kept], float(variances.sum()))


def whiten(vectors: DataFrame, model: Whitening, count: int | None = None, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per row of ``vectors`` and component: id, ``component`` from 1 by falling variance, its
    ``whitened`` value and the share of the variance that it has ``explained``.

    ``count`` limits the components.  Vectors must be usable and as long as those of the fit.
    Other columns are left out.
    """
    turn, centre = _scaled(model, count), centred(model.n, model.sums)
    explained = model.variances[: turn.shape[1]] / (model.total_variance or 1)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                values = centre(matrix(part.column("vector"))) @ turn
                rows, places = np.divmod(np.arange(values.size), max(turn.shape[1], 1))
                columns = [part.column("id").take(pa.array(rows)), pa.array((places + 1).astype(np.int32)), pa.array(values.ravel()), pa.array(explained[places])]
                yield pa.RecordBatch.from_arrays(columns, ["id", "component", "whitened", "explained"])

    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(project, f"id {kind}, component int, whitened double, explained double").withColumnRenamed("id", id_column)


def identity_error(vectors: DataFrame, model: Whitening, count: int | None = None, vector_column: str = "embedding") -> float:
    """How far the covariance of whitened ``vectors`` is from the identity: the largest absolute entry of the difference."""
    turn = _scaled(model, count)
    if not turn.size:
        return 0.0
    gram = _gram(vectors.select(F.col(vector_column).alias("vector")), centred(model.n, model.sums), lambda rows: rows @ turn)
    return float(np.abs(gram / model.n - np.eye(len(gram))).max())


def centred(n: int, sums: list) -> Callable[[np.ndarray], np.ndarray]:
    """Subtracts the mean; for integers the difference is exact up to its division by ``n``."""
    whole = [divmod(s, n) if isinstance(s, int) else (s / n, 0) for s in sums]
    base, rest = np.array([w for w, _ in whole]), np.array([r for _, r in whole], float) / max(n, 1)
    return lambda rows: (rows - base).astype(float) - rest


def matrix(lists: pa.Array) -> np.ndarray:
    """One row per vector, integers as they are."""
    return np.asarray(lists.flatten()).reshape(len(lists), -1)


def _scaled(model: Whitening, count: int | None) -> np.ndarray:
    return (model.components / np.sqrt(model.variances))[:, :count]


def _solved(factor: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """``rows`` times the inverse of an upper triangular factor, column by column."""

    def solve(rows: np.ndarray) -> np.ndarray:
        solved = np.zeros_like(rows)
        for i in range(len(factor)):
            solved[:, i] = (rows[:, i] - solved[:, :i] @ factor[:i, i]) / factor[i, i]
        return solved

    return solve


def _column_sums(exact: bool):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.unique(np.diff(np.asarray(batch.column("vector").offsets)))
            if len(sizes) > 1:
                raise ValueError("vectors differ in length")
            if batch.num_rows:
                totals = matrix(batch.column("vector")).astype(np.int64 if exact else float).sum(axis=0)
                columns = np.arange(len(totals), dtype=np.int32), np.full(len(totals), batch.num_rows), totals
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "n", "total"])

    return add


def _gram(rows: DataFrame, centre: Callable, transform: Callable) -> np.ndarray:
    """The Gram matrix of all transformed rows: one partial sum per task, added up by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = transform(centre(matrix(batch.column("vector").slice(start, ROWS))))
                total = total + part.T @ part
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = rows.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    values = np.zeros(cells.num_rows)
    values[np.asarray(cells.column("cell"))] = np.asarray(cells.column("value"))
    size = round(len(values) ** 0.5)
    gram = values.reshape(size, size)
    return (gram + gram.T) / 2
