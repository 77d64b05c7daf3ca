"""Whitening of embeddings: uncorrelated coordinates of unit variance along the main axes.

Components are cut to steps of a fixed size first, so that equal vectors can be told exactly
and sums have no rounding. Every different vector counts once in the fit, however many copies
of it the table holds. Spark sums the scatter matrix of the centred vectors; what reaches the
driver has one number per pair of dimensions, whatever the number of rows. There:

1. A pivoted Cholesky decomposition turns the scatter into a triangular factor.
2. One-sided Jacobi rotations make the factor's columns orthogonal. Their squared lengths are
   the eigenvalues and their directions the components. The scatter is never decomposed itself,
   so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqledger.session import materialise

BATCH_VALUES = 1 << 20
CELLS = "cell int, value double"
TOTALS = "cell int, value long"
WHITENED = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


class Axes(NamedTuple):
    """What whitening needs to know of the fitted vectors."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == scatter`` and one column per independent
    dimension; its rows are triangular in the order of the pivots."""
    rest = scatter.astype(np.float64).copy()
    columns = []
    least = np.finfo(np.float64).eps * len(rest) * rest.diagonal().max(initial=0.0)
    for _ in range(len(rest)):
        pivot = int(rest.diagonal().argmax())
        if not rest[pivot, pivot] > least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.stack(columns, axis=1) if columns else np.zeros((len(rest), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to each other (one-sided Jacobi)."""
    columns = factor.T.copy()
    rounding = len(factor) * np.finfo(np.float64).eps
    turned = True
    while turned:
        turned = False
        for i in range(len(columns) - 1):
            for j in range(i + 1, len(columns)):
                a, b = columns[i], columns[j]
                own_a, own_b, both = a @ a, b @ b, a @ b
                if abs(both) <= rounding * np.sqrt(own_a * own_b):
                    continue
                turned = True
                slope = (own_b - own_a) / (2 * both)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                columns[i], columns[j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
    return columns.T


def principal_axes(scatter: np.ndarray, n: int, sums: np.ndarray) -> Axes:
    """Unit directions (as columns) and variances of the fitted vectors, largest first."""
    columns = orthogonal_columns(pivoted_cholesky(scatter))
    lengths = np.linalg.norm(columns, axis=0)
    order = np.argsort(-lengths, kind="stable")
    return Axes(n, sums, columns[:, order] / lengths[order], lengths[order] ** 2 / n, float(np.trace(scatter)) / n)


def _vectors(column: pa.Array) -> np.ndarray:
    """List column without nulls, all lists of one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    rows = max(1, BATCH_VALUES // width)
    for batch in batches:
        for begin in range(0, len(batch), rows):
            yield batch.slice(begin, rows)


def _sum_cells(vectors: DataFrame, width: int, cells, schema: str) -> np.ndarray:
    """Sum of the array that ``cells`` makes of each matrix of vectors, over all rows. Tasks
    add up their own rows; the driver gets one number per cell."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(cells(_vectors(block.column(0))).ravel() for block in _blocks(batches, width))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "value"])

    found = vectors.select("x").mapInArrow(of_batches, schema).groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return found["value"].to_numpy()[np.argsort(found["cell"].to_numpy())]


def in_steps(embeddings: DataFrame, steps: int) -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps of 1 / ``steps``, of rows whose vector
    is complete: not null, not empty, and without null, infinite or undefined entries."""
    entry = lambda c: c.cast("double")
    finite = lambda c: c.isNotNull() & ~F.isnan(entry(c)) & (F.abs(entry(c)) < float("inf"))
    return embeddings.select("vec_id", F.col("embedding").alias("v")).where(
        F.col("v").isNotNull() & (F.size("v") > 0) & F.forall("v", finite)
    ).select(F.col("vec_id").cast("long"), F.transform("v", lambda c: F.floor(entry(c) * steps)).alias("x"))


def whiten(embeddings: DataFrame, steps: int = 64, components: int = 16) -> DataFrame:
    """Whiten the ``embedding`` of every row along the first ``components`` main axes.

    Returns a row per complete vector and component (1 = largest variance): ``vec_id``,
    ``component``, ``n`` (different vectors fitted), ``deviation`` (sum over dimensions of
    (n * x - sum of x)^2, exact; null if it doesn't fit a long), ``whitened`` (the coordinate),
    ``explained`` (share of the total variance) and ``identity_error`` (largest difference
    between the covariance of the fitted vectors' coordinates and the identity matrix).

    Vectors that are null, empty or hold null or non-finite entries are left out. If lengths
    differ, those of the most frequent length are kept (the longer one on ties). Along an axis
    without variance ``whitened`` is null. Repeated rows are returned as often as given.
    """
    vectors = in_steps(embeddings, steps)
    lengths = vectors.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    width = lengths["width"]
    vectors = vectors.where(F.size("x") == width)
    different = materialise(vectors.select("x").distinct(), "different-vectors")

    n = different.count()
    sums = _sum_cells(different, width, lambda x: x.sum(axis=0), TOTALS)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = x - sums / n
        return centred.T @ centred

    axes = principal_axes(_sum_cells(different, width, scatter, CELLS).reshape(width, width), n, sums)
    kept = min(components, len(axes.variances))
    directions = axes.directions[:, :kept] / np.sqrt(axes.variances[:kept])

    def coordinates(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n @ directions

    def covariance(x: np.ndarray) -> np.ndarray:
        return coordinates(x).T @ coordinates(x)

    error = None
    if kept:
        error = float(np.abs(_sum_cells(different, width, covariance, CELLS).reshape(kept, kept) / n - np.eye(kept)).max())
    shown = min(components, width)
    explained = np.zeros(shown)
    explained[:kept] = axes.variances[:kept] / axes.total_variance if kept else 0.0

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, max(width, shown)):
            x, rows = _vectors(block.column(1)), len(block)
            offsets = n * x - sums
            fits = (offsets.astype(np.float64) ** 2).sum(axis=1) < 2**62
            deviation = pa.array((offsets * offsets).sum(axis=1), mask=~fits)
            found = np.full((rows, shown), np.nan)
            found[:, :kept] = coordinates(x)
            each_row = np.repeat(np.arange(rows), shown)
            same = lambda value, kind: pa.array([value], kind).take(pa.array(np.zeros(rows * shown, np.int32)))
            yield pa.RecordBatch.from_arrays(
                [block.column(0).take(pa.array(each_row)), pa.array(np.tile(np.arange(1, shown + 1, dtype=np.int32), rows)),
                 same(n, pa.int64()), deviation.take(pa.array(each_row)), pa.array(found.ravel(), from_pandas=True),
                 pa.array(np.tile(explained, rows)), same(error, pa.float64())],
                names=[field.split()[0] for field in WHITENED.split(", ")])

    return vectors.mapInArrow(of_batches, WHITENED)
