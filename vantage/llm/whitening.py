"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are rounded down to steps of 1/256, and each distinct one counts once.
Spark sums their centred scatter, a square matrix as wide as a vector is long.
A pivoted Cholesky decomposition factors it, and one-sided Jacobi rotations make
the columns of the triangular factor orthogonal: their squared norms are then
the eigenvalues, their directions the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vantage.llm.stages import stage

STEPS = 256
WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)
EPSILON = np.finfo(float).eps


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """A factor ``L`` with ``L @ L.T == matrix``, for a symmetric matrix without negative eigenvalues.

    ``L`` is lower triangular but for the order of its rows, and has as many
    columns as the matrix has rank.
    """
    rest, columns = matrix.copy(), []
    least = len(matrix) * EPSILON * rest.diagonal().max()
    while rest.diagonal().max() > least:
        pivot = int(np.argmax(rest.diagonal()))
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
        columns.append(column)
    return np.array(columns).T.reshape(len(matrix), len(columns))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` times the rotation that makes its columns orthogonal, the longest column first.

    In each step of a sweep all columns are rotated in pairs; by the end of the
    sweep every column has met every other one.
    """
    columns = np.vstack([factor.T, np.zeros((factor.shape[1] % 2, len(factor)))])
    order = np.arange(len(columns))
    worst = 1.0
    while worst > len(factor) * EPSILON:
        worst = 0.0
        for _ in range(len(columns) - 1):
            one, two = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            a, b = columns[one], columns[two]
            aa, bb, ab = (np.einsum("ij,ij->i", x, y) for x, y in ((a, a), (b, b), (a, b)))
            tilted = np.abs(ab) > EPSILON * np.sqrt(aa * bb)
            worst = max(worst, np.max(np.abs(ab[tilted]) / np.sqrt(aa * bb)[tilted], initial=0.0))
            slope = np.where(tilted, (bb - aa) / np.where(tilted, 2 * ab, 1.0), np.inf)
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            columns[one] = cosine[:, None] * a - sine[:, None] * b
            columns[two] = sine[:, None] * a + cosine[:, None] * b
            order[1:] = np.roll(order[1:], 1)
    lengths = np.linalg.norm(columns, axis=1)
    return columns[np.argsort(-lengths, kind="stable")][: factor.shape[1]].T


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero, falling, and their unit eigenvectors as columns; the largest entry of each is positive."""
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    lengths = np.linalg.norm(columns, axis=0)
    vectors = columns / lengths
    largest = np.abs(vectors).argmax(axis=0)
    return lengths**2, vectors * np.sign(vectors[largest, np.arange(len(lengths))])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, term: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``term`` over all blocks of ``vectors``; tasks add up their own blocks first."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                value = term(_matrix(batch.column(0))).ravel()
                total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = vectors.mapInArrow(partial, f"place long, value {kind}")
    rows = parts.groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """The first ``components`` whitened components of each vector in ``embeddings(vec_id, embedding)``.

    Rows with a null vector, or with null, infinite or undefined entries, are
    left out, and so are vectors of another length than most.  ``n`` counts the
    distinct vectors.  ``deviation`` is the squared distance from their mean,
    times n squared, in whole steps; it is null where it exceeds 63 bits.
    ``explained`` is a component's share of the variance.  ``identity_error``
    tells how far the covariance of the whitened distinct vectors is from the
    identity.  Directions without variance have no component, so equal vectors
    alone, or no vectors, give no rows.  Repeated rows and ids keep a row each;
    other columns are ignored.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS))
    rows = embeddings.where(finite & (F.size("embedding") > 0)).select(F.col("vec_id").cast("long"), steps.alias("steps"))
    distinct = stage(rows.select("steps").distinct(), "vectors")
    lengths = distinct.groupBy(F.size("steps").alias("length")).count().collect()
    if not lengths:
        return spark.createDataFrame([], WHITENED)
    length, n = max(lengths, key=lambda r: (r["count"], r.length))
    alike = F.size("steps") == length
    fitted = distinct.where(alike)

    sums = _summed(fitted, lambda x: x.sum(axis=0), "long")
    mean = sums / n
    covariance = _summed(fitted, lambda x: (x - mean).T @ (x - mean), "double").reshape(length, length) / n
    values, vectors = principal_components(covariance)
    explained = (values / covariance.trace())[:components]
    scaled = vectors[:, :components] / np.sqrt(values[:components])
    k = len(explained)
    if not k:
        return spark.createDataFrame([], WHITENED)
    spread = _summed(fitted, lambda x: ((x - mean) @ scaled).T @ ((x - mean) @ scaled), "double").reshape(k, k) / n
    error = float(np.abs(spread - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch.column(1))
            # Whole numbers wrap around at 64 bits, so a sum that fits is exact whatever its terms do.
            away = n * x - sums
            fits = np.square(n * (x - mean)).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array(np.repeat(np.square(away).sum(axis=1), k), mask=np.repeat(~fits, k))
            size = len(x) * k
            yield pa.record_batch(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(size, n)),
                    deviation,
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(size, error)),
                ],
                [part.split()[0] for part in WHITENED.split(", ")],
            )

    return rows.where(alike).mapInArrow(project, WHITENED)
