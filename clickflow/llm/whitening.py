"""Whiten embeddings: uncorrelated components of unit variance.

The covariance of whole numbers made from the entries is factorised in two steps that
keep small eigenvalues accurate. A Cholesky factorisation that takes the largest
remaining variance first gives a triangular factor L, and one-sided Jacobi rotations
make the columns of L orthogonal: their squared norms are the eigenvalues, and the
normalised columns the components. Nothing but sums crosses the network: a task sends
one number per dimension, then one per pair of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import ship_package

SCALE, SHIFT = 1024, 100_000
# Scaled entries stay far enough below 2^63 for exact sums.
LARGEST = 2.0 ** 40
BATCH_ROWS = 4096


def triangular_factor(matrix: np.ndarray) -> np.ndarray:
    """L with ``matrix`` = L L^T, its columns in order of the largest variance left over.
    It has as many columns as the matrix has rank, to double precision."""
    left = np.diag(matrix).astype(float)
    factor = np.zeros_like(matrix, dtype=float)
    tiny = len(matrix) * np.finfo(float).eps * max(left.max(initial=0.0), 0.0)
    for k in range(len(matrix)):
        pivot = int(left.argmax())
        if left[pivot] <= tiny:
            return factor[:, :k]
        column = matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]
        # What earlier pivots explain in full is zero but for rounding.
        column[left == -np.inf] = 0.0
        factor[:, k] = column / np.sqrt(left[pivot])
        factor[pivot, k] = np.sqrt(left[pivot])
        left -= factor[:, k] ** 2
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` times a rotation that makes its columns orthogonal, longest first.

    In every step, as in a round-robin tournament, each column meets one other and the two
    are rotated until they are orthogonal; a sweep lets all pairs meet once."""
    columns = factor.T.copy()
    n = len(columns)
    order = np.arange(n + n % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(order) - 1):
            a, b = order[:len(order) // 2], order[len(order) // 2:][::-1]
            met = (a < n) & (b < n)
            a, b = a[met], b[met]
            x, y = columns[a], columns[b]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            worst = max(worst, float((np.abs(xy)[turn] / size[turn]).max(initial=0.0)))
            half = (yy - xx) / (2 * np.where(turn, xy, 1.0))
            tangent = np.where(turn, np.where(half < 0, -1.0, 1.0) / (np.abs(half) + np.hypot(1.0, half)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            sine = cosine * tangent
            columns[a], columns[b] = cosine[:, None] * x - sine[:, None] * y, sine[:, None] * x + cosine[:, None] * y
            order[1:] = np.roll(order[1:], 1)
        if worst < 1e-15 * max(n, 1):
            break
    return columns[np.argsort(-(columns ** 2).sum(1), kind="stable")].T


class Whitening:
    """Whitening learnt from all usable vectors of ``vectors``.

    An entry c counts as the whole number floor(1024 c) + 100000. Left out, here and in
    ``apply``: vectors that are null, that hold a null, a NaN, an infinite or a huge entry
    (2^30 or more), and those without the dimensions that most vectors have (the fewest,
    on a tie). Repeated rows count each time. ``components`` is how many are kept, at most
    the rank of the covariance: equal vectors have none, and nor has an empty table."""

    def __init__(self, vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding"):
        ship_package(vectors.sparkSession)
        self.id_col, self.vector_col = id_col, vector_col
        lengths = vectors.groupBy(F.size(vector_col).alias("size")).count().where(F.col("size") > 0)
        common = lengths.orderBy(F.col("count").desc(), "size").first()
        self.dimensions = common["size"] if common else 0
        # Exact sums: first of the entries, then of products of their deviations from the mean.
        totals = self._sum(vectors, lambda x: np.vstack([x.sum(0), np.full(x.shape[1], len(x))]), whole=True)
        self.sums, self.rows = (totals[0], int(totals[1][0])) if len(totals) else (np.zeros(0, np.int64), 0)
        self.values, self.directions, self.trace = np.zeros(0), np.zeros((self.dimensions, 0)), 0.0
        if self.rows:
            covariance = self._sum(vectors, lambda x: (d := self._centred(x)).T @ d) / self.rows
            self.trace = float(np.trace(covariance))
            columns = orthogonal_columns(triangular_factor(covariance))[:, :components]
            self.values = (columns ** 2).sum(0)
            self.directions = columns / np.sqrt(self.values)
        self.identity_error = 0.0
        if len(self.values):
            spread = self._sum(vectors, lambda x: (w := self._project(x)).T @ w) / self.rows
            self.identity_error = float(np.abs(spread - np.eye(len(spread))).max())

    def _centred(self, x: np.ndarray) -> np.ndarray:
        """Deviations from the mean: its whole part is taken off first, so that nothing is rounded."""
        whole, rest = np.divmod(self.sums, self.rows)
        return (x - whole) - rest / self.rows

    def _project(self, x: np.ndarray) -> np.ndarray:
        return self._centred(x) @ self.directions / np.sqrt(self.values)

    def _usable(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Whether each row is usable, and the whole numbers of those that are."""
        vectors = batch.column(batch.num_columns - 1)
        sized = np.array(vectors.value_lengths().fill_null(0)) == self.dimensions
        entries = np.asarray(vectors.filter(pa.array(sized)).flatten().cast(pa.float64()).fill_null(np.nan))
        entries = entries.reshape(-1, self.dimensions) * SCALE
        good = (np.abs(entries) < LARGEST).all(1)
        sized[sized] = good
        return sized, np.floor(entries[good]).astype(np.int64) + SHIFT

    def _sum(self, vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], whole: bool = False) -> np.ndarray:
        """The sum over all batches of a small matrix; empty where there are no vectors."""
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH_ROWS):
                    _, x = self._usable(batch.slice(at, BATCH_ROWS))
                    if len(x):
                        total = of(x) if total is None else total + of(x)
            if total is not None:
                rows, columns = total.shape
                yield pa.RecordBatch.from_pydict({"row": np.repeat(np.arange(rows), columns), "column": np.tile(
                    np.arange(columns), rows), "value": total.ravel()})

        if not self.dimensions:
            return np.zeros((0, 0))
        kind = "long" if whole else "double"
        cells = (vectors.select(self.vector_col).mapInArrow(partial, f"row long, column long, value {kind}")
                 .groupBy("row", "column").agg(F.sum("value").alias("value")).toPandas())
        if cells.empty:
            return np.zeros((0, 0))
        return cells.pivot(index="row", columns="column", values="value").to_numpy()

    def apply(self, vectors: DataFrame) -> DataFrame:
        """One row per usable vector: its id, ``deviation`` (the exact sum over dimensions of
        (rows * entry - sum of entries) squared, null beyond 64 bits) and ``whitened``, one
        number per component."""
        kind = vectors.schema[self.id_col].dataType.simpleString()

        def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, BATCH_ROWS):
                    part = batch.slice(at, BATCH_ROWS)
                    usable, x = self._usable(part)
                    whitened = self._project(x)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).filter(pa.array(usable)), self._deviations(x),
                         pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())],
                        [self.id_col, "deviation", "whitened"])

        found = vectors.select(self.id_col, self.vector_col)
        return (found if self.rows else found.limit(0)).mapInArrow(
            whiten, f"`{self.id_col}` {kind}, deviation long, whitened array<double>")

    def _deviations(self, x: np.ndarray) -> pa.Array:
        rough = ((self.rows * x.astype(float) - self.sums) ** 2).sum(1)
        if rough.max(initial=0.0) < 2.0 ** 62:
            return pa.array(((self.rows * x - self.sums) ** 2).sum(1))
        exact = ((self.rows * x.astype(object) - self.sums.astype(object)) ** 2).sum(1)
        return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())
