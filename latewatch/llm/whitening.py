"""Whitening: project vectors on their leading principal components, each with variance one.

The components are found by slicing the spectrum of the covariance matrix.
Factoring the matrix less a shift into LDLᵀ and counting the positive pivots
tells how many eigenvalues lie above the shift, so bisection isolates the
k-th largest one.  Rayleigh quotient iteration then converges to it cubically,
and two more counts certify that it is indeed the k-th.

Vectors hold integers (fixed-point numbers), so their sums are exact and don't
depend on how Spark has dealt out the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from latewatch.llm.array_sums import summed_arrays

# Bunch and Parlett's bound: pivots of at least this share keep the factors from growing.
PIVOT_SHARE = (1 + 17**0.5) / 8
LARGEST_ENTRY = 2**31


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above ``shift``, from the signs of its LDLᵀ pivots."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        single = int(np.argmax(sizes.diagonal()))
        i, j = divmod(int(np.argmax(sizes)), len(rest))
        if sizes[i, j] == 0:
            break  # what is left are eigenvalues equal to the shift
        if sizes[single, single] >= PIVOT_SHARE * sizes[i, j]:
            pivots = [single]
            above += rest[single, single] > 0
        else:
            pivots = [i, j]
            above += 1  # the determinant is negative: one eigenvalue on each side
        others = np.delete(np.arange(len(rest)), pivots)
        across = rest[np.ix_(pivots, others)]
        rest = rest[np.ix_(others, others)] - across.T @ np.linalg.solve(rest[np.ix_(pivots, pivots)], across)
        rest = (rest + rest.T) / 2
    return int(above)


def _orthogonal(vector: np.ndarray, found: list[np.ndarray]) -> np.ndarray:
    for _ in range(2):  # once leaves rounding errors
        for other in found:
            vector = vector - (vector @ other) * other
    return vector / np.linalg.norm(vector)


def _rayleigh(matrix: np.ndarray, shift: float, found: list[np.ndarray], tolerance: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` by Rayleigh quotient iteration."""
    one = np.eye(len(matrix))
    vector = _orthogonal(np.random.default_rng(len(found)).standard_normal(len(matrix)), found)
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * one, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + tolerance) * one, vector)
        vector = _orthogonal(vector / np.abs(vector).max(), found)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= tolerance:
            break
        if step > 1:  # two steps at the middle of the interval lead to the eigenvalue in it
            shift = value
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as rows.

    Eigenvalues that are zero within rounding are left out.
    """
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    tolerance = 4 * len(matrix) * np.finfo(float).eps * top
    known = {-tolerance: len(matrix), top + tolerance: 0}  # shift to eigenvalues above it
    values, vectors = [], []
    count = min(count, len(matrix)) if top else 0

    def above(shift: float) -> int:
        if shift not in known:
            known[shift] = eigenvalues_above(matrix, shift)
        return known[shift]

    for number in range(1, count + 1):
        low = max(shift for shift, n in known.items() if n >= number)
        high = min(shift for shift, n in known.items() if n < number)
        while True:
            isolated = known[low] == number and known[high] == number - 1
            if isolated or high - low <= 4 * tolerance:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, tolerance)
                if low - tolerance <= value <= high + tolerance or high - low <= 4 * tolerance:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        if value <= 2 * tolerance:
            break
        if above(value - 4 * tolerance) < number or above(value + 4 * tolerance) >= number:
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))


@dataclass(frozen=True)
class Whitening:
    """A fitted projection: ``count`` vectors with the exact ``sums`` per dimension, and the components kept."""

    count: int
    sums: tuple[int, ...]
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        # Whole numbers first: the part of the mean that isn't one is below 1.
        middle, left_over = self._middle()
        return (vectors - middle) - np.array([part / self.count for part in left_over])

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ self.axes.T / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int]:
        """For each vector the exact sum over dimensions of ``(count * entry - sum) ** 2``."""
        middle, left_over = self._middle()
        near = vectors - middle
        # near * near and near * left_over as plain integers when they fit, else as unbounded ones.
        reach = int(np.abs(near).max(initial=0)) * max(1, *map(abs, left_over), int(np.abs(near).max(initial=0)))
        near = near if reach * len(left_over) < 2**62 else near.astype(object)
        squares, mixed = (near * near).sum(axis=1), (near * np.array(left_over, near.dtype)).sum(axis=1)
        rest = sum(part * part for part in left_over)
        return [self.count**2 * int(s) - 2 * self.count * int(m) + rest for s, m in zip(squares, mixed, strict=True)]

    def _middle(self) -> tuple[np.ndarray, list[int]]:
        middle = [total // self.count for total in self.sums]
        return np.array(middle, np.int64), [t - self.count * m for t, m in zip(self.sums, middle, strict=True)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _covariance(vectors: DataFrame, model: Whitening, prepare: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of products of the prepared (centred) vectors, divided by their number."""
    width = len(model.sums)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            rows = prepare(_matrix(batch.column("vector"), width))
            total = total + rows.T @ rows
        if isinstance(total, np.ndarray):
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(list(total))], ["key", "values"])

    sums = summed_arrays(vectors.select("vector").mapInArrow(products, "key int, values array<double>"))
    return np.array([sums[i] for i in range(len(sums))]) / model.count


def usable_vectors(vectors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """``id, vector`` of the vectors that can be fitted and whitened.

    Vectors that are null, empty, hold a null or an entry beyond 31 bits, or
    don't have the most frequent length (of equally frequent ones, the
    longest) are left out.
    """
    given = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<long>").alias("vector")).filter(
        (F.size("vector") > 0) & F.forall("vector", lambda entry: F.coalesce(entry.between(-LARGEST_ENTRY, LARGEST_ENTRY), F.lit(False))))
    usual = given.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return given.filter(F.size("vector") == (usual["width"] if usual else 0))


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fit on all of ``vectors`` (from :func:`usable_vectors`); without any, there are no components.

    The matrix of covariances is the only thing that reaches the driver.  It is
    as wide as a vector, whatever their number.
    """
    first = vectors.select(F.size("vector").alias("width")).first()
    if first is None:
        return Whitening(0, (), np.empty(0), np.empty((0, 0)), np.empty(0))
    totals = vectors.agg(
        F.count("*"), *[F.sum(F.get("vector", F.lit(i)).cast("decimal(20,0)")) for i in range(first["width"])]).first()
    start = Whitening(totals[0], tuple(map(int, totals[1:])), np.empty(0), np.empty((0, 0)), np.empty(0))
    covariance = _covariance(vectors, start, start.centred)
    variances, axes = leading_eigenpairs(covariance, components)
    return Whitening(start.count, start.sums, variances, axes, variances / max(np.trace(covariance), np.finfo(float).tiny))


def whitening_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry, in size, of the whitened vectors' covariance less the identity matrix."""
    if not len(model.variances):
        return 0.0
    covariance = _covariance(vectors, model, model.project)
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``id, deviation, whitened`` for each of ``vectors``.

    ``whitened`` holds one number per component, largest variance first;
    directions in which the fitted vectors don't vary have none, so it can be
    shorter than asked for.  ``deviation`` is exact: ``count ** 2`` times the
    squared distance from the mean.  Repeated rows and ids give equal rows.
    """
    width = len(model.sums)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("vector"), width)
            deviations = pa.array([str(d) for d in model.deviations(rows)], pa.string())
            yield pa.record_batch(
                [batch.column("id"), deviations, pa.array(list(model.project(rows)), pa.list_(pa.float64()))],
                ["id", "deviation", "whitened"])

    kind = vectors.schema["id"].dataType.simpleString()
    return vectors.mapInArrow(project, f"id {kind}, deviation string, whitened array<double>").withColumn(
        "deviation", F.col("deviation").cast("decimal(38,0)"))
