"""Whitening of vectors: projection on their principal components, each scaled to variance one.

Spark sums the covariance of all vectors; only that matrix, whose size is the
vectors' width, reaches the driver. There, spectrum slicing finds the leading
eigenvalues one by one: the pivots of an LDLᵀ factorisation of the shifted
matrix have as many positive signs as there are eigenvalues above the shift.
These counts narrow an interval down to a single eigenvalue, Rayleigh quotient
iteration converges to it, and the counts at the interval's ends certify that
no component was missed or taken twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirocco.io import work_dir
from sirocco.llm.storage import stored
from sirocco.llm.vectors import finite_vectors, matrix_of

#: Directions with less than this share of the total variance count as constant.
CONSTANT = 1e-11
#: From this ratio on, a diagonal pivot is stable enough (Bunch and Parlett).
PIVOT_RATIO = (1 + 17 ** 0.5) / 8


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above ``shift``."""
    a, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        size = np.abs(a)
        best = int(size.diagonal().argmax())
        largest = size[best, best]
        np.fill_diagonal(size, 0)
        if largest >= PIVOT_RATIO * size.max():
            if largest == 0:
                break
            pivot = [best]
            positive += int(a[best, best] > 0)
        else:
            # A block of two with a negative determinant: one eigenvalue on each side.
            pivot = list(np.unravel_index(size.argmax(), size.shape))
            positive += 1
        rest = np.delete(np.arange(len(a)), pivot)
        side = a[np.ix_(rest, pivot)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivot, pivot)], side.T)
    return positive


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, start: np.ndarray, rounding: float) -> np.ndarray:
    """A unit eigenvector near ``shift``, at right angles to the columns of ``found``."""
    def step(x: np.ndarray, at: float) -> np.ndarray:
        try:
            x = np.linalg.solve(matrix - at * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (at + rounding) * np.eye(len(matrix)), x)
        for _ in range(2):
            x = x / np.linalg.norm(x)
            x = x - found @ (found.T @ x)
        return x / np.linalg.norm(x)

    x = step(step(start, shift), shift)
    for _ in range(20):
        value = x @ matrix @ x
        if np.linalg.norm(matrix @ x - value * x) <= rounding:
            break
        x = step(x, value)
    return x


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to ``most`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    Eigenvalues below the share ``CONSTANT`` of the trace are left out.
    """
    trace, width = float(np.trace(matrix)), len(matrix)
    floor, rounding = CONSTANT * trace, 4 * np.finfo(float).eps * trace
    values, vectors, rng = [], np.empty((width, 0)), np.random.default_rng(0)
    available = count_above(matrix, floor) if trace > 0 else 0
    for k in range(1, min(most, available) + 1):
        low, high = floor, 1.01 * trace
        above_low, above_high = available, 0
        while True:
            isolated = above_low == k and above_high == k - 1
            if isolated or high - low <= rounding:
                x = _rayleigh(matrix, (low + high) / 2, vectors, rng.normal(size=width), rounding)
                value = float(x @ matrix @ x)
                if low - rounding <= value <= high + rounding:
                    break
                if high - low <= rounding:
                    raise ArithmeticError(f"no eigenvector found for eigenvalue {k}")
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        vectors = np.column_stack([vectors, x])
    return np.array(values), vectors


@dataclass
class Whitening:
    """The number of fitted vectors, their sum, and the components with their variances.

    ``identity_error`` is the largest absolute entry of the whitened vectors' covariance minus the identity.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Vectors minus the mean; the subtraction is one of whole numbers and therefore exact."""
        return (self.n * x - self.sums) / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def summed(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], dtype: type) -> np.ndarray:
    """The sum of the matrices that ``part`` makes of each batch of ``rows (x)``.

    Each task adds up its own batches; the lines of the tasks' matrices are then added by line number in parallel.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix_of(batch.column("x"), np.int64))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": pa.array(range(len(total)), pa.int32()), "entries": list(total)})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for line, entries in zip(batch.column("line").to_pylist(), batch.column("entries")):
                values = entries.values.to_numpy()
                total[line] = total[line] + values if line in total else values
        if total:
            yield pa.RecordBatch.from_pydict({"line": pa.array(list(total), pa.int32()), "entries": list(total.values())})

    types = f"line int, entries array<{'long' if dtype is np.int64 else 'double'}>"
    lines = rows.select("x").mapInArrow(parts, types).repartition("line").mapInArrow(added, types).collect()
    return np.array([r["entries"] for r in sorted(lines, key=lambda r: r["line"])], dtype)


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """Fit up to ``components`` components to ``distinct (x array<long>)``; None for an empty table."""
    first = summed(distinct, lambda x: np.r_[len(x), x.sum(axis=0)][None], np.int64)
    if not len(first):
        return None
    model = Whitening(int(first[0, 0]), first[0, 1:], np.empty(0), np.empty((0, 0)), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        centred = model.centred(x)
        return centred.T @ centred

    covariance = summed(distinct, products, np.float64) / model.n
    model.total_variance = float(np.trace(covariance))
    model.variances, model.components = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if len(model.variances):
        whitened = summed(distinct, lambda x: model.project(x).T @ model.project(x), np.float64) / model.n
        model.identity_error = float(np.abs(whitened - np.eye(len(whitened))).max())
    return model


RESULT = ("id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16,
                     scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row for each vector and component: ``whitened`` is the vector's coordinate, with variance one over all.

    Entries c become the whole numbers ``floor(scale * c) + offset``, and each distinct vector of these counts once
    in the fit, so copies do not pull components towards themselves. ``deviation`` is the exact squared distance of
    ``n`` times the vector from the sum of all, null beyond 64 bits. ``explained`` is the component's share of the
    total variance. Vectors that are null, hold null or non-finite entries or are not of the commonest width are
    left out. There are fewer components where the vectors span fewer dimensions, and no rows if all are equal.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "whitening")
    whole = F.transform("v", lambda c: F.floor(c * scale) + offset)
    rows = finite_vectors(vectors, key, vector).select("id", whole.alias("x"))
    model = fit(stored(rows.select("x").distinct(), folder + "/distinct"), components)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], RESULT)
    explained, k = model.variances / model.total_variance, len(model.variances)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix_of(batch.column("x"), np.int64)
            apart = model.n * x - model.sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0 ** 63
            deviation = pa.array((apart ** 2).sum(axis=1), mask=~fits)
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(each)), "component": pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()),
                "n": np.full(len(each), model.n), "deviation": deviation.take(pa.array(each)),
                "whitened": model.project(x).ravel(), "explained": np.tile(explained, len(x)),
                "identity_error": np.full(len(each), model.identity_error)})

    return rows.mapInArrow(apply, RESULT)
