"""Whitened vectors: uncorrelated components of variance 1, by falling variance.

The covariance comes from two passes over the vectors; it is as large as their
length squared, whatever their number, and its leading eigenvalues are found by
spectrum slicing.  By Sylvester's law of inertia, the factorisation ``L D L'`` of
the covariance less a shift has as many negative pivots as eigenvalues lie below
that shift.  Such counts narrow an interval down to one eigenvalue, Rayleigh
quotient iteration then converges cubically, and counts on both sides of the
result prove which eigenvalue it is.

Vectors are whole numbers (fixed-point values), so that their sums are exact and
don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import with_columns

COMPONENTS = 32


# -- the leading eigenvalues of a symmetric matrix -------------------------------------
def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.astype(np.float64).copy()
    n = len(a)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray | float) -> np.ndarray:
    """How many eigenvalues are above each of ``shifts``: the positive pivots of ``L D L'``."""
    tiny = np.finfo(np.float64).tiny ** 0.5
    pivot = diagonal[0] - shifts
    above = (pivot > 0) * 1
    for own, off in zip(diagonal[1:], beside, strict=True):
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        pivot = own - shifts - off * off / pivot
        above = above + (pivot > 0)
    return above


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get perpendicular eigenvectors.  Raises ``ArithmeticError``
    if the counts don't confirm the number of a result.
    """
    n = len(matrix)
    wanted = min(wanted, n)
    diagonal, beside = tridiagonal(matrix)
    around = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = (diagonal - around).min(), (diagonal + around).max()
    size = max(abs(low), abs(high))
    if size == 0:
        return np.zeros(wanted), np.eye(n)[:wanted]
    close = 64 * n * np.finfo(np.float64).eps * size  # what rounding may move an eigenvalue by
    number = np.arange(1, wanted + 1)
    lows, highs = np.full(wanted, low - close), np.full(wanted, high + close)

    def halve(open_: np.ndarray) -> None:
        middle = (lows + highs) / 2
        above = count_above(diagonal, beside, middle) >= number
        lows[:] = np.where(open_ & above, middle, lows)
        highs[:] = np.where(open_ & ~above, middle, highs)

    def isolated() -> np.ndarray:
        return count_above(diagonal, beside, lows) - count_above(diagonal, beside, highs) == 1

    def confirmed(value, number):
        return (count_above(diagonal, beside, value - 2 * close) >= number) & (count_above(diagonal, beside, value + 2 * close) < number)

    while (open_ := ~isolated() & (highs - lows > close)).any():
        halve(open_)
    random = np.random.default_rng(1)
    values, vectors = np.zeros(wanted), np.zeros((wanted, n))
    for i in range(wanted):
        near = vectors[:i]  # eigenvectors already found; the next one is perpendicular to them

        def unit(v: np.ndarray, near: np.ndarray = near) -> np.ndarray:
            for _ in range(2):
                v = v - near.T @ (near @ v)
            return v / np.linalg.norm(v)

        v, shift, found = unit(random.normal(size=n)), (lows[i] + highs[i]) / 2, False
        for _ in range(200):
            try:
                v = unit(np.linalg.solve(matrix - shift * np.eye(n), v))
            except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
                v = unit(np.linalg.solve(matrix - (shift + close / 64) * np.eye(n), v))
            shift = v @ matrix @ v
            if found:
                break
            converged = np.linalg.norm(matrix @ v - shift * v) <= close
            found = converged and confirmed(shift, i + 1)  # one more step makes it exact
            if not found and (converged or not lows[i] <= shift <= highs[i]):
                # Near another eigenvalue: start again in a narrower interval.
                halve(np.arange(wanted) == i)
                v, shift = unit(random.normal(size=n)), (lows[i] + highs[i]) / 2
        values[i], vectors[i] = shift, v
    order = np.argsort(-values, kind="stable")
    values, vectors = values[order], vectors[order]
    sure = confirmed(values, number)
    if not sure.all():
        raise ArithmeticError(f"eigenvalues {number[~sure].tolist()} could not be confirmed")
    return values, vectors


# -- whitening ----------------------------------------------------------------------------
@dataclass
class Whitening:
    """A fitted transformation: ``n`` vectors with the exact ``sums`` of each dimension, and the leading eigenpairs."""

    n: int
    sums: list[int]
    values: np.ndarray
    vectors: np.ndarray
    trace: float
    identity_error: float = 0.0

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance of whole-number vectors from the mean."""
        whole, rest = np.divmod(np.array(self.sums), self.n)
        return (x - whole).astype(np.float64) - rest / self.n

    def project(self, x: np.ndarray) -> np.ndarray:
        """Whitened components of each row; NaN for a component without variance."""
        least = self.trace * len(self.sums) * np.finfo(np.float64).eps
        scale = np.where(self.values > least, self.values, np.nan) ** -0.5
        return self.centred(x) @ (self.vectors * scale[:, None]).T


def _covariance(vectors: DataFrame, length: int, prepare: Callable[[np.ndarray], np.ndarray], size: int, n: int) -> np.ndarray:
    """Mean outer product of the prepared vectors; each task adds up its own rows first."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = prepare(_matrix(batch.column(0), length))
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"i": pa.array(range(size), pa.int32()), "row": pa.array(list(total), pa.list_(pa.float64()))})

    parts = vectors.select("vector").mapInArrow(add_up, "i int, row array<double>")
    rows = parts.groupBy("i").agg(F.array(*[F.sum(F.col("row")[j]) for j in range(size)]).alias("row")).collect()
    return np.array([r.row for r in sorted(rows)]) / n


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def fit_whitening(vectors: DataFrame, vector_col: str = "vector", components: int = COMPONENTS) -> Whitening | None:
    """Fit on all rows of ``vectors``, whose ``vector_col`` is an array of whole numbers.

    NULL vectors, those with a NULL entry and those whose length isn't the most
    frequent one (of several, the smallest) are left out; ``None`` if none remains.
    What reaches the driver depends on the length of the vectors only.
    """
    rows = sound_vectors(vectors, vector_col).select(F.col(vector_col).cast("array<long>").alias("vector"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return None
    length, n = lengths
    rows = rows.where(F.size("vector") == length)
    sums = list(rows.agg(*[F.sum(F.col("vector")[j]) for j in range(length)]).first())
    model = Whitening(n, sums, np.zeros(0), np.zeros((0, length)), 0.0)
    covariance = _covariance(rows, length, model.centred, length, n)
    model.trace = float(np.trace(covariance))
    model.values, model.vectors = leading_eigenpairs(covariance, components)
    whitened = _covariance(rows, length, model.project, len(model.values), n)
    errors = np.abs(whitened - np.eye(len(whitened)))
    model.identity_error = float(np.nanmax(errors)) if np.isfinite(errors).any() else 0.0
    return model


def sound_vectors(vectors: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector has entries, none of them NULL."""
    v = F.col(vector_col)
    return vectors.where((F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull()))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, the components of each vector by falling variance.

    Vectors that ``fit_whitening`` would leave out are dropped.  A component in
    which the fitted vectors don't differ is NULL.  A column named ``whitened`` is
    replaced.
    """
    length = len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def components(rows: list[list[int]]) -> list[pa.Array]:
        found = shared.value.project(np.array(rows, np.int64).reshape(-1, length))
        flat = pa.array(found.ravel(), from_pandas=True)  # NaN becomes NULL
        return [pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * found.shape[1], flat)]

    rows = sound_vectors(vectors, vector_col).where(F.size(vector_col) == length)
    return with_columns(rows, vector_col, "whitened array<double>", components)
