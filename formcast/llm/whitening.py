"""Whitening of embeddings along their leading principal components.

Vectors hold whole numbers (fixed point), so sums over all of them are exact and the same on every
run. The covariance of d dimensions is summed on the executors, around the rounded mean; only its
d x d entries reach the driver. There, the spectrum is sliced: an LDLᵀ factorisation of the covariance less a shift
has as many positive pivots as there are eigenvalues above the shift. Such counts isolate each
leading eigenvalue, Rayleigh quotient iteration finds its vector, and two more counts prove its
number.

Vectors that are null or hold a null are left out, as are those of another length than most. Extra
columns are ignored and repeated rows count each. Directions without variance have no component,
so one vector alone, or an empty table, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from formcast.llm.counters import PARTS, summed_tables

ROWS = 2048
OUT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
       "identity_error double")


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.astype(float)
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, 1) ** 2


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues above ``shift``: the positive pivots of LDLᵀ of the shifted matrix."""
    diagonal, squares = form
    tiny = np.finfo(float).tiny ** 0.5
    count, pivot = 0, 1.0
    for value, square in zip(diagonal - shift, np.append(0.0, squares)):
        pivot = value - square / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot > 0
    return count


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above 0, falling, and their unit vectors as columns.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    form = tridiagonal(matrix)
    size = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    least = size * len(matrix) * np.finfo(float).eps
    values, vectors = [], np.zeros((len(matrix), 0))
    for number in range(1, min(k, count_above(form, least)) + 1):
        low, high = least, size * (1 + 1e-9)
        start = np.random.default_rng(number).standard_normal(len(matrix))
        while True:
            middle = (low + high) / 2
            if count_above(form, middle) >= number:
                low = middle
            else:
                high = middle
            alone = count_above(form, low) == number and count_above(form, high) == number - 1
            close = high - low <= 4 * least
            if alone or close:
                value, vector = rayleigh(matrix, (low + high) / 2, start, vectors)
                if low - 4 * least <= value <= high + 4 * least or close:
                    break
        values.append(value)
        vectors = np.column_stack([vectors, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), vectors


def rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, known: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the ``known`` vectors."""
    eye, error = np.eye(len(matrix)), np.inf
    nudge = 4 * np.finfo(float).eps * float(np.abs(matrix).sum(axis=1).max())
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + nudge) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known @ (known.T @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        last, error = error, float(np.linalg.norm(matrix @ vector - value * vector))
        if step > 2 and error >= last / 2:
            return value, vector
        if step:
            shift = value
    return value, vector


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)


def _sums(dims: int, centre: np.ndarray | None = None):
    """Count and sum of the vectors or, given a centre, the sums of all products around it."""
    def count(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
        total = np.zeros(PARTS * -(-(dims + 1 if centre is None else dims * dims) // PARTS), np.int64)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                x = _matrix(batch.slice(at, ROWS))
                if centre is None:
                    total[:dims + 1] += np.append(x.sum(axis=0), len(x))
                else:
                    # Products of whole numbers below 2**21, 2**11 rows at a time, are exact in doubles.
                    x = (x - centre).astype(float)
                    total[:dims * dims] += (x.T @ x).astype(np.int64).ravel()
        return {"sums": total}

    return count


def whitened(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Project each row's ``vector`` (array of bigint) on the leading components, scaled to variance 1.

    One row for each ``vec_id`` and ``component``, which counts from 1 by falling variance.
    ``deviation`` is the exact sum of squares of n times the distance to the mean, or null
    where that exceeds a bigint; ``explained`` is the component's share of the variance and
    ``identity_error`` the largest error in the covariance of the whitened vectors. In each
    dimension, the squared distances to the mean may add up to 2**63.
    """
    usable = vectors.select("vec_id", "vector").where("vector is not null and not exists(vector, x -> x is null)")
    most = usable.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).head()
    if most is None or not most.dims:
        return vectors.sparkSession.createDataFrame([], OUT)
    dims = most.dims
    usable = usable.where(F.size("vector") == dims)

    sums = summed_tables(usable.select("vector"), _sums(dims))["sums"]
    n, sums = int(sums[dims]), sums[:dims]
    centre = np.rint(sums / n).astype(np.int64)
    rest = (sums - n * centre) / n
    products = summed_tables(usable.select("vector"), _sums(dims, centre))["sums"][:dims * dims]
    covariance = products.reshape(dims, dims) / n - np.outer(rest, rest)
    values, axes = leading_components(covariance, components)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], OUT)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(scaled.T @ covariance @ scaled - np.eye(len(values))).max())
    shares, k = values / np.trace(covariance), len(values)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, ROWS) for whole in batches for at in range(0, len(whole), ROWS)):
            apart = n * _matrix(batch) - sums
            size = np.square(apart.astype(float)).sum(axis=1)
            deviation = pa.array(np.square(apart).sum(axis=1), mask=size >= 2.0 ** 63)
            rows = pa.array(np.repeat(np.arange(len(batch)), k))
            yield pa.record_batch([
                batch.column("vec_id").take(rows), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(rows), n)), deviation.take(rows), pa.array((apart / n @ scaled).ravel()),
                pa.array(np.tile(shares, len(batch))), pa.array(np.full(len(rows), error))],
                [c.split()[0] for c in OUT.split(", ")])

    return usable.select(F.col("vec_id").cast("bigint"), "vector").mapInArrow(each, OUT)
