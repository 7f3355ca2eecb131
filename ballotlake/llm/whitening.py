"""Whitened embeddings: the leading principal components of a table of vectors, each scaled to variance one.

Spark sums up the covariance.  Its leading eigenvalues are then isolated by spectrum
slicing: the signs in an LDLᵀ factorisation of the covariance less a shift count the eigenvalues
above the shift.  Once an interval holds a single one, Rayleigh quotient iteration finds it with its
eigenvector, and the count shows that it is the one looked for."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Vectors that are multiplied at once.
ROWS = 4096


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            yield part, part["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, size)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(``vec_id``, ``embedding``) of the rows of ``vectors`` with a finite number in every place, as doubles.

    Vectors of another length than most are left out as well; of equally common lengths the smallest counts."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(finite & (F.size("embedding") > 0))
    common = known.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return known.where(F.size("embedding") == (common["length"] if common else 0))


@dataclass
class Moments:
    """The number of vectors, the sum in each dimension, and the covariance with divisor ``n``."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)


def moments(vectors: DataFrame) -> Moments:
    """Of ``embedding``, whose arrays have one length and no nulls.  The vectors are centred before they are multiplied.

    Sums of whole numbers are exact up to 2^53.  What comes to the driver depends on the length of the vectors alone."""
    first = vectors.select(F.size("embedding")).first()
    if not first:
        return Moments(0, np.empty(0), np.empty((0, 0)))
    size = first[0]
    sums = [F.sum(F.get("embedding", F.lit(i))) for i in range(size)]
    n, *total = vectors.agg(F.count("*"), *sums).first()
    mean = np.array(total, np.float64) / n

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for _, rows in _matrices(batches, size):
            rows = rows - mean
            total += rows.T @ rows
        at, to = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(at * size + to), pa.array(total[at, to])], ["cell", "value"])

    cells = vectors.select("embedding").mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    covariance = np.zeros(size * size)
    covariance[cells["cell"].to_numpy()] = cells["value"].to_numpy() / n
    covariance = covariance.reshape(size, size)
    return Moments(n, np.array(total, np.float64), covariance + np.triu(covariance, 1).T)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: the positive signs in the D of LDLᵀ.

    Pivots are the largest entries left, as blocks of one, or of two that always hold one positive eigenvalue."""
    left = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(left):
        diagonal = np.abs(left.diagonal())
        i = int(diagonal.argmax())
        off = np.abs(np.triu(left, 1))
        a, b = divmod(int(off.argmax()), len(left))
        if diagonal[i] >= 0.64 * off[a, b]:
            if not diagonal[i]:
                break  # nothing but zeros is left
            pivot = [i]
            positive += int(left[i, i] > 0)
        else:
            pivot = [a, b]
            positive += 1
        rest = np.delete(np.arange(len(left)), pivot)
        side = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivot, pivot)], side.T)
    return positive


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and unit eigenvectors as rows; only positive ones.

    Equal eigenvalues, which no interval separates, get vectors at right angles."""
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max(initial=0.0))  # no eigenvalue is larger
    least = top * size * np.finfo(float).eps
    start, values, vectors = np.random.default_rng(1), [], np.empty((0, size))
    counts = {least: eigenvalues_above(matrix, least) if top else 0, 2 * top: 0}
    for number in range(1, min(count, counts[least]) + 1):
        while True:
            low = max(shift for shift, above in counts.items() if above >= number)
            high = min(shift for shift, above in counts.items() if above < number)
            alone = counts[low] - counts[high] == 1
            closest = high - low <= least
            if alone or closest:
                value, vector = _rayleigh(matrix, (low + high) / 2, vectors, start.standard_normal(size), least)
                slack = 0 if alone and not closest else least
                if low - slack < value <= high + slack:
                    break
            if closest:
                raise ArithmeticError(f"no eigenvector found between {low} and {high}")
            middle = (low + high) / 2
            counts[middle] = eigenvalues_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, found: np.ndarray, vector: np.ndarray, least: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` with its vector, at right angles to those ``found``.  The error of each round is the cube of the last."""
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + least) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.abs(vector).max()
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= least:
            break
        if turn > 1:  # the first rounds keep the shift, which leads to the eigenvalue nearest to it
            shift = value
    return value, vector


@dataclass
class Whitening:
    """What ``fit_whitening`` found: the moments of the vectors, and the components as rows with their variances."""

    moments: Moments
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.variances / max(np.trace(self.moments.covariance), np.finfo(float).tiny)).tolist()

    def transform(self, vectors: DataFrame) -> DataFrame:
        """``vec_id``, ``embedding`` and ``whitened``: each vector's place along the components, in standard deviations."""
        mean, size = self.moments.mean, self.moments.mean.size
        scaled = (self.components / np.sqrt(self.variances)[:, None]).T

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, rows in _matrices(batches, size):
                placed = (rows - mean) @ scaled
                offsets = pa.array(np.arange(part.num_rows + 1, dtype=np.int32) * placed.shape[1])
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["embedding"], pa.ListArray.from_arrays(offsets, pa.array(placed.ravel()))], ["vec_id", "embedding", "whitened"])

        kind = vectors.schema["vec_id"].dataType.simpleString()
        return vectors.select("vec_id", "embedding").mapInArrow(project, f"vec_id {kind}, embedding array<double>, whitened array<double>")


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fit on all of ``vectors``, as ``whole_vectors`` returns them.

    Components are numbered by falling variance; either sign of one is right.  There are fewer than
    ``components`` if the vectors vary in fewer directions, and none for an empty table or equal vectors."""
    found = moments(vectors)
    variances, directions = leading_eigenpairs(found.covariance, components)
    return Whitening(found, directions, variances)


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of ``whitened`` vectors is from the identity, at its worst entry."""
    covariance = moments(whitened.select(F.col("whitened").alias("embedding"))).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0.0))
