"""Whiten embeddings: rotate and scale them so that their components are uncorrelated with unit variance.

Vectors are first put on a grid of whole numbers, so sums and means are exact.
Spark adds up the centred scatter matrix over the different vectors. It is
factored by Cholesky's method with pivoting, and one-sided Jacobi rotations
make the columns of the triangular factor orthogonal: their squared lengths
are the eigenvalues, their directions the components. Small eigenvalues keep
their precision that way, as the matrix itself is never rotated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.catalog import read_table
from meterline.session import reliable_checkpoint

# Steps of the grid in one unit, and what is added to its numbers.
GRID, OFFSET = 64, 1_000_000
COMPONENTS = 16
# Largest size of an entry on the grid; with it, sums of a billion vectors fit into 64 bits.
LARGEST = 1 << 32
# A component whose share of the largest eigenvalue is below this is rounding, not variance.
NO_VARIANCE = 1e-13
_MOST = (1 << 63) - 1


def triangular_factor(scatter: np.ndarray) -> np.ndarray:
    """Columns whose products with themselves add up to ``scatter``, by Cholesky's method.

    The largest remaining diagonal entry is the pivot of each step. Steps end
    where nothing but rounding is left, so there are as many columns as the
    matrix has rank. Rows stay in their original order; sorted by pivot, they form a triangle.
    """
    rest = scatter.astype(np.float64).copy()
    size = len(rest)
    columns: list[np.ndarray] = []
    least = size * np.finfo(float).eps * rest.diagonal().max(initial=0.0)
    done = np.zeros(size, bool)
    for _ in range(size):
        pivot = int(np.argmax(np.where(done, -np.inf, rest.diagonal())))
        if rest[pivot, pivot] <= least:
            break
        column = np.where(done, 0.0, rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        done[pivot] = True
        rest -= np.outer(column, column)
        columns.append(column)
    return np.array(columns).reshape(-1, size).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal (one-sided Jacobi); the longest come first.

    In each turn every column is in one pair, and after as many turns as there
    are columns each two have met.
    """
    size, count = factor.shape
    even = count + count % 2
    work = np.zeros((size, even))
    work[:, :count] = factor
    seats = np.arange(even)
    for _ in range(60):
        largest = 0.0
        for _ in range(even - 1):
            a, b = seats[: even // 2], seats[even // 2 :][::-1]
            left, right = work[:, a], work[:, b]
            p, q, r = (left * left).sum(axis=0), (right * right).sum(axis=0), (left * right).sum(axis=0)
            scale = np.sqrt(p * q)
            turn = np.abs(r) > 1e-15 * scale
            largest = max(largest, float(np.max(np.abs(r[turn]) / scale[turn], initial=0.0)))
            slope = (q - p) / np.where(turn, 2 * r, 1.0)
            tangent = np.where(turn, np.where(slope >= 0, 1.0, -1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            work[:, a], work[:, b] = cosine * (left - tangent * right), cosine * (tangent * left + right)
            seats = np.concatenate((seats[:1], np.roll(seats[1:], 1)))
        if largest < 1e-14:
            break
    order = np.argsort(-(work * work).sum(axis=0), kind="stable")
    return work[:, order[:count]]


class Whitening(NamedTuple):
    """What is learned from the vectors: how many, their sums, and each component with its eigenvalue, largest first."""

    count: int
    sums: np.ndarray
    components: np.ndarray  # one column each
    eigenvalues: np.ndarray
    trace: float

    def whiten(self, grid: np.ndarray) -> np.ndarray:
        """Rows of whitened values. ``count * grid - sums`` is exact, so the mean is taken away before any rounding."""
        return ((self.count * grid - self.sums) / self.count) @ self.components / np.sqrt(self.eigenvalues)


def _rows(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size)


def _summed(vectors: DataFrame, size: int, products: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the square matrix, or single row, that ``products`` makes of some of them.

    Each task adds up its own share. Row numbers then deal these sums to tasks, so no task holds them all.
    """
    number = pa.int64() if kind == "long" else pa.float64()

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = products(_rows(batch.column(0), size))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(list(total), pa.list_(number))], names=["at", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, row in zip(batch.column("at").to_pylist(), batch.column("row"), strict=True):
                total[at] = total.get(at, 0) + row.values.to_numpy()
        for at, row in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([row], pa.list_(number))], names=["at", "row"])

    schema = f"at long, row array<{kind}>"
    rows = vectors.select("grid").mapInArrow(partial, schema).repartition("at").mapInArrow(add, schema).toPandas()
    return np.stack(rows.sort_values("at")["row"].tolist())


def on_grid(embedding: Column) -> Column:
    """Entries as whole numbers; null where any is null, not finite, or too large for the grid."""
    value = embedding.cast("array<double>")
    fits = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float(LARGEST // GRID)))
    return F.when(fits, F.transform(value, lambda x: F.floor(x * GRID) + OFFSET))


def learn_whitening(vectors: DataFrame, size: int, count: int) -> Whitening:
    """Learn from ``count`` different vectors of ``size`` entries (``grid``, from :func:`on_grid`).

    What comes to the driver is a matrix of the vectors' length, however many vectors there are.
    """
    sums = _summed(vectors, size, lambda grid: grid.sum(axis=0)[None], "long")[0]

    def scatter(grid: np.ndarray) -> np.ndarray:
        centred = (count * grid - sums) / count
        return centred.T @ centred

    covariance = _summed(vectors, size, scatter, "double") / count
    columns = orthogonal_columns(triangular_factor(covariance))
    values = (columns * columns).sum(axis=0)
    real = values > NO_VARIANCE * values.max(initial=0.0)
    return Whitening(count, sums, columns[:, real] / np.sqrt(values[real]), values[real], float(np.trace(covariance)))


def _deviation(difference: np.ndarray) -> list[int | None]:
    """Sum of squares of each row, in whole numbers; null where it needs more than 64 bits."""
    if difference.shape[1] * int(np.abs(difference).max(initial=0)) ** 2 <= _MOST:
        return (difference * difference).sum(axis=1).tolist()
    exact = (difference.astype(object) ** 2).sum(axis=1).tolist()
    return [x if x <= _MOST else None for x in exact]


def whiten_vectors(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of the vectors in ``rows`` (``vec_id``, ``embedding``).

    Returns for every vector and each of its first ``components`` components:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (different
    vectors learned from), ``deviation`` (squared distance of n times the
    vector from the sum of all), ``whitened``, ``explained`` (the component's
    share of all variance) and ``identity_error`` (how far the whitened values
    are from uncorrelated with unit variance, measured on all vectors learned
    from). Equal vectors count once in learning. Vectors that are null or hold
    null, non-finite or, beyond 2^26, too large entries are left out, as are those of
    another length than most. Components without any variance are left out,
    so equal vectors alone, or an empty table, give an empty result. Repeated
    rows and ids are all returned. ``deviation`` is null where it exceeds 64
    bits. Other columns are ignored.
    """
    spark = rows.sparkSession
    grids = rows.select("vec_id", on_grid(F.col("embedding")).alias("grid")).where("grid is not null")
    different = reliable_checkpoint(grids.select("grid").distinct())
    sizes = different.groupBy(F.size("grid").alias("size")).agg(F.count("*").alias("n")).where("size > 0")
    common = sizes.orderBy(F.desc("n"), F.desc("size")).first()
    names = "vec_id, component int, n long, deviation long, whitened double, explained double, identity_error double"
    schema = names.replace("vec_id", f"vec_id {rows.schema['vec_id'].dataType.simpleString()}", 1)
    if common is None:
        return spark.createDataFrame([], schema)
    size, count = common
    fitted = different.where(F.size("grid") == size)
    learned = learn_whitening(fitted, size, count)
    kept = learned._replace(components=learned.components[:, :components], eigenvalues=learned.eigenvalues[:components])
    width = len(kept.eigenvalues)
    if width == 0:
        return spark.createDataFrame([], schema)

    def moments(grid: np.ndarray) -> np.ndarray:
        white = kept.whiten(grid)
        return np.vstack((white.T @ white, white.sum(axis=0)))

    found = _summed(fitted, size, moments, "double") / count
    error = float(np.abs(found[:-1] - np.outer(found[-1], found[-1]) - np.eye(width)).max())
    explained = kept.eigenvalues / kept.trace

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = _rows(batch.column("grid"), size)
            each = np.repeat(np.arange(len(grid)), width)
            deviation = pa.array(_deviation(count * grid - kept.sums), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(each)), pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(grid))),
                 pa.array(np.full(len(each), count)), deviation.take(pa.array(each)), pa.array(kept.whiten(grid).reshape(-1)),
                 pa.array(np.tile(explained, len(grid))), pa.array(np.full(len(each), error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return grids.where(F.size("grid") == size).mapInArrow(apply, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sixteen strongest whitened components of every embedding."""
    return whiten_vectors(read_table(spark, tables_dir, "embeddings"))
