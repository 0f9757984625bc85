"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are put on a grid of whole numbers, so that all sums are exact and
don't depend on how rows are spread over tasks. The covariances come from
variances alone: for two dimensions, the variance of their sum exceeds the sum
of their variances by twice their covariance. Executors therefore add up the
squares of centred values, of every dimension and of every pair's sum. The
driver gets one number for each pair of dimensions, whatever the rows, and
takes the components from that matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.llm.components import stored

# Squares and their sums over a block fit into 64 bits below this many grid steps; beyond it, Python's integers count.
FAST_STEPS = 1 << 20
MOST_STEPS = float(1 << 40)
EXACT = "decimal(38,0)"


@dataclass
class Whitening:
    """What ``fit`` learns. ``scale`` has a column for each component, NaN where the data has no spread."""

    grid: int
    width: int
    points: int
    centre: np.ndarray
    rest: list[int]
    scale: np.ndarray
    explained: list[float | None]
    identity_error: float | None = None


def _usable(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))), F.lit(False))


def _steps(vector: Column, grid: int, width: int) -> Column:
    """A vector as whole grid steps, with zeros up to ``width``."""
    def step(c: Column) -> Column:
        return F.floor(F.greatest(F.least(c.cast("double") * grid, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS)))

    return F.concat(F.transform(vector, step), F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size(vector)))


def _rows(column: pa.Array, width: int, centre: np.ndarray) -> np.ndarray:
    centred = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width) - centre
    return centred.astype(object) if centred.size and np.abs(centred).max() >= FAST_STEPS else centred


def _totals(points: DataFrame, kind: str, block_totals: Callable[[pa.Array], np.ndarray]) -> list:
    """The sum over all blocks of ``points`` of the numbers that ``block_totals`` returns, as a list."""
    schema = StructType.fromDDL(f"place int, total {kind}")
    value = pa.float64() if kind == "double" else pa.decimal128(38, 0)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = block_totals(batch.column(0)).astype(float if kind == "double" else object)
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), value)],
                                             names=["place", "total"])

    summed = points.mapInArrow(task, schema).groupBy("place").agg(F.sum("total").alias("total"))
    return [row.total for row in sorted(summed.collect())]


def _components(points: int, rest: list[int], squares: list[int], most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Up to ``most`` eigenvalues and unit eigenvectors, largest first, and the total variance."""
    width = len(rest)
    variance = np.zeros((width, width), dtype=object)
    spread, place = [points * q - r * r for q, r in zip(squares, rest)], width
    for i in range(width):
        variance[i, i] = spread[i] / points ** 2
        for j in range(i + 1, width):
            of_sum = points * squares[place] - (rest[i] + rest[j]) ** 2
            variance[i, j] = variance[j, i] = (of_sum - spread[i] - spread[j]) / (2 * points ** 2)
            place += 1
    values, vectors = np.linalg.eigh(variance.astype(float))
    return values[::-1][:most], vectors[:, ::-1][:, :most], sum(spread) / points ** 2


def fit(table: DataFrame, vector_col: str = "embedding", grid: int = 64, components: int = 16) -> Whitening | None:
    """Learn the ``components`` of most variance from the distinct vectors of ``table``; None without any vector.

    Entries are rounded down to steps of 1 / ``grid``. Vectors that are NULL or
    hold NULL, NaN or infinite entries are left out, and a vector shorter than
    others ends in zeros. The driver holds width * width numbers.
    """
    vectors = table.select(F.col(f"`{vector_col}`").alias("v")).filter(_usable(F.col("v")))
    width = vectors.agg(F.max(F.size("v"))).first()[0]
    if not width:
        return None
    points = stored(vectors.select(_steps(F.col("v"), grid, width).alias("x")).distinct(), "vectors")

    none = np.zeros(width, dtype=np.int64)
    count, *sums = map(int, _totals(points, EXACT, lambda x: np.array(
        [len(x), *_rows(x, width, none).sum(axis=0).tolist()], dtype=object)))
    centre = np.array([(2 * s + count) // (2 * count) for s in sums])
    rest = [s - count * int(c) for s, c in zip(sums, centre)]

    def squares(x: pa.Array) -> np.ndarray:
        rows = _rows(x, width, centre)
        pairs = [((rows[:, i + 1:] + rows[:, i:i + 1]) ** 2).sum(axis=0) for i in range(width)]
        return np.concatenate([(rows ** 2).sum(axis=0), *pairs])

    values, axes, spread = _components(count, rest, list(map(int, _totals(points, EXACT, squares))), components)
    known = values > max(values[0], 0) * width * np.finfo(float).eps
    scale = np.where(known, axes / np.sqrt(np.where(known, values, 1)), np.nan)
    model = Whitening(grid, width, count, centre, rest, scale, [float(v) / spread if spread else None for v in values])
    if known.any():
        model.identity_error = _identity_error(points, model, int(known.sum()))
    return model


def _project(rows: np.ndarray, model: Whitening) -> np.ndarray:
    return (rows.astype(float) - np.array(model.rest) / model.points) @ model.scale


def _identity_error(points: DataFrame, model: Whitening, known: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    def products(x: pa.Array) -> np.ndarray:
        white = _project(_rows(x, model.width, model.centre), model)[:, :known]
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    totals = np.array(_totals(points, "double", products)) / model.points
    means = totals[:known]
    return float(np.abs(totals[known:].reshape(known, known) - np.outer(means, means) - np.eye(known)).max())


def whiten(table: DataFrame, model: Whitening | None, vector_col: str = "embedding", keep: list[str] | None = None) -> DataFrame:
    """The ``keep`` columns of ``table`` (default: all) with ``whitened`` and ``deviation``, for every usable vector.

    ``whitened`` has the vector's place on each component, NULL on one without
    spread. ``deviation`` is its squared distance from the mean vector in grid
    steps, times the squared number of points, as a whole number. Columns of
    these names are replaced. Without a model there are no usable vectors, and
    no rows. ``table`` may hold no longer vectors than those of ``fit``.
    """
    added = StructType.fromDDL(f"whitened array<double>, deviation {EXACT}")
    kept = [f"`{c}`" for c in keep or table.columns if c.lower() not in added.names]
    schema = StructType([*table.select(*kept).schema, *added])
    if model is None:
        return table.sparkSession.createDataFrame([], schema)
    rest_squared = sum(r * r for r in model.rest)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(len(kept)), model.width, model.centre)
            white = _project(rows, model)
            ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            # The sum of (points * row - rest) ** 2, with the large factors left to Python's integers.
            squares, cross = (rows * rows).sum(axis=1).tolist(), (rows @ np.array(model.rest)).tolist()
            deviation = [model.points * (model.points * s - 2 * c) + rest_squared for s, c in zip(squares, cross)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.ListArray.from_arrays(ends, pa.array(white.ravel(), from_pandas=True)),
                 pa.array(deviation, pa.decimal128(38, 0))], names=schema.names)

    vector = F.col(f"`{vector_col}`")
    return table.filter(_usable(vector)).select(*kept, _steps(vector, model.grid, model.width).alias("__x")).mapInArrow(project, schema)
