"""Embeddings on their leading principal components, each with variance one.

Vectors are first put on a grid of whole numbers, where copies are equal and sums are exact.  The
covariance is summed in Spark's tasks; only sums whose size follows from the number of dimensions
reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tabwise.llm.contour import leading_eigenvectors
from tabwise.runtime import fresh_folder

#: grid steps in one unit, and what is added to keep usual values above zero
STEPS, SHIFT = 64, 1_000_000
#: entries beyond this many steps count as that many, so that they fit in a long
MOST_STEPS = 4e18


@dataclass(frozen=True)
class Whitening:
    """Number and sums of the distinct grid vectors, and their components as columns.

    ``identity_error`` is the largest difference between the covariance of the whitened vectors,
    measured on all of them, and the identity matrix.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray
    identity_error: float

    def centred(self, grid: np.ndarray) -> np.ndarray:
        """Differences from the mean, without rounding the mean or large values."""
        whole = self.sums // max(1, self.n)
        return (grid - whole) - (self.sums - whole * self.n) / max(1, self.n)

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        return self.centred(grid) @ (self.components / np.sqrt(self.eigenvalues))

    def deviations(self, grid: np.ndarray) -> pa.Array:
        """Sum of (n * x - sums) ** 2 over the dimensions; NULL where it doesn't fit in a long."""
        exact = ((grid * self.n - self.sums) ** 2).sum(axis=1)
        near = ((self.centred(grid) * self.n) ** 2).sum(axis=1)
        return pa.array(exact, pa.int64(), mask=near > 9.2e18)


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``grid`` added: each entry as a whole number of steps.

    Rows whose vector is NULL or holds NULL or non-finite entries are left out.
    """
    finite = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    step = lambda c: F.floor(F.greatest(F.least(c.cast("double") * STEPS, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS)))
    return vectors.where(F.col(column).isNotNull() & finite).withColumn("grid", F.transform(column, lambda c: step(c) + SHIFT))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _added_up(grids: DataFrame, dims: int, of: Callable[[np.ndarray], np.ndarray], kind: type) -> np.ndarray:
    """The sum over all vectors of the numbers that ``of`` gives for a block of them."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(of(_matrix(batch.column(0), dims)).ravel() for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total.astype(kind))], ["cell", "value"])

    rows = grids.mapInArrow(add, f"cell long, value {'long' if kind is np.int64 else 'double'}")
    found = rows.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow()
    return found["value"].to_numpy()


def fit_whitening(vectors: DataFrame, components: int = 16) -> Whitening:
    """Learn from the distinct rows of ``grid``.

    Vectors of another length than the most common one (the shortest of several) are not used.
    Components along which the vectors don't vary are left out, so one vector, or none, gives none.
    """
    spark = vectors.sparkSession
    folder = fresh_folder(spark, "distinct-vectors")
    vectors.select("grid").distinct().write.parquet(folder)
    grids = spark.read.parquet(folder)
    common = grids.groupBy(F.size("grid").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    if common is None or not common["dims"]:
        empty = np.zeros(0)
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), empty, empty, 0.0)
    dims, n = common["dims"], common["count"]
    grids = grids.where(F.size("grid") == dims)
    mean = Whitening(n, _added_up(grids, dims, lambda x: x.sum(axis=0), np.int64), np.zeros((dims, 0)), np.zeros(0), np.zeros(0), 0.0)

    def products(x: np.ndarray) -> np.ndarray:
        x = mean.centred(x)
        return x.T @ x

    covariance = _added_up(grids, dims, products, np.float64).reshape(dims, dims) / n
    values, vectors_ = leading_eigenvectors(covariance, components)
    model = Whitening(n, mean.sums, vectors_, values, values / max(np.trace(covariance), np.finfo(float).tiny), 0.0)
    if not len(values):
        return model

    def whitened_products(x: np.ndarray) -> np.ndarray:
        x = model.whitened(x)
        return x.T @ x

    measured = _added_up(grids, dims, whitened_products, np.float64).reshape(len(values), len(values)) / n
    error = float(abs(measured - np.eye(len(values))).max())
    return Whitening(n, mean.sums, vectors_, values, model.explained, error)


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (one number for each component) and ``deviation`` added.

    Columns of these names are replaced.  Rows whose ``grid`` has another length than the model's
    get NULL for both.  Repeated rows are all kept.
    """
    kept = vectors.drop("whitened", "deviation")
    place, dims = kept.columns.index("grid"), len(model.sums)
    added = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usual = np.array([len(x) == dims for x in batch.column(place)], bool)
            for rows, same in ((batch.filter(pa.array(usual)), True), (batch.filter(pa.array(~usual)), False)):
                if same and rows.num_rows:
                    grid = _matrix(rows.column(place), dims)
                    numbers = model.whitened(grid)
                    ends = np.arange(len(numbers) + 1, dtype=np.int32) * numbers.shape[1]
                    new = [pa.ListArray.from_arrays(ends, pa.array(numbers.ravel())), model.deviations(grid)]
                else:
                    new = [pa.nulls(rows.num_rows, pa.list_(pa.float64())), pa.nulls(rows.num_rows, pa.int64())]
                yield pa.RecordBatch.from_arrays([*rows.columns, *new], [*rows.schema.names, "whitened", "deviation"])

    return kept.mapInArrow(project, StructType([*kept.schema.fields, *added]))
