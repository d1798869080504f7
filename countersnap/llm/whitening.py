"""Whitened embeddings: centred, turned to the leading eigenvectors, scaled to unit variance.

Entries are floored to a grid (``steps`` per unit). The mean and the covariance are taken over
the distinct vectors, so that copies do not pull the axes, and cover all of them: every task adds
up the products of its own centred vectors, and one small matrix is left for the driver, where
:mod:`countersnap.llm.spectrum` finds its eigenvectors.

A null vector, or one with a null, infinite or undefined entry, is dropped. Repeated rows stay.
Vectors of different lengths raise an error. A component along which the vectors do not vary has
no unit variance: its whitened value is null. A table without vectors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.llm.common import free_name, table, written
from countersnap.llm.spectrum import leading
from countersnap.llm.vectors import length_of, on_grid, rows_of

STEPS = 64
COMPONENTS = 16


@dataclass
class Whitening:
    """What :func:`fit` learns: the distinct vectors' number and sums, the eigenvalues (falling),
    each one's share of the whole variance, the projections (a column per component), and the
    largest difference between the whitened vectors' covariance and the identity."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    projection: np.ndarray
    identity_error: float


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """The covariance (divisor ``n``) of the projected vectors, centred before multiplying."""
    size = projection.shape[1]

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = (n * rows_of(batch.column(0), len(sums)) - sums) / n @ projection
            total += y.T @ y
        columns = [pa.array(np.arange(size)), *map(pa.array, total)]
        yield pa.RecordBatch.from_arrays(columns, names=["line", *names])

    names = [f"c{i}" for i in range(size)]
    parts = vectors.mapInArrow(products, ", ".join(["line long", *(f"{c} double" for c in names)]))
    lines = parts.groupBy("line").agg(*[F.sum(c).alias(c) for c in names]).orderBy("line").collect()
    return np.array([line[1:] for line in lines]) / n


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS, steps: int = STEPS) -> Whitening:
    """Learn the whitening of the distinct vectors on the grid, all of them."""
    distinct = written(on_grid(vectors.select(vector), vector, steps, "x").select("x").distinct(), "whitening")
    length = length_of(distinct, "x")
    if not length:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    n, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i]) for i in range(length)]).first()
    sums = np.array(sums, np.int64)
    covariance = _covariance(distinct, n, sums, np.eye(length))
    values, axes = leading((covariance + covariance.T) / 2, components)
    varied = values > 1e-12 * max(np.trace(covariance), 0)
    projection = np.where(varied, axes.T, np.nan) / np.sqrt(np.where(varied, values, 1))
    off = _covariance(distinct, n, sums, projection[:, varied]) - np.eye(varied.sum()) if varied.any() else np.zeros(1)
    explained = np.where(varied, values, 0) / (np.trace(covariance) or 1)
    return Whitening(n, sums, values, explained, projection, float(np.abs(off).max()))


def _squares(centred: np.ndarray) -> pa.Array:
    """Each line's sum of squares, exactly; lines too large for 64 bits are summed as integers
    of any size."""
    kind = pa.decimal128(38, 0)
    if float(np.abs(centred).max(initial=0)) ** 2 * centred.shape[1] < 2**62:
        return pa.array((centred * centred).sum(1)).cast(kind)
    return pa.array([Decimal(int((line * line).sum())) for line in centred.astype(object)], kind)


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding", steps: int = STEPS) -> DataFrame:
    """The usable rows with all their columns, ``whitened`` (a value per component) and
    ``deviation``: the exact squared distance, in grid steps, of n times the vector from the sums.

    Where ``vectors`` has columns of these names, the new ones get a longer name.
    """
    x, whitened, deviation = (free_name(vectors, c) for c in ("grid", "whitened", "deviation"))
    n, sums, projection = model.n, model.sums, model.projection

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centred = n * rows_of(batch.column(batch.num_columns - 1), len(sums)) - sums
            y = centred / n @ projection
            flat = pa.array(y.ravel(), mask=np.isnan(y.ravel()))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1, dtype=np.int32) * y.shape[1]), flat)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], lists, _squares(centred)], names=[*batch.schema.names[:-1], whitened, deviation])

    added = [T.StructField(whitened, T.ArrayType(T.DoubleType())), T.StructField(deviation, T.DecimalType(38, 0))]
    return on_grid(vectors, vector, steps, x).mapInArrow(project, T.StructType([*vectors.schema.fields, *added]))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's whitened components, a row for each, with the fit's own figures.

    ``deviation`` is null where it exceeds 64 bits.
    """
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = fit(vectors)
    rows = whiten(vectors, model).select(
        "vec_id", F.col("deviation").try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened")
    )
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.array(*map(F.lit, [*model.explained.tolist(), 0.0])), F.col("at") + 1).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
