"""Embedding columns: which rows can be used, and their entries on a grid of whole numbers.

Whole numbers make sums exact, so that results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined entries; false for a null one."""
    def finite(entry: Column) -> Column:
        return F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False))

    return F.coalesce(F.forall(vector, finite), F.lit(False))


def on_grid(vectors: DataFrame, vector: str, steps: int, out: str) -> DataFrame:
    """The usable rows of ``vectors`` with the column ``out``: floor(steps * entry) of each entry.

    Entries times ``steps`` must stay below 2^31 in size for the sums made of them to be exact.
    """
    def grid(entry: Column) -> Column:
        return F.floor(entry.cast("double") * steps)

    return vectors.where(usable(F.col(vector))).withColumn(out, F.transform(vector, grid))


def length_of(vectors: DataFrame, vector: str) -> int:
    """The number of entries that all vectors have; 0 for a table without rows."""
    least, most = vectors.agg(F.min(F.size(vector)), F.max(F.size(vector))).first()
    if least != most:
        raise ValueError(f"the vectors in {vector} have between {least} and {most} entries")
    return least or 0


def rows_of(column: pa.Array, length: int) -> np.ndarray:
    """A column of lists of whole numbers as an array with one row per list."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)
