"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.session import run_folder

# White space that separates words: blank, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe when an
    executor is lost."""
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not have (names are compared without case)."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def code_points_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, though ``use`` names it repeatedly."""
    return F.element_at(F.transform(F.array(value), use), 1)


def fold(doc_id: str, parts: int) -> Column:
    """crc32 of the id's text modulo ``parts``; a null id counts as an empty text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def running_totals(
    df: DataFrame, group: str, block: str, order: list[Column], values: dict[str, str]
) -> DataFrame:
    """Add, per ``group``, the sum of each value over the rows before this one.

    ``values`` maps new columns to value columns. Rows are ordered by ``block``, then by
    ``order``. Blocks are summed first and the sums are accumulated over blocks, so that a
    group holding most rows is spread over as many tasks as it has blocks.
    """
    base = {out: free_name(df, f"base_{out}") for out in values}
    g, b = free_name(df, "total_group"), free_name(df, "total_block")
    before = Window.partitionBy(g).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(F.col(group).alias(g), F.col(block).alias(b)).agg(
        *[F.sum(v).alias(base[out]) for out, v in values.items()]
    )
    totals = totals.select(
        g, b, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in base.values()]
    )
    within = (
        Window.partitionBy(group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = df.join(totals, F.col(group).eqNullSafe(F.col(g)) & (F.col(block) == F.col(b)))
    return joined.select(
        *df.columns,
        *[
            (F.col(base[out]) + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(out)
            for out, v in values.items()
        ],
    )


def blocks_of(rows: Iterator, size_of, limit: int) -> Iterator[list]:
    """Cut rows into lists whose summed size stays within ``limit`` (a larger row is alone)."""
    block, total = [], 0
    for row in rows:
        size = size_of(row)
        if block and total + size > limit:
            yield block
            block, total = [], 0
        block.append(row)
        total += size
    if block:
        yield block


SMALL_ROWS = 1_000_000


def sent_if_small(narrow: DataFrame) -> DataFrame:
    """``narrow`` (a few numbers a row), marked to be sent to every task of a join if it has at
    most SMALL_ROWS rows. Beyond that the join shuffles both sides."""
    return F.broadcast(narrow) if narrow.limit(SMALL_ROWS + 1).count() <= SMALL_ROWS else narrow


def numbers(bounded: DataFrame, kind: type = np.int64) -> np.ndarray:
    """The rows of a table of numbers, whose size the caller bounds, as an array with a row per
    column. They travel packed, which spares the driver's memory."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(kind)
            yield pa.RecordBatch.from_arrays([pa.array([rows.tobytes()])], names=["rows"])

    width = len(bounded.columns)
    parts = [np.frombuffer(r[0], kind).reshape(width, -1) for r in bounded.mapInArrow(pack, "rows binary").collect()]
    return np.concatenate([np.zeros((width, 0), kind), *parts], 1)
