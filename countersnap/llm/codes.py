"""Short codes for embeddings: each part of a vector becomes the number of a codebook entry.

Vectors are cut into equal parts, and each part position has a codebook of a few entries. Entries
start as parts of the rows with the smallest ids and move, round by round, to the floored mean of
the parts assigned to them. All values are whole numbers, so sums do not depend on how rows are
dealt to tasks: reruns and other clusters give the same codes.

The nearest entry is found in a tree of near neighbours: a node keeps a few entries as split points
and deals the others to the closest of them, noting for each split point how near and how far the
entries of every branch lie from it. A part's distance to one split point then rules out whole
branches that must be farther than the best entry so far. Ranges are widened and bounds lowered
by more than rounding can change, and a branch goes only if it is strictly farther, so that
entries at equal distance are compared as whole numbers and the lowest index wins.

Vectors that are null, or hold null, infinite or undefined entries, are dropped. Vectors of
different lengths, or of a length that is no multiple of the parts, raise an error. Repeated ids
count as one when entries are started. A table without vectors gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.llm.common import free_name, sent_if_small, table
from countersnap.llm.vectors import length_of, on_grid, rows_of

STEPS = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BRANCHES = 4
MARGIN = 1e-9


def _squares(points: np.ndarray, entry: np.ndarray) -> np.ndarray:
    away = points - entry
    return np.einsum("ij,ij->i", away, away)


def grow(entries: np.ndarray, members: np.ndarray | None = None, branches: int = BRANCHES) -> dict | None:
    """The tree over ``entries`` (or those with the indexes ``members``).

    A node has its split points' indexes, the ranges ``near`` and ``far`` of distances from each
    split point to each branch, and the branches' own nodes.
    """
    members = np.arange(len(entries)) if members is None else members
    if not len(members):
        return None
    # Split points lie far apart: each is the member farthest from those chosen before it.
    splits = [int(members[0])]
    apart = _squares(entries[members], entries[splits[0]])
    while len(splits) < min(branches, len(members)) and apart.max() > 0:
        splits.append(int(members[apart.argmax()]))
        apart = np.minimum(apart, _squares(entries[members], entries[splits[-1]]))
    rest = members[~np.isin(members, splits)]
    away = np.sqrt(np.array([_squares(entries[rest], entries[s]) for s in splits], float))
    dealt = away.argmin(0)
    inside = [dealt == b for b in range(len(splits))]
    return {
        "splits": splits,
        "near": np.array([[a[i].min(initial=np.inf) for i in inside] for a in away]) * (1 - MARGIN),
        "far": np.array([[a[i].max(initial=-np.inf) for i in inside] for a in away]) * (1 + MARGIN),
        "branches": [grow(entries, rest[i], branches) for i in inside],
    }


def nearest(points: np.ndarray, entries: np.ndarray, tree: dict | None) -> tuple[np.ndarray, np.ndarray]:
    """Index of and squared distance to the nearest entry of every point, ties to the lowest."""
    index = np.full(len(points), len(entries))
    square = np.full(len(points), np.iinfo(np.int64).max)

    def visit(node: dict | None, rows: np.ndarray) -> None:
        if node is None or not len(rows):
            return
        open_ = np.ones((len(node["splits"]), len(rows)), bool)
        here = points[rows]
        away = []
        for split in node["splits"]:
            d = _squares(here, entries[split])
            better = (d < square[rows]) | ((d == square[rows]) & (split < index[rows]))
            square[rows[better]], index[rows[better]] = d[better], split
            away.append(np.sqrt(d.astype(float)))
        reach = np.sqrt(square[rows].astype(float)) * (1 + MARGIN)
        for a, near, far in zip(away, node["near"], node["far"], strict=True):
            for b, branch in enumerate(node["branches"]):
                if branch is not None:
                    open_[b] &= (a * (1 + MARGIN) + reach >= near[b]) & (a * (1 - MARGIN) - reach <= far[b])
        for b, branch in enumerate(node["branches"]):
            visit(branch, rows[open_[b]])

    visit(tree, np.arange(len(points)))
    return index, square


def _assign(vectors: np.ndarray, books: np.ndarray, trees: list) -> Iterator[tuple]:
    """Per part position: the points there, their entries' indexes and squared distances."""
    parts = vectors.reshape(len(vectors), len(books), -1)
    for p, (book, tree) in enumerate(zip(books, trees, strict=True)):
        points = np.ascontiguousarray(parts[:, p])
        yield points, *nearest(points, book, tree)


def _first_entries(grid: DataFrame, row_id: str, x: str, parts: int, entries: int) -> np.ndarray:
    """The parts of the rows with the smallest ids; a repeated id counts once (smallest vector)."""
    first = grid.select(row_id).distinct().orderBy(F.col(row_id).asc_nulls_last()).limit(entries)
    first = F.broadcast(first.select(F.struct(row_id).alias("first")))
    rows = grid.select(F.struct(row_id).alias("row"), x).join(first, F.col("row") == F.col("first"))
    least = rows.groupBy("row").agg(F.min(x).alias(x)).orderBy(F.col(f"row.{row_id}").asc_nulls_last()).collect()
    vectors = np.array([r[x] for r in least], np.int64)
    return vectors.reshape(len(vectors), parts, -1).swapaxes(0, 1)


def train(
    vectors: DataFrame, row_id: str = "vec_id", vector: str = "embedding", steps: int = STEPS, parts: int = PARTS,
    entries: int = ENTRIES, rounds: int = ROUNDS,
) -> np.ndarray:
    """The codebooks (part position, entry, entries of the part), learnt from all usable rows."""
    x = free_name(vectors, "grid")
    grid = on_grid(vectors, vector, steps, x).select(row_id, x)
    length = length_of(grid, x)
    if length % parts:
        raise ValueError(f"vectors of {length} entries cannot be cut into {parts} equal parts")
    if not length:
        return np.zeros((parts, 0, 0), np.int64)
    books = _first_entries(grid, row_id, x, parts, entries)
    names = [f"s{i}" for i in range(length // parts)]
    for _ in range(rounds):
        trees = [grow(book) for book in books]

        def totals(batches: Iterator[pa.RecordBatch], books=books, trees=trees) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                for p, (points, index, _) in enumerate(_assign(rows_of(batch.column(0), length), books, trees)):
                    np.add.at(sums[p], index, np.column_stack([np.ones(len(points), np.int64), points]))
            p, entry = np.indices(books.shape[:2]).reshape(2, -1)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (p, entry)), *map(pa.array, sums.reshape(len(p), -1).T)], names=["part", "entry", "n", *names])

        schema = ", ".join(f"{c} long" for c in ["part", "entry", "n", *names])
        found = grid.select(x).mapInArrow(totals, schema).groupBy("part", "entry").agg(
            *[F.sum(c).alias(c) for c in ["n", *names]]
        ).where("n > 0")
        books = books.copy()
        for part, entry, n, *sums in found.collect():
            books[part, entry] = [s // n for s in sums]
    return books


def encode(vectors: DataFrame, books: np.ndarray, vector: str = "embedding", steps: int = STEPS) -> DataFrame:
    """The usable rows with all their columns, ``code`` (a byte per part position) and ``error``,
    the squared distance of the vector to its entries. Taken names get a longer one."""
    x, code, error = (free_name(vectors, c) for c in ("grid", "code", "error"))
    length, trees = books.shape[0] * books.shape[2], [grow(book) for book in books]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_assign(rows_of(batch.column(batch.num_columns - 1), length), books, trees))
            codes = np.stack([index for _, index, _ in found], 1).astype(np.uint8)
            errors = sum(square for _, _, square in found)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(errors)],
                names=[*batch.schema.names[:-1], code, error])

    added = [T.StructField(code, T.BinaryType()), T.StructField(error, T.LongType())]
    return on_grid(vectors, vector, steps, x).mapInArrow(assign, T.StructType([*vectors.schema.fields, *added]))


def coded_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's code and error, its label's summed error, and a digest of the codebooks."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding", "label")
    books = train(vectors)
    coded = encode(vectors, books).select("vec_id", F.struct("label").alias("label"), "code", "error")
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(sent_if_small(labels), "label").select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
