"""Shards by rendezvous hashing: a record's key and the shards' weights decide where it goes.

Each shard draws a number from its own hash of the key, stretched by the shard's weight, and the
highest draw wins. Adding a shard moves only the records it wins; removing one moves only those
it held; changing one weight moves records only between that shard and the others. Each shard gets
its weight's share of the keys. Placing a record needs its key alone, so it costs no shuffle.

Rows with equal keys share a shard, as do all rows with a null key. Shard names must differ;
shards of weight 0 get nothing. All columns of the caller are kept.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.llm.common import free_name, sent_if_small, table, written

SHARDS = 8


def even(shards: int) -> dict[int, float]:
    """Shards 0, 1, 2, ... of equal weight."""
    return dict.fromkeys(range(shards), 1.0)


def rendezvous(key: Column, weights: Mapping[int, float]) -> Column:
    """The number of the shard that wins ``key``."""
    def draw(shard: int, weight: float) -> Column:
        # 52 bits of the hash as a number strictly between 0 and 1.
        hashed = F.shiftrightunsigned(F.xxhash64(key.cast("string"), F.lit(shard)), 12)
        return F.struct((F.lit(float(weight)) / -F.ln((hashed + 0.5) / 2.0**52)).alias("draw"), F.lit(-shard).alias("shard"))

    draws = [draw(shard, weight) for shard, weight in weights.items() if weight > 0]
    if not draws:
        raise ValueError("no shard has a weight above 0")
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return (-best["shard"]).cast("int")


def numbered(records: DataFrame, shard: str = "shard") -> DataFrame:
    """``records`` with ``slot``: each row's place in its shard, from 0 without gaps.

    Rows keep the order in which they are read. Tasks count their own rows per shard while
    ``records`` is written to the shared folder; adding up the tasks' counts then gives each task
    the slot it starts from. No rows are shuffled or sorted, so no shard is too large for this.
    """
    task, place, slot = (free_name(records, c) for c in ("task", "place", "slot"))
    at = records.columns.index(shard)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, number = Counter(), TaskContext.get().partitionId()
        for batch in batches:
            shards, which = np.unique(batch.column(at).to_numpy(zero_copy_only=False), return_inverse=True)
            places = np.zeros(batch.num_rows, np.int64)
            for i, name in enumerate(shards.tolist()):
                rows = np.flatnonzero(which == i)
                places[rows] = seen[name] + np.arange(len(rows))
                seen[name] += len(rows)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(batch.num_rows, number)), pa.array(places)],
                names=[*batch.schema.names, task, place])

    added = [T.StructField(task, T.LongType()), T.StructField(place, T.LongType())]
    rows = written(records.mapInArrow(count, T.StructType([*records.schema.fields, *added])), "shards")
    before = Window.partitionBy(shard).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(shard, task).count().select(
        shard, task, F.coalesce(F.sum("count").over(before), F.lit(0)).alias(slot)
    )
    return rows.join(sent_if_small(starts), [shard, task]).select(
        *records.columns, (F.col(slot) + F.col(place)).alias(slot)
    )


def write_shards(records: DataFrame, folder: str, key: str, weights: Mapping[int, float]) -> None:
    """Write all columns of ``records`` below ``folder``, in a folder ``shard=<number>`` for each
    shard. Every task writes its own file per shard. ``folder`` must not exist yet."""
    if "shard" in {c.lower() for c in records.columns}:
        raise ValueError("records have a column that would clash with the folders' name, shard")
    records.withColumn("shard", rendezvous(F.col(key), weights)).write.partitionBy("shard").parquet(folder)


def sharded_documents(spark: SparkSession, folder: str, shards: int = SHARDS) -> DataFrame:
    """The shard and slot of every document, and the shard it would have with one shard more."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous(F.col("doc_id"), even(shards)).alias("shard"),
        rendezvous(F.col("doc_id"), even(shards + 1)).alias("grown_shard"),
    )
    return numbered(docs)
