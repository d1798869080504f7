"""A current-state table keyed by client account, kept up to date by merging batches.

Each merge rewrites the state as a new published version (see :mod:`countersnap.sinks.publish`):
the stored rows and the batch's valid rows are combined and, per account, the row with the
latest instant wins. A stored row is only replaced by a strictly later instant, so a late
batch of old snapshots never overwrites newer state, and merging a batch twice changes
nothing. The landing keys merged so far are kept with the state, so a rerun skips them.

The state holds one row per account, so a merge costs one pass over the accounts, not
over the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.operators.selection import broadcast_if_small, pick_first
from countersnap.schema import COUNTERS
from countersnap.sinks import files
from countersnap.sinks.publish import current_version, publish, stage

STATE_SCHEMA = T.StructType(
    [
        T.StructField("account_id", T.StringType()),
        T.StructField("trade_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("counters", COUNTERS),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

MERGED_KEYS = "_merged_keys"


def state_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows in state form; rows without account id or instant are skipped."""
    return snapshots.where(
        F.col("clientAccount.id").isNotNull() & F.col("ingestion_ts").isNotNull()
    ).select(
        F.col("clientAccount.id").alias("account_id"),
        F.col("clientAccount.tradeName").alias("trade_name"),
        "status",
        "counters",
        F.col("ingestion_ts").alias("ingested_at"),
    )


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The published current state (empty, with the state schema, before the first merge)."""
    version = current_version(spark, root)
    if version is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{root.rstrip('/')}/{version}")


def merged_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landing keys already merged into the published state (kept inside its version folder)."""
    version = current_version(spark, root)
    schema = T.StructType([T.StructField("landing_key", T.StringType())])
    path = f"{root.rstrip('/')}/{version}/{MERGED_KEYS}"
    if version is None or not files.has_data(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def merge_batches(spark: SparkSession, root: str, batches: DataFrame) -> str | None:
    """Merge the snapshot rows of ``batches`` (any number of landing keys) into the state.

    Batches already merged are skipped. Returns the new published version, or None when
    there was nothing new.
    """
    done = merged_keys(spark, root)
    # Looking up the files' keys first spares the rows a shuffle.
    keys = batches.select("landing_key").distinct()
    new_keys = keys.join(done, "landing_key", "left_anti")
    if new_keys.isEmpty():
        return None
    repeated = keys.join(done, "landing_key", "left_semi")
    new_rows = batches
    if not repeated.isEmpty():
        new_rows = batches.join(broadcast_if_small(repeated), "landing_key", "left_anti")
    stored = read_state(spark, root).withColumn("__stored", F.lit(0))
    incoming = state_rows(new_rows).withColumn("__stored", F.lit(1))
    winners = pick_first(
        stored.unionByName(incoming),
        ["account_id"],
        [
            F.col("ingested_at").desc(),
            F.col("__stored").asc(),
            F.col("trade_name").asc_nulls_first(),
            F.col("status").asc_nulls_first(),
            F.col("counters").asc_nulls_first(),
        ],
    ).drop("__stored")
    version, written = stage(winners, root)
    done.unionByName(new_keys).write.parquet(f"{root.rstrip('/')}/{version}/{MERGED_KEYS}")
    publish(spark, root, version, written, written)
    return version
