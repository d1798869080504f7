"""The landing table: stamped snapshot rows appended per accepted response.

Layout: ``<root>/ingest_day=<yyyyMMdd>/part-*.parquet`` plus a ledger of landed batches in
``<root>/_ingest_ledger`` (hidden from table readers by its leading underscore).

Exactly-once without a transaction log: all rows of one response come from one input row,
so they are written by one task into one file, and a file becomes visible whole. A run
first records, from the data itself, batches whose files were committed but never entered
in the ledger (a stop between the two steps); then it lands only batches missing from
both. A rerun after a stop at any point therefore neither loses nor repeats a batch.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.schema import LANDED_SCHEMA
from countersnap.sinks import files

LEDGER = "_ingest_ledger"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("records", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)


def ledger_path(root: str) -> str:
    return f"{root.rstrip('/')}/{LEDGER}"


def read_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landing table with its explicit schema (``ingest_day`` stays text, not a number)."""
    if not files.has_data(spark, root):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).option("basePath", root).parquet(root)


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The ledger of processed responses (empty before the first run)."""
    path = ledger_path(root)
    if not files.has_data(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def append_rows(rows: DataFrame, root: str) -> None:
    """Append landed rows, partitioned by their Madrid landing day."""
    rows.select(*[f.name for f in LANDED_SCHEMA.fields]).write.mode("append").partitionBy(
        "ingest_day"
    ).parquet(root)


def landed_counts(spark: SparkSession, root: str, batches: DataFrame) -> DataFrame:
    """Rows present in the landing table for the given batches (``response_id, ingest_day``).

    The scan reads only the batches' day partitions and only the id column: the distinct
    days (a short list, bounded by the calendar) become a partition filter.
    """
    keys = batches.select("response_id", "ingest_day").distinct()
    days = [r["ingest_day"] for r in keys.select("ingest_day").distinct().collect()]
    landing = read_landing(spark, root).select("response_id", "ingest_day").where(F.col("ingest_day").isin(days))
    return landing.join(keys, ["response_id", "ingest_day"], "left_semi").groupBy("response_id").agg(
        F.count(F.lit(1)).alias("records")
    )


def record(spark: SparkSession, root: str, counts: DataFrame, run_id: str) -> None:
    """Enter landed batches (``response_id, records``) in the ledger."""
    now = datetime.now(timezone.utc)
    counts.select(
        F.col("response_id").cast("bigint"),
        F.col("records").cast("bigint"),
        F.lit(run_id).alias("run_id"),
        F.lit(now).alias("recorded_at"),
    ).write.mode("append").parquet(ledger_path(root))


def new_run_id() -> str:
    return uuid.uuid4().hex
