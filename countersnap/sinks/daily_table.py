"""A daily-opening table kept up to date incrementally.

Recomputing every client's opening counters over the whole history each day costs a full
scan and shuffle of the history, although only the days that received new rows can
change. This table is partitioned by report ``date``; a refresh recomputes the given days
only, reading just the history partitions that can hold their rows, and replaces exactly
those date partitions (dynamic partition overwrite). Days are UTC days; the history is
partitioned by Madrid day (``ingest_day``), and a UTC day's instants fall on that Madrid
day or the next one, so two history partitions are read per refreshed day.

A refresh is idempotent: it recomputes from the history, so repeating it after a stop
(even one that left a day partition half replaced) restores the right rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.operators.report import opening_counters
from countersnap.operators.snapshots import by_client
from countersnap.schema import report_columns
from countersnap.session import SMALL_READS, settings


def table_schema(sources: Sequence[str]) -> T.StructType:
    return T.StructType(
        [
            T.StructField("client", T.StringType()),
            T.StructField("ingested_at", T.TimestampType()),
            T.StructField("date", T.DateType()),
        ]
        + [T.StructField(s, T.LongType()) for s in sources]
    )


def touched_days(rows: DataFrame) -> list[date]:
    """UTC days of the valid rows in ``rows`` (e.g. a newly landed batch): the days to refresh."""
    valid = by_client(rows, None, "UTC").select("date").distinct()
    return sorted(r["date"] for r in valid.collect())


def refresh(
    spark: SparkSession,
    history: DataFrame,
    table_root: str,
    days: Sequence[date],
    sources: Sequence[str],
) -> None:
    """Recompute the opening rows of ``days`` from ``history`` and replace those partitions.

    ``history`` is the day-partitioned snapshot history (with ``ingest_day``); only the
    partitions of the refreshed days and the day after each are read.
    """
    if not days:
        return
    wanted = sorted(set(days))
    partitions = sorted(set(wanted) | {d + timedelta(days=1) for d in wanted})
    rows = history.where(F.col("ingest_day").isin(partitions))
    clients = by_client(rows, None, "UTC").where(F.col("date").isin(wanted))
    opening = opening_counters(clients, sources).select(*report_columns(sources))
    with settings(spark, SMALL_READS):
        (
            opening.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date")
            .parquet(table_root)
        )


def read_table(spark: SparkSession, table_root: str, sources: Sequence[str]) -> DataFrame:
    """The daily-opening table, columns in report order."""
    df = spark.read.schema(table_schema(sources)).option("basePath", table_root).parquet(table_root)
    return df.select(*report_columns(sources))
