"""Batch and landing jobs: what landed when, gaps in the schedule, late and partial batches.

A batch is one fetch: its rows share one instant (``ingestion_ts``) and normally one
landing file (``landing_key``, ``<prefix>/<yyyyMMdd>/[backfill/]<epoch>_<n>.parquet``).
The per-row work is one partially aggregated group-by per job; the few jobs that look
across batches or days (median of preceding batches, runs of empty days) do so over the
per-batch or per-day aggregates, whose size is bounded by the number of fetches and days,
not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countersnap.functions.time import MADRID, utc_date, zoned_date
from countersnap.plans import inputs

SCHEDULED_REPORT_HOUR_UTC = 6


def _whole_seconds(later: Column, earlier: Column) -> Column:
    return F.floor((F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000)).cast("bigint")


def batch_record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed per landing file, duplicates included and collapsed, with the batch instant."""
    snaps = inputs.snapshots(spark, folder)
    distinct_rows = snaps.groupBy(*snaps.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct_rows.groupBy("landing_key").agg(
        F.min("ingestion_ts").alias("ingestion_ts"),
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
    )


def batch_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """One line per batch instant: rows, clients, accounts, files, Madrid day, landing delay."""
    snaps = inputs.snapshots(spark, folder).where(F.col("ingestion_ts").isNotNull())
    per_batch = snaps.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("clientAccount.tradeName").alias("clients"),
        F.countDistinct("clientAccount.id").alias("accounts"),
        F.countDistinct("landing_key").alias("files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_batch.select(
        "ingestion_ts",
        zoned_date(F.col("ingestion_ts"), MADRID).alias("madrid_day"),
        "rows",
        "clients",
        "accounts",
        "files",
        "first_landed",
        "last_landed",
        _whole_seconds(F.col("last_landed"), F.col("ingestion_ts")).alias("delay_seconds"),
    )


def schedule_gaps(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Calendar days inside the history with no batch at all, with the run they belong to.

    Days are taken in ``zone``. The fetch schedule follows Madrid days, whose first fetch
    falls on the previous UTC day, so a Madrid day without fetches can leave no gap in UTC
    days; ``zone="Europe/Madrid"`` finds such days.
    """
    days = (
        inputs.snapshots(spark, folder)
        .where(F.col("ingestion_ts").isNotNull())
        .select(zoned_date(F.col("ingestion_ts"), zone).alias("day"))
        .distinct()
    )
    # One row per calendar day of the history: a bounded, tiny input for a global order.
    nxt = F.lead("day").over(Window.orderBy("day"))
    runs = days.select(F.date_add("day", 1).alias("gap_start"), F.date_sub(nxt, 1).alias("gap_end")).where(
        F.col("gap_end") >= F.col("gap_start")
    )
    return runs.select(
        F.explode(F.sequence("gap_start", "gap_end")).alias("date"),
        "gap_start",
        (F.datediff("gap_end", "gap_start") + 1).cast("int").alias("gap_days"),
    )


def median_of(sorted_values: Column) -> Column:
    """Median of a sorted numeric array (mean of the two middle values when even); null if empty."""
    k = F.size(sorted_values)
    odd = F.element_at(sorted_values, ((k + 1) / 2).cast("int"))
    even = (
        F.element_at(sorted_values, (k / 2).cast("int")) + F.element_at(sorted_values, (k / 2 + 1).cast("int"))
    ) / 2
    return (
        F.when(k == 0, F.lit(None).cast("double"))
        .when(k % 2 == 1, odd.cast("double"))
        .otherwise(even.cast("double"))
    )


def partial_batches(spark: SparkSession, folder: str, lookback: int = 10) -> DataFrame:
    """Batches with fewer than half the accounts of the median of the preceding batches."""
    per_batch = (
        inputs.snapshots(spark, folder)
        .where(F.col("ingestion_ts").isNotNull())
        .groupBy("ingestion_ts")
        .agg(F.countDistinct("clientAccount.id").alias("n"))
    )
    # One row per fetch instant, so the global order below is over a small, bounded input.
    preceding = Window.orderBy("ingestion_ts").rowsBetween(-lookback, -1)
    with_base = per_batch.withColumn(
        "baseline", median_of(F.sort_array(F.collect_list("n").over(preceding)))
    )
    return with_base.where(F.col("n") < F.col("baseline") / 2).select(
        "ingestion_ts", "n", "baseline", (F.col("n") / F.col("baseline")).alias("ratio")
    )


def late_landed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Files with rows that landed after the scheduled report for their day had run.

    The report for UTC day ``d`` runs at 06:00 UTC on ``d + 1``.
    """
    snaps = inputs.snapshots(spark, folder).where(F.col("ingestion_ts").isNotNull())
    next_day = F.unix_date(utc_date(F.col("ingestion_ts"))).cast("bigint") + 1
    deadline = F.timestamp_seconds(next_day * 86_400 + SCHEDULED_REPORT_HOUR_UTC * 3_600)
    per_key = snaps.groupBy("landing_key").agg(
        F.min("ingestion_ts").alias("ingestion_ts"),
        F.max("landed_at").alias("landed_at"),
        F.count(F.when(F.col("landed_at") > deadline, 1)).alias("late_rows"),
    )
    return per_key.where(F.col("late_rows") > 0).select(
        "landing_key",
        "ingestion_ts",
        "landed_at",
        "late_rows",
        F.floor(
            (F.unix_micros("landed_at") - F.unix_micros("ingestion_ts")) / F.lit(3_600_000_000)
        ).cast("bigint").alias("lag_hours"),
    )


def key_day(key: Column) -> Column:
    """The first 8-digit folder of a landing key, as a date; null if there is none."""
    return F.try_to_date(F.regexp_extract(key, r"(?:^|/)(\d{8})/", 1), "yyyyMMdd")


def key_epoch(key: Column) -> Column:
    """The epoch seconds in a landing key's last part ``<epoch>_<n>[.parquet]``, else null."""
    return F.regexp_extract(key, r"(?:^|/)(\d+)_\d+(?:\.parquet)?$", 1).try_cast("bigint")


def landing_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each landing key checked against its rows' instants; missing instants recovered."""
    snaps = inputs.snapshots(spark, folder).withColumn("key_epoch", key_epoch(F.col("landing_key")))
    per_key = snaps.groupBy("landing_key", "key_epoch").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ingestion_ts").isNull(), 1)).alias("null_ts"),
        F.count(
            F.when(F.floor(F.unix_micros("ingestion_ts") / F.lit(1_000_000)) != F.col("key_epoch"), 1)
        ).alias("ts_mismatch"),
        F.max("landed_at").alias("max_landed_at"),
    )
    recovered = F.timestamp_seconds(F.col("key_epoch"))
    return per_key.select(
        "landing_key",
        key_day(F.col("landing_key")).alias("key_day"),
        "key_epoch",
        "rows",
        "null_ts",
        "ts_mismatch",
        recovered.alias("recovered_ts"),
        (key_day(F.col("landing_key")) != zoned_date(recovered, MADRID)).alias("late"),
        "max_landed_at",
    )


def zone_boundary_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Batch instants whose UTC and Madrid calendar days differ."""
    snaps = inputs.snapshots(spark, folder).where(F.col("ingestion_ts").isNotNull())
    per_batch = snaps.groupBy("ingestion_ts").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("clientAccount.tradeName").alias("clients")
    )
    return per_batch.select(
        "ingestion_ts",
        utc_date(F.col("ingestion_ts")).alias("utc_date"),
        zoned_date(F.col("ingestion_ts"), MADRID).alias("madrid_date"),
        "rows",
        "clients",
    ).where(F.col("utc_date") != F.col("madrid_date"))


def source_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and reported source, the share of snapshots that report the counter."""
    sources = inputs.sources(spark, folder)
    snaps = inputs.snapshots(spark, folder).where(F.col("ingestion_ts").isNotNull())

    def reports(s: str) -> Column:
        has = F.exists("counters", lambda e: (e["source"] == F.lit(s)) & e["count"].isNotNull())
        return F.coalesce(has, F.lit(False))

    per_day = snaps.groupBy(utc_date(F.col("ingestion_ts")).alias("date")).agg(
        F.count(F.lit(1)).alias("snapshots"),
        *[F.count(F.when(reports(s), 1)).alias(s) for s in sources],
    )
    long = per_day.unpivot(["date", "snapshots"], sources, "source", "reporting")
    return long.select(
        "date", "source", "snapshots", "reporting", (F.col("reporting") / F.col("snapshots")).alias("share")
    )


__all__ = [
    "batch_record_counts",
    "batch_timeline",
    "landing_key_audit",
    "late_landed_rows",
    "partial_batches",
    "schedule_gaps",
    "source_completeness",
    "zone_boundary_snapshots",
]
