"""Feed-quality jobs: quarantine, exact duplicates and counter-list anomalies.

Counter-list checks are row-local array expressions (per row, the distinct sources of its
list are expanded once), followed by a partially aggregated group-by; no job keeps a
per-row identity or joins rows back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.functions.time import utc_date
from countersnap.operators.selection import broadcast_if_small
from countersnap.plans import inputs
from countersnap.schema import SNAPSHOT_COLUMNS
from countersnap.session import run_folder, shared_root
from countersnap.sinks.partitioned import write_partitioned
from countersnap.sources.tables import read_counter_sources

QUARANTINE = "quarantine"
CLEAN = "clean"


def quarantine_reason() -> Column:
    """Why the report must drop a row, or null for a usable row (an empty name is usable)."""
    return (
        F.when(F.col("clientAccount").isNull() | F.col("clientAccount.tradeName").isNull(), F.lit("no_client"))
        .when(F.col("ingestion_ts").isNull(), F.lit("no_timestamp"))
    )


def split_quarantine(snapshots: DataFrame, out: str) -> tuple[str, str]:
    """Write usable rows and quarantined rows (with their reason) in one pass over the input.

    The output is one table partitioned by ``outcome``; its two partitions are the clean
    table and the quarantine. Returns their paths.
    """
    tagged = snapshots.select(
        F.when(quarantine_reason().isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
        quarantine_reason().alias("reason"),
        *SNAPSHOT_COLUMNS,
    )
    write_partitioned(tagged, out, "outcome", mode="overwrite")
    return f"{out}/outcome={CLEAN}", f"{out}/outcome={QUARANTINE}"


def invalid_snapshot_quarantine(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Quarantined rows (no client, no trade name or no instant) with the reason, read back."""
    out = out or run_folder(spark, "quarantine")
    snaps = inputs.snapshots(spark, folder)
    split_quarantine(snaps, out)
    tagged = snaps.select(F.lit("").alias("reason"), *SNAPSHOT_COLUMNS, F.lit("").alias("outcome"))
    rows = spark.read.schema(tagged.schema).parquet(out).where(F.col("outcome") == QUARANTINE)
    return rows.select("reason", *SNAPSHOT_COLUMNS)


# Digests take up eight bytes each, so this many can be sent to every task.
FEW_DIGESTS = 5_000_000


def split_repeated(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that surely occur once, and all that may occur more often.

    Equal rows have equal digests. Only the digests are shuffled to find those that repeat; the rows
    stay where they are read, unless a very large number of them repeat.
    """
    shared_root(rows.sparkSession)
    digest = F.xxhash64(*[F.col(c) for c in rows.columns])
    counted = rows.groupBy(digest.alias("row_digest")).agg(F.count(F.lit(1)).alias("copies"))
    repeated = broadcast_if_small(counted.where("copies > 1").select("row_digest").checkpoint(), FEW_DIGESTS)
    same = digest == F.col("row_digest")
    return rows.join(repeated, same, "left_anti"), rows.join(repeated, same, "left_semi")


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows landed more than once, identical in every column (nested values, nulls included)."""
    _, snaps = split_repeated(inputs.snapshots(spark, folder))
    counted = snaps.groupBy(*snaps.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("landing_key", "id", "ingestion_ts", "copies")


def deduplicated_history(spark: SparkSession, folder: str) -> DataFrame:
    """The history with exact duplicate rows collapsed to one copy; nothing else filtered."""
    once, repeated = split_repeated(inputs.snapshots(spark, folder))
    return once.unionByName(repeated.distinct())


def _named_elements() -> Column:
    return F.filter(F.col("counters"), lambda e: e.isNotNull() & e["source"].isNotNull())


def _with_row_sources(df: DataFrame) -> DataFrame:
    """One row per input row and distinct source named in its list, with that source's elements."""
    per_source = df.withColumn(
        "source", F.explode(F.array_distinct(F.transform(_named_elements(), lambda e: e["source"])))
    )
    return per_source.withColumn(
        "elements_of_source", F.filter(F.col("counters"), lambda e: e["source"] == F.col("source"))
    )


def unlisted_source_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Source names seen in snapshots that the report does not use, with near matches."""
    snaps = inputs.snapshots(spark, folder).select("counters", "ingestion_ts")
    catalog = read_counter_sources(spark, folder)
    positioned = catalog.where(F.col("position").isNotNull())
    per_row = _with_row_sources(snaps)
    stats = per_row.groupBy("source").agg(
        F.sum(F.size("elements_of_source")).alias("elements"),
        F.count(F.lit(1)).alias("snapshots"),
        F.min("ingestion_ts").alias("first_seen"),
        F.max("ingestion_ts").alias("last_seen"),
    )
    unlisted = stats.join(broadcast_if_small(positioned.select("source")), "source", "left_anti")
    known = broadcast_if_small(catalog.select("source", F.lit(True).alias("known")))
    near = broadcast_if_small(positioned.select(F.col("source").alias("near_match")))
    folded = F.regexp_replace(F.lower(F.trim(F.col("source"))), "-", "_")
    return (
        unlisted.join(known, "source", "left")
        .join(near, folded == F.col("near_match"), "left")
        .select(
            "source",
            "elements",
            "snapshots",
            F.coalesce("known", F.lit(False)).alias("known"),
            "near_match",
            "first_seen",
            "last_seen",
        )
    )


def repeated_source_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots whose counter list names a source more than once (the report takes the max)."""
    snaps = inputs.snapshots(spark, folder).select("landing_key", "id", "ingestion_ts", "counters")
    per_row = _with_row_sources(snaps)
    counts = F.filter(F.transform("elements_of_source", lambda e: e["count"]), lambda c: c.isNotNull())
    return per_row.where(F.size("elements_of_source") >= 2).select(
        "landing_key",
        "id",
        "ingestion_ts",
        "source",
        F.size("elements_of_source").alias("entries"),
        F.size(F.array_distinct(counts)).alias("distinct_counts"),
        F.array_max(counts).alias("max_count"),
    )


def negative_or_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, counter elements that are null, have a null count or a negative count.

    Null elements and elements without a source share the row whose source is null, which
    only counts them.
    """
    snaps = inputs.snapshots(spark, folder).select("counters")
    elements = snaps.select(F.explode("counters").alias("e")).select(
        F.col("e.source").alias("source"), F.col("e.count").alias("count")
    )
    named = F.col("source").isNotNull()
    elements = elements.withColumn("count", F.when(named, F.col("count")))
    return elements.groupBy("source").agg(
        F.count(F.lit(1)).alias("elements"),
        F.count(F.when(named & F.col("count").isNull(), 1)).alias("null_counts"),
        F.count(F.when(F.col("count") < 0, 1)).alias("negative_counts"),
        F.min("count").alias("min_count"),
        F.max("count").alias("max_count"),
    )


def source_introduction_check(spark: SparkSession, folder: str) -> DataFrame:
    """Known counter sources reported before the day they were introduced.

    A report of a source earlier than its ``introduced_on`` date (UTC day of the snapshot)
    points at a misnamed or mislabelled counter. One row per source with such elements:
    how many, in how many rows, and the first and last offending instants.
    """
    snaps = inputs.snapshots(spark, folder).where(F.col("ingestion_ts").isNotNull())
    catalog = read_counter_sources(spark, folder).select("source", "introduced_on")
    rows = snaps.select(
        utc_date(F.col("ingestion_ts")).alias("date"),
        "ingestion_ts",
        "counters",
        F.monotonically_increasing_id().alias("__row"),
    )
    elements = rows.select("date", "ingestion_ts", "__row", F.explode("counters").alias("e")).select(
        "date", "ingestion_ts", "__row", F.col("e.source").alias("source")
    )
    early = elements.join(broadcast_if_small(catalog), "source").where(F.col("date") < F.col("introduced_on"))
    return early.groupBy("source", "introduced_on").agg(
        F.count(F.lit(1)).alias("elements"),
        F.countDistinct("__row").alias("snapshots"),
        F.min("ingestion_ts").alias("first_seen"),
        F.max("ingestion_ts").alias("last_seen"),
    )


__all__ = [
    "source_introduction_check",
    "deduplicated_history",
    "exact_duplicate_rows",
    "invalid_snapshot_quarantine",
    "negative_or_null_counts",
    "repeated_source_entries",
    "unlisted_source_inventory",
]
