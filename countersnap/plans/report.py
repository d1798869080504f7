"""Report jobs: the daily counter report, its parts and its documented variants.

Each job is a function of ``(spark, folder)`` where ``folder`` holds the dataset's tables,
plus keyword parameters. ``as_of`` defaults to 2024-03-10, a run date inside the
bundled history; a scheduled deployment runs ``todays_report``.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.functions.time import MADRID, UTC, zoned_date
from countersnap.operators.counters import unnest_counters
from countersnap.operators.report import (
    carry_forward,
    closing_counters,
    clients_missing,
    daily_report,
    day_slice,
    next_day_report,
    opening_counters,
)
from countersnap.operators.selection import earliest_order, latest_order, pick_first
from countersnap.operators.snapshots import by_client, has_name_and_instant
from countersnap.plans import inputs
from countersnap.schema import report_columns

AS_OF = date(2024, 3, 10)


def daily_opening_counters(spark: SparkSession, folder: str, zone: str = UTC) -> DataFrame:
    """Every client's opening counters for every day: the day's earliest snapshot, pivoted."""
    sources = inputs.sources(spark, folder)
    clients = by_client(inputs.snapshots(spark, folder), None, zone)
    return opening_counters(clients, sources).select(*report_columns(sources))


def yesterday_closing_counters(
    spark: SparkSession, folder: str, as_of: date = AS_OF, zone: str = UTC
) -> DataFrame:
    """Each client's closing counters for ``as_of - 1``: that day's latest snapshot."""
    sources = inputs.sources(spark, folder)
    clients = by_client(inputs.snapshots(spark, folder), None, zone)
    day = as_of - timedelta(days=1)
    return closing_counters(day_slice(clients, day, day, zone), sources).select(
        *report_columns(sources)
    )


def carry_forward_rows(
    spark: SparkSession, folder: str, as_of: date = AS_OF, zone: str = UTC
) -> DataFrame:
    """Stand-in rows dated ``as_of`` for clients seen the day before but not yet on it."""
    sources = inputs.sources(spark, folder)
    clients = by_client(inputs.snapshots(spark, folder), None, zone)
    return carry_forward(clients, sources, as_of, zone).select(*report_columns(sources))


def clients_missing_today(
    spark: SparkSession, folder: str, as_of: date = AS_OF, zone: str = UTC
) -> DataFrame:
    """Clients with snapshots the day before ``as_of`` and none on it, with their last instant."""
    clients = by_client(inputs.snapshots(spark, folder), None, zone)
    return clients_missing(clients.select("client", "ingested_at", "date"), as_of, zone)


def daily_report_rows(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    zone: str = UTC,
    null_to_zero: bool = False,
) -> DataFrame:
    """The daily report as a DataFrame, ordered by date and client."""
    sources = inputs.sources(spark, folder)
    return daily_report(inputs.snapshots(spark, folder), sources, as_of, zone, null_to_zero)


def todays_report(spark: SparkSession, folder: str, zone: str = UTC, null_to_zero: bool = False) -> DataFrame:
    """The daily report for the calendar day it now is in ``zone``."""
    return daily_report_rows(spark, folder, datetime.now(ZoneInfo(zone)).date(), zone, null_to_zero)


def zero_filled_daily_report(
    spark: SparkSession, folder: str, as_of: date = AS_OF, zone: str = UTC
) -> DataFrame:
    """The daily report with absent counters reported as 0."""
    return daily_report_rows(spark, folder, as_of, zone, null_to_zero=True)


def madrid_day_report(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """The daily report with calendar days taken in Europe/Madrid civil time."""
    return daily_report_rows(spark, folder, as_of, MADRID)


def next_day_latest_report(spark: SparkSession, folder: str, zone: str = UTC) -> DataFrame:
    """Latest snapshot of each client and day, dated the following day, with no carry."""
    sources = inputs.sources(spark, folder)
    return next_day_report(inputs.snapshots(spark, folder), sources, zone)


def snapshot_counters_wide(spark: SparkSession, folder: str, zone: str = UTC) -> DataFrame:
    """Every valid snapshot pivoted into the report's counter columns, no selection."""
    sources = inputs.sources(spark, folder)
    return by_client(inputs.snapshots(spark, folder), sources, zone).select(
        *report_columns(sources)
    )


def counters_long(spark: SparkSession, folder: str, zone: str = UTC) -> DataFrame:
    """One row per counter element of every valid snapshot; a row of nulls for empty lists."""
    clients = by_client(inputs.snapshots(spark, folder), None, zone)
    return unnest_counters(clients, ["client", "ingested_at", "date"])


_WHOLE_ROW = ["id", "clientAccount", "status", "createdAt", "counters", "note", "ingestion_ts", "landing_key"]


def _whole_snapshots(spark: SparkSession, folder: str, zone: str) -> DataFrame:
    snaps = inputs.snapshots(spark, folder)
    return snaps.where(has_name_and_instant()).select(
        F.col("clientAccount.tradeName").alias("client"),
        zoned_date(F.col("ingestion_ts"), zone).alias("date"),
        *_WHOLE_ROW,
    )


def earliest_snapshot_per_day(spark: SparkSession, folder: str, zone: str = UTC) -> DataFrame:
    """The whole first snapshot of each client and day, all fields, before any pivot."""
    tiebreak = ["id", "clientAccount", "status", "createdAt", "counters", "note", "landing_key"]
    rows = _whole_snapshots(spark, folder, zone)
    return pick_first(rows, ["client", "date"], earliest_order("ingestion_ts", tiebreak))


def latest_snapshot_per_day(spark: SparkSession, folder: str, zone: str = UTC) -> DataFrame:
    """The whole last snapshot of each client and day, all fields, before any pivot."""
    tiebreak = ["id", "clientAccount", "status", "createdAt", "counters", "note", "landing_key"]
    rows = _whole_snapshots(spark, folder, zone)
    return pick_first(rows, ["client", "date"], latest_order("ingestion_ts", tiebreak))
