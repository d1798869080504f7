"""Retention jobs: erase accounts revoked long ago, archive old snapshots, restore missing ones.

Histories are tables of parts (see :mod:`countersnap.sinks.parts`). A job rewrites only the parts that
lose rows and switches to the new ones at once, so a run that stops early changes nothing and
is simply run again.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.functions.time import utc_date
from countersnap.operators.ingest import classify, stamped_rows
from countersnap.operators.retention import archive_marks, erase_accounts, purge_marks, revoked_accounts
from countersnap.operators.selection import broadcast_if_small
from countersnap.operators.snapshots import account_id, has_name_and_instant
from countersnap.plans import inputs
from countersnap.schema import PARTNER_STATUS_COLUMNS
from countersnap.session import run_folder, shared_root
from countersnap.sinks import landing, parts
from countersnap.sinks.publish import publish, read_published, stage

PURGE_TIME = datetime(2024, 4, 8, tzinfo=timezone.utc)
RETENTION_DAYS = 30


def purge(spark: SparkSession, roots: list[str], as_of: datetime = PURGE_TIME, days: int = RETENTION_DAYS) -> None:
    """Take accounts revoked at least ``days`` before ``as_of`` out of several histories of the same
    snapshots, such as the landed files and the compacted table. The first one decides who goes."""
    shared_root(spark)
    gone = revoked_accounts(parts.read(spark, roots[0]), as_of, days).checkpoint()
    for root in roots:
        parts.take_out(spark, root, lambda rows: purge_marks(rows, gone))


def archive(spark: SparkSession, root: str, as_of: date, keep_days: int = RETENTION_DAYS) -> None:
    """Move old snapshots that no later report needs from a history to its archive."""
    parts.take_out(spark, root, lambda rows: archive_marks(rows, as_of, keep_days), into="archive")


def erase_revoked_from_responses(
    spark: SparkSession, folder: str, as_of: datetime = PURGE_TIME, days: int = RETENTION_DAYS, root: str | None = None
) -> DataFrame:
    """The saved responses without long-revoked accounts, from the published copy that replaces them."""
    root = root or run_folder(spark, "responses")
    responses = inputs.envelopes(spark, folder)
    gone = revoked_accounts(inputs.snapshots(spark, folder), as_of, days).checkpoint()
    version, written = stage(erase_accounts(responses, gone), root)
    publish(spark, root, version, responses.count(), written)
    return read_published(spark, root)


def uncovered(landed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Landed rows of named accounts that ``snapshots`` do not show on that UTC day."""
    seen = snapshots.where(has_name_and_instant() & account_id().isNotNull()).select(
        account_id().alias("seen_account"), utc_date(F.col("ingestion_ts")).alias("seen_on")
    ).distinct()
    named = landed.where(has_name_and_instant() & account_id().isNotNull())
    same = (account_id() == F.col("seen_account")) & (utc_date(F.col("ingestion_ts")) == F.col("seen_on"))
    return named.join(broadcast_if_small(seen), same, "left_anti")


def restore_missing_snapshots(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Land the saved responses' rows for client days that no snapshot covers; returns those rows."""
    root = root or run_folder(spark, "restored")
    known = inputs.snapshots(spark, folder).select("clientAccount", "ingestion_ts")
    restored = landing.read_landing(spark, root).select("clientAccount", "ingestion_ts")
    saved = stamped_rows(classify(inputs.envelopes(spark, folder)))
    landing.append_rows(uncovered(saved, known.unionByName(restored)), root)
    return landing.read_landing(spark, root).select(*[c for c in PARTNER_STATUS_COLUMNS if c != "ingest_day"])
