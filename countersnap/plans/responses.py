"""From saved API responses to a compacted history and the finished daily report.

Each step can be repeated: the ingest lands a response once, compaction keeps the published version
when nothing new landed, and a report replaces only the file of its own run date. A run that stopped
part way is therefore completed by running it again, and another run changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from countersnap.functions.time import UTC
from countersnap.operators.report import daily_report
from countersnap.plans import inputs
from countersnap.plans.envelopes import ingest
from countersnap.plans.exports import report_schema
from countersnap.session import run_folder
from countersnap.sinks.exports import dated_name, read_csv, write_csv
from countersnap.sinks.history import compact_landing
from countersnap.sinks.publish import read_published
from countersnap.sources.responses import read_response_files

REPORT_DAY = date(2024, 3, 14)


def responses_to_history(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Land the responses not landed yet below ``root`` and return the compacted history of all."""
    ingest(spark, responses, f"{root}/landing")
    compact_landing(spark, f"{root}/landing", f"{root}/history")
    return read_published(spark, f"{root}/history")


def files_to_history(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """The compacted history of a folder of JSON files, one saved response each."""
    return responses_to_history(spark, read_response_files(spark, folder), root)


def publish_report(
    spark: SparkSession,
    responses: DataFrame,
    sources: Sequence[str],
    root: str,
    as_of: date | None = None,
    zone: str = UTC,
    run_date: date | None = None,
) -> str:
    """Land, compact and report: writes the daily report of ``as_of`` (today in ``zone`` unless
    given) as a CSV named by the run date, and returns its path."""
    history = responses_to_history(spark, responses, root)
    as_of = as_of or datetime.now(ZoneInfo(zone)).date()
    report = daily_report(history, sources, as_of, zone)
    return write_csv(report, f"{root}/reports/{dated_name('daily_counter_report', run_date)}")


def report_from_saved_responses(
    spark: SparkSession, folder: str, as_of: date = REPORT_DAY, zone: str = UTC, root: str | None = None
) -> DataFrame:
    """The daily report made from saved responses alone, as read back from its CSV file."""
    sources = inputs.sources(spark, folder)
    root = root or run_folder(spark, "responses")
    path = publish_report(spark, inputs.envelopes(spark, folder), sources, root, as_of, zone)
    return read_csv(spark, path, report_schema(sources))
