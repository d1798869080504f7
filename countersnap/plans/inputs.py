"""Inputs shared by the jobs: the dataset folder holds one Parquet file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countersnap.sources.tables import read_counter_sources, read_table, reported_sources

SNAPSHOTS = "partner_snapshots"
ENVELOPES = "partner_envelopes"
REPORT_RUNS = "report_runs"


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SNAPSHOTS)


def snapshots_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/{SNAPSHOTS}.parquet"


def envelopes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENVELOPES)


def report_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REPORT_RUNS)


def sources(spark: SparkSession, folder: str) -> list[str]:
    """The report's counter names, in column order, from the counter_sources table."""
    return reported_sources(read_counter_sources(spark, folder))
