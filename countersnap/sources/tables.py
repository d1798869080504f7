"""Table readers.

Every reader returns a lazy DataFrame; nothing is collected except the counter vocabulary,
a fixed dimension table whose few names become output columns.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countersnap.schema import REPORTED_SOURCES


def _is_local(uri: str) -> bool:
    scheme = urlparse(uri).scheme
    return scheme in ("", "file") or (len(scheme) == 1 and os.name == "nt")


def _local_path(uri: str) -> str:
    return urlparse(uri).path if uri.startswith("file:") else uri


def require_input(uri: str) -> str:
    """Fail early when a local input path does not exist; object-store URIs pass through.

    A missing local override is an error, never a silent fallback to another source.
    """
    if _is_local(uri):
        path = _local_path(uri)
        if not any(ch in path for ch in "*?[{") and not os.path.exists(path):
            raise FileNotFoundError(f"input path does not exist: {uri}")
    return uri


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(require_input(f"{folder.rstrip('/')}/{name}.parquet"))


def read_snapshots(
    spark: SparkSession,
    uri: str,
    recursive: bool = False,
    schema: T.StructType | None = None,
    merge_schema: bool = False,
) -> DataFrame:
    """Read snapshot rows from a Parquet file, folder or object-store prefix.

    ``recursive`` reads every ``*.parquet`` file at any depth below ``uri`` as one table and
    ignores other files (landing trees keep notes and markers beside the data). Passing a
    ``schema`` narrows the scan to the named fields; ``merge_schema`` unions the footers of
    files whose schemas drifted (new optional fields).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true").option(
            "pathGlobFilter", "*.parquet"
        )
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(require_input(uri))


def read_envelopes(spark: SparkSession, uri: str) -> DataFrame:
    """Saved API responses: one row per response with its raw body text."""
    return spark.read.parquet(require_input(uri))


def read_counter_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The counter vocabulary table (source, position, area, label, introduced_on)."""
    return read_table(spark, folder, "counter_sources")


def read_report_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The requested report runs (as_of, zone, null_to_zero, ...)."""
    return read_table(spark, folder, "report_runs")


def reported_sources(counter_sources: DataFrame | None) -> list[str]:
    """The report's counter names in column order (rows with a position).

    Falls back to the built-in preset when no table is given.
    """
    if counter_sources is None:
        return list(REPORTED_SOURCES)
    rows = (
        counter_sources.where(F.col("position").isNotNull())
        .select("source", "position")
        .orderBy("position")
        .collect()
    )
    return [r["source"] for r in rows]
