"""Saved API responses kept as files: one JSON body each, in folders that say which response it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countersnap.sources.tables import require_input


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """The responses below ``folder``, one per file, in the columns the ingest reads.

    Each file is the whole body of a successful response and lies in
    ``response_id=<id>/fetched_us=<microseconds since 1970>/``.
    """
    saved = (
        spark.read.schema("body string, response_id long, fetched_us long")
        .option("basePath", require_input(folder))
        .text(folder, wholetext=True)
    )
    return saved.select(
        "response_id", F.timestamp_micros("fetched_us").alias("fetched_at"), F.lit(200).alias("http_status"), "body"
    )
