"""countersnap: Spark jobs over periodic snapshots of per-client pending-work counters.

A partner feed is fetched several times a day. Every fetch returns one object per client
partnership, each with a list of named counters (pending invoices, bank sync errors, ...).
This package lands those responses as a date-partitioned Parquet history, compacts and
publishes that history, and builds the daily counter report: one row per client and day,
the day's opening snapshot pivoted into a fixed list of counter columns, with the previous
day's closing counters standing in for clients not yet seen today.

Layout:

- ``sources``   readers for snapshot tables, saved API responses and the lookup tables
- ``functions`` column expressions (counter pivot, zoned calendar days, JSON typing)
- ``operators`` ``DataFrame -> DataFrame`` building blocks (selection, pivot, carry-forward)
- ``sinks``     writers: landing appends, compaction with staged publish, CSV and display exports
- ``plans``     complete jobs, each a function of ``(spark, folder)`` returning a DataFrame
- ``streaming`` Structured Streaming versions of the ingest, state and daily-opening jobs
"""

from countersnap.schema import REPORTED_SOURCES

__all__ = ["REPORTED_SOURCES"]
