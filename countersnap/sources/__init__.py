"""Readers: snapshot history, saved API responses and the small lookup tables."""

from countersnap.sources.tables import (
    read_counter_sources,
    read_envelopes,
    read_report_runs,
    read_snapshots,
    read_table,
    reported_sources,
)

__all__ = [
    "read_counter_sources",
    "read_envelopes",
    "read_report_runs",
    "read_snapshots",
    "read_table",
    "reported_sources",
]
