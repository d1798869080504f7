"""Schemas and fixed vocabularies of the partner feed."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 counters of the daily report, in report column order. The counter_sources
# table carries the same list (rows with a non-null position); this preset is used
# when that table is not at hand.
REPORTED_SOURCES: tuple[str, ...] = (
    "accounting_entries_review_pending",
    "accounting_assets_pending",
    "banking_reconcile_pending",
    "banking_account_sync_error",
    "banking_account_sync_pending",
    "contact_contact_new",
    "contact_pending_review",
    "invoicing_expense_pending",
    "invoicing_inbox_new",
    "invoicing_invoice_pending",
    "invoicing_scan_pending",
    "invoicing_scan_accountant_consumed",
    "invoicing_purchase_count",
)

CLIENT_ACCOUNT = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("tradeName", T.StringType()),
        T.StructField("vatNumber", T.StringType()),
        T.StructField("countryCode", T.StringType()),
    ]
)

COUNTER = T.StructType(
    [T.StructField("source", T.StringType()), T.StructField("count", T.LongType())]
)

COUNTERS = T.ArrayType(COUNTER)

# One partnership object as the feed sends it (the landed row, before stamping).
PARTNERSHIP_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("clientAccount", CLIENT_ACCOUNT),
    T.StructField("status", T.StringType()),
    T.StructField("createdAt", T.LongType()),
    T.StructField("counters", COUNTERS),
    T.StructField("note", T.StringType()),
]

# A landed snapshot row: the partnership plus the batch instant and landing metadata.
SNAPSHOT_SCHEMA = T.StructType(
    PARTNERSHIP_FIELDS
    + [
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("landing_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT_SCHEMA.fields]

# What identifies and describes one ingested partnership.
PARTNER_STATUS_COLUMNS = [
    "response_id",
    "item_index",
    *[f.name for f in PARTNERSHIP_FIELDS],
    "ingestion_ts",
    "ingest_day",
]

# Rows of the landing table written by the ingest. ``other_members`` holds, as JSON text, the
# members of the partnership that have no column here.
LANDED_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("item_index", T.IntegerType()),
    ]
    + PARTNERSHIP_FIELDS
    + [
        T.StructField("other_members", T.StringType()),
        T.StructField("ingestion_ts", T.TimestampType()),
        T.StructField("landing_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("ingest_day", T.StringType()),
    ]
)

LANDED_COLUMNS = [f.name for f in LANDED_SCHEMA.fields]


def report_columns(sources: list[str] | tuple[str, ...]) -> list[str]:
    """Column order of the daily report: identity, instant, day, then one column per counter."""
    return ["client", "ingested_at", "date", *sources]
