"""Normalising snapshot rows into the frames the reports work on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countersnap.functions.counters import pivot_columns
from countersnap.functions.time import zoned_date

def trade_name() -> Column:
    return F.col("clientAccount.tradeName")

def account_id() -> Column:
    return F.col("clientAccount.id")

def instant() -> Column:
    return F.col("ingestion_ts")

def has_name_and_instant() -> Column:
    """Rows the name-keyed report can use: a trade name (even '') and an instant.

    Written as explicit null tests so they reach the Parquet scan as pushed filters.
    """
    return trade_name().isNotNull() & instant().isNotNull()

def has_account_and_instant() -> Column:
    """Rows the account-keyed jobs can use: an account id and an instant."""
    return account_id().isNotNull() & instant().isNotNull()

def by_client(
    snapshots: DataFrame,
    sources: Sequence[str] | None = None,
    zone: str | Column = "UTC",
    extra: Sequence[str | Column] = (),
) -> DataFrame:
    """Valid snapshots keyed by trade name: ``client, ingested_at, date``.

    With ``sources`` each row's counter list is pivoted into one column per source (a
    row-local expression, for jobs that keep every row); without, the partnership ``id``
    and the raw ``counters`` are kept, for jobs that select rows first and pivot the few
    chosen ones. The client is the trade name verbatim: no trimming, case or Unicode
    folding, and the empty name is a client.
    """
    counters = (
        pivot_columns(F.col("counters"), sources)
        if sources is not None
        else [F.col("id"), F.col("counters")]
    )
    return snapshots.where(has_name_and_instant()).select(
        trade_name().alias("client"),
        instant().alias("ingested_at"),
        zoned_date(instant(), zone).alias("date"),
        *counters,
        *[F.col(c) if isinstance(c, str) else c for c in extra],
    )

def by_account(
    snapshots: DataFrame,
    sources: Sequence[str] | None = None,
    zone: str | Column = "UTC",
    extra: Sequence[str | Column] = (),
) -> DataFrame:
    """Valid snapshots keyed by client account id: ``account_id, ingested_at, date``."""
    counters = (
        pivot_columns(F.col("counters"), sources) if sources is not None else [F.col("counters")]
    )
    return snapshots.where(has_account_and_instant()).select(
        account_id().alias("account_id"),
        instant().alias("ingested_at"),
        zoned_date(instant(), zone).alias("date"),
        *counters,
        *[F.col(c) if isinstance(c, str) else c for c in extra],
    )
