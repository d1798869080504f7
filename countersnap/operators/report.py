"""The daily counter report and its parts.

The report has one row per client and calendar day: the day's *opening* snapshot (its
earliest), pivoted into the counter columns. Clients seen the day before ``as_of`` but not
yet on ``as_of`` get a stand-in row dated ``as_of`` from their *closing* snapshot of the
day before (its latest), keeping that snapshot's instant. Only ``as_of`` is filled, and
only from the day before; rows dated after ``as_of`` are reported and do not block the
carry.

Plan shape: the opening rows are one ``row_number`` selection over the whole history
(shuffle on ``client, date``), the carried rows a second selection over a two-day instant
range pushed into the scan (shuffle on ``client``). Taking each client's latest snapshot
of ``as_of - 1`` and ``as_of`` and keeping it only when it is dated ``as_of - 1`` is
exactly "seen yesterday, not today", so no anti-join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersnap.functions.time import instant_bounds
from countersnap.operators.counters import pivot_grouped, zero_fill
from countersnap.operators.selection import earliest_order, latest_order, pick_first
from countersnap.operators.snapshots import by_client
from countersnap.schema import report_columns


# Snapshots sharing the chosen instant are told apart by partnership id, then counter list.
TIEBREAK = ("id", "counters")


def pivot_chosen(chosen: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Pivot selected snapshots (one per ``client, date``) without a further shuffle.

    The selection left the rows partitioned by client (and date), a subset of the grouping
    keys, so the grouped pivot reuses that partitioning.
    """
    return pivot_grouped(chosen, ["client", "date", "ingested_at"], sources)


def opening_snapshots(clients: DataFrame) -> DataFrame:
    """Earliest snapshot per ``(client, date)`` of a raw :func:`by_client` frame."""
    return pick_first(clients, ["client", "date"], earliest_order("ingested_at", TIEBREAK))


def opening_counters(clients: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Earliest snapshot per ``(client, date)`` of a raw :func:`by_client` frame, pivoted."""
    return pivot_chosen(opening_snapshots(clients), sources)


def closing_counters(clients: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Latest snapshot per ``(client, date)`` of a raw :func:`by_client` frame, pivoted."""
    last = pick_first(clients, ["client", "date"], latest_order("ingested_at", TIEBREAK))
    return pivot_chosen(last, sources)


def day_slice(clients: DataFrame, first_day: date, last_day: date, zone: str) -> DataFrame:
    """Rows dated ``first_day..last_day`` in ``zone``.

    The instant range is stated next to the date test so the scan can skip row groups.
    """
    lo, hi = instant_bounds(first_day, last_day, zone)
    return clients.where(
        (F.col("ingested_at") >= F.lit(lo))
        & (F.col("ingested_at") < F.lit(hi))
        & F.col("date").between(F.lit(first_day), F.lit(last_day))
    )


def carry_forward(
    clients: DataFrame, sources: Sequence[str], as_of: date, zone: str = "UTC"
) -> DataFrame:
    """Stand-in rows dated ``as_of`` for clients seen on ``as_of - 1`` but not on ``as_of``.

    Each row is the client's latest snapshot of ``as_of - 1``; ``ingested_at`` keeps that
    snapshot's instant, nothing else marks the row as carried.
    """
    yesterday = as_of - timedelta(days=1)
    two_days = day_slice(clients, yesterday, as_of, zone)
    last_seen = pick_first(two_days, ["client"], latest_order("ingested_at", TIEBREAK))
    carried = last_seen.where(F.col("date") == F.lit(yesterday))
    return pivot_chosen(carried, sources).withColumn("date", F.lit(as_of))


def clients_missing(clients: DataFrame, as_of: date, zone: str = "UTC") -> DataFrame:
    """Clients with a snapshot dated ``as_of - 1`` and none dated ``as_of``: ``client, last_seen``.

    The join form of the carry test, kept as a public operator: a left anti join of the
    day before against ``as_of``.
    """
    yesterday = as_of - timedelta(days=1)
    before = (
        day_slice(clients, yesterday, yesterday, zone)
        .groupBy("client")
        .agg(F.max("ingested_at").alias("last_seen"))
    )
    today = day_slice(clients, as_of, as_of, zone).select("client").distinct()
    return before.join(today, "client", "left_anti")


def daily_report(
    snapshots: DataFrame,
    sources: Sequence[str],
    as_of: date | None = None,
    zone: str = "UTC",
    null_to_zero: bool = False,
    ordered: bool = True,
    keep: str = "earliest",
    shift_days: int = 0,
    carry: bool = True,
) -> DataFrame:
    """The daily counter report.

    Defaults give the report as run every day: each client's earliest snapshot of every
    day, plus ``as_of``'s carried rows. ``keep="latest"`` reports each day's last snapshot
    instead, ``shift_days`` moves every row's date (1 dates a day's closing values on the
    next day), and ``carry=False`` leaves gaps empty; ``keep="latest", shift_days=1,
    carry=False`` is the documented next-day variant.
    """
    if keep not in ("earliest", "latest"):
        raise ValueError("keep must be 'earliest' or 'latest'")
    clients = by_client(snapshots, None, zone)
    pick = opening_counters if keep == "earliest" else closing_counters
    report = pick(clients, sources)
    if shift_days:
        report = report.withColumn("date", F.date_add(F.col("date"), shift_days))
    report = report.select(*report_columns(sources))
    if carry:
        if as_of is None:
            raise ValueError("the carried rows need as_of")
        report = report.unionByName(carry_forward(clients, sources, as_of, zone).select(*report_columns(sources)))
    if null_to_zero:
        report = zero_fill(report, sources)
    return report.orderBy("date", "client") if ordered else report


def next_day_report(
    snapshots: DataFrame, sources: Sequence[str], zone: str = "UTC", ordered: bool = True
) -> DataFrame:
    """Each client's latest snapshot of every day, dated the following day; no carry."""
    return daily_report(snapshots, sources, None, zone, ordered=ordered, keep="latest", shift_days=1, carry=False)

