"""Daily report rows for every day of history at once.

For a report dated ``d`` the observed rows are the clients' opening snapshots of ``d`` and
the carried rows are the closing snapshots of ``d - 1`` of clients absent on ``d``. Both are
computed for all days in one pass: one aggregate per ``(client, day)`` keeps the day's
first and last snapshot (``min``/``max`` of a struct led by the instant, pre-aggregated
map-side, so a name shared by thousands of accounts is reduced before the shuffle), and a
window over each client's days (one row per observed day) finds the days followed by a gap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countersnap.functions.time import zoned_date
from countersnap.operators.counters import pivot_grouped
from countersnap.operators.snapshots import by_client


def client_days(snapshots: DataFrame, zone: str = "UTC") -> DataFrame:
    """Per ``(client, date)``: ``first`` and ``last`` structs of ``(ingested_at, id, counters)``, and
    the instants ``first_at`` and ``last_at`` alone.

    The earliest snapshot is the smallest struct and the latest the largest, so ties on
    the instant are broken by partnership id, then counter list, as in the daily report;
    each struct is always one real snapshot. Who needs no counters reads only the instants, which
    spares the counter lists a sort and a shuffle.
    """
    rows = by_client(snapshots, None, zone)
    packed = F.struct("ingested_at", "id", "counters")
    return rows.groupBy("client", "date").agg(
        F.min(packed).alias("first"), F.max(packed).alias("last"),
        F.min("ingested_at").alias("first_at"), F.max("ingested_at").alias("last_at"),
    )


def _pivot(days: DataFrame, which: str, sources: Sequence[str], carried: bool) -> DataFrame:
    """The ``first`` or ``last`` snapshot of each day as a report row; without ``sources``, its key alone."""
    if sources:
        chosen = days.select("client", "date", f"{which}.ingested_at", f"{which}.counters")
        wide = pivot_grouped(chosen, ["client", "date", "ingested_at"], sources)
    else:
        wide = days.select("client", "date", F.col(f"{which}_at").alias("ingested_at"))
    return wide.select("client", "date", "ingested_at", F.lit(carried).alias("carried"), *sources)


def observed_rows(days: DataFrame, sources: Sequence[str]) -> DataFrame:
    """The opening row of every client and observed day."""
    return _pivot(days, "first", sources, carried=False)


def carried_rows(days: DataFrame, sources: Sequence[str]) -> DataFrame:
    """For every observed day not followed by an observed day: the closing row, dated the next day."""
    nxt = F.lead("date").over(Window.partitionBy("client").orderBy("date"))
    gaps = days.withColumn("__next", nxt).where(
        F.col("__next").isNull() | (F.col("__next") > F.date_add("date", 1))
    )
    return _pivot(gaps.withColumn("date", F.date_add("date", 1)), "last", sources, carried=True)


def gap_filled(snapshots: DataFrame, sources: Sequence[str], zone: str = "UTC") -> DataFrame:
    """Every day's report rows at once: observed rows plus one-day carried rows."""
    days = client_days(snapshots, zone)
    return observed_rows(days, sources).unionByName(carried_rows(days, sources))


def gap_filled_by_zone(snapshots: DataFrame, sources: Sequence[str], zones: Sequence[str]) -> DataFrame:
    """The rows of :func:`gap_filled` for each of ``zones``, told apart by the column ``zone``.

    A client's days in different zones mostly begin and end with the same snapshots. They are
    therefore shuffled together, as one row per client and day. Each snapshot also marks the day before
    its own as followed by another, which tells where a closing snapshot is carried over.
    """
    dates = {f"date_{i}": zoned_date(F.col("ingested_at"), zone) for i, zone in enumerate(zones)}
    seen = by_client(snapshots).withColumns({"snapshot": F.struct("ingested_at", "id", "counters"), **dates})
    day = F.explode(F.array_distinct(F.array(*dates)))
    day_before = F.explode(F.array_distinct(F.array(*[F.date_sub(d, 1) for d in dates])))
    nothing = F.lit(None).cast(seen.schema["snapshot"].dataType)
    rows = seen.select("client", *dates, "snapshot", day.alias("day")).unionByName(
        seen.select("client", *dates, nothing.alias("snapshot"), day_before.alias("day"))
    )
    aggs, shown = [], []
    for zone, d in zip(zones, dates, strict=True):
        here = F.when(F.col(d) == F.col("day"), F.col("snapshot"))
        aggs += [
            F.min(here).alias(f"first_{d}"), F.max(here).alias(f"last_{d}"),
            F.max(F.col(d) == F.date_add("day", 1)).alias(f"followed_{d}"),
        ]
        for carried, snapshot in ((False, F.col(f"first_{d}")), (True, F.when(~F.col(f"followed_{d}"), F.col(f"last_{d}")))):
            shown.append(F.struct(F.lit(zone).alias("zone"), F.lit(carried).alias("carried"), snapshot.alias("snapshot")))
    found = rows.groupBy("client", "day").agg(*aggs).select("client", "day", F.explode(F.array(*shown)).alias("row"))
    chosen = found.where("row.snapshot is not null").select(
        "client", "day", "row.zone", "row.carried", "row.snapshot.ingested_at", "row.snapshot.counters"
    )
    wide = pivot_grouped(chosen, ["client", "day", "zone", "carried", "ingested_at"], sources)
    date = F.date_add("day", F.col("carried").cast("int"))
    return wide.select("zone", "client", date.alias("date"), "ingested_at", "carried", *sources)
