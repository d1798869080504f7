"""Pending work followed over time: when a counter fills and clears, and since when its items wait.

Counters are followed in one row per account and instant that holds all sources side by side. Only
the instants at which something happens to a source become rows of their own, so far fewer rows are
sorted by source than there are counter values.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countersnap.operators.counters import pivot_grouped
from countersnap.operators.snapshots import by_account


def account_values(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Per account and instant, each source's largest count among all rows of that instant."""
    return pivot_grouped(by_account(snapshots), ["account_id", "ingested_at"], sources)


def source_events(
    values: DataFrame, sources: Sequence[str], event: Callable[[Column, Column, Column], tuple[Column, dict]]
) -> DataFrame:
    """The instants at which ``event`` happens to a source: ``account_id, source, at`` and more.

    ``event`` gets a source's value, its previous one and its last one of all (instants without a
    value are skipped), and returns the condition and the further columns.
    """
    in_order = Window.partitionBy("account_id").orderBy("ingested_at")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("account_id").orderBy("ingested_at").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    followed = values.select(
        "account_id",
        "ingested_at",
        *[
            F.struct(
                F.col(s).alias("value"),
                F.last(s, ignorenulls=True).over(before).alias("previous"),
                F.last(s, ignorenulls=True).over(whole).alias("final"),
            ).alias(s)
            for s in sources
        ],
    )
    happened = []
    for s in sources:
        condition, columns = event(F.col(f"{s}.value"), F.col(f"{s}.previous"), F.col(f"{s}.final"))
        row = F.struct(F.lit(s).alias("source"), *[c.alias(name) for name, c in columns.items()])
        happened.append(F.when(condition, row))
    rows = followed.select("account_id", F.col("ingested_at").alias("at"), F.explode(F.array_compact(F.array(*happened))).alias("e"))
    return rows.select("account_id", "at", "e.*")


def episodes(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Runs of values above 0: ``account_id, source, started, cleared`` (null while open)."""

    def turn(value: Column, previous: Column, final: Column) -> tuple[Column, dict]:
        was_pending = F.coalesce(previous > 0, F.lit(False))
        return value.isNotNull() & ((value > 0) != was_pending), {"starts": value > 0}

    turns = source_events(account_values(snapshots, sources), sources, turn)
    # Starts and clearances alternate, so an episode is cleared at the next turn.
    in_order = Window.partitionBy("account_id", "source").orderBy("at")
    return turns.withColumn("cleared", F.lead("at").over(in_order)).where("starts").select(
        "account_id", "source", F.col("at").alias("started"), "cleared"
    )


def waiting_items(snapshots: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Items still pending after the last snapshot, by the instant they arrived: ``account_id,
    source, arrived_at, items``.

    The oldest items are finished first, so what is left are the latest arrivals, as many as the
    last value says.
    """

    def rise(value: Column, previous: Column, final: Column) -> tuple[Column, dict]:
        more = F.greatest(value, F.lit(0)) - F.greatest(F.coalesce(previous, F.lit(0)), F.lit(0))
        return (more > 0) & (final > 0), {"more": more, "final": final}

    rises = source_events(account_values(snapshots, sources), sources, rise)
    later = Window.partitionBy("account_id", "source").orderBy(F.col("at").desc()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("final") - F.coalesce(F.sum("more").over(later), F.lit(0))
    return rises.withColumn("items", F.least("more", left)).where("items > 0").select(
        "account_id", "source", F.col("at").alias("arrived_at"), "items"
    )
