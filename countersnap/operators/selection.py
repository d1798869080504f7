"""Choosing one snapshot per group.

Two selection semantics occur:

* **one row** (``pick_first``): the group's earliest (or latest) row, all of its columns
  from that single row. Ties on the instant are broken by the remaining order columns, so
  the result is deterministic and always equals some input row. It is a ``row_number() = 1``
  filter, which Spark plans as a ``WindowGroupLimit`` on both sides of the shuffle: every
  map task forwards at most one row per group, so a hot group (a placeholder name shared
  by thousands of accounts) never lands whole in one task.
* **pooled** (``pick_first_tied`` then a grouped pivot, or ``extremes`` over per-instant
  aggregates): rows sharing the chosen instant are merged, taking the maximum of each
  counter. Both forms reduce each group map-side before their shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__pick_rank"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``.

    ``order`` should end with enough tie-breaking columns to make the choice total.
    """
    window = Window.partitionBy(*keys).orderBy(*_cols(order))
    return df.withColumn(_RANK, F.row_number().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def earliest_order(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    """Order for the earliest row: instant ascending, then tie-break columns, nulls first."""
    return [F.col(ts).asc()] + [F.col(c).asc_nulls_first() for c in tiebreak]


def latest_order(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    """Order for the latest row: instant descending, then tie-break columns descending, nulls last.

    The mirror of :func:`earliest_order`: the earliest row is the smallest
    ``(instant, tie-break...)`` and the latest the largest, as ``min``/``max`` of a struct
    would choose.
    """
    return [F.col(ts).desc()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def pick_first_tied(df: DataFrame, keys: Sequence[str], ts: str, ascending: bool = True) -> DataFrame:
    """Keep every row at the smallest (or largest) instant of each group, ties included.

    A ``rank() = 1`` filter, also planned as a ``WindowGroupLimit`` on both sides of the
    shuffle; only rows tied on the instant survive, so a group's rows are pre-reduced
    map-side.
    """
    order = F.col(ts).asc() if ascending else F.col(ts).desc()
    window = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(_RANK, F.rank().over(window)).where(F.col(_RANK) == 1).drop(_RANK)


def extremes(
    per_instant: DataFrame,
    keys: Sequence[str],
    ts: str,
    values: Sequence[str],
    first: bool = True,
    last: bool = False,
) -> DataFrame:
    """Per group, the ``values`` of the row with the smallest and/or largest instant.

    ``per_instant`` must have one row per ``(keys, ts)`` (pooled beforehand). Returns
    ``keys`` plus ``first_ts, first_<v>...`` and/or ``last_ts, last_<v>...``. The choice is a
    ``min``/``max`` of a struct led by the instant, aggregated partially before the shuffle.
    """
    packed = F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in values])
    aggs = []
    if first:
        aggs.append(F.min(packed).alias("__first"))
    if last:
        aggs.append(F.max(packed).alias("__last"))
    grouped = per_instant.groupBy(*keys).agg(*aggs)
    out = [F.col(k) for k in keys]
    for tag in (["first"] if first else []) + (["last"] if last else []):
        out.append(F.col(f"__{tag}.ts").alias(f"{tag}_ts"))
        out.extend(F.col(f"__{tag}.{c}").alias(f"{tag}_{c}") for c in values)
    return grouped.select(*out)


def broadcast_if_small(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap on a large input;
    above the bound the frame is returned unmarked and the join shuffles instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
