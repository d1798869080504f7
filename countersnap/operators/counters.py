"""Counter pivot and unnest operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countersnap.functions.counters import pivot_columns


def pivot_array(
    df: DataFrame,
    sources: Sequence[str],
    keep: Sequence[str],
    counters: str = "counters",
    null_to_zero: bool = False,
) -> DataFrame:
    """Wide form of each row's counter list: ``keep`` columns plus one column per source.

    Row-local (no explode, no shuffle). A repeated source resolves to its maximum, an
    absent one to null (or 0 with ``null_to_zero``), and unlisted sources are ignored.
    """
    return df.select(
        *[F.col(c) for c in keep], *pivot_columns(F.col(counters), sources, null_to_zero)
    )


def unnest_counters(df: DataFrame, keep: Sequence[str], counters: str = "counters") -> DataFrame:
    """Long form: one row per counter element, ``source`` and ``count`` copied unchanged.

    A null or empty list still yields one row, with null source and count, as does a
    null element. Nothing is trimmed, filtered or merged.
    """
    exploded = df.select(*[F.col(c) for c in keep], F.explode_outer(counters).alias("__e"))
    return exploded.select(
        *[F.col(c) for c in keep],
        F.col("__e.source").alias("source"),
        F.col("__e.count").alias("count"),
    )


def pivot_long(
    long_df: DataFrame, keys: Sequence[str], sources: Sequence[str], null_to_zero: bool = False
) -> DataFrame:
    """Long to wide by conditional maximum, grouped by ``keys``.

    The aggregate form of :func:`pivot_array`, for inputs already in long form. Rows whose
    source is not listed still create their group, with null counters.
    """
    aggs = []
    for s in sources:
        value = F.max(F.when(F.col("source") == F.lit(s), F.col("count")))
        if null_to_zero:
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        aggs.append(value.alias(s))
    return long_df.groupBy(*keys).agg(*aggs)


def pivot_grouped(
    df: DataFrame,
    keys: Sequence[str],
    sources: Sequence[str],
    counters: str = "counters",
    also: Sequence = (),
) -> DataFrame:
    """Wide form per group: each source's maximum count over every element of every row.

    The elements are exploded and reduced with conditional maxima in a hash aggregate,
    which runs in generated code (a row-local lambda per source does not). When ``keys``
    already identify single rows, or the input is partitioned by a subset of them, this
    adds no shuffle. Rows sharing a group are pooled, which is the semantics wanted when
    rows tied on the chosen instant must all count. ``also`` adds further aggregates.
    """
    exploded = df.select(*keys, *_source_columns(also), F.explode_outer(counters).alias("__e"))
    aggs = [
        F.max(F.when(F.col("__e.source") == F.lit(s), F.col("__e.count"))).alias(s) for s in sources
    ]
    return exploded.groupBy(*keys).agg(*aggs, *[a for _, a in also])


def _source_columns(also: Sequence) -> list:
    return [F.col(c) for c, _ in also]


def zero_fill(df: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Replace null counters with 0. A real 0 and an absent counter then look alike."""
    return df.withColumns({s: F.coalesce(F.col(s), F.lit(0).cast("bigint")) for s in sources})
