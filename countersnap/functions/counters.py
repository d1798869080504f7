"""Counter-list expressions.

A snapshot's ``counters`` is a list of ``(source, count)`` structs. It is deliberately not
turned into a map: a source may be listed twice, and the report resolves repeats with the
maximum, which ``map_from_entries`` would reject as a duplicate key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def counter_value(counters: Column, source: str) -> Column:
    """Largest non-null count among the elements whose source equals ``source`` exactly.

    Null for a null or empty list, a list without that source, or one whose matching
    elements all have null counts. Null elements are skipped. The expression is row-local,
    so pivoting needs no explode and no shuffle.
    """
    return F.array_max(
        F.transform(counters, lambda e: F.when(e["source"] == F.lit(source), e["count"]))
    )


def pivot_columns(
    counters: Column, sources: Sequence[str], null_to_zero: bool = False
) -> list[Column]:
    """One column per source, named after it, in the given order."""
    cols = []
    for source in sources:
        value = counter_value(counters, source)
        if null_to_zero:
            value = F.coalesce(value, F.lit(0).cast("bigint"))
        cols.append(value.alias(source))
    return cols
