"""Column expressions shared by the operators. All are built-in Spark functions."""

from countersnap.functions.counters import counter_value, pivot_columns
from countersnap.functions.time import (
    MADRID,
    day_key,
    day_start,
    instant_bounds,
    utc_date,
    zoned_date,
)

__all__ = [
    "MADRID",
    "counter_value",
    "day_key",
    "day_start",
    "instant_bounds",
    "pivot_columns",
    "utc_date",
    "zoned_date",
]
