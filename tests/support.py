"""Helpers for comparing Spark results with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb

PLANS = Path(__file__).resolve().parents[1] / "countersnap" / "plans"

TABLES = ("partner_snapshots", "partner_envelopes", "counter_sources", "report_runs")


def data_root() -> Path:
    """Folder holding sf0.001, sf0.01 and sf0.1, from the TEST_DATA_DIR environment variable."""
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str | Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_text(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 9)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in records]


def duck_rows(folder, sql: str) -> list[tuple]:
    return rows_of(duck(folder).execute(sql).fetchall())


def diff_bags(left: list[tuple], right: list[tuple]) -> tuple[list, list]:
    a, b = Counter(left), Counter(right)
    return list((a - b).elements()), list((b - a).elements())
