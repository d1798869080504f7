"""The daily report on random small histories, against a plain-Python reading of the rules.

Histories are generated (names, instants and counters are made up for the test) with ties
on the instant, duplicate rows, null and empty names, null and empty counter lists, null
elements and counts, and sources outside the report.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from countersnap.operators.report import daily_report
from countersnap.schema import SNAPSHOT_SCHEMA

SOURCES = ["banking_reconcile_pending", "invoicing_inbox_new"]
NAMES = [None, "", "alpha", "Alpha", "alpha ", "bravo"]
INSTANTS = [datetime(2024, 3, 8, 23, 30) + timedelta(hours=7 * i) for i in range(10)]
ELEMENT = st.one_of(
    st.none(),
    st.fixed_dictionaries(
        {
            "source": st.sampled_from([*SOURCES, "unlisted", None]),
            "count": st.one_of(st.none(), st.integers(-3, 40)),
        }
    ),
)
ROW = st.tuples(
    st.sampled_from(NAMES),
    st.one_of(st.none(), st.sampled_from(INSTANTS)),
    st.one_of(st.none(), st.lists(ELEMENT, max_size=4)),
)


def to_rows(history):
    rows = []
    for i, (name, instant, counters) in enumerate(history):
        rows.append(
            {
                "id": f"p{i:03d}",
                "clientAccount": {"id": f"a{i}", "tradeName": name},
                "status": "active",
                "createdAt": 0,
                "counters": counters,
                "note": None,
                "ingestion_ts": instant,
                "landing_key": "k",
                "landed_at": instant,
            }
        )
    return rows


def pivot(counters):
    out = []
    for s in SOURCES:
        values = [e["count"] for e in counters or [] if e and e["source"] == s and e["count"] is not None]
        out.append(max(values) if values else None)
    return tuple(out)


def brute_force(rows, as_of):
    valid = [r for r in rows if r["clientAccount"]["tradeName"] is not None and r["ingestion_ts"] is not None]
    days = {}
    for r in valid:
        days.setdefault((r["clientAccount"]["tradeName"], r["ingestion_ts"].date()), []).append(r)
    out = []
    for (client, day), group in days.items():
        first = min(group, key=lambda r: (r["ingestion_ts"], r["id"]))
        out.append((client, first["ingestion_ts"], day, *pivot(first["counters"])))
    yesterday = as_of - timedelta(days=1)
    for (client, day), group in days.items():
        if day == yesterday and (client, as_of) not in days:
            last = max(group, key=lambda r: (r["ingestion_ts"], r["id"]))
            out.append((client, last["ingestion_ts"], as_of, *pivot(last["counters"])))
    return sorted(out, key=lambda r: (r[2], r[0]))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    history=st.lists(ROW, min_size=0, max_size=14),
    duplicate=st.booleans(),
    as_of=st.sampled_from([date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 11), date(2024, 3, 12)]),
)
def test_report_equals_brute_force(spark, history, duplicate, as_of):
    rows = to_rows(history)
    if duplicate:
        rows = rows + rows
    df = spark.createDataFrame(rows, SNAPSHOT_SCHEMA)
    got = [
        (r["client"], r["ingested_at"], r["date"], *(r[s] for s in SOURCES))
        for r in daily_report(df, SOURCES, as_of).collect()
    ]
    assert got == brute_force(rows, as_of)
