"""The daily report's rules on a small hand-made history (names and values made up for the test).

``A`` is banking_reconcile_pending, ``B`` invoicing_inbox_new and ``Z`` a source the report
does not list.
"""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from countersnap.operators.counters import pivot_array, pivot_grouped, pivot_long, unnest_counters
from countersnap.operators.report import clients_missing, daily_report, next_day_report
from countersnap.operators.snapshots import by_client
from countersnap.schema import REPORTED_SOURCES, SNAPSHOT_SCHEMA

A, B, Z = "banking_reconcile_pending", "invoicing_inbox_new", "unlisted_source"
SOURCES = list(REPORTED_SOURCES)


def ts(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2024, 3, day, hour, minute)


def c(*pairs):
    return [None if p is None else {"source": p[0], "count": p[1]} for p in pairs]


# (trade name, instant (UTC), counters); the account struct is null for the "no struct" row.
HISTORY = [
    ("alpha", ts(9, 6), c((A, 1), (B, 2))),
    ("alpha", ts(9, 18), c((A, 5), (B, 6))),
    ("alpha", ts(10, 6), c((A, 7))),
    ("alpha", ts(10, 12), c((A, 8), (B, 9))),
    ("bravo", ts(9, 6), c((A, 10), (B, 11))),
    ("bravo", ts(9, 18), c((A, 20))),
    ("charlie", ts(8, 6), c((A, 3))),
    ("delta", ts(9, 6), c((A, 4))),
    ("delta", ts(10, 6), []),
    ("echo", ts(10, 6), None),
    ("foxtrot", ts(10, 6), c((A, 2), (A, 9), (A, None), (Z, 99), None, (B, -1))),
    (None, ts(10, 6), c((A, 1))),
    ("NO_STRUCT", ts(10, 6), c((A, 1))),
    ("golf", None, c((A, 1))),
    ("hotel", ts(9, 23, 30), c((A, 0))),
    ("india", ts(9, 6), c((A, 1))),
    ("india", ts(11, 6), c((A, 2))),
    ("", ts(8, 6), c((B, 1))),
    ("Alpha", ts(8, 6), c((Z, 1))),
]


def snapshots(spark, rows=HISTORY):
    out = []
    for i, (name, instant, counters) in enumerate(rows):
        account = None if name == "NO_STRUCT" else {"id": f"acc{i}", "tradeName": name}
        out.append(
            {
                "id": f"p{i}",
                "clientAccount": account,
                "status": "active",
                "createdAt": 0,
                "counters": counters,
                "note": None,
                "ingestion_ts": instant,
                "landing_key": f"k/{i}_0.parquet",
                "landed_at": instant,
            }
        )
    return spark.createDataFrame(out, SNAPSHOT_SCHEMA)


def table(df):
    """``(client, ingested_at, date, A, B)`` rows, in report order."""
    return [(r["client"], r["ingested_at"], r["date"], r[A], r[B]) for r in df.collect()]


def others_null(df):
    rest = [s for s in SOURCES if s not in (A, B)]
    return df.where(F.greatest(*[F.col(s).isNotNull() for s in rest])).count() == 0


EXPECTED = [
    ("", ts(8, 6), date(2024, 3, 8), None, 1),
    ("Alpha", ts(8, 6), date(2024, 3, 8), None, None),
    ("charlie", ts(8, 6), date(2024, 3, 8), 3, None),
    ("alpha", ts(9, 6), date(2024, 3, 9), 1, 2),
    ("bravo", ts(9, 6), date(2024, 3, 9), 10, 11),
    ("delta", ts(9, 6), date(2024, 3, 9), 4, None),
    ("hotel", ts(9, 23, 30), date(2024, 3, 9), 0, None),
    ("india", ts(9, 6), date(2024, 3, 9), 1, None),
    ("alpha", ts(10, 6), date(2024, 3, 10), 7, None),
    ("bravo", ts(9, 18), date(2024, 3, 10), 20, None),
    ("delta", ts(10, 6), date(2024, 3, 10), None, None),
    ("echo", ts(10, 6), date(2024, 3, 10), None, None),
    ("foxtrot", ts(10, 6), date(2024, 3, 10), 9, -1),
    ("hotel", ts(9, 23, 30), date(2024, 3, 10), 0, None),
    ("india", ts(9, 6), date(2024, 3, 10), 1, None),
    ("india", ts(11, 6), date(2024, 3, 11), 2, None),
]


def test_report_rules(spark):
    report = daily_report(snapshots(spark), SOURCES, date(2024, 3, 10))
    assert table(report) == EXPECTED
    assert report.columns == ["client", "ingested_at", "date", *SOURCES]
    assert others_null(report)


def test_zero_fill_turns_every_null_counter_into_zero(spark):
    report = daily_report(snapshots(spark), SOURCES, date(2024, 3, 10), null_to_zero=True)
    rows = table(report)
    assert [(r[0], r[2]) for r in rows] == [(r[0], r[2]) for r in EXPECTED]
    assert [(r[3], r[4]) for r in rows] == [(r[3] or 0, r[4] or 0) for r in EXPECTED]
    assert report.where(F.greatest(*[F.col(s).isNull() for s in SOURCES])).count() == 0


def test_madrid_days_move_the_late_evening_snapshot(spark):
    report = table(daily_report(snapshots(spark), SOURCES, date(2024, 3, 10), zone="Europe/Madrid"))
    assert len(report) == 15
    hotel = [r for r in report if r[0] == "hotel"]
    assert hotel == [("hotel", ts(9, 23, 30), date(2024, 3, 10), 0, None)]


def test_next_day_carry_replaces_the_previous_one(spark):
    report = table(daily_report(snapshots(spark), SOURCES, date(2024, 3, 11)))
    assert len(report) == 17
    carried = {r[0]: r for r in report if r[2] == date(2024, 3, 11) and r[1].day == 10}
    assert set(carried) == {"alpha", "delta", "echo", "foxtrot"}
    assert carried["alpha"][3:] == (8, 9)
    assert not [r for r in report if r[2] == date(2024, 3, 10) and r[1].day == 9 and r[0] == "bravo"]


def test_as_of_beyond_the_data_carries_nothing(spark):
    assert len(table(daily_report(snapshots(spark), SOURCES, date(2024, 6, 1)))) == 13


def test_documented_next_day_variant(spark):
    report = table(next_day_report(snapshots(spark), SOURCES))
    assert len(report) == 13
    alpha = [r for r in report if r[0] == "alpha"]
    assert [(r[2], r[3], r[4]) for r in alpha] == [(date(2024, 3, 10), 5, 6), (date(2024, 3, 11), 8, 9)]


def test_duplicated_input_changes_nothing(spark):
    doubled = snapshots(spark, HISTORY + HISTORY)
    assert table(daily_report(doubled, SOURCES, date(2024, 3, 10))) == EXPECTED


def test_timestamp_ties_resolve_to_one_real_snapshot(spark):
    # Two partnerships with one name in one batch tie on the instant; the smaller
    # partnership id (the first of the two rows here) wins, with all its counters.
    rows = HISTORY + [("juliet", ts(10, 6), c((A, 2), (B, 5))), ("juliet", ts(10, 6), c((A, 1)))]
    juliet = [r for r in table(daily_report(snapshots(spark, rows), SOURCES, date(2024, 3, 10))) if r[0] == "juliet"]
    assert juliet == [("juliet", ts(10, 6), date(2024, 3, 10), 2, 5)]


def test_empty_input_keeps_the_schema(spark):
    report = daily_report(spark.createDataFrame([], SNAPSHOT_SCHEMA), SOURCES, date(2024, 3, 10))
    assert report.count() == 0
    assert report.columns == ["client", "ingested_at", "date", *SOURCES]


def test_fused_pivot_equals_unnest_then_group(spark):
    clients = by_client(snapshots(spark), None)
    long = unnest_counters(clients, ["client", "ingested_at", "date"])
    composed = pivot_long(long, ["client", "ingested_at", "date"], SOURCES)
    fused = by_client(snapshots(spark), SOURCES)
    key = ["client", "ingested_at", "date"]
    assert sorted(map(tuple, composed.select(*key, *SOURCES).collect()), key=repr) == sorted(
        map(tuple, fused.select(*key, *SOURCES).collect()), key=repr
    )


def test_join_free_carry_equals_anti_join(spark):
    clients = by_client(snapshots(spark), SOURCES)
    missing = {r["client"] for r in clients_missing(clients, date(2024, 3, 10)).collect()}
    report = table(daily_report(snapshots(spark), SOURCES, date(2024, 3, 10)))
    carried = {r[0] for r in report if r[2] == date(2024, 3, 10) and r[1].day == 9}
    assert missing == carried == {"bravo", "hotel", "india"}


@pytest.mark.parametrize("as_of", [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 11), date(2024, 3, 12)])
def test_client_and_date_are_a_key(spark, as_of):
    report = daily_report(snapshots(spark), SOURCES, as_of)
    assert report.count() == report.select("client", "date").distinct().count()


def test_row_local_pivot_equals_grouped_pivot_on_single_rows(spark):
    rows = by_client(snapshots(spark), None)
    key = ["client", "ingested_at", "date", "id"]
    local = pivot_array(rows, SOURCES, keep=key)
    grouped = pivot_grouped(rows, key, SOURCES)
    assert sorted(map(tuple, local.select(*key, *SOURCES).collect()), key=repr) == sorted(
        map(tuple, grouped.select(*key, *SOURCES).collect()), key=repr
    )
