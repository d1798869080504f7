"""Feed-quality checks on small made-up tables written for the test."""

from __future__ import annotations

from datetime import date, datetime

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from countersnap.plans import quality
from support import diff_bags, duck_rows, rows_of, sql_text

COUNTER = pa.struct([("source", pa.string()), ("count", pa.int64())])
ACCOUNT = pa.struct([("id", pa.string()), ("tradeName", pa.string()), ("vatNumber", pa.string()), ("countryCode", pa.string())])
SNAPSHOTS = pa.schema(
    [
        ("id", pa.string()),
        ("clientAccount", ACCOUNT),
        ("status", pa.string()),
        ("createdAt", pa.int64()),
        ("counters", pa.list_(COUNTER)),
        ("note", pa.string()),
        ("ingestion_ts", pa.timestamp("us", tz="UTC")),
        ("landing_key", pa.string()),
        ("landed_at", pa.timestamp("us", tz="UTC")),
    ]
)


def write_tables(folder):
    def row(i, ts, counters):
        return {
            "id": f"p{i}", "clientAccount": {"id": f"a{i}", "tradeName": f"c{i}", "vatNumber": None, "countryCode": None},
            "status": "active", "createdAt": 0, "counters": counters, "note": None,
            "ingestion_ts": ts, "landing_key": "k", "landed_at": ts,
        }

    t1, t2, t3 = datetime(2024, 1, 9, 23, 0), datetime(2024, 1, 10, 1, 0), datetime(2024, 2, 1, 8, 0)
    rows = [
        row(1, t1, [{"source": "new_one", "count": 1}, {"source": "new_one", "count": 2}, None]),
        row(2, t2, [{"source": "new_one", "count": 3}, {"source": "old_one", "count": 1}]),
        row(3, t3, [{"source": "new_one", "count": 4}, {"source": "unknown", "count": 5}]),
        row(4, None, [{"source": "new_one", "count": 6}]),
        row(5, t1, None),
    ]
    pq.write_table(pa.Table.from_pylist(rows, schema=SNAPSHOTS), f"{folder}/partner_snapshots.parquet")
    sources = pd.DataFrame(
        {
            "source": ["new_one", "old_one"],
            "position": pd.array([1, None], dtype="Int32"),
            "area": ["new", "old"],
            "label": ["New", "Old"],
            "introduced_on": [date(2024, 1, 10), date(2023, 1, 1)],
        }
    )
    sources.to_parquet(f"{folder}/counter_sources.parquet", index=False)


def test_sources_reported_before_introduction(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(folder)
    got = rows_of(quality.source_introduction_check(spark, folder).collect())
    extra, missing = diff_bags(got, duck_rows(folder, sql_text("source_introduction_check")))
    assert not extra and not missing
    assert [(r[0], r[2], r[3]) for r in got] == [("new_one", 2, 1)]


def test_repeated_rows_are_found_without_shuffling_the_others(spark, tmp_path):
    folder = str(tmp_path)
    write_tables(folder)
    table = pq.read_table(f"{folder}/partner_snapshots.parquet")
    pq.write_table(pa.concat_tables([table, table.slice(2), table.slice(4)]), f"{folder}/partner_snapshots.parquet")
    history = quality.deduplicated_history(spark, folder)
    extra, missing = diff_bags(rows_of(history.collect()), duck_rows(folder, sql_text("deduplicated_history")))
    assert not extra and not missing and history.count() == 5
    copies = {r["id"]: r["copies"] for r in quality.exact_duplicate_rows(spark, folder).collect()}
    assert copies == {"p3": 2, "p4": 2, "p5": 3}
    once, _ = quality.split_repeated(spark.read.parquet(f"{folder}/partner_snapshots.parquet"))
    assert {r["id"] for r in once.collect()} == {"p1", "p2"}
    assert "Exchange hashpartitioning" not in once._jdf.queryExecution().executedPlan().toString()
