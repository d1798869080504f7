"""Compaction, publishing, day partitioning, state merges and streaming over landed files."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from countersnap.plans import history, report, timeline
from countersnap.schema import SNAPSHOT_COLUMNS, SNAPSHOT_SCHEMA
from countersnap.sinks import files
from countersnap.streaming import jobs


def _h(v):
    if isinstance(v, list) or hasattr(v, "asDict"):
        return tuple(_h(x) for x in v)
    return v


def bag(df):
    return Counter(_h(r) for r in df.select(*SNAPSHOT_COLUMNS).collect())


def land(snaps, prefix, keys=None):
    """Write rows back as one file per landing key under day and backfill folders."""
    if keys is not None:
        snaps = snaps.join(keys, "landing_key", "left_semi")
    parts = snaps.select(
        "*",
        F.regexp_extract("landing_key", r"(?:^|/)(\d{8})/", 1).alias("day"),
        F.when(F.col("landing_key").contains("/backfill/"), "backfill").otherwise("main").alias("kind"),
        F.regexp_extract("landing_key", r"([^/]+)\.parquet$", 1).alias("file"),
    )
    parts.repartition("day", "kind", "file").write.mode("append").partitionBy("day", "kind", "file").parquet(prefix)


def waves(snaps, n):
    keys = snaps.groupBy("landing_key").agg(F.max("landed_at").alias("t"))
    cuts = keys.select(F.unix_micros("t").alias("u")).approxQuantile("u", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        k = keys.withColumn("u", F.unix_micros("t"))
        if lo is not None:
            k = k.where(F.col("u") > lo)
        if hi is not None:
            k = k.where(F.col("u") <= hi)
        out.append(k.select("landing_key"))
    return out


@pytest.fixture(scope="module")
def snaps(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.001" / "partner_snapshots.parquet"))


# Made-up files of a feed that adds fields and changes number types.
FEED = [
    ("id string, n struct<a:long>", [("1", (2**60 + 1,))]),
    ("id string, n struct<a:long,b:string>, more array<long>", [("2", (3, "x"), [1]), ("3", None, None)]),
    ("id string, n struct<a:double>, more array<double>", [("4", (5.0,), [1.5, None])]),
    ("n struct<a:int>, flag boolean, none void", [((7,), True, None)]),
]


def test_streams_equal_their_batch_versions(spark, snaps, small, tmp_path):
    source = str(tmp_path / "landing")
    names = list(report.inputs.sources(spark, small))
    outs = {k: (str(tmp_path / k), str(tmp_path / f"cp_{k}")) for k in ("open", "latest", "counts")}
    for i, keys in enumerate(waves(snaps, 3)):
        land(snaps, source, keys)
        stop = {"files_per_batch": 2, "stop_after_batches": 1} if i == 1 else {"files_per_batch": 50}
        jobs.daily_opening_stream(spark, source, *outs["open"], names, **stop)
        jobs.latest_state_stream(spark, source, *outs["latest"], **stop)
        jobs.batch_counts_stream(spark, source, *outs["counts"], **stop)
        if i == 1:
            jobs.daily_opening_stream(spark, source, *outs["open"], names)
            jobs.latest_state_stream(spark, source, *outs["latest"])
            jobs.batch_counts_stream(spark, source, *outs["counts"])
    opening = jobs.published(spark, outs["open"][0])
    expected = report.daily_opening_counters(spark, small)
    assert Counter(map(_h, opening.select(*expected.columns).collect())) == Counter(map(_h, expected.collect()))
    latest = {r["account_id"]: r["ingested_at"] for r in jobs.published(spark, outs["latest"][0]).collect()}
    assert latest == {r["account_id"]: r["ingested_at"] for r in history.latest_state_per_client(spark, small).collect()}
    counts = {r["landing_key"]: r["records"] for r in jobs.published(spark, outs["counts"][0]).collect()}
    assert counts == {r["landing_key"]: r["records"] for r in timeline.batch_record_counts(spark, small).collect()}


def test_schedule_gaps_in_madrid_days(spark, small):
    from countersnap.plans import timeline

    gaps = timeline.schedule_gaps(spark, small, zone="Europe/Madrid").collect()
    utc = timeline.schedule_gaps(spark, small).collect()
    assert len(gaps) >= len(utc)
    for r in gaps:
        assert r["gap_start"] <= r["date"] and r["gap_days"] >= 1


def test_streamed_openings_keep_no_state(spark, tmp_path):
    # Made-up history: a later snapshot of the day lands first, then an earlier one.
    source, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    for hour, count in ((9, 2), (6, 5)):
        seen = datetime(2024, 1, 1, hour)
        counters = [{"source": "invoicing_inbox_new", "count": count}]
        row = ("p", ("a", "alpha", None, None), "accepted", None, counters, None, seen, "k", seen)
        spark.createDataFrame([row], SNAPSHOT_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        jobs.daily_opening_stream(spark, source, out, checkpoint, ["invoicing_inbox_new"])
    (opening,) = jobs.published(spark, out).collect()
    assert (opening["client"], opening["ingested_at"].hour, opening["invoicing_inbox_new"]) == ("alpha", 6, 5)
    assert not (tmp_path / "checkpoint" / "state").exists()
