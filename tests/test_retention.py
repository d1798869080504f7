"""Purging and archiving of snapshot histories, and portfolios, by the laws they keep."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from countersnap.operators import retention as retention_marks
from countersnap.plans import accounts


@pytest.mark.parametrize("accountants", [1, 7, 12, 500])
def test_portfolios_are_even(spark, medium, accountants):
    rows = accounts.balanced_client_portfolios(spark, medium, accountants).collect()
    works, counts = Counter(dict.fromkeys(range(1, accountants + 1), 0)), Counter(r["accountant"] for r in rows)
    for r in rows:
        works[r["accountant"]] += r["work"]
    assert len({r["account_id"] for r in rows}) == len(rows)
    assert max(works.values()) - min(works.values()) <= max(r["work"] for r in rows)
    assert max(counts.values()) - min(counts[k] for k in works) <= 1


def test_dealing_in_turns_over_many_ranges(spark):
    rows = spark.range(10_000).withColumn("n", F.col("id") % 50)
    dealt = accounts.in_turns(rows, [F.col("n").desc(), F.col("id")], 7).orderBy(F.col("n").desc(), "id").collect()
    assert [r["hand"] for r in dealt] == [i % 7 + 1 for i in range(10_000)]


def test_recent_rows_are_spread_when_old_ones_are_looked_up(spark, monkeypatch):
    monkeypatch.setattr(retention_marks, "broadcast_if_small", lambda df: df)
    # Made-up accounts, each seen once on an old and once on a recent day.
    snapshots = spark.range(200).select(
        F.struct((F.col("id") % 100).cast("string").alias("id"), F.lit("alpha").alias("tradeName")).alias("clientAccount"),
        F.when(F.col("id") < 100, F.lit(datetime(2024, 1, 1))).otherwise(F.lit(datetime(2024, 4, 1))).alias("ingestion_ts"),
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        marks = retention_marks.archive_marks(snapshots, date(2024, 4, 8), 30)
        recent = marks.where("ingestion_ts >= '2024-03-10'").select(F.spark_partition_id().alias("task"))
        assert recent.distinct().count() > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
