"""Jobs over the whole history read and move no more of it than they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from countersnap.operators.history import gap_filled, gap_filled_by_zone
from countersnap.schema import SNAPSHOT_SCHEMA


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_days_of_all_zones_are_moved_together(spark):
    # Made-up snapshots around midnight, with gaps, ties on the instant and rows that no report shows.
    hours = [0, 1, 22, 23, 23, 24, 47, 71, 95, 96, 200, None]
    rows = [
        (f"p{h}{n}", (f"a{n}", n, None, "ES"), "ok", None, [("x", i), ("y", None), ("x", k)], None, h, "k", 0)
        for n in ("A", "B", "", None) for i, h in enumerate(hours) for k in (1, 7) if n != "B" or i % 3
    ]
    plain = "id string, clientAccount struct<id:string,tradeName:string,vatNumber:string,countryCode:string>, status string, " \
        "createdAt long, counters array<struct<source:string,count:long>>, note string, ingestion_ts long, landing_key string, landed_at long"
    made = spark.createDataFrame(rows, plain)
    made = made.withColumns({c: F.timestamp_seconds(F.col(c) * 3600 + 1_711_756_800) for c in ("ingestion_ts", "landed_at")})
    made = made.select(*SNAPSHOT_SCHEMA.names)
    zones = ["UTC", "Europe/Madrid", "Pacific/Apia"]
    together = gap_filled_by_zone(made, ["x", "y"], zones)
    assert plan_of(together).count("Exchange") == 1
    for zone in zones:
        alone = gap_filled(made, ["x", "y"], zone)
        same = together.where(F.col("zone") == zone).select(*alone.columns)
        assert sorted(same.collect()) == sorted(alone.collect()) and alone.where("carried").count() > 3
