"""Plan shape: pruned scans, pushed filters, map-side top-1, no Python in the hot path."""

from __future__ import annotations

from datetime import date

import pytest

from countersnap.operators.report import daily_report
from countersnap.plans import history, report
from countersnap.schema import REPORTED_SOURCES


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    """Show pushed filters and read schemas in full rather than cut at 100 characters."""
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def physical(df) -> str:
    """The physical plan with its exchanges, as adaptive execution starts from it."""
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_only_three_fields_with_pushed_filters(spark, medium):
    plan = physical(report.daily_report_rows(spark, medium))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert len(scans) == 2
    for scan in scans:
        assert "PushedFilters: [IsNotNull(clientAccount.tradeName), IsNotNull(ingestion_ts)" in scan
        schema = scan.split("ReadSchema: ")[1]
        assert "note" not in schema and "landing_key" not in schema and "status" not in schema
        assert "vatNumber" not in schema
    assert sum("GreaterThanOrEqual(ingestion_ts" in s and "LessThan(ingestion_ts" in s for s in scans) == 1


def test_report_selection_is_reduced_before_the_shuffle(spark, medium):
    plan = physical(report.daily_report_rows(spark, medium))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_has_no_join(spark, medium):
    plan = physical(report.daily_report_rows(spark, medium))
    assert "Join" not in plan


def test_pivot_after_selection_adds_no_exchange(spark, medium):
    snaps = spark.read.parquet(f"{medium}/partner_snapshots.parquet")
    plan = physical(daily_report(snaps, list(REPORTED_SOURCES), date(2024, 3, 10), ordered=False))
    # One exchange per selection (client and day; client over two days), none for the pivots.
    assert plan.count("Exchange hashpartitioning") == 2


def test_account_openings_shuffle_once(spark, medium):
    plan = physical(history.daily_source_totals(spark, medium))
    # The tied-row selection and the pooled pivot share one exchange; the totals add one.
    assert plan.count("Exchange hashpartitioning") == 2
