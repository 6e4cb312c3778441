"""Physical plans: filters reach the scan, columns are pruned, no cartesian products, top-k stays partial."""

from __future__ import annotations

import pytest

from tidewater.plans import dashboards, joins, reports, timeseries, usage


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str, table: str) -> list[str]:
    return [ln for ln in plan.splitlines() if "FileScan" in ln and f"{table}.parquet" in ln]


def test_flagship_reads_only_the_columns_it_needs(spark, sf001):
    plan = _plan(reports.star_revenue_quarter(spark, sf001))
    scans = _scan_lines(plan, "order_lines")
    assert scans, plan
    read_schema = scans[0].split("ReadSchema:")[1]
    for dropped in ("customer_email", "source_file", "line_no", "store_id"):
        assert dropped not in read_schema


def test_audit_window_filter_reaches_the_scan_before_dedup(spark, sf001):
    plan = _plan(usage.most_viewed_dashboards(spark, sf001))
    scan = _scan_lines(plan, "audit_log")[0]
    assert "event_date" in scan.split("PushedFilters")[1].split("]")[0]
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("fn", [joins.region_category_grid, joins.category_join_fanout, dashboards.rows_for_viewer,
                                dashboards.dashboard_snapshot_by_audience, reports.estimated_profit_by_department,
                                timeseries.spike_days])
def test_no_cartesian_products(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_small_dimensions_are_broadcast(spark, sf001):
    plan = _plan(reports.monthly_trend(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
