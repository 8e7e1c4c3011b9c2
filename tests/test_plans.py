"""Physical plans: no Python evaluation, no cartesian product, filters and columns pushed to the scan."""

from __future__ import annotations

import pytest

from basketlens.operators.sequence import scan_within_groups
from basketlens.plans import folder_jobs as jobs

CORE = ["daily_kpis", "funnel_counts", "conversion_by_channel", "cohort_retention",
        "shipping_speed_impact", "repeat_purchase_rate", "aov_by_channel", "order_session_integrity",
        "weekly_revenue_by_channel", "funnel_by_channel", "ordered_funnel", "referential_integrity_report",
        "customer_activity_summary", "revenue_by_state", "first_touch_channel_revenue"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CORE)
def test_no_python_or_cartesian(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_daily_kpis_pushes_filter_and_prunes_columns(spark, sf001):
    plan = plan_text(jobs.daily_kpis(spark, sf001))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,delivered)]" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "subtotal" not in scan and "delivered_date" not in scan


def test_events_of_a_session_are_not_joined_for_the_ordered_funnel(spark, sf001):
    assert "Join" not in plan_text(jobs.ordered_funnel(spark, sf001))


def test_rebuilt_visits_move_events_once(spark, sf001):
    plan = plan_text(jobs.rebuilt_visits(spark, sf001))
    assert "ExistingRDD" not in plan and plan.count("Exchange") <= 5


@pytest.mark.parametrize("name", ["conversion_by_channel", "session_event_histogram", "referential_integrity_report", "orphan_orders"])
def test_sessions_are_dealt_to_a_fixed_number_of_tasks(spark, sf001, name):
    assert "REPARTITION_BY_NUM" in plan_text(getattr(jobs, name)(spark, sf001))


def test_scanned_rows_are_joined_in_a_fixed_number_of_tasks(spark):
    rows = spark.createDataFrame([(None, 1), (1, 2), (1, 3)], "g int, v int")
    plan = plan_text(scan_within_groups(rows, ["g"], ["v"], ["place"]))
    assert plan.count("REPARTITION_BY_NUM") == 3 and "coalesce(g" not in plan


def test_columns_are_profiled_one_by_one(spark, sf001):
    assert "Generate" not in plan_text(jobs.profile_shop_tables(spark, sf001))
