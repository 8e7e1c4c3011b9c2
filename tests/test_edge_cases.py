"""The nine core analyses on the hand-made shop, with rows compared in order."""

from __future__ import annotations

import datetime as dt

import pytest

from basketlens.operators import funnel, quality, revenue, shipping
from tests.fixtures import edge_tables

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx_rows(df):
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()]


def test_daily_kpis(t):
    assert rows(revenue.daily_kpis(t["shop_orders"])) == [
        (D(2024, 1, 7), 2, 1, 30.0, 15.0), (D(2024, 1, 8), 1, 1, 50.0, 50.0),
        (D(2024, 2, 1), 1, 1, 30.0, 30.0), (D(2025, 1, 1), 1, 1, 60.0, 60.0)]


def test_funnel_counts_keeps_repeats_and_unknown_steps(t):
    assert rows(funnel.funnel_counts(t["funnel_events"])) == [
        ("view", 4, 3), ("add_to_cart", 1, 1), ("purchase", 5, 4), ("error", 1, 1)]


def test_conversion_by_channel(t):
    assert approx_rows(funnel.conversion_by_channel(t["sessions"], t["funnel_events"])) == [
        ("email", 2, 2, 1.0), ("organic", 3, 1, round(1 / 3, 9)), ("referral", 1, 0, 0.0)]


def test_shipping_speed_impact_buckets(t):
    assert rows(shipping.shipping_speed_impact(t["shop_orders"])) == [
        ("0-3 days", 2, 0.0, 0.5), ("4-6 days", 2, 0.0, 0.0),
        ("7-10 days", 2, 0.5, 0.0), ("11+ days", 1, 0.0, 0.0)]


def test_aov_by_channel_drops_orphan_orders(t):
    assert rows(revenue.aov_by_channel(t["shop_orders"], t["sessions"])) == [
        ("email", 2, 2, 40.0, 80.0, D(2024, 1, 8), D(2024, 2, 1)),
        ("organic", 2, 1, 15.0, 30.0, D(2024, 1, 7), D(2024, 1, 7))]


def test_order_session_integrity(t):
    assert rows(quality.order_session_integrity(t["shop_orders"], t["sessions"])) == [(8, 2, 0.25)]


def test_order_session_integrity_empty(t):
    assert rows(quality.order_session_integrity(t["shop_orders"].where("false"), t["sessions"])) == [
        (0, None, None)]


def test_order_session_integrity_counts_repeated_sessions_twice(t):
    doubled = t["sessions"].unionByName(t["sessions"].where("session_id = 10"))
    assert rows(quality.order_session_integrity(t["shop_orders"], doubled)) == [(10, 2, 0.2)]


def test_weekly_revenue_by_channel_monday_weeks(t):
    assert rows(revenue.weekly_revenue_by_channel(t["shop_orders"], t["sessions"])) == [
        (D(2024, 1, 1), "organic", 2, 30.0, 15.0), (D(2024, 1, 8), "email", 1, 50.0, 50.0),
        (D(2024, 1, 29), "email", 1, 30.0, 30.0)]


def test_orphan_orders_reasons(t):
    got = sorted(rows(quality.orphan_orders(t["shop_orders"], t["sessions"]).select("order_id", "reason")))
    assert got == [(6, "unknown_session"), (7, "no_session_key")]


def test_results_do_not_depend_on_partitioning(t):
    orders = t["shop_orders"]
    base = rows(revenue.daily_kpis(orders))
    assert rows(revenue.daily_kpis(orders.repartition(7, "order_id"))) == base
    assert rows(revenue.daily_kpis(orders.coalesce(1))) == base
