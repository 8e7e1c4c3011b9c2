"""Invariants that tie the reports to each other, on the odd tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from basketlens.operators import funnel, quality, revenue, shipping
from basketlens.sources import read_shop_tables


@pytest.fixture(scope="module")
def t(spark, odd):
    return read_shop_tables(spark, odd)


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


def test_channel_reports_agree(t):
    o, s = t["shop_orders"], t["sessions"]
    a7, a9 = revenue.aov_by_channel(o, s), revenue.weekly_revenue_by_channel(o, s)
    assert total(a7, "orders") == total(a9, "orders")
    assert math.isclose(total(a7, "revenue"), total(a9, "revenue"), rel_tol=1e-12)


def test_daily_and_monthly_agree(t):
    o = t["shop_orders"]
    assert total(revenue.daily_kpis(o), "orders") == total(revenue.monthly_kpis(o), "orders")
    assert total(revenue.daily_kpis(o), "orders") == o.where("status = 'delivered'").count()


def test_ordered_funnel_never_rises(t):
    counts = [r["sessions"] for r in funnel.ordered_funnel(t["funnel_events"]).collect()]
    assert len(counts) == 4 and counts == sorted(counts, reverse=True)


def test_histogram_covers_every_session(t):
    hist = funnel.session_event_histogram(t["sessions"], t["funnel_events"])
    assert total(hist, "sessions") == t["sessions"].select("session_id").distinct().count()


def test_shares_and_rates_sum_to_one(t):
    mix = funnel.channel_session_mix(t["sessions"]).groupBy("month").agg(F.sum("share").alias("s"))
    assert all(math.isclose(r["s"], 1.0, rel_tol=1e-9) for r in mix.collect())
    rates = shipping.status_rates_by_month(t["shop_orders"]).collect()
    assert all(math.isclose(r["delivered_rate"] + r["refunded_rate"] + r["canceled_rate"] + r["other_rate"],
                            1.0, rel_tol=1e-9) for r in rates)


def test_daily_conversion_sums_to_channel_totals(t):
    s, e = t["sessions"], t["funnel_events"]
    daily = funnel.daily_conversion_by_channel(s, e)
    assert total(daily, "sessions") == total(funnel.conversion_by_channel(s, e), "total_sessions")


def test_orphans_match_integrity_on_unique_sessions(t):
    o, s = t["shop_orders"], t["sessions"].distinct()
    integrity = quality.order_session_integrity(o, s).first()
    assert quality.orphan_orders(o, s).count() == integrity["orders_missing_session"]
