"""Findings and derived tables against rows worked out by hand from a small made-up shop."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketlens.operators import derivations, shipping, visits
from basketlens.operators.funnel import conversion_by_channel, funnel_counts
from basketlens.operators.revenue import aov_by_channel, daily_kpis, sales_cube
from basketlens.schemas import CUSTOMERS, FUNNEL_EVENTS, SESSIONS, SHOP_ORDERS
from tests.fixtures import edge_tables

DAY = dt.date


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_derived_tables(spark):
    t = edge_tables(spark)
    bought = derivations.purchasing_sessions(t["sessions"], t["funnel_events"])
    assert sorted(r.session_id for r in bought.collect()) == [10, 11, 13]
    stubs = derivations.orders_from_sessions(t["sessions"], t["funnel_events"])
    assert [r[0] for r in sorted(rows(stubs))] == [1, 2, 3]


def test_match_orders_to_visits(spark):
    at = lambda day, hour=9: dt.datetime(2024, 1, day, hour)
    sessions = spark.createDataFrame([(1, 7, "email", at(1)), (2, 7, "organic", at(3, 23)), (3, 7, None, at(3, 23)), (4, 7, "email", at(5)),
                                      (5, 8, "email", at(9))], SESSIONS)
    order = lambda key, customer, day, session=None: (key, customer, session, day and DAY(2024, 1, day), None, None, None, Decimal(9), "x", None)
    orders = spark.createDataFrame([order(1, 7, 3), order(1, 7, 3), order(2, 7, 4, 99), order(3, 7, 4, 1), order(4, 8, 8), order(5, None, 3),
                                    order(6, 7, None), order(7, 7, 2)], SHOP_ORDERS)
    found = {r.order_id: (r.matched_session_id, r.channel, r.days_between) for r in visits.match_orders_to_visits(orders, sessions).collect()}
    none = (None, None, None)
    assert found == {1: (3, None, 0), 2: (3, None, 1), 4: none, 5: none, 6: none, 7: (1, "email", 1)}


def test_rolling_active_customers(spark):
    at = lambda day: dt.datetime(2024, 1, 1) + dt.timedelta(day)
    sessions = spark.createDataFrame([(i, c, None, at(d)) for i, (c, d) in enumerate(
        [(1, 0), (1, 0), (1, 5), (2, 6), (None, 7), (1, 50)])], SESSIONS)
    found = {(r.activity_day - DAY(2024, 1, 1)).days: tuple(r)[1:] for r in visits.rolling_active_customers(sessions).collect()}
    assert found[0] == (1, 1, 1) and found[5] == (1, 1, 1) and found[6] == (1, 2, 2) and found[11] == (0, 2, 2) and found[12] == (0, 1, 2)
    assert found[32] == (0, 0, 2) and found[33] == (0, 0, 1) and 34 not in found and 49 not in found and found[50] == (1, 1, 1)


def test_rebuilt_visits(spark):
    at = lambda minute: dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minute)
    sessions = spark.createDataFrame([(1, 7, None, at(0)), (2, 7, None, at(0)), (3, visits.GUEST_ACCOUNT, None, at(0))], SESSIONS)
    events = [(1, 1, 0), (2, 2, 29), (2, 2, 29), (3, 1, 59), (4, 3, 0), (5, 3, 10), (6, 4, 5), (7, None, 5)]
    found = visits.rebuilt_visits(spark.createDataFrame([(e, s, "view", at(m)) for e, s, m in events], FUNNEL_EVENTS), sessions)
    assert sorted((r.first_event_id, r.customer_id, r.events, r.stored_sessions, r.split_sessions) for r in found.collect()) == [
        (1, 7, 2, 2, 1), (3, 7, 1, 1, 1), (4, None, 2, 1, 0), (6, None, 1, 1, 0)]


def test_sales_cube(spark):
    sessions = spark.createDataFrame([(1, 1, " Email", dt.datetime(2024, 1, 1)), (2, 1, "email", dt.datetime(2024, 1, 1))], SESSIONS)
    customers = spark.createDataFrame([(1, None, "ca ", None), (2, None, "California", None)], CUSTOMERS)
    order = lambda key, customer, session, amount: (key, customer, session, DAY(2024, 1, key), None, None, None, amount and Decimal(amount), "delivered", None)
    orders = spark.createDataFrame([order(1, 1, 1, 5), order(2, 1, 2, 6), order(3, 2, 1, None), order(4, None, None, 1)], SHOP_ORDERS)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in sales_cube(orders, sessions, customers).collect()}
    month = DAY(2024, 1, 1)
    assert found[None, "all", "all"] == found[month, "all", "all"] == (4, 2, 12.0)
    assert found[month, "email", "CA"] == (2, 1, 11.0) and found[None, "email", "other"] == (1, 1, None)
    assert found[None, "unknown", "unknown"] == (1, 0, 1.0) and len(found) == 2 * (3 + 2 + 3 + 1)


def test_refund_rate_movement_skips_no_month(spark):
    order = lambda key, month, status: (key, 1, 1, DAY(2024, month, 1), None, None, None, None, status, DAY(2024, month, 2))
    orders = spark.createDataFrame([order(1, 1, "refunded"), order(2, 1, "delivered"), order(3, 2, "canceled"), order(4, 4, "x")], SHOP_ORDERS)
    assert sorted(rows(shipping.refund_rate_movement(orders)), key=str) == [
        (DAY(2024, 1, 1), "0-3 days", 2, 0.5, 0.0, None, None), (DAY(2024, 2, 1), "0-3 days", 1, 0.0, 1.0, 0.5, 0.0),
        (DAY(2024, 4, 1), "0-3 days", 1, 0.0, 0.0, None, None)]
