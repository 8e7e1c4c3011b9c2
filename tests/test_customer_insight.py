"""Second orders, households, refund features, conversion changes, profiles and carts against rows worked out by hand.

All customers, sessions and orders are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from basketlens.operators.funnel import conversion_change_breakdown
from basketlens.operators.order_feed import refund_training_table
from basketlens.operators.profile import profile_table
from basketlens.operators.visits import GUEST_ACCOUNT
from basketlens.schemas import FUNNEL_EVENTS, ORDER_CHANGES, SESSIONS, SHOP_ORDERS

UTC = dt.timezone.utc


def at(day, hour=0, month=1):
    return dt.datetime(2024, month, day, hour, tzinfo=UTC)


def orders(spark, *rows):
    """Orders from (customer_id, session_id, order_date, status)."""
    return spark.createDataFrame([(i, c, s, d, None, None, None, None, status, None)
                                  for i, (c, s, d, status) in enumerate(rows)], SHOP_ORDERS)


def test_refund_training_table(spark):
    def change(key, order, customer, changed, loaded, status, amount, kind="update"):
        return key, order, kind, at(changed), at(loaded, 3), customer, None, None, amount and Decimal(amount), status, None

    changes = spark.createDataFrame([
        change(1, 100, 1, 1, 2, "placed", 10), change(2, 100, 1, 4, 5, "refunded", 10),
        change(3, 101, 1, 2, 3, "delivered", 5), change(4, 102, 1, 3, 4, "placed", None),
        change(5, 103, 1, 6, 7, "placed", 1), change(6, 103, 1, 8, 9, "canceled", 1),
        change(7, 104, 2, 6, 7, "placed", 1), change(8, 105, None, 6, 7, "placed", 1),
        change(9, 101, 2, 7, 8, "delivered", 5),  # the order passes to customer 2
        change(10, 102, 1, 9, 10, "placed", None, "delete"), change(11, 106, 2, 12, 12, "delivered", 3),
        change(12, 107, 1, 12, 11, "placed", 8)], ORDER_CHANGES)  # loaded before the time that it states
    found = {r.order_id: (r.customer_id, r.placed_at.day, r.known_orders, r.known_lost, r.known_amount, r.lost)
             for r in refund_training_table(changes.unionByName(changes)).collect()}
    assert found == {
        100: (1, 1, 0, 0, 0.0, True), 101: (1, 2, 0, 0, 0.0, False), 103: (1, 6, 3, 1, 15.0, True), 104: (2, 6, 0, 0, 0.0, False),
        105: (None, 6, 0, 0, 0.0, False), 106: (2, 12, 2, 0, 6.0, False), 107: (1, 12, 2, 2, 11.0, False)}


def test_conversion_change_breakdown(spark):
    visits = [("email", 1, 0)] * 2 + [("email", 1, 1)] * 2 + [("organic", 1, 0)] * 4 + [
        (" Email", 2, 1), ("email", 2, 0), (None, 2, 1), (None, 2, 1), ("email", 4, 1)]
    sessions = spark.createDataFrame([(i, None, c, at(5, month=m)) for i, (c, m, _) in enumerate(visits)], SESSIONS)
    events = spark.createDataFrame([(i, i, "purchase", None) for i, (_, _, bought) in enumerate(visits) if bought], FUNNEL_EVENTS)
    rows = {r.channel: tuple(r)[2:] for r in conversion_change_breakdown(sessions.unionByName(sessions), events).collect()}
    # February converts 3 of 4 after 2 of 8, so the halfway rate is 1/2. March and April have no month before or of their own.
    assert rows == {"email": (0.5, 0.5, 0.5, 0.5, 0.0, 0.0), "organic": (0.5, 0.0, 0.0, None, 0.0, 0.25),
                    "unknown": (0.0, 0.5, None, 1.0, 0.0, 0.25)}


def test_profile(spark):
    rows = [(1, 2, "b", at(2)), (1, 2, "B", at(1, 8) + dt.timedelta(microseconds=5)), (2, None, "", at(2)), (3, 10, None, at(2))]
    found = {tuple(r)[1:] for r in profile_table(spark.createDataFrame(rows, SESSIONS), SESSIONS, "sessions").collect()}
    assert found == {
        ("session_id", 4, 0, 3, 2, "1", "3"), ("customer_id", 4, 1, 2, 2, "2", "10"), ("channel", 4, 1, 3, 1, "", "b"),
        ("started_at", 4, 0, 2, 3, "2024-01-01 08:00:00.000005", "2024-01-02 00:00:00.000000")}


CART_EVENTS = [  # in three arrivals; each carries repeats of the one before
    [(1, 1, "add_to_cart", at(1)), (2, 2, "add_to_cart", at(1)), (3, 3, "add_to_cart", at(1)), (4, 4, "add_to_cart", at(1)), (5, None, "view", at(30))],
    [(6, 9, "view", at(2)), (7, 5, "add_to_cart", at(2)), (8, 6, "purchase", at(1, 5)), (9, 6, "add_to_cart", at(1, 6)), (10, 7, "Add_to_cart", at(1))],
    [(11, 2, "purchase", at(2)), (12, 3, "add_to_cart", at(1, 9)), (13, 4, "purchase", at(2, 1)), (14, 9, "view", at(2, 7)), (15, 8, "view", None)]]
