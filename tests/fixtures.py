"""A small hand-made shop: a few customers, sessions, events and orders with edge cases.

All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from basketlens.schemas import CUSTOMERS, FUNNEL_EVENTS, SESSIONS, SHOP_ORDERS

D = dt.date
UTC = dt.timezone.utc


def ts(day: str, hour: int = 12, minute: int = 0) -> dt.datetime:
    y, m, d = (int(x) for x in day.split("-"))
    return dt.datetime(y, m, d, hour, minute, tzinfo=UTC)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def edge_tables(spark) -> dict:
    customers = [
        (1, D(2024, 1, 31), "CA", "organic"),
        (2, D(2024, 1, 15), "NY", "email"),
        (3, D(2024, 2, 10), "ca ", None),
        (4, D(2024, 1, 2), None, "Paid_Search"),
    ]
    sessions = [
        (10, 1, "organic", ts("2024-01-07", 9)),
        (11, 1, "email", ts("2024-02-01", 10)),
        (12, 2, "organic", ts("2024-01-08", 11)),
        (13, 3, "email", ts("2024-01-08", 23, 30)),
        (14, None, "referral", ts("2024-01-09", 0, 15)),
        (15, 4, "organic", ts("2024-01-10", 8)),
    ]
    events = [
        (1, 10, "view", ts("2024-01-07", 9, 1)),
        (2, 10, "view", ts("2024-01-07", 9, 2)),
        (3, 10, "add_to_cart", ts("2024-01-07", 9, 5)),
        (4, 10, "purchase", ts("2024-01-07", 9, 9)),
        (5, 10, "purchase", ts("2024-01-07", 9, 20)),
        (6, 11, "purchase", ts("2024-02-01", 10, 3)),
        (7, 12, "view", ts("2024-01-08", 11, 1)),
        (8, 13, "view", ts("2024-01-08", 23, 31)),
        (9, 13, "purchase", ts("2024-01-08", 23, 50)),
        (10, 14, "error", ts("2024-01-09", 0, 16)),
        (11, 99, "purchase", ts("2024-01-09", 1)),
    ]
    o = [
        (1, 1, 10, D(2024, 1, 7), 10.00, "delivered", D(2024, 1, 10)),
        (2, 1, 10, D(2024, 1, 7), 20.00, "delivered", D(2024, 1, 11)),
        (3, 1, 11, D(2024, 2, 1), 30.00, "delivered", D(2024, 2, 7)),
        (4, 2, 12, D(2024, 1, 8), 40.00, "refunded", D(2024, 1, 15)),
        (5, 3, 13, D(2024, 1, 8), 50.00, "delivered", D(2024, 1, 18)),
        (6, 2, 99, D(2025, 1, 1), 60.00, "delivered", D(2025, 1, 12)),
        (7, 2, None, D(2024, 3, 1), 70.00, "canceled", D(2024, 2, 29)),
        (8, 3, 13, D(2024, 3, 5), 80.00, "canceled", None),
    ]
    orders = [(oid, cid, sid, od, money(t), money(0), money(0), money(t), st, dd)
              for oid, cid, sid, od, t, st, dd in o]
    return {
        "customers": spark.createDataFrame(customers, CUSTOMERS),
        "sessions": spark.createDataFrame(sessions, SESSIONS),
        "funnel_events": spark.createDataFrame(events, FUNNEL_EVENTS),
        "shop_orders": spark.createDataFrame(orders, SHOP_ORDERS),
    }
