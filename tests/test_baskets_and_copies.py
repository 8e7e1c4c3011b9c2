"""Products bought together and the public copy against results worked out by hand. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from basketlens.operators import baskets
from basketlens.plans.public_copy import public_safe_copy
from basketlens.schemas import CUSTOMERS, FUNNEL_EVENTS, SESSIONS, SHOP_ORDERS
from basketlens.sources.shop_tables import table_path


@pytest.mark.parametrize("large", [1, 3, 500])  # orders of more products are looked up instead of paired
def test_products_bought_together(spark, monkeypatch, large):
    monkeypatch.setattr(baskets, "LARGE_ORDER", large)
    orders = {1: [1, 2, 3, 4, 4], 2: [1, 2, 3, 5], 3: [1, 2], 4: [3, 6, None], 5: [7], 6: [None]}
    lines = spark.createDataFrame([(o, p) for o, ps in orders.items() for p in ps], "l_orderkey bigint, l_partkey bigint")
    found = {tuple(r) for r in baskets.products_bought_together(lines).collect()}
    assert found == {(1, 2, 3, 3, 3, 5 / 3), (1, 3, 2, 3, 3, 10 / 9), (2, 3, 2, 3, 3, 10 / 9)}


def test_public_copy(spark, scratch):
    day, now = dt.date(2024, 1, 5), dt.datetime(2024, 1, 5, 12)
    customers = [(i, day, "ca ", "Email") for i in range(10)] + [(i, day, "NY", "email") for i in range(10, 19)] + [
        (19, day, "TX", "email"), (20, None, "somewhere far", "referral")]  # nobody shares anything with the last
    tables = {
        "customers": spark.createDataFrame(customers, CUSTOMERS),
        "sessions": spark.createDataFrame([(100, 0, "utm_source=x", now), (101, 20, "email", now), (102, None, None, now)], SESSIONS),
        "funnel_events": spark.createDataFrame([(1, 100, "view", now), (2, 101, "view", now), (3, 102, "View it", now), (4, None, None, now)],
                                               FUNNEL_EVENTS),
        "shop_orders": spark.createDataFrame([(i, c, s, day, None, None, None, None, status, None) for i, c, s, status in [
            (1, 0, 100, "delivered"), (2, 20, None, "delivered"), (3, None, 101, "delivered"), (4, None, None, "left at the door")]], SHOP_ORDERS)}
    copy = public_safe_copy(spark, tables, scratch, "a secret").collect()
    month = dt.date(2024, 1, 1)
    assert sorted(tuple(r[1:]) for r in copy if r.state) == [(month, "CA", "email")] * 10
    assert [tuple(r[1:]) for r in copy if not r.state] == [(month, None, "email")] * 10
    assert len({r.public_id for r in copy}) == 20 and {len(r.public_id) for r in copy} == {22}

    sessions, events, orders = (spark.read.parquet(table_path(scratch, t)) for t in ("sessions", "funnel_events", "shop_orders"))
    assert {(r.channel, r.customer_id is None) for r in sessions.collect()} == {("other", False), ("unknown", True)}
    assert {r.customer_id for r in sessions.collect()} <= {r.public_id for r in copy} | {None}
    assert sorted(map(str, (r.event_type for r in events.collect()))) == ["None", "other", "view"]
    assert events.join(sessions, "session_id").count() == 2
    assert {r.status for r in orders.collect()} == {"delivered", "other"} and orders.join(sessions, "session_id").count() == 1
    again = public_safe_copy(spark, tables, scratch, "another secret").collect()
    assert not {r.public_id for r in copy} & {r.public_id for r in again}
