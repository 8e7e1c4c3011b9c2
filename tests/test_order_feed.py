"""The order change feed against rows worked out by hand. All changes are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketlens.operators.order_feed import order_feed_reconciliation, revenue_restatements
from basketlens.plans import order_store
from basketlens.schemas import ORDER_CHANGES, SHOP_ORDERS

DAY = dt.date(2024, 1, 1)


def at(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


def change(key, order, kind, changed, loaded, status, amount=None, day=DAY):
    return key, order, kind, changed and at(changed), at(loaded, 3), 1, 1, day, amount and Decimal(amount), status, None


CHANGES = [
    change(1, 10, "insert", 1, 2, "placed", 10), change(2, 10, "UPDATE", 3, 4, "delivered", 10),
    change(3, 10, "update", 2, 5, "delivered", 99),  # late: between the two before
    change(4, 11, "update", 2, 3, "delivered", 7), change(5, 11, "update", 4, 5, "refunded", 7),
    change(6, 12, "insert", 1, 2, "delivered", 5), change(7, 12, "delete", 2, 3, "delivered", 5),
    change(8, 13, "insert", 1, 2, None), change(2, 10, "UPDATE", 3, 4, "delivered", 10),
    change(20, None, "insert", 1, 2, "placed"), change(21, 10, "refresh", 1, 2, "placed"), change(22, 10, "insert", None, 2, "placed")]
HISTORY = {  # change: (order, version, valid from and until which day, deleted, current)
    1: (10, 1, 1, 2, False, False), 3: (10, 2, 2, 3, False, False), 2: (10, 3, 3, None, False, True), 4: (11, 1, 2, 4, False, False),
    5: (11, 2, 4, None, False, True), 6: (12, 1, 1, 2, False, False), 7: (12, 2, 2, None, True, False), 8: (13, 1, 1, None, False, True)}


@pytest.fixture(scope="module")
def changes(spark):
    return spark.createDataFrame(CHANGES, ORDER_CHANGES).cache()


def history(spark, root):
    return {r.change_id: (r.order_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_deleted, r.is_current)
            for r in order_store.order_history(spark, root).collect()}


@pytest.mark.parametrize("nights", [(2, 3, 4, 5), (5, 4, 3, 2), (4, 2, 4, 5, 3, 2)])
def test_loads_in_any_order(spark, changes, scratch, monkeypatch, nights):
    monkeypatch.setattr(order_store, "MERGE_AFTER", 3)
    new = [order_store.apply_changes(spark, changes.where(f"day(loaded_at) = {night}"), scratch) for night in nights]
    assert new == [night not in nights[:i] for i, night in enumerate(nights)]
    assert history(spark, scratch) == HISTORY
    assert {r.order_id: r.status for r in order_store.current_orders(spark, scratch).collect()} == {10: "delivered", 11: "refunded", 13: None}
    assert sorted(r.change_id for r in order_store.quarantined_changes(spark, scratch).collect()) == [20, 21, 22]


def test_load_that_stopped_on_the_way(spark, changes, scratch, monkeypatch):
    order_store.apply_changes(spark, changes.where("day(loaded_at) < 5"), scratch)
    before, write = history(spark, scratch), order_store.number_versions
    monkeypatch.setattr(order_store, "number_versions", lambda rows: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        order_store.apply_changes(spark, changes, scratch)
    assert history(spark, scratch) == before
    monkeypatch.setattr(order_store, "number_versions", write)
    assert order_store.apply_changes(spark, changes, scratch) and history(spark, scratch) == HISTORY


def test_revenue_restatements(changes):
    found = sorted((r.loaded_at.day, r.orders, r.revenue, r.previous_orders, r.previous_revenue)
                   for r in revenue_restatements(changes).collect())
    # Order 12 counts after load 2 and is deleted by load 3, which brings order 11.
    assert found == [(2, 1, 5.0, 0, 0.0), (3, 1, 7.0, 1, 5.0), (4, 2, 17.0, 1, 7.0), (5, 1, 10.0, 2, 17.0)]


def test_reconciliation(spark, changes):
    order = lambda key, status, amount: (key, 1, 1, DAY, None, None, None, amount and Decimal(amount), status, None)
    orders = spark.createDataFrame([order(10, "delivered", 10), order(10, "delivered", 10), order(11, "delivered", None),
                                    order(12, "delivered", 5), order(14, "placed", 1)], SHOP_ORDERS)
    assert {tuple(r) for r in order_feed_reconciliation(orders, changes).collect()} == {
        (11, "status"), (11, "total_amount"), (12, "deleted_in_feed"), (13, "not_in_orders"), (14, "not_in_feed")}
