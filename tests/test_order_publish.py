"""Nightly order loads against results worked out by hand. All changes are made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from basketlens.plans import order_publish as publish
from basketlens.schemas import ORDER_CHANGES


def change(key, order, kind, changed, loaded, status, amount=None, day=1):
    at = lambda d, hour=0: dt.datetime(2024, 1, d, hour)
    return (key, order, kind, at(changed), at(loaded, 3), order, 1, day and dt.date(2024, 1, day), amount and Decimal(amount), status, None)


CHANGES = [
    change(1, 10, "insert", 1, 2, "delivered", 10), change(2, 11, "insert", 1, 2, "delivered", 5, day=2),
    change(3, 10, "update", 3, 4, "refunded", 10), change(4, None, "update", 3, 4, "delivered", 99),  # half unusable: held back
    change(5, 11, "DELETE", 4, 5, "delivered", 5, day=2), change(6, 12, "insert", 4, 5, "delivered", None, day=None),
    change(7, 10, "update", 5, 6, "delivered", 12), change(8, 10, "update", 2, 7, "canceled", 10),  # the second is late
    change(7, 10, "update", 5, 6, "delivered", 12)]
LOG = [(2, 2, 0, True, 2, 15.0), (4, 2, 1, False, 2, 15.0), (5, 2, 0, True, 2, 10.0), (6, 1, 0, True, 2, 12.0), (7, 1, 0, True, 2, 12.0)]


@pytest.fixture(scope="module")
def changes(spark):
    return spark.createDataFrame(CHANGES, ORDER_CHANGES).cache()


def check(spark, root):
    log = publish.publish_log(spark, root).orderBy("loaded_at").collect()
    assert [(r.loaded_at.day, *r[1:]) for r in log] == LOG
    assert {(r.order_id, r.change_id) for r in publish.published_orders(spark, root).collect()} == {(10, 7), (12, 6)}
    assert {tuple(r) for r in publish.published_kpis(spark, root).collect()} == {
        (dt.date(2024, 1, 1), 1, 1, 12.0, 12.0), (None, 1, 1, None, None)}
    assert sorted(r.change_id for r in publish.held_back_changes(spark, root).collect()) == [3, 4]
    assert publish.quarantined_changes(spark, root).isEmpty()


@pytest.mark.parametrize("runs", [[7], [2, 4, 5, 6, 7]])
def test_loads_together_or_night_by_night(spark, changes, scratch, monkeypatch, runs):
    monkeypatch.setattr(publish, "MERGE_AFTER", 3)
    for night in runs:  # each run also brings the loads that have run before
        assert publish.publish_loads(spark, changes.where(f"day(loaded_at) <= {night}"), scratch)
    assert not publish.publish_loads(spark, changes, scratch)
    check(spark, scratch)


def test_run_that_stopped_on_the_way(spark, changes, scratch, monkeypatch):
    publish.publish_loads(spark, changes.where("day(loaded_at) < 5"), scratch)
    with monkeypatch.context() as broken, pytest.raises(ZeroDivisionError):
        broken.setattr(publish, "finish_load", lambda *args: 1 / 0)
        publish.publish_loads(spark, changes, scratch)
    assert publish.publish_log(spark, scratch).count() == 2 and publish.published_orders(spark, scratch).count() == 2
    publish.publish_loads(spark, changes, scratch)
    check(spark, scratch)


def test_unusable_changes_of_a_published_load(spark, scratch):
    rows = [change(i, i, "insert", 1, 2, "delivered", 1) for i in range(49)] + [change(50, 1, "refresh", 1, 2, "placed")]
    assert publish.publish_loads(spark, spark.createDataFrame(rows, ORDER_CHANGES), scratch)
    assert [r[1:] for r in publish.publish_log(spark, scratch).collect()] == [(50, 1, True, 49, 49.0)]
    assert [r.change_id for r in publish.quarantined_changes(spark, scratch).collect()] == [50]
    with pytest.raises(ValueError):
        publish.publish_loads(spark, spark.createDataFrame([change(60, 1, "update", 1, 1, "placed")], ORDER_CHANGES), scratch)
