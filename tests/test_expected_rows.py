"""Reports and jobs against rows worked out by hand from small made-up shops."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from basketlens.operators.funnel import funnel_drop_off_by_channel
from basketlens.plans.maintenance import dedup_shop_tables, upsert_orders
from basketlens.schemas import CUSTOMERS, FUNNEL_EVENTS, SESSIONS, SHOP_ORDERS

DAY = dt.date


def _orders(spark, *rows):
    """Orders from (order_id, customer_id, order_date, status)."""
    return spark.createDataFrame([(i, c, None, d, None, None, None, None, s, None) for i, c, d, s in rows], SHOP_ORDERS)


@pytest.fixture(scope="module")
def cohorts(spark):
    customers = spark.createDataFrame([
        (1, DAY(2023, 1, 31), "NY", "email"), (2, DAY(2023, 1, 5), None, None), (3, DAY(2023, 1, 9), "CA", "email"),
        (4, DAY(2023, 2, 1), "CA", "email"), (5, None, "CA", "email")], CUSTOMERS)
    orders = _orders(
        spark, (1, 1, DAY(2023, 2, 1), "delivered"), (2, 1, DAY(2023, 2, 9), "delivered"), (3, 2, DAY(2023, 1, 2), "delivered"),
        (4, 2, DAY(2024, 2, 2), "delivered"), (5, 3, DAY(2022, 12, 31), "delivered"), (6, 3, DAY(2023, 2, 3), "refunded"),
        (7, 4, None, "delivered"), (8, 5, DAY(2023, 3, 3), "delivered"), (9, None, DAY(2023, 3, 3), "delivered"))
    return customers, orders


JANUARY = [(DAY(2023, 1, 1), 0, 3, 1, 1 / 3), (DAY(2023, 1, 1), 1, 3, 1, 1 / 3), (DAY(2023, 1, 1), 13, 3, 1, 1 / 3)]


def test_funnel_drop_off(spark):
    at = dt.datetime(2024, 1, 3, 12)  # a Wednesday
    sessions = spark.createDataFrame([(1, None, "Email\t", at), (1, None, "Email\t", at), (2, None, "email", at),
                                      (3, None, None, at), (4, None, "utm_source=x", at)], SESSIONS)
    steps = {1: ["view", "add_to_cart", "view"], 2: ["view"], 3: ["purchase", "checkout"], 4: ["View"]}
    events = spark.createDataFrame([(i, s, e, at) for s, es in steps.items() for i, e in enumerate(es)], FUNNEL_EVENTS)
    monday = DAY(2024, 1, 1)
    assert {tuple(r) for r in funnel_drop_off_by_channel(sessions, events).collect()} == {
        (monday, "email", "view", "add_to_cart", 2, 1, 0.5, 2), (monday, "email", "add_to_cart", "checkout", 1, 1, 1.0, 1),
        (monday, "unknown", "checkout", "purchase", 1, 0, 0.0, 3)}


def test_upsert_stopped_before_its_last_step(spark, scratch):
    orders = _orders(spark, *[(i, i, DAY(2024, 1, 1), "delivered") for i in range(50)])
    upsert_orders(spark, orders, scratch, buckets=4)
    changed = orders.limit(20).withColumn("status", F.lit("refunded"))
    upsert_orders(spark, changed, scratch)
    shutil.rmtree(f"{scratch}/versions/000000002")  # as if stopped before the list of versions
    from basketlens.plans.maintenance import read_upserted_orders
    assert {r.status for r in read_upserted_orders(spark, scratch).collect()} == {"delivered"}
    assert upsert_orders(spark, changed, scratch).groupBy("status").count().collect() and (
        read_upserted_orders(spark, scratch).count() == 50)
