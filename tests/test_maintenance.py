"""Dedup, quarantine, incremental KPI merge and upsert: results and rerun safety."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlens.operators.revenue import daily_kpis
from basketlens.plans.maintenance import (dedup_shop_tables, merge_daily_kpis, quarantine_orders,
                                          upsert_orders)
from basketlens.sources import read_shop_table, read_shop_tables
from tests.compare import _key, spark_rows


def same(a, b):
    return sorted(spark_rows(a), key=_key) == sorted(spark_rows(b), key=_key)


def test_dedup_one_row_per_key(spark, odd, scratch):
    tables = read_shop_tables(spark, odd)
    out = {r["table_name"]: (r["rows_in"], r["rows_out"])
           for r in dedup_shop_tables(spark, tables, scratch).collect()}
    for name, key in (("sessions", "session_id"), ("funnel_events", "event_id"), ("shop_orders", "order_id")):
        assert out[name] == (tables[name].count(), tables[name].select(key).distinct().count())
        assert same(read_shop_table(spark, scratch, name), tables[name].distinct())


def test_quarantine_split(spark, odd, scratch):
    orders = read_shop_table(spark, odd, "shop_orders")
    sessions = read_shop_table(spark, odd, "sessions")
    result = quarantine_orders(spark, orders, sessions, f"{scratch}/clean", f"{scratch}/held")
    assert result.count() == orders.count()
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.count() == clean.distinct().count()
    assert clean.where("order_date IS NULL OR total_amount IS NULL").count() == 0
    reasons = {r["reason"] for r in result.select("reason").distinct().collect()}
    assert reasons <= {None, "null_order_date", "null_total", "unknown_status", "no_session", "repeated_row"}


def _batches(orders):
    # Arrival batches made up for the test: orders split by day of month.
    return (orders.where(F.dayofmonth("order_date") <= 15),
            orders.where((F.dayofmonth("order_date") > 15) | F.col("order_date").isNull()))


def test_merge_daily_kpis_equals_full_and_is_idempotent(spark, odd, scratch):
    orders = read_shop_table(spark, odd, "shop_orders")
    first, second = _batches(orders)
    merge_daily_kpis(spark, first, "a", scratch)
    once = merge_daily_kpis(spark, second, "b", scratch)
    assert same(once, daily_kpis(orders))
    twice = merge_daily_kpis(spark, second, "b", scratch)
    assert same(twice, daily_kpis(orders))


def test_upsert_replaces_by_key_and_is_idempotent(spark, odd, scratch):
    orders = read_shop_table(spark, odd, "shop_orders")
    first, second = _batches(orders)
    upsert_orders(spark, first, scratch, buckets=8)
    upsert_orders(spark, second, scratch, buckets=8)
    table = upsert_orders(spark, first, scratch, buckets=8)
    assert same(table, orders.distinct())
    # Made-up updates: five stored orders arrive again as refunded.
    changed = first.limit(5).withColumn("status", F.lit("refunded"))
    updated = upsert_orders(spark, changed, scratch, buckets=8)
    ids = [r["order_id"] for r in changed.select("order_id").distinct().collect()]
    assert updated.count() == orders.select("order_id").distinct().count()
    assert {r["status"] for r in updated.where(F.col("order_id").isin(ids)).collect()} == {"refunded"}
