"""Jobs that write: each takes a Spark session and the folder holding the shop tables,
writes into a fresh folder under the session's shared checkpoint root, and returns
its report read back from what it wrote.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.plans import maintenance, order_publish, order_store, public_copy, report
from basketlens.schemas import FUNNEL_EVENTS, ORDER_CHANGES, SHOP_ORDERS
from basketlens.session import work_folder
from basketlens.sources import saved_queries, storage
from basketlens.sources.shop_tables import read_shop_table, read_shop_tables
from basketlens.streaming import carts
from basketlens.streaming import jobs as stream


def load_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    return storage.load_shop_tables(spark, root, work_folder(spark, "tables"))


def register_tables(spark: SparkSession, root: str) -> DataFrame:
    return storage.register_tables(spark, read_shop_tables(spark, root))


def run_saved_queries(spark: SparkSession, root: str) -> DataFrame:
    storage.register_tables(spark, read_shop_tables(spark, root))
    return saved_queries.run_saved_queries(spark, saved_queries.packaged_sql_dir(),
                                           work_folder(spark, "saved-results"))


def export_kpi_results(spark: SparkSession, root: str) -> DataFrame:
    return report.export_kpi_results(spark, read_shop_tables(spark, root), work_folder(spark, "results"))


def shop_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return report.shop_kpi_report(spark, root, work_folder(spark, "report"))


def dedup_shop_tables(spark: SparkSession, root: str) -> DataFrame:
    return maintenance.dedup_shop_tables(spark, read_shop_tables(spark, root), work_folder(spark, "dedup"))


def quarantine_orders(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "quarantine")
    return maintenance.quarantine_orders(spark, read_shop_table(spark, root, "shop_orders"),
                                         read_shop_table(spark, root, "sessions"),
                                         f"{out}/clean_orders", f"{out}/quarantined_orders")


def _events_stream(spark: SparkSession, root: str):
    return stream.read_stream(spark, root, FUNNEL_EVENTS, "funnel_events.parquet")


def _orders_stream(spark: SparkSession, root: str):
    return stream.read_stream(spark, root, SHOP_ORDERS, "shop_orders.parquet")


def streaming_funnel_counts(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-funnel")
    stream.start_funnel_counts(_events_stream(spark, root), out).wait()
    return stream.funnel_counts_result(spark, out)


def streaming_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-daily")
    stream.start_daily_kpis(_orders_stream(spark, root), out).wait()
    return stream.daily_kpis_result(spark, out)


def streaming_conversion_by_channel(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-conversion")
    sessions = read_shop_table(spark, root, "sessions")
    stream.start_conversion_by_channel(_events_stream(spark, root), sessions, out).wait()
    return stream.conversion_by_channel_result(spark, sessions, out)


def streaming_hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-hourly")
    stream.start_hourly_event_counts(_events_stream(spark, root), out).wait()
    return stream.hourly_event_counts_result(spark, out)


def streaming_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-dedup")
    stream.start_event_dedup(_events_stream(spark, root), out).wait()
    return stream.event_dedup_result(spark, out)


def streaming_orphan_events(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-orphans")
    sessions = read_shop_table(spark, root, "sessions")
    stream.start_orphan_events(_events_stream(spark, root), sessions, out).wait()
    return stream.orphan_events_result(spark, out)


def streaming_windowed_funnel_watermark(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-windows")
    stream.start_windowed_funnel(_events_stream(spark, root), out).wait()
    return stream.windowed_funnel_result(spark, out)


def _nightly(changes: DataFrame, nights: int) -> Iterator[DataFrame]:
    """All loads but the last nights at once, then each night's load."""
    last = [r.loaded_at for r in changes.select("loaded_at").distinct().orderBy(F.desc("loaded_at")).limit(nights).collect()]
    yield changes.where(~F.col("loaded_at").isin(last)) if last else changes
    for night in reversed(last):
        yield changes.where(F.col("loaded_at") == night)


def order_history(spark: SparkSession, root: str, nights: int = 3) -> DataFrame:
    """Store the order history: first all loads but the last nights at once, then each night's load."""
    out = work_folder(spark, "order-history")
    for load in _nightly(read_shop_table(spark, root, "order_changes"), nights):
        order_store.apply_changes(spark, load, out)
    return order_store.order_history(spark, out)


def nightly_order_publish(spark: SparkSession, root: str, nights: int = 2) -> DataFrame:
    """Publish the order loads, catching up on all but the last nights at once, and return the log."""
    out = work_folder(spark, "published-orders")
    for load in _nightly(read_shop_table(spark, root, "order_changes"), nights):
        order_publish.publish_loads(spark, load, out)
    return order_publish.publish_log(spark, out)


def streaming_order_status(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-status")
    stream.start_order_status(stream.read_stream(spark, root, ORDER_CHANGES, "order_changes.parquet"), out).wait()
    return stream.order_status_result(spark, out)


def streaming_abandoned_carts(spark: SparkSession, root: str) -> DataFrame:
    out = work_folder(spark, "stream-carts")
    carts.start_abandoned_carts(_events_stream(spark, root), out).wait()
    return carts.abandoned_carts_result(spark, read_shop_table(spark, root, "sessions"), out)


def public_safe_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the shop tables for the public with a new secret, which is then forgotten."""
    return public_copy.public_safe_copy(spark, read_shop_tables(spark, root), work_folder(spark, "public-copy"), secrets.token_hex(32))
