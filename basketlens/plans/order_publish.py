"""Nightly loads of order changes: checked, published or held back, and logged.

A run takes the loads that it doesn't know yet, one night's or those of years, and writes only the orders
and days that they touch. All tables of a run appear at once: readers never see half a load, and a run that
stopped on the way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.measures import is_delivered
from basketlens.operators.order_feed import is_usable, state_moves
from basketlens.operators.revenue import daily_kpi_rows
from basketlens.plans.load_folders import complete_loads, finish_load, latest_rows, read_loads
from basketlens.plans.maintenance import KPI_SCHEMA
from basketlens.schemas import ORDER_CHANGES
from basketlens.session import stored

#: A load is held back if a greater share of its changes is unusable.
MAX_UNUSABLE = 0.02
#: After so many runs one writes whole tables, and the folders before it are no longer read.
MERGE_AFTER = 30
LOG_SCHEMA = ("loaded_at timestamp, changes bigint, unusable_changes bigint, published boolean, delivered_orders bigint, "
              "amount decimal(38,2)")


def _states(spark: SparkSession, root: str) -> DataFrame:
    """The latest published change of each order; a deleted order keeps its deletion."""
    return latest_rows(read_loads(spark, root, "orders", ORDER_CHANGES), "order_id")


def _not_deleted(states: DataFrame) -> DataFrame:
    return states.where(F.lower("change_type") != "delete")


def published_orders(spark: SparkSession, root: str) -> DataFrame:
    """The published state of all orders that aren't deleted."""
    return _not_deleted(_states(spark, root)).drop("change_type")


def published_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Orders, buyers, revenue and average order value per day of the published delivered orders."""
    return latest_rows(read_loads(spark, root, "daily_kpis", KPI_SCHEMA), "order_date").where("orders > 0")


def held_back_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes of the loads that were held back."""
    return read_loads(spark, root, "held_back", ORDER_CHANGES).drop("load")


def quarantined_changes(spark: SparkSession, root: str) -> DataFrame:
    """The unusable changes of published loads."""
    return read_loads(spark, root, "quarantine", ORDER_CHANGES).drop("load")


def publish_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per load: its changes, whether it was published, and the delivered orders and revenue after it."""
    return read_loads(spark, root, "log", LOG_SCHEMA).drop("load").withColumn("amount", F.col("amount").cast("double")).withColumnRenamed(
        "amount", "revenue")


def publish_loads(spark: SparkSession, changes: DataFrame, root: str) -> bool:
    """Run the loads among the changes that haven't run yet, in order of loaded_at; False if there are none.

    Raises ValueError if one of them is older than a load that has run.
    """
    root = root.rstrip("/")
    done, number = complete_loads(spark, root)
    folder, merge = f"{root}/{number}", len(done) % MERGE_AFTER == MERGE_AFTER - 1
    log = read_loads(spark, root, "log", LOG_SCHEMA).drop("load")
    new = stored(changes.dropDuplicates(["change_id"]).join(log.select("loaded_at"), "loaded_at", "left_anti")
                 .select(*ORDER_CHANGES.names), "new-changes")
    unusable = F.count_if(~is_usable())
    loads = stored(new.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("changes"), unusable.alias("unusable_changes"),
        (unusable <= MAX_UNUSABLE * F.count(F.lit(1))).alias("published")), "new-loads")
    first = loads.agg(F.min(F.unix_micros("loaded_at"))).first()[0]
    if first is None:
        return False
    last = log.agg(F.max(F.unix_micros("loaded_at")).alias("ran"), F.max_by("delivered_orders", "loaded_at").alias("orders"),
                   F.max_by("amount", "loaded_at").alias("amount")).first()
    if last.ran is not None and first < last.ran:
        raise ValueError("a load is older than one that has run")

    checked = new.join(loads.select("loaded_at", "published"), "loaded_at").select(*ORDER_CHANGES.names, "published")
    published = checked.where("published").drop("published")
    held, quarantine = checked.where("NOT published").drop("published"), published.where(~is_usable())
    usable, before = published.where(is_usable()), _states(spark, root)
    touched = before.join(usable.select("order_id").distinct(), "order_id", "left_semi").select(*ORDER_CHANGES.names)
    both = stored(touched.unionByName(usable), "touched-orders")

    state = F.max_by(F.struct(*ORDER_CHANGES.names), F.struct("changed_at", "change_id"))
    known = both.unionByName(before) if merge else both
    known.groupBy("order_id").agg(state.alias("s")).select("s.*").write.parquet(f"{folder}/orders")
    orders = spark.read.schema(ORDER_CHANGES).parquet(f"{folder}/orders")

    # What each load changed in the delivered orders: few sums, whatever the size of the loads.
    moves = stored(state_moves(both, "order_date", "status", "total_amount").where(
        is_delivered() & (F.unix_micros("loaded_at") >= first)).groupBy("loaded_at", "order_date").agg(
        F.sum("sign").alias("orders"), F.sum(F.col("sign") * F.col("total_amount")).cast("decimal(38,2)").alias("amount")), "moves")
    sums = moves.groupBy("loaded_at").agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount"))
    so_far = Window.orderBy("loaded_at")  # one row per load
    total = lambda c, start: (F.lit(start or 0) + F.coalesce(F.sum(c).over(so_far), F.lit(0)))
    entries = loads.join(sums, "loaded_at", "left").select(
        *loads.columns, total("orders", last.orders).cast("bigint").alias("delivered_orders"),
        total("amount", last.amount).cast("decimal(38,2)").alias("amount"))

    if merge:
        kpis = daily_kpi_rows(_not_deleted(orders))
        entries, held = entries.unionByName(log), held.unionByName(held_back_changes(spark, root))
        quarantine = quarantine.unionByName(quarantined_changes(spark, root))
    else:
        earlier = read_loads(spark, root, "orders", ORDER_CHANGES)
        now = latest_rows(earlier.unionByName(orders.withColumn("load", F.lit(number))), "order_id")
        days = moves.select(F.col("order_date").alias("day")).distinct()
        of_day = lambda rows: days["day"].eqNullSafe(rows["order_date"])
        rows = daily_kpi_rows(_not_deleted(now).join(days, of_day(now), "left_semi"))
        # A day without delivered orders left is stored with 0 orders, as a mark that it is gone.
        kpis = days.join(rows, of_day(rows), "left").select(
            F.col("day").alias("order_date"), F.coalesce("orders", F.lit(0)).alias("orders"), "customers", "revenue", "aov")
    for name, table in {"daily_kpis": kpis, "log": entries, "held_back": held, "quarantine": quarantine}.items():
        table.write.parquet(f"{folder}/{name}")
    finish_load(spark, root, number, merge)
    return True
