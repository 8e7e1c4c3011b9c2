"""A stored version history of orders, kept current load by load.

Each load writes only the orders that it changes, as a numbered folder beside the earlier ones. For
every order the last folder that has it holds all its versions, so a late change is put between stored
versions, and loads may come in any order or twice. A folder counts once its last part is written: a
load that stopped on the way has no effect and can be applied again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators.order_feed import is_usable, number_versions, usable_changes
from basketlens.plans.load_folders import complete_loads, finish_load, latest_rows, read_loads
from basketlens.schemas import ORDER_CHANGES

#: After so many folders a load writes all orders, and the folders before it are no longer read.
MERGE_AFTER = 30
HISTORY_SCHEMA = ("change_id bigint, order_id bigint, version bigint, valid_from timestamp, valid_to timestamp, is_deleted boolean, "
                  "is_current boolean, customer_id bigint, session_id bigint, order_date date, total_amount decimal(18,2), "
                  "status string, delivered_date date")


def order_history(spark: SparkSession, root: str) -> DataFrame:
    """All versions of all orders, with the time from which and until which each was valid."""
    return latest_rows(read_loads(spark, root, "history", HISTORY_SCHEMA), "order_id")


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """The orders as they stand, without deleted ones."""
    return latest_rows(read_loads(spark, root, "current", HISTORY_SCHEMA), "order_id").where("is_current")


def quarantined_changes(spark: SparkSession, root: str) -> DataFrame:
    """Changes without an order, a time or a known type, as they came."""
    return read_loads(spark, root, "quarantine", ORDER_CHANGES).drop("load")


def apply_changes(spark: SparkSession, changes: DataFrame, root: str) -> bool:
    """Add a load of order changes to the store; False if it brings nothing new."""
    root = root.rstrip("/")
    done, number = complete_loads(spark, root)
    history = order_history(spark, root)
    new = usable_changes(changes).drop("loaded_at").join(history.select("change_id"), "change_id", "left_anti")
    unusable = changes.where(~is_usable()).dropDuplicates(["change_id"]).join(
        quarantined_changes(spark, root).select("change_id"), "change_id", "left_anti")
    unusable.write.parquet(f"{root}/{number}/quarantine")
    new.write.parquet(f"{root}/{number}/new")  # read back below, so that the feed is read once
    new = spark.read.schema(new.schema).parquet(f"{root}/{number}/new")
    if new.isEmpty() and spark.read.schema(ORDER_CHANGES).parquet(f"{root}/{number}/quarantine").isEmpty():
        return False
    merge = len(done) % MERGE_AFTER == MERGE_AFTER - 1
    known = history if merge else history.join(new.select("order_id").distinct(), "order_id", "left_semi")
    versions = number_versions(known.withColumnRenamed("valid_from", "changed_at").select(*new.columns).unionByName(new))
    versions.write.parquet(f"{root}/{number}/history")
    written = spark.read.schema(HISTORY_SCHEMA).parquet(f"{root}/{number}/history")
    # A deleted order keeps its last version here, as a mark that it is gone.
    written.where("valid_to IS NULL").write.parquet(f"{root}/{number}/current")
    if merge:
        earlier = quarantined_changes(spark, root)
        earlier.write.mode("append").parquet(f"{root}/{number}/quarantine")
    finish_load(spark, root, number, merge)
    return True
