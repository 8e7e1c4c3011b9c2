"""Reports over the order change feed: version history, restated revenue, and what differs from the orders.

The feed brings each order as it stood after a change. Changes may come late, repeatedly and in any
order, so an order's state is always its latest change by changed_at, then change_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.measures import is_delivered
from basketlens.session import stored

CHANGE_TYPES = ("insert", "update", "delete")
ORDER_COLUMNS = ("customer_id", "session_id", "order_date", "total_amount", "status", "delivered_date")
LOST = ("refunded", "canceled")
HISTORY_COLUMNS = ("change_id", "order_id", "version", "valid_from", "valid_to", "is_deleted", "is_current", *ORDER_COLUMNS)


def is_usable() -> Column:
    """Whether a change names an order, a time and a known change type, in any case of letters."""
    known = F.lower("change_type").isin(*CHANGE_TYPES)
    return F.coalesce(known, F.lit(False)) & F.col("order_id").isNotNull() & F.col("changed_at").isNotNull()


def usable_changes(changes: DataFrame) -> DataFrame:
    """Each usable change once, with ``is_deleted`` instead of its type."""
    return (changes.where(is_usable()).dropDuplicates(["change_id"])
            .withColumn("is_deleted", F.lower("change_type") == "delete").drop("change_type"))


def number_versions(changes: DataFrame) -> DataFrame:
    """The version history of usable changes: numbered per order, each valid until the next.

    An order has a handful of changes, so its window is small whatever the size of the feed.
    """
    order = Window.partitionBy("order_id").orderBy("changed_at", "change_id")
    until = F.lead("changed_at").over(order)
    last = F.lead("change_id").over(order).isNull()
    return changes.select(
        "change_id", "order_id", F.row_number().over(order).cast("bigint").alias("version"),
        F.col("changed_at").alias("valid_from"), until.alias("valid_to"), "is_deleted",
        (last & ~F.col("is_deleted")).alias("is_current"), *ORDER_COLUMNS)


def latest_changes(changes: DataFrame) -> DataFrame:
    """The last usable change of each order."""
    state = F.struct("changed_at", "change_id", "is_deleted", *ORDER_COLUMNS)
    return (usable_changes(changes).groupBy("order_id").agg(F.max_by(state, F.struct("changed_at", "change_id")).alias("last"))
            .select("order_id", "last.*"))


def state_moves(changes: DataFrame, *columns: str) -> DataFrame:
    """(order_id, loaded_at, sign, *columns): what each load changes in the states of the orders.

    If a load brings a newer change of an order, a row with sign -1 takes back the order's former state
    and one with sign 1 adds the new one. Deleted states have no row.
    """
    key = F.struct("changed_at", "change_id", "is_deleted", *columns)
    brought = usable_changes(changes).groupBy("order_id", "loaded_at").agg(
        F.max_by(key, F.struct("changed_at", "change_id")).alias("state"))
    loads = Window.partitionBy("order_id").orderBy("loaded_at")
    latest = lambda frame: F.max_by("state", F.struct("state.changed_at", "state.change_id")).over(frame)
    states = brought.select(
        "order_id", "loaded_at", latest(loads.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        latest(loads.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    moves = states.where(~F.col("now.change_id").eqNullSafe(F.col("before.change_id"))).select(
        "order_id", "loaded_at", F.explode(F.array(F.struct(F.lit(1).alias("sign"), F.col("now").alias("s")),
                                                   F.struct(F.lit(-1).alias("sign"), F.col("before").alias("s")))).alias("move"))
    return moves.where(~F.col("move.s.is_deleted")).select("order_id", "loaded_at", "move.sign", *[f"move.s.{c}" for c in columns])


def revenue_restatements(changes: DataFrame) -> DataFrame:
    """(order_date, loaded_at, orders, revenue, previous_orders, previous_revenue): each load after
    which a day's delivered orders or revenue differ from those before.

    Each order's state after a load is turned into amounts that take back its former state and add
    the new one. Their sums per day and load are as few as the calendar allows, and running totals
    are taken over those.
    """
    moves = state_moves(changes, "order_date", "status", "total_amount").where(is_delivered() & F.col("order_date").isNotNull())
    sums = moves.groupBy("order_date", "loaded_at").agg(
        F.sum("sign").alias("orders"),
        F.coalesce(F.sum(F.col("sign") * F.col("total_amount")), F.lit(0)).cast("decimal(38,2)").alias("amount"))
    days = Window.partitionBy("order_date").orderBy("loaded_at")
    total = lambda c: F.sum(c).over(days)
    return sums.where("orders != 0 OR amount != 0").select(
        "order_date", "loaded_at", total("orders").alias("orders"), total("amount").cast("double").alias("revenue"),
        (total("orders") - F.col("orders")).alias("previous_orders"),
        (total("amount") - F.col("amount")).cast("double").alias("previous_revenue"))


def order_feed_reconciliation(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """(order_id, difference): each order that the orders table and the feed don't agree on, and where.

    ``difference`` is not_in_feed, not_in_orders, deleted_in_feed, or the name of a column whose
    values differ. NULL equals NULL only.
    """
    left = orders.dropDuplicates(["order_id"]).select("order_id", F.struct(*ORDER_COLUMNS).alias("stored"))
    right = latest_changes(changes).select("order_id", "is_deleted", F.struct(*ORDER_COLUMNS).alias("fed"))
    columns = F.array_compact(F.array(*[
        F.when(~F.col(f"stored.{c}").eqNullSafe(F.col(f"fed.{c}")), F.lit(c)) for c in ORDER_COLUMNS]))
    found = (F.when(F.col("fed").isNull(), F.array(F.lit("not_in_feed")))
             .when(F.col("stored").isNull(), F.when(~F.col("is_deleted"), F.array(F.lit("not_in_orders"))))
             .when(F.col("is_deleted"), F.array(F.lit("deleted_in_feed"))).otherwise(columns))
    return left.join(right, "order_id", "full").select("order_id", F.explode(found).alias("difference"))


def refund_training_table(changes: DataFrame) -> DataFrame:
    """One row per order that isn't deleted: what the shop knew about its customer when it was placed,
    and whether the order was lost (refunded or canceled) in the end.

    known_orders, known_lost and known_amount cover the customer's other orders as loaded by then, so
    nothing that became known later leaks into the features. What each load changed is summed per
    customer and load first. A customer thus has at most one entry per load, however many orders.
    """
    change = F.struct("changed_at", "change_id")
    placed = stored(usable_changes(changes).groupBy("order_id").agg(
        F.min_by(F.struct("customer_id", "changed_at"), change).alias("first"),
        F.max_by(F.struct("is_deleted", "status"), change).alias("last"))
        .where(~F.col("last.is_deleted")).select(
            "order_id", "first.customer_id", F.col("first.changed_at").alias("placed_at"),
            F.coalesce(F.col("last.status").isin(*LOST), F.lit(False)).alias("lost")), "placed-orders")
    moves = stored(state_moves(changes, "customer_id", "status", "total_amount").where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", "loaded_at", F.col("sign").cast("bigint").alias("orders"),
        F.when(F.col("status").isin(*LOST), F.col("sign")).otherwise(0).cast("bigint").alias("lost_orders"),
        F.coalesce(F.col("sign") * F.col("total_amount"), F.lit(0)).cast("decimal(38,2)").alias("amount")), "order-moves")
    measures = {"orders": "bigint", "lost_orders": "bigint", "amount": "decimal(38,2)"}
    sums = [F.sum(m).cast(kind).alias(m) for m, kind in measures.items()]
    known = stored(moves.groupBy("customer_id", "loaded_at").agg(*sums).groupBy("customer_id").agg(
        F.collect_list(F.struct("loaded_at", *measures)).alias("loads")), "known-by-load")
    # An order may be loaded before the time that it states; it still isn't one of the others.
    own = moves.join(placed, ["order_id", "customer_id"]).where("loaded_at <= placed_at").groupBy("order_id").agg(
        F.struct(*sums).alias("own"))
    past = F.filter("loads", lambda load: load["loaded_at"] <= F.col("placed_at"))

    def others(measure: str):
        kind = measures[measure]
        total = F.aggregate(past, F.lit(0).cast(kind), lambda t, load: (t + load[measure]).cast(kind))
        return F.coalesce(total, F.lit(0).cast(kind)) - F.coalesce(f"own.{measure}", F.lit(0).cast(kind))

    return placed.join(known, "customer_id", "left").join(own, "order_id", "left").select(
        "order_id", "customer_id", "placed_at", others("orders").alias("known_orders"),
        others("lost_orders").alias("known_lost"), others("amount").cast("double").alias("known_amount"), "lost")


# DuckDB SQL stating the expected results (the tables as views under their names).
_USABLE_SQL = """u AS (SELECT DISTINCT * FROM order_changes WHERE order_id IS NOT NULL AND changed_at IS NOT NULL
           AND lower(change_type) IN ('insert', 'update', 'delete'))"""
_LAST_SQL = f"""{_USABLE_SQL},
l AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

ORDER_HISTORY_SQL = f"""
WITH {_USABLE_SQL}
SELECT change_id, order_id, row_number() OVER w AS version, changed_at AS valid_from, lead(changed_at) OVER w AS valid_to,
       lower(change_type) = 'delete' AS is_deleted,
       lead(change_id) OVER w IS NULL AND lower(change_type) <> 'delete' AS is_current,
       customer_id, session_id, order_date, total_amount, status, delivered_date
FROM u WINDOW w AS (PARTITION BY order_id ORDER BY changed_at, change_id)
"""

ORDER_STATUS_SQL = f"""
WITH {_LAST_SQL}
SELECT status, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS amount
FROM l WHERE lower(change_type) <> 'delete' GROUP BY status
"""

REVENUE_RESTATEMENTS_SQL = f"""
WITH {_USABLE_SQL},
loads AS (SELECT DISTINCT loaded_at AS load FROM u),
states AS (SELECT load, u.* FROM loads JOIN u ON loaded_at <= load
           QUALIFY row_number() OVER (PARTITION BY load, order_id ORDER BY changed_at DESC, change_id DESC) = 1),
days AS (SELECT DISTINCT order_date FROM u WHERE order_date IS NOT NULL),
sums AS (SELECT order_date, load, count(*) AS n, coalesce(sum(total_amount), 0) AS amount FROM states
         WHERE status = 'delivered' AND lower(change_type) <> 'delete' AND order_date IS NOT NULL GROUP BY ALL),
filled AS (SELECT order_date, load, coalesce(n, 0) AS n, coalesce(amount, 0) AS amount
           FROM days CROSS JOIN loads LEFT JOIN sums USING (order_date, load)),
moved AS (SELECT *, lag(n, 1, 0) OVER w AS n0, lag(amount, 1, 0) OVER w AS amount0 FROM filled
          WINDOW w AS (PARTITION BY order_date ORDER BY load))
SELECT order_date, load AS loaded_at, n AS orders, CAST(amount AS DOUBLE) AS revenue, n0 AS previous_orders,
       CAST(amount0 AS DOUBLE) AS previous_revenue
FROM moved WHERE n <> n0 OR amount <> amount0
"""

ORDER_FEED_RECONCILIATION_SQL = f"""
WITH {_LAST_SQL},
o AS (SELECT DISTINCT * FROM shop_orders),
b AS (SELECT o.order_id AS oid, l.order_id AS lid, lower(l.change_type) = 'delete' AS gone, o.*, l.*
      FROM o FULL JOIN l ON o.order_id = l.order_id)
SELECT oid AS order_id, 'not_in_feed' AS difference FROM b WHERE lid IS NULL
UNION ALL SELECT lid, 'not_in_orders' FROM b WHERE oid IS NULL AND NOT gone
UNION ALL SELECT oid, 'deleted_in_feed' FROM b WHERE oid IS NOT NULL AND gone
""" + "".join(f"""UNION ALL SELECT o.order_id, '{c}' FROM o JOIN l USING (order_id)
WHERE lower(change_type) <> 'delete' AND o.{c} IS DISTINCT FROM l.{c}
""" for c in ORDER_COLUMNS)

REFUND_TRAINING_TABLE_SQL = f"""
WITH {_LAST_SQL},
f AS (SELECT order_id, customer_id, changed_at AS placed_at FROM u
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at, change_id) = 1),
pairs AS (SELECT DISTINCT f.order_id, f.customer_id, placed_at, u.order_id AS other
          FROM f JOIN u ON u.customer_id = f.customer_id AND u.order_id <> f.order_id),
known AS (SELECT p.order_id, p.customer_id AS buyer, u.* EXCLUDE order_id FROM pairs p JOIN u ON u.order_id = other AND loaded_at <= placed_at
          QUALIFY row_number() OVER (PARTITION BY p.order_id, other ORDER BY changed_at DESC, change_id DESC) = 1),
sums AS (SELECT order_id, count(*) AS n, count(*) FILTER (WHERE status IN ('refunded', 'canceled')) AS lost, sum(total_amount) AS amount
         FROM known WHERE customer_id = buyer AND lower(change_type) <> 'delete' GROUP BY order_id)
SELECT f.order_id, f.customer_id, placed_at, coalesce(n, 0) AS known_orders, coalesce(sums.lost, 0) AS known_lost,
       CAST(coalesce(amount, 0) AS DOUBLE) AS known_amount, coalesce(l.status IN ('refunded', 'canceled'), false) AS lost
FROM f JOIN l USING (order_id) LEFT JOIN sums USING (order_id) WHERE lower(l.change_type) <> 'delete'
"""

NIGHTLY_PUBLISH_SQL = """
WITH u AS (SELECT *, order_id IS NOT NULL AND changed_at IS NOT NULL
                  AND coalesce(lower(change_type) IN ('insert', 'update', 'delete'), false) AS usable
           FROM (SELECT DISTINCT * FROM order_changes)),
l AS (SELECT loaded_at, count(*) AS changes, count(*) FILTER (NOT usable) AS unusable_changes,
             count(*) FILTER (NOT usable) <= 0.02 * count(*) AS published FROM u GROUP BY loaded_at),
s AS (SELECT l.loaded_at AS night, max({'a': changed_at, 'b': change_id, 'kind': lower(change_type), 'status': status, 'paid': total_amount}) AS last
      FROM l JOIN (u JOIN l p USING (loaded_at)) c ON c.loaded_at <= l.loaded_at
      WHERE c.published AND usable GROUP BY l.loaded_at, order_id),
d AS (SELECT night, count(*) AS n, sum(last.paid) AS paid FROM s WHERE last.kind <> 'delete' AND last.status = 'delivered' GROUP BY night)
SELECT l.*, coalesce(n, 0) AS delivered_orders, CAST(coalesce(paid, 0) AS DOUBLE) AS revenue FROM l LEFT JOIN d ON night = loaded_at
"""
