"""Delivery-speed and order-status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import month_start
from basketlens.functions.categories import (DELIVERY_BOUNDS, DELIVERY_LABELS, delivery_bucket,
                                             delivery_bucket_rank)
from basketlens.functions.measures import ratio
from basketlens.operators.common import delivered_orders


def shipping_speed_impact(orders: DataFrame, bounds: tuple[int, ...] = DELIVERY_BOUNDS,
                          labels: tuple[str, ...] = DELIVERY_LABELS) -> DataFrame:
    """Refund and cancel rate of orders of any status per delivery-time bucket.

    Only orders with a delivery date count. A negative duration falls in the
    first bucket and a missing order date in the last.
    """
    days = F.datediff("delivered_date", "order_date")
    bucketed = (orders.where(F.col("delivered_date").isNotNull())
                .select(delivery_bucket(days, bounds, labels).alias("delivery_bucket"), "status"))
    n = F.count(F.lit(1))
    return (bucketed.groupBy("delivery_bucket").agg(
        n.alias("orders"),
        ratio(F.count_if(F.col("status") == "refunded"), n).alias("refund_rate"),
        ratio(F.count_if(F.col("status") == "canceled"), n).alias("cancel_rate"))
        .orderBy(delivery_bucket_rank("delivery_bucket", labels)))


SHIPPING_SPEED_IMPACT_SQL = """
WITH b AS (
  SELECT CASE WHEN delivered_date - order_date <= 3 THEN '0-3 days'
              WHEN delivered_date - order_date <= 6 THEN '4-6 days'
              WHEN delivered_date - order_date <= 10 THEN '7-10 days'
              ELSE '11+ days' END AS delivery_bucket, status
  FROM shop_orders WHERE delivered_date IS NOT NULL)
SELECT delivery_bucket, count(*) AS orders,
       count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate,
       count(*) FILTER (WHERE status = 'canceled') / count(*) AS cancel_rate
FROM b GROUP BY 1
ORDER BY CASE delivery_bucket WHEN '0-3 days' THEN 1 WHEN '4-6 days' THEN 2
                              WHEN '7-10 days' THEN 3 ELSE 4 END
"""


def delivery_time_by_month(orders: DataFrame, slow_days: int = 11) -> DataFrame:
    """Average, least and greatest delivery days of delivered orders per order month,
    with the share taking ``slow_days`` or more."""
    dated = (delivered_orders(orders)
             .where(F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull())
             .select(month_start("order_date").alias("month"),
                     F.datediff("delivered_date", "order_date").alias("_days")))
    n = F.count(F.lit(1))
    return (dated.groupBy("month").agg(
        n.alias("orders"), F.avg("_days").alias("avg_days"),
        F.min("_days").alias("min_days"), F.max("_days").alias("max_days"),
        ratio(F.count_if(F.col("_days") >= slow_days), n).alias("slow_share"))
        .orderBy("month"))


DELIVERY_TIME_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       avg(delivered_date - order_date) AS avg_days,
       CAST(min(delivered_date - order_date) AS INTEGER) AS min_days,
       CAST(max(delivered_date - order_date) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE delivered_date - order_date >= 11) / count(*) AS slow_share
FROM shop_orders
WHERE status = 'delivered' AND order_date IS NOT NULL AND delivered_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""


def status_rates_by_month(orders: DataFrame) -> DataFrame:
    """Share of orders delivered, refunded, canceled or anything else per order month."""
    dated = orders.where(F.col("order_date").isNotNull()).select(
        month_start("order_date").alias("month"), "status")
    n = F.count(F.lit(1))
    known = ("delivered", "refunded", "canceled")
    rates = [ratio(F.count_if(F.col("status") == s), n).alias(f"{s}_rate") for s in known]
    other = F.count_if(~F.coalesce(F.col("status").isin(*known), F.lit(False)))
    return (dated.groupBy("month").agg(n.alias("orders"), *rates,
                                       ratio(other, n).alias("other_rate"))
            .orderBy("month"))


STATUS_RATES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       count(*) FILTER (WHERE status = 'delivered') / count(*) AS delivered_rate,
       count(*) FILTER (WHERE status = 'refunded') / count(*) AS refunded_rate,
       count(*) FILTER (WHERE status = 'canceled') / count(*) AS canceled_rate,
       count(*) FILTER (WHERE status IS NULL OR status NOT IN ('delivered', 'refunded', 'canceled'))
         / count(*) AS other_rate
FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def refund_rate_movement(orders: DataFrame) -> DataFrame:
    """Refund and cancel rates per order month and delivery bucket, with those of the calendar month before.

    The former rates are NULL where the bucket had no orders in that month, also if it had some earlier.
    """
    dated = orders.dropDuplicates(["order_id"]).where(F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull())
    n = F.count(F.lit(1))
    rates = dated.groupBy(month_start("order_date").alias("month"),
                          delivery_bucket(F.datediff("delivered_date", "order_date")).alias("delivery_bucket")).agg(
        n.alias("orders"), ratio(F.count_if(F.col("status") == "refunded"), n).alias("refund_rate"),
        ratio(F.count_if(F.col("status") == "canceled"), n).alias("cancel_rate"))
    months = Window.partitionBy("delivery_bucket").orderBy("month")  # one row per month
    follows = F.add_months(F.lag("month").over(months), 1) == F.col("month")
    return rates.select("*", *[F.when(follows, F.lag(c).over(months)).alias(f"previous_{c}") for c in ("refund_rate", "cancel_rate")])


REFUND_RATE_MOVEMENT_SQL = """
WITH b AS (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, status,
         CASE WHEN delivered_date - order_date <= 3 THEN '0-3 days' WHEN delivered_date - order_date <= 6 THEN '4-6 days'
              WHEN delivered_date - order_date <= 10 THEN '7-10 days' ELSE '11+ days' END AS delivery_bucket
  FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_date IS NOT NULL AND delivered_date IS NOT NULL),
r AS (SELECT month, delivery_bucket, count(*) AS orders, count(*) FILTER (WHERE status = 'refunded') / count(*) AS refund_rate,
             count(*) FILTER (WHERE status = 'canceled') / count(*) AS cancel_rate FROM b GROUP BY ALL)
SELECT r.*, p.refund_rate AS previous_refund_rate, p.cancel_rate AS previous_cancel_rate
FROM r LEFT JOIN r p ON p.delivery_bucket = r.delivery_bucket AND p.month = r.month - INTERVAL 1 MONTH
"""
