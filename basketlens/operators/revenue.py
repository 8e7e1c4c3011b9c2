"""Revenue reports: daily, weekly and monthly KPIs, channel attribution and buyer splits.

Every report counts only orders whose status is exactly 'delivered'. Revenue is
the exact decimal sum of total_amount turned into a double at the end, and the
average order value divides it by the number of non-NULL amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.categories import clean_state, trimmed_channel
from basketlens.functions.calendar import month_start, week_start
from basketlens.functions.measures import aov, exact_money_sum, money_sum, ratio
from basketlens.operators.common import delivered_orders


def _order_kpis(delivered: DataFrame, *keys) -> DataFrame:
    return delivered.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        money_sum().alias("revenue"),
        aov().alias("aov"))


def daily_kpi_rows(orders: DataFrame) -> DataFrame:
    """daily_kpis without the final sort, for writing or further aggregation."""
    return _order_kpis(delivered_orders(orders), "order_date")


def daily_kpis(orders: DataFrame) -> DataFrame:
    """Delivered orders, distinct buyers, revenue and AOV per order day, by day."""
    return daily_kpi_rows(orders).orderBy(F.asc_nulls_last("order_date"))


DAILY_KPIS_SQL = """
SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(total_amount), 0) AS aov
FROM shop_orders WHERE status = 'delivered'
GROUP BY order_date ORDER BY order_date NULLS LAST
"""


def monthly_kpis(orders: DataFrame) -> DataFrame:
    """daily_kpis grouped by calendar month instead of day."""
    delivered = delivered_orders(orders).withColumn("month", month_start("order_date"))
    return _order_kpis(delivered, "month").orderBy(F.asc_nulls_last("month"))


MONTHLY_KPIS_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       CAST(sum(total_amount) AS DOUBLE) / NULLIF(count(total_amount), 0) AS aov
FROM shop_orders WHERE status = 'delivered'
GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def delivered_with_channel(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Delivered orders paired with every session row of the same session_id.

    Orders without a matching session drop out; a repeated session row pairs
    twice. The customer stays the order's own.
    """
    return (delivered_orders(orders)
            .select("session_id", "customer_id", "order_date", "total_amount")
            .join(sessions.select("session_id", "channel"), "session_id"))


def aov_by_channel(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Delivered orders, buyers, AOV, revenue and date span per session channel."""
    return (delivered_with_channel(orders, sessions).groupBy("channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        aov().alias("aov"),
        money_sum().alias("revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
        .orderBy(F.desc_nulls_last("aov"), F.asc_nulls_last("channel")))


AOV_BY_CHANNEL_SQL = """
SELECT s.channel, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       CAST(sum(o.total_amount) AS DOUBLE) / NULLIF(count(o.total_amount), 0) AS aov,
       CAST(sum(o.total_amount) AS DOUBLE) AS revenue,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shop_orders o JOIN sessions s ON o.session_id = s.session_id
WHERE o.status = 'delivered'
GROUP BY s.channel ORDER BY aov DESC NULLS LAST, s.channel NULLS LAST
"""


def weekly_revenue_by_channel(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Delivered orders, revenue and AOV per Monday-start week and session channel."""
    paired = delivered_with_channel(orders, sessions).withColumn(
        "week_start", week_start("order_date"))
    return (paired.groupBy("week_start", "channel")
            .agg(F.count(F.lit(1)).alias("orders"), money_sum().alias("revenue"),
                 aov().alias("aov"))
            .orderBy(F.asc_nulls_last("week_start"), F.asc_nulls_last("channel")))


WEEKLY_REVENUE_BY_CHANNEL_SQL = """
SELECT CAST(date_trunc('week', o.order_date) AS DATE) AS week_start, s.channel,
       count(*) AS orders, CAST(sum(o.total_amount) AS DOUBLE) AS revenue,
       CAST(sum(o.total_amount) AS DOUBLE) / NULLIF(count(o.total_amount), 0) AS aov
FROM shop_orders o JOIN sessions s ON o.session_id = s.session_id
WHERE o.status = 'delivered'
GROUP BY 1, 2 ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""


def cumulative_daily_revenue(orders: DataFrame) -> DataFrame:
    """Delivered revenue per day with its exact running total.

    The running sum runs over the per-day aggregate, one row per calendar day,
    so its single ordered partition stays as small as the date span.
    """
    daily = (delivered_orders(orders).where(F.col("order_date").isNotNull())
             .groupBy("order_date")
             .agg(F.coalesce(exact_money_sum(), F.lit(0).cast("decimal(28,2)")).alias("_rev")))
    running = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.select("order_date", F.col("_rev").cast("double").alias("revenue"),
                         F.sum("_rev").over(running).cast("double").alias("cumulative_revenue"))
            .orderBy("order_date"))


CUMULATIVE_DAILY_REVENUE_SQL = """
WITH d AS (
  SELECT order_date, coalesce(sum(total_amount), 0) AS rev
  FROM shop_orders WHERE status = 'delivered' AND order_date IS NOT NULL GROUP BY 1)
SELECT order_date, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (ORDER BY order_date) AS DOUBLE) AS cumulative_revenue
FROM d ORDER BY order_date
"""


def weekly_revenue_change_by_channel(weekly: DataFrame) -> DataFrame:
    """Week-over-week revenue change per channel from weekly_revenue_by_channel rows.

    The previous value is the same channel's row exactly seven days earlier; a
    missing week gives NULL rather than the last week that had sales.
    """
    cur = weekly.where(F.col("week_start").isNotNull()).select("week_start", "channel", "revenue")
    prev = cur.select(F.date_add("week_start", 7).alias("_next_week"),
                      F.col("channel").alias("_prev_channel"),
                      F.col("revenue").alias("prev_revenue"))
    joined = cur.join(prev, (cur["week_start"] == prev["_next_week"])
                      & cur["channel"].eqNullSafe(prev["_prev_channel"]), "left")
    change = F.col("revenue") - F.col("prev_revenue")
    return (joined.select("week_start", "channel", "revenue", "prev_revenue",
                          change.alias("change"),
                          F.try_divide(change, F.col("prev_revenue")).alias("change_rate"))
            .orderBy(F.asc_nulls_last("channel"), "week_start"))


WEEKLY_REVENUE_CHANGE_BY_CHANNEL_SQL = """
WITH w AS (
  SELECT CAST(date_trunc('week', o.order_date) AS DATE) AS week_start, s.channel,
         CAST(sum(o.total_amount) AS DOUBLE) AS revenue
  FROM shop_orders o JOIN sessions s ON o.session_id = s.session_id
  WHERE o.status = 'delivered' AND o.order_date IS NOT NULL
  GROUP BY 1, 2)
SELECT c.week_start, c.channel, c.revenue, p.revenue AS prev_revenue,
       c.revenue - p.revenue AS change,
       CASE WHEN p.revenue = 0 THEN NULL ELSE (c.revenue - p.revenue) / p.revenue END AS change_rate
FROM w c LEFT JOIN w p
  ON p.week_start + INTERVAL 7 DAY = c.week_start AND p.channel IS NOT DISTINCT FROM c.channel
"""


def _buyer_days(orders: DataFrame) -> DataFrame:
    """Delivered orders with a customer and a date, pre-aggregated per customer and day.

    A customer who buys on every day of the span still has only as many rows as
    there are days, which keeps heavy accounts from skewing later joins.
    """
    return (delivered_orders(orders)
            .where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id", "order_date")
            .agg(F.count(F.lit(1)).alias("_orders"), exact_money_sum().alias("_rev")))


def new_vs_returning_daily(orders: DataFrame) -> DataFrame:
    """Delivered orders and revenue per day, split into first-time and returning buyers."""
    days = _buyer_days(orders)
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("_first_day"))
    typed = days.join(first, "customer_id").withColumn(
        "buyer_type", F.when(F.col("order_date") == F.col("_first_day"), F.lit("new"))
        .otherwise(F.lit("returning")))
    return (typed.groupBy("order_date", "buyer_type").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("_rev").cast("double").alias("revenue"))
        .orderBy("order_date", "buyer_type"))


NEW_VS_RETURNING_DAILY_SQL = """
WITH d AS (
  SELECT * FROM shop_orders
  WHERE status = 'delivered' AND customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(order_date) AS first_day FROM d GROUP BY 1)
SELECT d.order_date, CASE WHEN d.order_date = f.first_day THEN 'new' ELSE 'returning' END AS buyer_type,
       count(*) AS orders, count(DISTINCT d.customer_id) AS customers,
       CAST(sum(d.total_amount) AS DOUBLE) AS revenue
FROM d JOIN f USING (customer_id) GROUP BY 1, 2 ORDER BY 1, 2
"""


def revenue_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, buyers and revenue per customer state as stored.

    Orders are first reduced to one row per customer, so the lookup join sees
    each customer once however many orders the account holds.
    """
    per_customer = (delivered_orders(orders).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("_orders"), exact_money_sum().alias("_rev")))
    with_state = per_customer.join(customers.select("customer_id", "state"), "customer_id", "left")
    return (with_state.groupBy("state").agg(
        F.sum("_orders").cast("bigint").alias("orders"),
        F.count("customer_id").alias("customers"),
        F.sum("_rev").cast("double").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("state")))


REVENUE_BY_STATE_SQL = """
SELECT c.state, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       CAST(sum(o.total_amount) AS DOUBLE) AS revenue
FROM shop_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.status = 'delivered'
GROUP BY 1
"""


def first_touch_channel_revenue(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Delivered revenue credited to the channel of each customer's first session.

    The first session is found with a min over (started_at, session_id), an
    aggregation that combines map-side instead of ordering each customer's visits.
    """
    first = (sessions.where(F.col("customer_id").isNotNull())
             .groupBy("customer_id")
             .agg(F.min(F.struct("started_at", "session_id", "channel")).alias("_first"))
             .select("customer_id", F.col("_first.channel").alias("first_channel")))
    bought = (delivered_orders(orders).where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_orders"), exact_money_sum().alias("_rev")))
    return (bought.join(first, "customer_id").groupBy("first_channel").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_orders").cast("bigint").alias("orders"),
        F.sum("_rev").cast("double").alias("revenue"))
        .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("first_channel")))


FIRST_TOUCH_CHANNEL_REVENUE_SQL = """
WITH f AS (
  SELECT customer_id, arg_min_null(channel, (started_at, session_id)) AS first_channel
  FROM sessions WHERE customer_id IS NOT NULL GROUP BY 1)
SELECT f.first_channel, count(DISTINCT o.customer_id) AS customers, count(*) AS orders,
       CAST(sum(o.total_amount) AS DOUBLE) AS revenue
FROM shop_orders o JOIN f USING (customer_id)
WHERE o.status = 'delivered'
GROUP BY 1
"""


def refund_rates_by_channel(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Refund and cancel rates of orders of any status per session channel."""
    paired = orders.select("session_id", "status").join(
        sessions.select("session_id", "channel"), "session_id")
    n = F.count(F.lit(1))
    return (paired.groupBy("channel").agg(
        n.alias("orders"),
        ratio(F.count_if(F.col("status") == "refunded"), n).alias("refund_rate"),
        ratio(F.count_if(F.col("status") == "canceled"), n).alias("cancel_rate"))
        .orderBy(F.desc("orders"), F.asc_nulls_last("channel")))


REFUND_RATES_BY_CHANNEL_SQL = """
SELECT s.channel, count(*) AS orders,
       count(*) FILTER (WHERE o.status = 'refunded') / count(*) AS refund_rate,
       count(*) FILTER (WHERE o.status = 'canceled') / count(*) AS cancel_rate
FROM shop_orders o JOIN sessions s ON o.session_id = s.session_id
GROUP BY 1
"""


def order_value_histogram(orders: DataFrame, width: int = 10) -> DataFrame:
    """Delivered orders and revenue per total_amount band of the given width.

    band_start is the lower bound (inclusive) of the band, floor(total / width) x width;
    orders without an amount form the NULL band.
    """
    band = (F.floor(F.col("total_amount") / F.lit(width)) * F.lit(width)).cast("bigint")
    return (delivered_orders(orders).groupBy(band.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("orders"), money_sum().alias("revenue"))
            .orderBy(F.asc_nulls_last("band_start")))


ORDER_VALUE_HISTOGRAM_SQL = """
SELECT CAST(floor(total_amount / 10) * 10 AS BIGINT) AS band_start, count(*) AS orders,
       CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM shop_orders WHERE status = 'delivered' GROUP BY 1 ORDER BY 1 NULLS LAST
"""


def sales_cube(orders: DataFrame, sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, buyers and revenue per month, channel and state, with all subtotals.

    A totalled month is NULL, a totalled channel or state 'all'. Orders are first added up per customer,
    and only those sums are copied for the subtotals, each of which counts its customers anew.
    """
    sold = (delivered_orders(orders.dropDuplicates(["order_id"])).where(F.col("order_date").isNotNull())
            .groupBy("session_id", "customer_id", month_start("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), exact_money_sum().alias("amount")))
    visits = sessions.dropDuplicates(["session_id"]).select("session_id", trimmed_channel().alias("channel"))
    homes = customers.select("customer_id", clean_state().alias("state"))
    unknown = lambda c: F.coalesce(c, F.lit("unknown")).alias(c)
    cells = (sold.join(visits, "session_id", "left").join(homes, "customer_id", "left")
             .groupBy("month", unknown("channel"), unknown("state"), "customer_id")
             .agg(F.sum("orders").alias("orders"), F.sum("amount").alias("amount")))
    total = lambda c: F.when(F.grouping(c) == 1, "all").otherwise(F.col(c)).alias(f"_{c}")
    return cells.cube("month", "channel", "state").agg(
        total("channel"), total("state"), F.sum("orders").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("amount").cast("double").alias("revenue")).where("orders IS NOT NULL").select(
        "month", F.col("_channel").alias("channel"), F.col("_state").alias("state"), "orders", "customers", "revenue")


SALES_CUBE_SQL = r"""
WITH s AS (SELECT DISTINCT session_id, regexp_replace(lower(channel), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c, channel FROM sessions),
k AS (SELECT customer_id, state, regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t FROM customers),
o AS (SELECT date_trunc('month', order_date)::DATE AS m, o.customer_id, total_amount,
        CASE WHEN s.channel IS NULL THEN 'unknown'
             WHEN c IN ('organic', 'paid_search', 'paid_social', 'referral', 'email') THEN c ELSE 'other' END AS ch,
        CASE WHEN k.state IS NULL THEN 'unknown' WHEN regexp_full_match(t, '[A-Za-z]{2}') THEN upper(t) ELSE 'other' END AS st
      FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN s USING (session_id) LEFT JOIN k ON k.customer_id = o.customer_id
      WHERE status = 'delivered' AND order_date IS NOT NULL)
SELECT m AS month, CASE WHEN grouping(ch) = 1 THEN 'all' ELSE ch END AS channel, CASE WHEN grouping(st) = 1 THEN 'all' ELSE st END AS state,
       count(*) AS orders, count(DISTINCT customer_id) AS customers, CAST(sum(total_amount) AS DOUBLE) AS revenue
FROM o GROUP BY CUBE (m, ch, st) HAVING count(*) > 0
"""
