"""Table derivations: purchasing sessions, numbered order stubs, recomputed prices,
threshold labels and delivery dates."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.categories import clamp, label_by_cuts
from basketlens.operators.common import PURCHASE, goal_session_ids
from basketlens.operators.sequence import number_rows


def purchasing_sessions(sessions: DataFrame, events: DataFrame, goal: str = PURCHASE) -> DataFrame:
    """Session rows, unchanged, that have at least one event whose type equals the goal.

    A semi join keeps each row once however many goal events it has, and keeps
    repeated rows repeated.
    """
    return sessions.join(goal_session_ids(events, goal), "session_id", "left_semi")


PURCHASING_SESSIONS_SQL = """
SELECT * FROM sessions s
WHERE EXISTS (SELECT 1 FROM funnel_events e WHERE e.session_id = s.session_id AND e.event_type = 'purchase')
"""


def orders_from_sessions(sessions: DataFrame, events: DataFrame, goal: str = PURCHASE) -> DataFrame:
    """One order stub per purchasing session, order_id numbered 1..n by session_id."""
    stubs = (purchasing_sessions(sessions, events, goal)
             .select("session_id", "customer_id").distinct())
    numbered = number_rows(stubs, ["session_id"], "order_id")
    return numbered.select("order_id", "customer_id", "session_id").orderBy("order_id")


ORDERS_FROM_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT s.session_id, s.customer_id FROM sessions s
           WHERE EXISTS (SELECT 1 FROM funnel_events e
                         WHERE e.session_id = s.session_id AND e.event_type = 'purchase'))
SELECT row_number() OVER (ORDER BY session_id) AS order_id, customer_id, session_id FROM p
"""

# Price bounds applied when recomputing order totals: (low, high) per component.
PRICE_BOUNDS = {
    "subtotal": (Decimal("5.00"), Decimal("400.00")),
    "shipping_fee": (Decimal("0.00"), Decimal("25.00")),
    "discount": (Decimal("0.00"), Decimal("40.00")),
    "total_amount": (Decimal("5.00"), Decimal("500.00")),
}


def order_totals(orders: DataFrame, bounds: dict = PRICE_BOUNDS) -> DataFrame:
    """Clamp subtotal, discount and shipping fee, recompute total = subtotal - discount +
    shipping, clamp it, and round every result to cents half to even.

    NULL components stay NULL and make the total NULL.
    """
    def bounded(col: str):
        lo, hi = bounds[col]
        return clamp(F.col(col), lo, hi)

    sub, disc, ship = bounded("subtotal"), bounded("discount"), bounded("shipping_fee")
    lo, hi = bounds["total_amount"]
    total = clamp(sub - disc + ship, lo, hi)

    def cents(c):
        return F.bround(c, 2).cast("decimal(18,2)")

    return orders.select("order_id", cents(sub).alias("subtotal"), cents(disc).alias("discount"),
                         cents(ship).alias("shipping_fee"), cents(total).alias("total_amount"))


ORDER_TOTALS_SQL = """
WITH c AS (
  SELECT order_id,
         CASE WHEN subtotal < 5 THEN 5 WHEN subtotal > 400 THEN 400 ELSE subtotal END AS sub,
         CASE WHEN discount < 0 THEN 0 WHEN discount > 40 THEN 40 ELSE discount END AS disc,
         CASE WHEN shipping_fee < 0 THEN 0 WHEN shipping_fee > 25 THEN 25 ELSE shipping_fee END AS ship
  FROM shop_orders)
SELECT order_id, CAST(sub AS DECIMAL(18,2)) AS subtotal, CAST(disc AS DECIMAL(18,2)) AS discount,
       CAST(ship AS DECIMAL(18,2)) AS shipping_fee,
       CAST(CASE WHEN sub - disc + ship < 5 THEN 5 WHEN sub - disc + ship > 500 THEN 500
                 ELSE sub - disc + ship END AS DECIMAL(18,2)) AS total_amount
FROM c
"""

# Status labels by score: below 0.03 canceled, below 0.06 refunded, otherwise delivered.
STATUS_CUTS = (0.03, 0.06)
STATUS_LABELS = ("canceled", "refunded")
STATUS_DEFAULT = "delivered"


def label_by_thresholds(df: DataFrame, score: str = "score", cuts: Sequence[float] = STATUS_CUTS,
                        labels: Sequence[str] = STATUS_LABELS, default: str = STATUS_DEFAULT,
                        label: str = "label") -> DataFrame:
    """Add a label column from exclusive upper cuts on a numeric score."""
    return df.withColumn(label, label_by_cuts(score, cuts, labels, default))


def delivery_dates(df: DataFrame, lead_days: str = "lead_days", min_days: int = 1,
                   max_days: int = 20) -> DataFrame:
    """Add delivered_date = order_date + lead time for rows with status exactly 'delivered'.

    The lead time is clamped to [min_days, max_days] and rounded half to even to
    whole days; other statuses and a NULL order date give NULL.
    """
    days = F.bround(clamp(F.col(lead_days), float(min_days), float(max_days)), 0).cast("int")
    return df.withColumn("delivered_date",
                         F.when(F.col("status") == "delivered",
                                F.date_add(F.col("order_date"), days)))
