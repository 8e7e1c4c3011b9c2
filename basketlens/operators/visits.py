"""Reports on visits: who is active, which visit led to an order, and visits rebuilt from event times."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import utc_day
from basketlens.operators.common import match_flag, spread
from basketlens.operators.sequence import scan_within_groups

GUEST_ACCOUNT = 1000000000001  # one customer_id shared by all guest checkouts
ACTIVE_DAYS = (1, 7, 28)


def rolling_active_customers(sessions: DataFrame, windows: tuple[int, ...] = ACTIVE_DAYS) -> DataFrame:
    """Distinct customers who visited in the 1, 7 and 28 days up to each day.

    A visit keeps its customer active for as many days as the window has. Each customer's periods are
    merged where they overlap, and counted in on the first day and out after the last, so no
    customer is compared with the days of a window. A customer has one row a day at most.
    """
    days = (sessions.where(F.col("customer_id").isNotNull())
            .select("customer_id", utc_day("started_at").alias("day")).distinct())
    own = Window.partitionBy("customer_id").orderBy("day")
    days = days.select("day", F.datediff("day", F.lag("day").over(own)).alias("since"),
                       F.datediff(F.lead("day").over(own), "day").alias("until"))
    changes = []
    for n in windows:
        starts, ends = F.coalesce(F.col("since") >= n, F.lit(True)), F.coalesce(F.col("until") >= n, F.lit(True))
        changes += [F.when(starts, F.struct(F.col("day").alias("day"), F.lit(n).alias("n"), F.lit(1).alias("by"))),
                    F.when(ends, F.struct(F.date_add("day", n).alias("day"), F.lit(n).alias("n"), F.lit(-1).alias("by")))]
    moved = days.select(F.explode(F.array_compact(F.array(*changes))).alias("c")).select("c.*")
    sums = moved.groupBy("day").agg(*[F.sum(F.when(F.col("n") == n, F.col("by")).otherwise(0)).alias(f"_{n}") for n in windows])
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row per day of the calendar
    total = calendar.join(sums, "day", "left").select(F.col("day").alias("activity_day"), *[
        F.coalesce(F.sum(f"_{n}").over(so_far), F.lit(0)).alias(f"active_{n}d") for n in windows])
    return total.where(F.col(f"active_{max(windows)}d") > 0)


ROLLING_ACTIVE_CUSTOMERS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, CAST(timezone('UTC', started_at) AS DATE) AS d FROM sessions WHERE customer_id IS NOT NULL),
c AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS activity_day FROM v)
SELECT activity_day, count(DISTINCT customer_id) FILTER (WHERE d = activity_day) AS active_1d,
       count(DISTINCT customer_id) FILTER (WHERE d > activity_day - 7) AS active_7d, count(DISTINCT customer_id) AS active_28d
FROM c JOIN v ON d <= activity_day AND d > activity_day - 28 GROUP BY 1
"""


def match_orders_to_visits(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """For each order without a valid session, its customer's latest visit up to the end of its day.

    Visits and orders are put in one sequence per customer, and the last visit is carried forward to
    the orders. A customer with very many visits, such as the guest account, is read by many tasks.
    """
    columns = ["order_id", "customer_id", "order_date", "total_amount"]
    unmatched = match_flag(orders.dropDuplicates(["order_id"]), "session_id", sessions).where("not matched").select(*columns)
    findable = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    placed = unmatched.where(findable)
    visit = F.struct("started_at", "session_id", "channel")
    visits = spread(spread(sessions, "session_id").dropDuplicates(["session_id"]), "customer_id").join(
        placed.select("customer_id").distinct(), "customer_id", "left_semi")
    sequence = visits.select("customer_id", utc_day("started_at").alias("day"), F.lit(0).alias("kind"), visit.alias("visit"),
                             F.lit(None).cast("bigint").alias("order_id"), F.lit(None).cast("decimal(18,2)").alias("total_amount"))
    sequence = sequence.unionByName(placed.select(
        "customer_id", F.col("order_date").alias("day"), F.lit(1).alias("kind"), "order_id", "total_amount"), allowMissingColumns=True)
    found = scan_within_groups(sequence, ["customer_id"], ["day", "kind", "visit", "order_id"], max_before={"last": "visit"}).where("kind = 1")
    matched = found.select(
        "order_id", "customer_id", F.col("day").alias("order_date"), "total_amount", F.col("last.session_id").alias("matched_session_id"),
        "last.channel", F.datediff("day", utc_day("last.started_at")).alias("days_between"))
    return matched.unionByName(unmatched.where(~findable), allowMissingColumns=True)


MATCH_ORDERS_TO_VISITS_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders), s AS (SELECT DISTINCT * FROM sessions)
SELECT o.order_id, o.customer_id, o.order_date, o.total_amount, s.session_id AS matched_session_id, s.channel,
       CAST(o.order_date - CAST(timezone('UTC', s.started_at) AS DATE) AS INTEGER) AS days_between
FROM o LEFT JOIN s ON o.customer_id = s.customer_id AND CAST(timezone('UTC', s.started_at) AS DATE) <= o.order_date
WHERE o.session_id IS NULL OR o.session_id NOT IN (SELECT session_id FROM s)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY s.started_at DESC NULLS LAST, s.session_id DESC) = 1
"""


def rebuilt_visits(events: DataFrame, sessions: DataFrame, pause: str = "30 minutes") -> DataFrame:
    """Visits rebuilt from the times of events, and where stored sessions split or merge them.

    A visit ends when its visitor does nothing for the pause. A visitor is a known customer, or else one
    session. A session's events within the same clock period of that length can't be in two visits, so
    they are one row from the start. The crawler's session holds a large share of the events, but
    has no more rows than there are such periods.
    """
    length = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {pause}"))
    times = events.where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "event_id", "session_id", F.unix_micros("event_time").alias("at"))
    first = F.struct("at", "event_id")
    parts = (spread(times.withColumn("_period", F.col("at") - F.pmod("at", length)), "session_id", "_period")
             .dropDuplicates(["session_id", "_period", "event_id"]).groupBy("session_id", "_period")
             .agg(F.min(first).alias("first"), F.max("at").alias("ended"), F.count(F.lit(1)).alias("events")).drop("_period"))
    known = spread(sessions.where(F.col("customer_id") != GUEST_ACCOUNT).select("session_id", "customer_id"), "session_id").distinct()
    rows = parts.join(known, "session_id", "left").withColumn("_alone", F.when(F.col("customer_id").isNull(), F.col("session_id")))
    visitor = ["customer_id", "_alone"]
    in_order = Window.partitionBy(*visitor).orderBy("first")
    before = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("first.at") >= before + length, F.lit(True))
    rows = spread(rows, *visitor).withColumn("_start", F.when(starts, F.col("first.event_id")))
    rows = rows.withColumn("first_event_id", F.last("_start", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    stored = rows.groupBy(*visitor, "first_event_id", "session_id").agg(
        F.min("first.at").alias("started"), F.max("ended").alias("ended"), F.sum("events").alias("events"))
    split = F.count(F.lit(1)).over(Window.partitionBy(*visitor, "session_id")) > 1
    return stored.withColumn("_split", split).groupBy(*visitor, "first_event_id").agg(
        F.timestamp_micros(F.min("started")).alias("started_at"), F.timestamp_micros(F.max("ended")).alias("ended_at"),
        F.sum("events").alias("events"), F.count(F.lit(1)).alias("stored_sessions"), F.count_if("_split").alias("split_sessions")).select(
        "first_event_id", "customer_id", "started_at", "ended_at", "events", "stored_sessions", "split_sessions")


REBUILT_VISITS_SQL = """
WITH s AS (SELECT DISTINCT session_id, customer_id FROM sessions),
e AS (SELECT DISTINCT e.event_id, e.session_id, e.event_time,
             CASE WHEN customer_id <> 1000000000001 THEN customer_id END AS customer_id
      FROM funnel_events e LEFT JOIN s USING (session_id) WHERE e.session_id IS NOT NULL AND event_time IS NOT NULL),
p AS (SELECT *, CASE WHEN customer_id IS NULL THEN session_id END AS alone FROM e),
b AS (SELECT *, CASE WHEN event_time < lag(event_time) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
      FROM p WINDOW w AS (PARTITION BY customer_id, alone ORDER BY event_time, event_id)),
v AS (SELECT *, sum(starts) OVER (PARTITION BY customer_id, alone ORDER BY event_time, event_id) AS visit FROM b),
x AS (SELECT session_id FROM (SELECT DISTINCT session_id, customer_id, alone, visit FROM v) GROUP BY 1 HAVING count(*) > 1)
SELECT arg_min(event_id, (event_time, event_id)) AS first_event_id, customer_id, min(event_time) AS started_at,
       max(event_time) AS ended_at, count(*) AS events, count(DISTINCT session_id) AS stored_sessions,
       count(DISTINCT session_id) FILTER (WHERE session_id IN (SELECT session_id FROM x)) AS split_sessions
FROM v GROUP BY customer_id, alone, visit
"""
