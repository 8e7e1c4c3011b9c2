"""Data-quality checks: broken links, repeated keys, contradictory values, late events.

Link checks first count referring rows per key, then join those counts with the
distinct referred keys. Rows with a NULL key are one aggregate row, and a key
carried by a large share of rows (a crawler session) is one join row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import month_start, utc_day
from basketlens.functions.measures import ratio
from basketlens.operators.common import match_flag, spread
from basketlens.schemas import TABLE_KEYS


def _key_counts_against(referring: DataFrame, key: str, referred: DataFrame,
                        ref_key: str) -> DataFrame:
    """(key, _rows, _refs): referring rows per key value and matching referred rows."""
    counts = referring.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    refs = (spread(referred.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias(key)), key).groupBy(key)
            .agg(F.count(F.lit(1)).alias("_refs")))
    return counts.join(refs, key, "left")


def order_session_integrity(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders paired with matching session rows; the count and share that match none.

    A repeated session row pairs its orders twice, as a left join would.
    """
    j = _key_counts_against(orders, "session_id", sessions, "session_id")
    paired = F.col("_rows") * F.coalesce(F.col("_refs"), F.lit(1))
    missing = F.sum(F.when(F.col("_refs").isNull(), F.col("_rows")).otherwise(F.lit(0))).cast("bigint")
    total = F.coalesce(F.sum(paired), F.lit(0)).cast("bigint")
    return j.agg(total.alias("orders_total"), missing.alias("orders_missing_session"),
                 ratio(missing, total).alias("missing_rate"))


ORDER_SESSION_INTEGRITY_SQL = """
SELECT count(*) AS orders_total,
       CAST(sum(CASE WHEN s.session_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders_missing_session,
       CAST(sum(CASE WHEN s.session_id IS NULL THEN 1 ELSE 0 END) AS DOUBLE) / NULLIF(count(*), 0)
         AS missing_rate
FROM shop_orders o LEFT JOIN sessions s ON o.session_id = s.session_id
"""


def orphan_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders whose session key is NULL or matches no session, with the reason."""
    flagged = match_flag(orders, "session_id", sessions, flag="_known")
    return (flagged.where(~F.col("_known"))
            .select("order_id", "customer_id", "session_id", "order_date", "status",
                    F.when(F.col("session_id").isNull(), F.lit("no_session_key"))
                    .otherwise(F.lit("unknown_session")).alias("reason")))


ORPHAN_ORDERS_SQL = """
SELECT order_id, customer_id, session_id, order_date, status,
       CASE WHEN session_id IS NULL THEN 'no_session_key' ELSE 'unknown_session' END AS reason
FROM shop_orders o
WHERE session_id IS NULL OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = o.session_id)
"""

# Key links between the shop tables: (name, referring table, key, referred table, referred key).
LINKS = (
    ("sessions.customer_id -> customers", "sessions", "customer_id", "customers", "customer_id"),
    ("funnel_events.session_id -> sessions", "funnel_events", "session_id", "sessions", "session_id"),
    ("shop_orders.session_id -> sessions", "shop_orders", "session_id", "sessions", "session_id"),
    ("shop_orders.customer_id -> customers", "shop_orders", "customer_id", "customers", "customer_id"),
)


def referential_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per key link: referring rows, NULL keys, keys matching nothing, and their rate."""
    parts = []
    for name, src, key, dst, ref_key in LINKS:
        j = _key_counts_against(tables[src].select(key), key, tables[dst].select(ref_key), ref_key)
        total = F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint")
        nulls = F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_rows"))), F.lit(0)).cast("bigint")
        dangling = F.coalesce(F.sum(F.when(F.col(key).isNotNull() & F.col("_refs").isNull(),
                                           F.col("_rows"))), F.lit(0)).cast("bigint")
        parts.append(j.agg(F.lit(name).alias("link"), total.alias("rows_total"),
                           nulls.alias("null_keys"), dangling.alias("dangling_keys"),
                           ratio(dangling, total - nulls).alias("dangling_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


REFERENTIAL_INTEGRITY_REPORT_SQL = """
SELECT 'sessions.customer_id -> customers' AS link, count(*) AS rows_total,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)) AS dangling_keys,
       (count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)))
         / NULLIF(count(*) FILTER (WHERE customer_id IS NOT NULL), 0) AS dangling_rate
FROM sessions
UNION ALL
SELECT 'funnel_events.session_id -> sessions', count(*),
       count(*) FILTER (WHERE session_id IS NULL),
       count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)),
       (count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)))
         / NULLIF(count(*) FILTER (WHERE session_id IS NOT NULL), 0)
FROM funnel_events
UNION ALL
SELECT 'shop_orders.session_id -> sessions', count(*),
       count(*) FILTER (WHERE session_id IS NULL),
       count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)),
       (count(*) FILTER (WHERE session_id IS NOT NULL AND session_id NOT IN (SELECT session_id FROM sessions)))
         / NULLIF(count(*) FILTER (WHERE session_id IS NOT NULL), 0)
FROM shop_orders
UNION ALL
SELECT 'shop_orders.customer_id -> customers', count(*),
       count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)),
       (count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)))
         / NULLIF(count(*) FILTER (WHERE customer_id IS NOT NULL), 0)
FROM shop_orders
"""


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per shop table: rows, distinct keys, rows repeating another row, keys with conflicting rows.

    Full rows are grouped first (NULLs compare equal), then the distinct rows
    are grouped by key; both aggregations combine map-side, so a heavily
    repeated row costs one row in each shuffle.
    """
    parts = []
    for name, df in tables.items():
        key = TABLE_KEYS[name]
        full = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = full.groupBy(key).agg(F.sum("_copies").alias("_rows"),
                                        F.count(F.lit(1)).alias("_variants"))
        rows = F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint")
        distinct_rows = F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint")
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"), rows.alias("rows"),
            F.count(key).alias("distinct_keys"),
            (rows - distinct_rows).alias("repeated_rows"),
            F.count_if(F.col("_variants") >= 2).alias("conflicting_keys")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _duplicate_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows,
       (SELECT count(DISTINCT {key}) FROM {table}) AS distinct_keys,
       (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
       (SELECT count(*) FROM (SELECT {key} FROM (SELECT DISTINCT * FROM {table}) GROUP BY 1
                              HAVING count(*) >= 2)) AS conflicting_keys"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL".join(
    _duplicate_sql(t, k) for t, k in TABLE_KEYS.items()) + "\n"


def order_customer_mismatch(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Orders whose customer differs from the customer of the session they were placed in."""
    o = orders.where(F.col("session_id").isNotNull()).select(
        "order_id", "session_id", F.col("customer_id").alias("order_customer_id")).distinct()
    s = sessions.select("session_id", F.col("customer_id").alias("session_customer_id")).distinct()
    return (o.join(s, "session_id")
            .where(~F.col("order_customer_id").eqNullSafe(F.col("session_customer_id")))
            .select("order_id", "session_id", "order_customer_id", "session_customer_id")
            .orderBy("order_id"))


ORDER_CUSTOMER_MISMATCH_SQL = """
SELECT DISTINCT o.order_id, o.session_id, o.customer_id AS order_customer_id,
       s.customer_id AS session_customer_id
FROM shop_orders o JOIN sessions s ON o.session_id = s.session_id
WHERE o.customer_id IS DISTINCT FROM s.customer_id
"""


def orders_before_signup(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per status: orders dated strictly before their customer's signup date.

    Orders are pre-aggregated per (customer, status, day) so an account with a
    very large share of orders joins the customer table with at most one row
    per day and status.
    """
    days = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_id", "status", "order_date").agg(F.count(F.lit(1)).alias("_n")))
    signups = customers.where(F.col("signup_date").isNotNull()).select("customer_id", "signup_date")
    early = (days.join(signups, "customer_id")
             .where(F.col("order_date") < F.col("signup_date")))
    return (early.groupBy("status").agg(
        F.sum("_n").cast("bigint").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.max(F.datediff("signup_date", "order_date")).alias("max_days_early"))
        .orderBy(F.desc("orders"), F.asc_nulls_last("status")))


ORDERS_BEFORE_SIGNUP_SQL = """
SELECT o.status, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       CAST(max(c.signup_date - o.order_date) AS INTEGER) AS max_days_early
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL AND c.signup_date IS NOT NULL AND o.order_date < c.signup_date
GROUP BY 1
"""


def order_total_mismatches(orders: DataFrame) -> DataFrame:
    """Orders whose total differs, in exact cents, from subtotal - discount + shipping fee."""
    complete = orders.where(
        F.col("subtotal").isNotNull() & F.col("discount").isNotNull()
        & F.col("shipping_fee").isNotNull() & F.col("total_amount").isNotNull())
    expected = (F.col("subtotal") - F.col("discount") + F.col("shipping_fee")).cast("decimal(18,2)")
    return (complete.select("order_id", "total_amount", expected.alias("expected_total"))
            .where(F.col("total_amount") != F.col("expected_total"))
            .withColumn("difference",
                        (F.col("total_amount") - F.col("expected_total")).cast("decimal(18,2)"))
            .distinct().orderBy("order_id"))


ORDER_TOTAL_MISMATCHES_SQL = """
SELECT DISTINCT order_id, total_amount,
       CAST(subtotal - discount + shipping_fee AS DECIMAL(18,2)) AS expected_total,
       CAST(total_amount - (subtotal - discount + shipping_fee) AS DECIMAL(18,2)) AS difference
FROM shop_orders
WHERE subtotal IS NOT NULL AND discount IS NOT NULL AND shipping_fee IS NOT NULL
  AND total_amount IS NOT NULL AND total_amount <> subtotal - discount + shipping_fee
"""


def delivery_status_conflicts(orders: DataFrame) -> DataFrame:
    """Orders whose delivery date contradicts their status, per kind of conflict and status."""
    delivered = F.coalesce(F.col("status") == "delivered", F.lit(False))
    kinds = F.array(
        F.when(delivered & F.col("delivered_date").isNull(), F.lit("delivered_without_date")),
        F.when(~delivered & F.col("delivered_date").isNotNull(), F.lit("date_without_delivery")),
        F.when(F.col("order_date").isNotNull() & (F.col("delivered_date") < F.col("order_date")),
               F.lit("delivered_before_order")))
    flagged = orders.select("status", F.explode(F.filter(kinds, lambda k: k.isNotNull()))
                            .alias("conflict"))
    return (flagged.groupBy("conflict", "status").agg(F.count(F.lit(1)).alias("orders"))
            .select("conflict", "status", "orders")
            .orderBy("conflict", F.asc_nulls_last("status")))


DELIVERY_STATUS_CONFLICTS_SQL = """
SELECT 'delivered_without_date' AS conflict, status, count(*) AS orders FROM shop_orders
WHERE status = 'delivered' AND delivered_date IS NULL GROUP BY 2
UNION ALL
SELECT 'date_without_delivery', status, count(*) FROM shop_orders
WHERE (status IS NULL OR status <> 'delivered') AND delivered_date IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'delivered_before_order', status, count(*) FROM shop_orders
WHERE order_date IS NOT NULL AND delivered_date < order_date GROUP BY 2
"""


def customers_without_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers with no order of any status, with signup month and acquisition channel."""
    buyers = orders.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return (customers.join(buyers, "customer_id", "left_anti")
            .select("customer_id", month_start("signup_date").alias("signup_month"),
                    "acquisition_channel")
            .orderBy("customer_id"))


CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, acquisition_channel
FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.customer_id = c.customer_id)
"""


def heavy_sessions(events: DataFrame, sessions: DataFrame, k: int = 20) -> DataFrame:
    """The k sessions with most events (ties: smaller session_id), to spot crawlers."""
    per_session = (events.where(F.col("session_id").isNotNull()).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_type").alias("distinct_event_types"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time")))
    top = per_session.orderBy(F.desc("events"), "session_id").limit(k)
    known = (sessions.select("session_id")
             .join(F.broadcast(top.select("session_id")), "session_id", "left_semi")
             .distinct().withColumn("known", F.lit(True)))
    ranked = (top.join(known, "session_id", "left")
              .withColumn("known", F.coalesce(F.col("known"), F.lit(False)))
              .withColumn("rank", F.row_number().over(
                  Window.orderBy(F.desc("events"), "session_id")).cast("int")))
    return ranked.select("rank", "session_id", "events", "distinct_event_types",
                         "first_event_time", "last_event_time", "known").orderBy("rank")


HEAVY_SESSIONS_SQL = """
WITH p AS (
  SELECT session_id, count(*) AS events, count(DISTINCT event_type) AS distinct_event_types,
         min(event_time) AS first_event_time, max(event_time) AS last_event_time
  FROM funnel_events WHERE session_id IS NOT NULL GROUP BY 1
  ORDER BY events DESC, session_id LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY events DESC, session_id) AS INTEGER) AS rank, session_id, events,
       distinct_event_types, first_event_time, last_event_time,
       session_id IN (SELECT session_id FROM sessions) AS known
FROM p ORDER BY rank
"""


def late_arrivals(events: DataFrame, allowance_seconds: int = 3600,
                  partitions: int | None = None) -> DataFrame:
    """Per UTC day, events whose time is more than the allowance earlier than the latest
    time already seen among events with smaller event_id (event_id is arrival order).

    The running maximum over arrival order is computed without a global window:
    events are range-partitioned by event_id, each range keeps its own running
    maximum, and the maxima of all earlier ranges come from a table with one row
    per range.
    """
    from basketlens.session import checkpoint_root

    spark = events.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    timed = (events.where(F.col("event_time").isNotNull())
             .select("event_id", F.unix_micros("event_time").alias("_us")).distinct())
    ranged = (timed.repartitionByRange(n, "event_id")
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    range_max = ranged.groupBy("_range").agg(F.max("_us").alias("_range_max"))
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = range_max.select("_range", F.max("_range_max").over(earlier_ranges).alias("_carried"))
    within = (Window.partitionBy("_range").orderBy("event_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    seen = (ranged.withColumn("_run", F.max("_us").over(within))
            .join(F.broadcast(carried), "_range")
            .withColumn("_prior", F.greatest("_run", "_carried")))
    lag_us = F.col("_prior") - F.col("_us")
    late = F.coalesce(lag_us > F.lit(allowance_seconds * 1_000_000), F.lit(False))
    flagged = seen.select(utc_day(F.timestamp_micros("_us")).alias("event_day"),
                          late.alias("_late"),
                          F.when(late, F.floor(lag_us / F.lit(1_000_000))).alias("_delay"))
    return (flagged.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("_late")).alias("late_events"),
        F.max("_delay").cast("bigint").alias("max_delay_seconds"))
        .orderBy("event_day"))


LATE_ARRIVALS_SQL = """
WITH e AS (SELECT DISTINCT event_id, epoch_us(event_time) AS us FROM funnel_events
           WHERE event_time IS NOT NULL),
p AS (SELECT event_id, us,
             max(us) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM e),
f AS (SELECT CAST(make_timestamp(us) AS DATE) AS event_day,
             coalesce(prior - us > 3600000000, false) AS late,
             CASE WHEN prior - us > 3600000000 THEN floor((prior - us) / 1000000) END AS delay
      FROM p)
SELECT event_day, count(*) AS events, count(*) FILTER (WHERE late) AS late_events,
       CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM f GROUP BY 1 ORDER BY 1
"""


def event_type_variants(events: DataFrame) -> DataFrame:
    """Stored event_type spellings grouped by their trimmed lower-case form."""
    spelled = events.where(F.col("event_type").isNotNull()).groupBy(
        F.col("event_type").alias("spelling")).agg(F.count(F.lit(1)).alias("events"))
    canonical = F.lower(F.regexp_replace("spelling", r"^\s+|\s+$", ""))
    return (spelled.withColumn("canonical", canonical)
            .withColumn("is_canonical", F.col("spelling") == F.col("canonical"))
            .select("canonical", "spelling", "events", "is_canonical")
            .orderBy("canonical", F.desc("events"), "spelling"))


EVENT_TYPE_VARIANTS_SQL = """
SELECT lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS canonical, event_type AS spelling,
       count(*) AS events,
       event_type = lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS is_canonical
FROM funnel_events WHERE event_type IS NOT NULL GROUP BY event_type
"""

# Statuses an order may legitimately carry, exactly as stored.
KNOWN_STATUSES = ("delivered", "refunded", "canceled")


def classify_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every order row with the first rule it breaks in ``reason`` (NULL when it passes).

    Rules, in order: null_order_date, null_total, unknown_status, no_session and
    repeated_row. Of a set of identical rows, the one with the smallest row
    position passes the last rule and the others fail it. The position is fixed
    by a checkpoint, and the first copy of each set is found by an aggregation,
    so a set of copies holding a third of all rows is never gathered in one task.
    """
    from basketlens.session import checkpoint_root

    checkpoint_root(orders.sparkSession)
    cols = orders.columns
    positioned = orders.withColumn("_pos", F.monotonically_increasing_id()).checkpoint(eager=True)
    firsts = (positioned.groupBy(*cols).agg(F.min("_pos").alias("_pos"))
              .select("_pos", F.lit(True).alias("_first")))
    flagged = match_flag(positioned, "session_id", sessions, flag="_known")
    with_first = flagged.join(firsts, "_pos", "left")
    reason = (F.when(F.col("order_date").isNull(), F.lit("null_order_date"))
              .when(F.col("total_amount").isNull(), F.lit("null_total"))
              .when(~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False)),
                    F.lit("unknown_status"))
              .when(~F.col("_known"), F.lit("no_session"))
              .when(F.col("_first").isNull(), F.lit("repeated_row")))
    return with_first.select(*cols, reason.alias("reason"))


def quarantine_reasons(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """(order_id, reason) for every order row; reason is NULL when the row is fit for reporting."""
    return classify_orders(orders, sessions).select("order_id", "reason")


QUARANTINE_ORDERS_SQL = """
WITH o AS (
  SELECT *, row_number() OVER (PARTITION BY order_id, customer_id, session_id, order_date, subtotal,
                                            discount, shipping_fee, total_amount, status, delivered_date)
              AS copy
  FROM shop_orders)
SELECT order_id,
       CASE WHEN order_date IS NULL THEN 'null_order_date'
            WHEN total_amount IS NULL THEN 'null_total'
            WHEN status IS NULL OR status NOT IN ('delivered', 'refunded', 'canceled') THEN 'unknown_status'
            WHEN session_id IS NULL OR session_id NOT IN (SELECT session_id FROM sessions) THEN 'no_session'
            WHEN copy > 1 THEN 'repeated_row' END AS reason
FROM o
"""
