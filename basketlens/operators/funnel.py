"""Funnel and conversion reports over sessions and their tracked events.

Per-session facts (has a purchase, has reached a step) are computed with one
aggregation over events before any join with sessions. The aggregation combines
map-side, so a crawler session holding a large share of all events becomes a
single row instead of a hot join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import month_start, utc_day, utc_hour, utc_weekday, week_start
from basketlens.functions.categories import FUNNEL_STEPS, canonical_channel, step_rank, trimmed_channel
from basketlens.functions.measures import ratio
from basketlens.operators.common import distinct_sessions, spread, step_flags, with_goal_flag


def funnel_counts(events: DataFrame) -> DataFrame:
    """Events and distinct sessions per stored event_type, in funnel order.

    Steps are counted independently; unknown spellings and NULL are their own
    steps and sort after the funnel steps.
    """
    return (events.groupBy(F.col("event_type").alias("step")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"))
        .orderBy(step_rank("step"), F.asc_nulls_last("step")))


FUNNEL_COUNTS_SQL = """
SELECT event_type AS step, count(*) AS events, count(DISTINCT session_id) AS sessions
FROM funnel_events GROUP BY 1
ORDER BY CASE step WHEN 'view' THEN 1 WHEN 'add_to_cart' THEN 2 WHEN 'checkout' THEN 3
                   WHEN 'purchase' THEN 4 ELSE 5 END, step NULLS LAST
"""


def _conversion(flagged: DataFrame, *keys: str, sessions_name: str = "sessions") -> DataFrame:
    n = F.count(F.lit(1))
    purchasing = F.count_if(F.col("purchased"))
    return flagged.groupBy(*keys).agg(n.alias(sessions_name),
                                      purchasing.alias("purchasing_sessions"),
                                      ratio(purchasing, n).alias("conversion_rate"))


def conversion_by_channel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Share of each session channel's distinct sessions with a purchase event."""
    flagged = with_goal_flag(distinct_sessions(sessions, "channel"), events)
    return (_conversion(flagged, "channel", sessions_name="total_sessions")
            .orderBy(F.desc("conversion_rate"), F.asc_nulls_last("channel")))


CONVERSION_BY_CHANNEL_SQL = """
WITH p AS (SELECT DISTINCT session_id FROM funnel_events WHERE event_type = 'purchase'),
s AS (SELECT DISTINCT session_id, channel FROM sessions)
SELECT s.channel, count(*) AS total_sessions, count(p.session_id) AS purchasing_sessions,
       count(p.session_id) / count(*) AS conversion_rate
FROM s LEFT JOIN p USING (session_id)
GROUP BY 1 ORDER BY conversion_rate DESC, 1 NULLS LAST
"""


def daily_conversion_by_channel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions, purchasing sessions and conversion per UTC start day and channel."""
    base = distinct_sessions(sessions, "channel", utc_day("started_at").alias("session_day"))
    return (_conversion(with_goal_flag(base, events), "session_day", "channel")
            .orderBy("session_day", F.asc_nulls_last("channel")))


DAILY_CONVERSION_BY_CHANNEL_SQL = """
WITH p AS (SELECT DISTINCT session_id FROM funnel_events WHERE event_type = 'purchase'),
s AS (SELECT DISTINCT session_id, channel, CAST(timezone('UTC', started_at) AS DATE) AS session_day
      FROM sessions)
SELECT s.session_day, s.channel, count(*) AS sessions, count(p.session_id) AS purchasing_sessions,
       count(p.session_id) / count(*) AS conversion_rate
FROM s LEFT JOIN p USING (session_id) GROUP BY 1, 2
"""


def traffic_by_weekday_hour(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Sessions and conversion by ISO weekday and hour of the UTC session start."""
    base = distinct_sessions(sessions, utc_weekday("started_at").alias("weekday"),
                             utc_hour("started_at").alias("hour"))
    return _conversion(with_goal_flag(base, events), "weekday", "hour").orderBy("weekday", "hour")


TRAFFIC_BY_WEEKDAY_HOUR_SQL = """
WITH p AS (SELECT DISTINCT session_id FROM funnel_events WHERE event_type = 'purchase'),
s AS (SELECT DISTINCT session_id,
             CAST(isodow(timezone('UTC', started_at)) AS INTEGER) AS weekday,
             CAST(hour(timezone('UTC', started_at)) AS INTEGER) AS hour
      FROM sessions)
SELECT weekday, hour, count(*) AS sessions, count(p.session_id) AS purchasing_sessions,
       count(p.session_id) / count(*) AS conversion_rate
FROM s LEFT JOIN p USING (session_id) GROUP BY 1, 2
"""


def conversion_by_acquisition_channel(sessions: DataFrame, events: DataFrame,
                                      customers: DataFrame) -> DataFrame:
    """Session conversion grouped by the acquisition channel of the visiting customer.

    Sessions are summed per customer before the customer lookup, so an account
    with a very large share of visits (a shared guest login) is one join row.
    Anonymous sessions and unknown customers land in the NULL group.
    """
    flagged = with_goal_flag(distinct_sessions(sessions, "customer_id"), events)
    per_customer = flagged.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_sessions"), F.count_if(F.col("purchased")).alias("_purchasing"))
    known = (per_customer.where(F.col("customer_id").isNotNull())
             .join(customers.select("customer_id", "acquisition_channel"), "customer_id", "left"))
    anonymous = (per_customer.where(F.col("customer_id").isNull())
                 .withColumn("acquisition_channel", F.lit(None).cast("string")))
    sessions_n = F.sum("_sessions").cast("bigint")
    purchasing_n = F.sum("_purchasing").cast("bigint")
    return (known.unionByName(anonymous).groupBy("acquisition_channel").agg(
        sessions_n.alias("sessions"), purchasing_n.alias("purchasing_sessions"),
        ratio(purchasing_n, sessions_n).alias("conversion_rate"))
        .orderBy(F.desc("conversion_rate"), F.asc_nulls_last("acquisition_channel")))


CONVERSION_BY_ACQUISITION_CHANNEL_SQL = """
WITH p AS (SELECT DISTINCT session_id FROM funnel_events WHERE event_type = 'purchase'),
s AS (SELECT DISTINCT session_id, customer_id FROM sessions)
SELECT c.acquisition_channel, count(*) AS sessions, count(p.session_id) AS purchasing_sessions,
       count(p.session_id) / count(*) AS conversion_rate
FROM s LEFT JOIN customers c ON s.customer_id = c.customer_id
       LEFT JOIN p ON s.session_id = p.session_id
GROUP BY 1
"""


def funnel_by_channel(sessions: DataFrame, events: DataFrame,
                      steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Sessions reaching each funnel step per channel and the share kept from the step before."""
    flags = step_flags(events, steps)
    per_channel = (distinct_sessions(sessions, "channel").join(flags, "session_id")
                   .groupBy("channel").agg(*[F.sum(s).cast("bigint").alias(s) for s in steps]))
    rows = []
    for i, s in enumerate(steps):
        prev = F.lit(None).cast("bigint") if i == 0 else F.col(steps[i - 1])
        rows.append(F.struct(F.lit(s).alias("step"), F.lit(i + 1).alias("step_rank"),
                             F.col(s).alias("sessions"),
                             F.try_divide(F.col(s).cast("double"), prev).alias("step_rate")))
    return (per_channel.select("channel", F.explode(F.array(*rows)).alias("r"))
            .select("channel", "r.*").where(F.col("sessions") > 0)
            .orderBy(F.asc_nulls_last("channel"), "step_rank"))


FUNNEL_BY_CHANNEL_SQL = """
WITH f AS (
  SELECT session_id,
         max(CASE WHEN event_type = 'view' THEN 1 ELSE 0 END) AS v,
         max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) AS a,
         max(CASE WHEN event_type = 'checkout' THEN 1 ELSE 0 END) AS c,
         max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM funnel_events WHERE session_id IS NOT NULL GROUP BY 1),
g AS (
  SELECT s.channel, sum(v) AS v, sum(a) AS a, sum(c) AS c, sum(p) AS p
  FROM (SELECT DISTINCT session_id, channel FROM sessions) s JOIN f USING (session_id)
  GROUP BY 1),
r AS (
  SELECT channel, 'view' AS step, 1 AS step_rank, v AS sessions, CAST(NULL AS DOUBLE) AS step_rate FROM g
  UNION ALL SELECT channel, 'add_to_cart', 2, a, a / NULLIF(v, 0) FROM g
  UNION ALL SELECT channel, 'checkout', 3, c, c / NULLIF(a, 0) FROM g
  UNION ALL SELECT channel, 'purchase', 4, p, p / NULLIF(c, 0) FROM g)
SELECT channel, step, CAST(step_rank AS INTEGER) AS step_rank, CAST(sessions AS BIGINT) AS sessions,
       step_rate
FROM r WHERE sessions > 0
"""


def ordered_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Sessions passing through the steps in time order, counted at each step reached.

    A session reaches the first step at its earliest event of that step and each
    later step at its earliest event of that step at or after the time it reached
    the previous one. The events of each hour are first reduced to the step that a
    session leaves it with, for each step that it may come with. So a session of a
    crawler is never gathered whole: it has one row per hour at most.
    """
    step = F.array_position(F.array(*[F.lit(s) for s in steps]), F.col("event_type")).cast("int")
    event, first = F.struct("event_time", step.alias("step")), F.col("event_type") == steps[0]
    hours = (events.where(F.col("session_id").isNotNull() & F.col("event_time").isNotNull() & F.col("event_type").isin(*steps))
             .groupBy("session_id", F.floor(F.unix_seconds("event_time") / 3600).alias("_hour"))
             .agg(F.min(F.when(first, event)).alias("_first"), F.collect_set(F.when(~first, event)).alias("_later")))
    in_order = F.array_sort(F.array_compact(F.array_append("_later", F.col("_first"))))
    leaves = F.aggregate(in_order, F.array(*[F.lit(i) for i in range(len(steps))]), lambda ranks, e: F.transform(
        ranks, lambda rank: F.when(rank + 1 == e["step"], e["step"]).otherwise(rank)))
    reached = hours.select("session_id", F.struct("_hour", leaves.alias("leaves")).alias("_h")).groupBy("session_id").agg(
        F.aggregate(F.array_sort(F.collect_list("_h")), F.lit(0),
                    lambda rank, h: F.coalesce(F.get(h["leaves"], rank), rank)).alias("_rank"))
    counts = reached.agg(*[F.count_if(F.col("_rank") >= i).alias(f"_n{i}")
                           for i in range(1, len(steps) + 1)])
    rows = [F.struct(F.lit(s).alias("step"), F.lit(i).alias("step_rank"),
                     F.col(f"_n{i}").alias("sessions"),
                     F.try_divide(F.col(f"_n{i}").cast("double"), F.col("_n1")).alias("rate_from_start"))
            for i, s in enumerate(steps, start=1)]
    return (counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
            .orderBy("step_rank"))


ORDERED_FUNNEL_SQL = """
WITH e AS (
  SELECT DISTINCT session_id, event_type, event_time FROM funnel_events
  WHERE session_id IS NOT NULL AND event_time IS NOT NULL),
s1 AS (SELECT session_id, min(event_time) AS t FROM e WHERE event_type = 'view' GROUP BY 1),
s2 AS (SELECT e.session_id, min(e.event_time) AS t FROM e JOIN s1 USING (session_id)
       WHERE e.event_type = 'add_to_cart' AND e.event_time >= s1.t GROUP BY 1),
s3 AS (SELECT e.session_id, min(e.event_time) AS t FROM e JOIN s2 USING (session_id)
       WHERE e.event_type = 'checkout' AND e.event_time >= s2.t GROUP BY 1),
s4 AS (SELECT e.session_id, min(e.event_time) AS t FROM e JOIN s3 USING (session_id)
       WHERE e.event_type = 'purchase' AND e.event_time >= s3.t GROUP BY 1),
n AS (SELECT (SELECT count(*) FROM s1) AS n1, (SELECT count(*) FROM s2) AS n2,
             (SELECT count(*) FROM s3) AS n3, (SELECT count(*) FROM s4) AS n4)
SELECT 'view' AS step, 1 AS step_rank, n1 AS sessions, n1 / NULLIF(n1, 0) AS rate_from_start FROM n
UNION ALL SELECT 'add_to_cart', 2, n2, n2 / NULLIF(n1, 0) FROM n
UNION ALL SELECT 'checkout', 3, n3, n3 / NULLIF(n1, 0) FROM n
UNION ALL SELECT 'purchase', 4, n4, n4 / NULLIF(n1, 0) FROM n
"""


def abandoned_carts_by_channel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Per week and channel: cart sessions, those without a purchase, and their share."""
    flags = step_flags(events, ("add_to_cart", "purchase")).where(F.col("add_to_cart") == 1)
    base = distinct_sessions(sessions, "channel", week_start(utc_day("started_at")).alias("week_start"))
    carts = base.join(flags, "session_id")
    n = F.count(F.lit(1))
    abandoned = F.count_if(F.col("purchase") == 0)
    return (carts.groupBy("week_start", "channel").agg(
        n.alias("cart_sessions"), abandoned.alias("abandoned_sessions"),
        ratio(abandoned, n).alias("abandon_rate"))
        .orderBy("week_start", F.asc_nulls_last("channel")))


ABANDONED_CARTS_BY_CHANNEL_SQL = """
WITH f AS (
  SELECT session_id, max(CASE WHEN event_type = 'purchase' THEN 1 ELSE 0 END) AS p
  FROM funnel_events WHERE event_type IN ('add_to_cart', 'purchase') GROUP BY 1
  HAVING max(CASE WHEN event_type = 'add_to_cart' THEN 1 ELSE 0 END) = 1),
s AS (SELECT DISTINCT session_id, channel,
             CAST(date_trunc('week', CAST(timezone('UTC', started_at) AS DATE)) AS DATE) AS week_start
      FROM sessions)
SELECT week_start, channel, count(*) AS cart_sessions,
       count(*) FILTER (WHERE p = 0) AS abandoned_sessions,
       count(*) FILTER (WHERE p = 0) / count(*) AS abandon_rate
FROM s JOIN f USING (session_id) GROUP BY 1, 2
"""


def session_event_histogram(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Number of sessions by their count of distinct events (0 for sessions without events)."""
    tracked = events.where(F.col("session_id").isNotNull()).select("session_id", "event_id")
    per_session = (spread(tracked, "session_id", "event_id").distinct().groupBy("session_id")
                   .agg(F.count("event_id").alias("_n")))
    counted = (distinct_sessions(sessions).join(per_session, "session_id", "left")
               .select(F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("event_count")))
    return (counted.groupBy("event_count").agg(F.count(F.lit(1)).alias("sessions"))
            .orderBy("event_count"))


SESSION_EVENT_HISTOGRAM_SQL = """
WITH n AS (SELECT session_id, count(DISTINCT event_id) AS n FROM funnel_events GROUP BY 1)
SELECT CAST(coalesce(n.n, 0) AS BIGINT) AS event_count, count(*) AS sessions
FROM (SELECT DISTINCT session_id FROM sessions) s LEFT JOIN n USING (session_id)
GROUP BY 1 ORDER BY 1
"""


def channel_session_mix(sessions: DataFrame) -> DataFrame:
    """Monthly share of distinct sessions per channel; a month's shares sum to 1."""
    base = sessions.select("session_id", "channel",
                           month_start(utc_day("started_at")).alias("month")).distinct()
    counts = base.groupBy("month", "channel").agg(F.count(F.lit(1)).alias("sessions"))
    per_month = Window.partitionBy("month")
    return (counts.withColumn("share", ratio(F.col("sessions"), F.sum("sessions").over(per_month)))
            .orderBy("month", F.asc_nulls_last("channel")))


CHANNEL_SESSION_MIX_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', CAST(timezone('UTC', started_at) AS DATE)) AS DATE) AS month,
         channel, count(DISTINCT session_id) AS sessions
  FROM sessions GROUP BY 1, 2)
SELECT month, channel, sessions, sessions / sum(sessions) OVER (PARTITION BY month) AS share FROM c
"""


def time_to_purchase_by_channel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Minutes from first view to first purchase per session, summarised per channel.

    median_minutes is the lower median: the smallest value with at least half of
    the channel's sessions at or below it. It is picked by an exact distributed
    numbering of the sorted values, not by gathering a channel's values in one task.
    """
    from basketlens.operators.sequence import number_within_groups

    timed = events.where(F.col("event_time").isNotNull() & F.col("session_id").isNotNull()
                         & F.col("event_type").isin("view", "purchase"))
    micros = F.unix_micros("event_time")
    per_session = timed.groupBy("session_id").agg(
        F.min(F.when(F.col("event_type") == "view", micros)).alias("_v"),
        F.min(F.when(F.col("event_type") == "purchase", micros)).alias("_p"))
    gaps = (per_session.where(F.col("_v").isNotNull() & F.col("_p").isNotNull())
            .select("session_id", (F.col("_p") - F.col("_v")).alias("_micros"))
            .where(F.col("_micros") >= 0))
    paired = distinct_sessions(sessions, "channel").join(gaps, "session_id")
    minute = F.lit(60_000_000.0)
    stats = paired.groupBy("channel").agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum("_micros") / F.count(F.lit(1)) / minute).alias("mean_minutes"),
        (F.max("_micros") / minute).alias("max_minutes"))
    ranked = number_within_groups(paired.select("channel", "session_id", "_micros"),
                                  ["channel"], ["_micros", "session_id"], "_pos")
    # Join on (channel, median position): each channel matches one ranked row, so
    # a channel holding most sessions is not a hot join key.
    targets = stats.select(F.col("channel").alias("_tchannel"),
                           F.ceil(F.col("sessions") / F.lit(2)).cast("bigint").alias("_tpos"))
    medians = (ranked.join(targets, ranked["channel"].eqNullSafe(targets["_tchannel"])
                           & (ranked["_pos"] == targets["_tpos"]))
               .select(F.col("_tchannel").alias("_mchannel"),
                       (F.col("_micros") / minute).alias("median_minutes")))
    return (stats.join(medians, stats["channel"].eqNullSafe(medians["_mchannel"]))
            .select("channel", "sessions", "median_minutes", "mean_minutes", "max_minutes")
            .orderBy(F.asc_nulls_last("channel")))


TIME_TO_PURCHASE_BY_CHANNEL_SQL = """
WITH t AS (
  SELECT session_id,
         min(epoch_us(event_time)) FILTER (WHERE event_type = 'view') AS v,
         min(epoch_us(event_time)) FILTER (WHERE event_type = 'purchase') AS p
  FROM funnel_events WHERE event_time IS NOT NULL AND session_id IS NOT NULL GROUP BY 1),
g AS (SELECT session_id, p - v AS us FROM t WHERE v IS NOT NULL AND p IS NOT NULL AND p - v >= 0),
j AS (SELECT s.channel, g.session_id, g.us FROM (SELECT DISTINCT session_id, channel FROM sessions) s
      JOIN g USING (session_id)),
r AS (SELECT channel, us, row_number() OVER (PARTITION BY channel ORDER BY us, session_id) AS pos,
             count(*) OVER (PARTITION BY channel) AS n FROM j)
SELECT channel, max(n) AS sessions,
       max(CASE WHEN pos = ceil(n / 2) THEN us END) / 60000000.0 AS median_minutes,
       sum(us) / count(*) / 60000000.0 AS mean_minutes,
       max(us) / 60000000.0 AS max_minutes
FROM r GROUP BY 1
"""


def clean_channel_conversion(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """conversion_by_channel over cleaned channel names.

    Stored channels carry case and spacing variants and raw tracking strings;
    here they are trimmed and lower-cased, unknown values become 'other' and
    NULL becomes 'unknown', so the report has one row per real channel.
    """

    cleaned = sessions.select("session_id", canonical_channel("channel").alias("channel")).distinct()
    flagged = with_goal_flag(cleaned, events)
    return (_conversion(flagged, "channel", sessions_name="total_sessions")
            .orderBy(F.desc("conversion_rate"), "channel"))


CLEAN_CHANNEL_CONVERSION_SQL = """
WITH p AS (SELECT DISTINCT session_id FROM funnel_events WHERE event_type = 'purchase'),
s AS (SELECT DISTINCT session_id,
             CASE WHEN channel IS NULL THEN 'unknown'
                  WHEN lower(trim(channel)) IN ('organic', 'paid_search', 'paid_social', 'referral', 'email')
                    THEN lower(trim(channel))
                  ELSE 'other' END AS channel
      FROM sessions)
SELECT s.channel, count(*) AS total_sessions, count(p.session_id) AS purchasing_sessions,
       count(p.session_id) / count(*) AS conversion_rate
FROM s LEFT JOIN p USING (session_id) GROUP BY 1
"""


def funnel_drop_off_by_channel(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Share of sessions lost between consecutive funnel steps, per week and cleaned channel.

    A session is at a step if it has such an event at any time, and is lost if it has none of the
    next step. loss_rank is 1 for the highest loss of a week; ties share a rank.
    """
    channel = canonical_channel(F.regexp_replace("channel", r"(?U)^\s+|\s+$", ""))
    visits = (sessions.dropDuplicates(["session_id"])
              .select("session_id", channel.alias("channel"), week_start(utc_day("started_at")).alias("week_start")))
    steps = (events.where(F.col("event_type").isin(*FUNNEL_STEPS) & F.col("session_id").isNotNull())
             .groupBy("session_id").agg(F.collect_set("event_type").alias("_steps")))  # at most four
    moves = F.explode(F.array(*[F.struct(F.lit(a).alias("from_step"), F.lit(b).alias("to_step"))
                                for a, b in zip(FUNNEL_STEPS, FUNNEL_STEPS[1:])]))
    at = visits.join(steps, "session_id").withColumn("_move", moves).select("*", "_move.*").where(
        F.array_contains("_steps", F.col("from_step")))
    lost = (~F.array_contains("_steps", F.col("to_step"))).cast("bigint")
    cells = at.groupBy("week_start", "channel", "from_step", "to_step").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(lost).alias("lost_sessions"))
    rated = cells.withColumn("loss_rate", ratio(F.col("lost_sessions"), F.col("sessions")))
    by_loss = Window.partitionBy("week_start").orderBy(F.desc("loss_rate"))
    return rated.withColumn("loss_rank", F.rank().over(by_loss).cast("bigint"))


def conversion_change_breakdown(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Why overall conversion changed from the calendar month before, by cleaned channel.

    rate_effect is the part due to the channel converting differently, mix_effect the part due to its
    share of the sessions. All effects of a month add up to the change. A month that follows one
    without sessions has no rows.
    """
    visits = distinct_sessions(sessions, month_start(utc_day("started_at")).alias("month"), trimmed_channel().alias("channel"))
    cells = with_goal_flag(visits, events).groupBy("month", "channel").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("purchased").alias("bought"))
    none = F.lit(0).cast("bigint")
    now = F.struct("month", none.alias("n0"), none.alias("b0"), F.col("n").alias("n1"), F.col("bought").alias("b1"))
    later = F.struct(F.add_months("month", 1).alias("month"), F.col("n").alias("n0"), F.col("bought").alias("b0"),
                     none.alias("n1"), none.alias("b1"))
    sums = cells.select("channel", F.explode(F.array(now, later)).alias("m")).groupBy("m.month", "channel").agg(
        *[F.sum(f"m.{c}").alias(c) for c in ("n0", "b0", "n1", "b1")])
    total = lambda c: F.sum(c).over(Window.partitionBy("month"))
    rates = sums.select(
        "month", "channel", ratio(F.col("n0"), total("n0")).alias("w0"), ratio(F.col("n1"), total("n1")).alias("w1"),
        ratio(F.col("b0"), F.col("n0")).alias("r0"), ratio(F.col("b1"), F.col("n1")).alias("r1"),
        ((ratio(total("b0"), total("n0")) + ratio(total("b1"), total("n1"))) / 2).alias("overall"))
    before, after = F.coalesce("r0", "r1"), F.coalesce("r1", "r0")
    return rates.where(F.col("overall").isNotNull()).select(
        "month", "channel", "w0", "w1", "r0", "r1", ((F.col("w0") + F.col("w1")) / 2 * (after - before)).alias("rate_effect"),
        ((F.col("w1") - F.col("w0")) * ((before + after) / 2 - F.col("overall"))).alias("mix_effect"))


CONVERSION_CHANGE_BREAKDOWN_SQL = r"""
WITH s AS (SELECT DISTINCT session_id, CAST(date_trunc('month', timezone('UTC', started_at)) AS DATE) AS month,
                  lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS name FROM sessions),
c AS (SELECT month, CASE WHEN name IS NULL THEN 'unknown' WHEN name IN ('organic', 'paid_search', 'paid_social', 'referral', 'email')
                         THEN name ELSE 'other' END AS channel, count(*) AS n,
             count(*) FILTER (WHERE session_id IN (SELECT session_id FROM funnel_events WHERE event_type = 'purchase')) AS b
      FROM s GROUP BY 1, 2),
m AS (SELECT month, sum(n) AS n, sum(b) / sum(n) AS rate FROM c GROUP BY month),
p AS (SELECT q.month, o.month AS earlier, o.n AS all0, q.n AS all1, (o.rate + q.rate) / 2 AS overall
      FROM m AS q JOIN m AS o ON o.month + INTERVAL 1 MONTH = q.month),
k AS (SELECT DISTINCT p.*, channel FROM p JOIN c ON c.month IN (p.month, earlier)),
r AS (SELECT k.month, k.channel, overall, coalesce(x.n, 0) / all0 AS w0, coalesce(y.n, 0) / all1 AS w1, x.b / x.n AS r0, y.b / y.n AS r1
      FROM k LEFT JOIN c AS x ON x.month = earlier AND x.channel = k.channel
             LEFT JOIN c AS y ON y.month = k.month AND y.channel = k.channel)
SELECT month, channel, w0, w1, r0, r1, (w0 + w1) / 2 * (coalesce(r1, r0) - coalesce(r0, r1)) AS rate_effect,
       (w1 - w0) * ((coalesce(r0, r1) + coalesce(r1, r0)) / 2 - overall) AS mix_effect
FROM r
"""
