"""Building blocks shared by the operators: filters, session flags and skew-safe lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.measures import is_delivered

PURCHASE = "purchase"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered'."""
    return orders.where(is_delivered())


def goal_session_ids(events: DataFrame, goal: str = PURCHASE) -> DataFrame:
    """Distinct session_id of events whose type equals the goal exactly.

    The distinct is an aggregation with a map-side combine, so a session with a
    huge number of goal events collapses to one row before any shuffle.
    """
    return (events.where((F.col("event_type") == goal) & F.col("session_id").isNotNull())
            .select("session_id").distinct())


def with_goal_flag(sessions: DataFrame, events: DataFrame, flag: str = "purchased",
                   goal: str = PURCHASE) -> DataFrame:
    """sessions plus a boolean column telling whether the session has a goal event."""
    goals = goal_session_ids(events, goal).withColumn(flag, F.lit(True))
    return (sessions.join(goals, "session_id", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def step_flags(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """One row per session_id with a 0/1 column per step (named after the step).

    Only events of the listed steps are read, and the per-session aggregation
    combines map-side, so crawler sessions with millions of rows stay one row.
    """
    relevant = events.where(F.col("session_id").isNotNull() & F.col("event_type").isin(*steps))
    return relevant.groupBy("session_id").agg(*[
        F.max(F.when(F.col("event_type") == s, F.lit(1)).otherwise(F.lit(0))).alias(s)
        for s in steps])


def match_flag(df: DataFrame, key: str, lookup: DataFrame, ref_key: str | None = None,
               flag: str = "matched") -> DataFrame:
    """df plus a boolean column telling whether df[key] occurs in lookup[ref_key].

    Rows with a NULL key never match. They bypass the join, so a large share of
    NULL keys cannot pile up in the single partition that NULL hashes to.
    """
    ref_key = ref_key or key
    keys = (spread(lookup.where(F.col(ref_key).isNotNull()).select(F.col(ref_key).alias(key)), key)
            .distinct().withColumn(flag, F.lit(True)))
    present = (df.where(F.col(key).isNotNull()).join(keys, key, "left")
               .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))
    missing = df.where(F.col(key).isNull()).withColumn(flag, F.lit(False))
    return present.unionByName(missing)


def distinct_sessions(sessions: DataFrame, *cols) -> DataFrame:
    """Distinct (session_id, *cols) rows, cols being names or expressions; repeated
    session rows collapse.

    Rows are hash-partitioned by session_id first, so the distinct and the joins
    on session_id that follow (goal flags, step flags) reuse one partitioning
    instead of shuffling the sessions twice.
    """
    return spread(sessions.select("session_id", *cols), "session_id").distinct()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """df dealt out by its keys to as many tasks as the session has shuffle partitions.

    Without the number Spark merges partitions until there is one per core, and what a task
    then sorts and joins in memory grows with the table.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
