"""A copy of the shop tables that can be shared publicly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.calendar import month_start
from basketlens.functions.categories import FUNNEL_STEPS, clean_state, trimmed_channel
from basketlens.session import stored
from basketlens.sources.outputs import replace_parquet
from basketlens.sources.shop_tables import table_path

#: So many customers at least share what the copy tells about each of them.
MIN_SHARED = 10
EVENT_TYPES = (*FUNNEL_STEPS, "search", "remove_from_cart", "error")
STATUSES = ("delivered", "refunded", "canceled")
TRAITS = ("signup_month", "state", "acquisition_channel")


def public_key(secret: str, kind: str, key: str) -> Column:
    """A new key that is always the same for a key of this kind and can't be told without the secret; NULL for NULL.

    It is 128 bits of the digest in 22 characters, as keys are most of the copy.
    """
    inner = F.sha2(F.concat(F.lit(f"{secret}:{kind}:"), F.col(key).cast("string")), 256)
    digest = F.sha2(F.concat(F.lit(f"{secret}:"), inner), 256)
    return F.substring(F.base64(F.unhex(F.substring(digest, 1, 32))), 1, 22)


def _listed(column: str, values: tuple[str, ...]) -> Column:
    """Values of the list as they are, so that reports on the copy agree; NULL stays NULL and all else is 'other'."""
    return F.when(F.col(column).isNull() | F.col(column).isin(*values), F.col(column)).otherwise("other").alias(column)


def shared_traits(customers: DataFrame) -> DataFrame:
    """(customer_id, *TRAITS, kept): what at least MIN_SHARED customers have in common.

    While fewer share all three, first the state becomes NULL, then the channel, then the month. If too few
    customers are left with nothing but NULLs, these aren't kept. The groups are as few as months, states and
    channels allow, so only their counts are compared.
    """
    cleaned = stored(customers.select("customer_id", month_start("signup_date").alias("signup_month"), clean_state().alias("state"),
                                      trimmed_channel("acquisition_channel").alias("acquisition_channel")), "customer-traits")
    groups = cleaned.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).select(*[F.col(t).alias(f"_{t}") for t in TRAITS], *TRAITS, "n")
    few = F.sum("n").over(Window.partitionBy(*TRAITS)) < MIN_SHARED
    for trait in ("state", "acquisition_channel", "signup_month"):
        groups = groups.withColumn("_few", few).withColumn(trait, F.when(~F.col("_few"), F.col(trait)))
    groups = groups.withColumn("kept", ~few).drop("_few", "n")
    same = F.lit(True)
    for trait in TRAITS:
        same = same & cleaned[trait].eqNullSafe(groups[f"_{trait}"])
    return cleaned.join(groups, same).select("customer_id", *[groups[t] for t in TRAITS], "kept")


def public_safe_copy(spark: SparkSession, tables: dict[str, DataFrame], target_root: str, secret: str) -> DataFrame:
    """Write public copies of all four tables to a folder, and return that of customers.

    All keys are replaced by public_key(), so the copies still join. Free text becomes 'other', and rows are stored
    in the order of their new keys, which tells nothing about the old ones. Customers who stand out are left out,
    with their sessions, events and orders. The secret shows in Spark's query plans: keep event logs private too.
    """
    people = stored(shared_traits(tables["customers"]), "shared-traits")
    gone = [r.customer_id for r in people.where("NOT kept").select("customer_id").collect()]  # fewer than MIN_SHARED
    stays = ~F.coalesce(F.col("customer_id").isin(gone), F.lit(False))
    sessions, events, orders = (tables[t] for t in ("sessions", "funnel_events", "shop_orders"))
    if gone:
        visits = stored(sessions.where(~stays).select("session_id").distinct(), "left-out-sessions")
        events, orders = (t.join(visits, "session_id", "left_anti") for t in (events, orders.where(stays)))
    key = lambda kind: public_key(secret, kind, f"{kind}_id").alias(f"{kind}_id")

    def by_new_key(rows: DataFrame, kind: str) -> DataFrame:
        """Rows in the order of their new keys, still with the old ones, which are shorter to move and sort."""
        new = public_key(secret, kind, f"{kind}_id")
        return rows.repartition(new).sortWithinPartitions(new)

    copies = {
        "customers": by_new_key(people.where("kept"), "customer").select(public_key(secret, "customer", "customer_id").alias("public_id"), *TRAITS),
        "sessions": by_new_key(sessions.where(stays), "session").select(key("session"), key("customer"), trimmed_channel().alias("channel"), "started_at"),
        "funnel_events": by_new_key(events, "event").select(key("event"), key("session"), _listed("event_type", EVENT_TYPES), "event_time"),
        "shop_orders": by_new_key(orders, "order").select(key("order"), key("customer"), key("session"), "order_date", "subtotal", "discount",
                                     "shipping_fee", "total_amount", _listed("status", STATUSES), "delivered_date")}
    for name, copy in copies.items():
        replace_parquet(copy, table_path(target_root, name))
    return spark.read.schema(copies["customers"].schema).parquet(table_path(target_root, "customers"))


PUBLIC_TRAITS_SQL = r"""
WITH c AS (SELECT date_trunc('month', signup_date)::DATE AS m, state, regexp_replace(state, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS s,
                  acquisition_channel AS a, regexp_replace(lower(acquisition_channel), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t FROM customers),
r0 AS (SELECT m, CASE WHEN state IS NULL THEN 'unknown' WHEN regexp_full_match(s, '[A-Za-z]{2}') THEN upper(s) ELSE 'other' END AS s,
              CASE WHEN a IS NULL THEN 'unknown' WHEN t IN ('organic', 'paid_search', 'paid_social', 'referral', 'email') THEN t
                   ELSE 'other' END AS a FROM c),
r1 AS (SELECT m, CASE WHEN count(*) OVER (PARTITION BY m, s, a) >= 10 THEN s END AS s, a FROM r0),
r2 AS (SELECT m, s, CASE WHEN count(*) OVER (PARTITION BY m, s, a) >= 10 THEN a END AS a FROM r1),
r3 AS (SELECT CASE WHEN count(*) OVER (PARTITION BY m, s, a) >= 10 THEN m END AS m, s, a FROM r2)
SELECT m AS signup_month, s AS state, a AS acquisition_channel FROM r3 QUALIFY count(*) OVER (PARTITION BY m, s, a) >= 10
"""
