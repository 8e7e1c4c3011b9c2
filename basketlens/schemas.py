"""Declared schemas of the raw shop tables, the order change feed and the checks that enforce them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("signup_date", T.DateType()),
    T.StructField("state", T.StringType()),
    T.StructField("acquisition_channel", T.StringType()),
])

SESSIONS = T.StructType([
    T.StructField("session_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("channel", T.StringType()),
    T.StructField("started_at", T.TimestampType(), False),
])

FUNNEL_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType(), False),
    T.StructField("session_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("subtotal", MONEY),
    T.StructField("discount", MONEY),
    T.StructField("shipping_fee", MONEY),
    T.StructField("total_amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("delivered_date", T.DateType()),
])

ORDER_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType(), False),
    T.StructField("order_id", T.LongType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("total_amount", MONEY),
    T.StructField("status", T.StringType()),
    T.StructField("delivered_date", T.DateType()),
])

SHOP_TABLES: dict[str, T.StructType] = {
    "customers": CUSTOMERS,
    "sessions": SESSIONS,
    "funnel_events": FUNNEL_EVENTS,
    "shop_orders": SHOP_ORDERS,
}

# Change feeds, which bring the history of a shop table.
FEED_TABLES: dict[str, T.StructType] = {"order_changes": ORDER_CHANGES}

# The first column of each shop table is its entity key.
TABLE_KEYS = {name: schema.fields[0].name for name, schema in SHOP_TABLES.items()}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def check_schema(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(f"column {field.name} is {actual[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check the declared columns and return them in declared order."""
    check_schema(df, schema, table)
    return df.select(*[f.name for f in schema.fields])
