"""Profile of every column of the raw shop tables: gaps, distinct values, range and skew."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.functions.calendar import utc_day
from basketlens.schemas import FEED_TABLES, SHOP_TABLES

_SECOND = 1_000_000


def _shown(value: Column, kind: T.DataType) -> Column:
    """The text of a value; times are in UTC."""
    if isinstance(kind, T.TimestampType):
        number = F.unix_micros(value)
        second = F.pmod(F.floor(number / _SECOND), F.lit(86_400))
        return F.when(value.isNotNull(), F.format_string(
            "%s %02d:%02d:%02d.%06d", utc_day(value).cast("string"), F.floor(second / 3600),
            F.floor(second / 60) % 60, second % 60, F.pmod(number, F.lit(_SECOND))))
    return value.cast("string")


def _profile_column(df: DataFrame, field: T.StructField, table: str) -> DataFrame:
    value, n = F.col("value"), F.col("n")
    values = df.groupBy(F.col(field.name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    total = lambda counted: F.coalesce(F.sum(counted), F.lit(0)).alias
    profile = values.agg(
        total(n)("rows"), total(F.when(value.isNull(), n))("null_rows"), F.count("value").alias("distinct_values"),
        F.coalesce(F.max(F.when(value.isNotNull(), n)), F.lit(0)).alias("top_value_rows"),
        F.min("value").alias("low"), F.max("value").alias("high"))
    return profile.select(
        F.lit(table).alias("table_name"), F.lit(field.name).alias("column_name"), "rows", "null_rows", "distinct_values",
        "top_value_rows", _shown(F.col("low"), field.dataType).alias("min_value"), _shown(F.col("high"), field.dataType).alias("max_value"))


def profile_table(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """One row per declared column of a table, also if the table is empty.

    Equal values are counted before they are shuffled, so a value that fills a third of a column is
    one row per task. Each column is read and counted by itself, so a task holds the distinct values
    of one column of its rows, not of all.
    """
    return reduce(DataFrame.unionByName, [_profile_column(df, f, table) for f in schema])


def profile_shop_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """profile_table() of each shop table and change feed given by name."""
    schemas = SHOP_TABLES | FEED_TABLES
    return reduce(DataFrame.unionByName, [profile_table(df, schemas[name], name) for name, df in tables.items()])


def _column_sql(table: str, field: T.StructField) -> str:
    c = field.name
    shown = f"strftime(timezone('UTC', {{}}({c})), '%Y-%m-%d %H:%M:%S.%f')" if isinstance(field.dataType, T.TimestampType) else f"CAST({{}}({c}) AS VARCHAR)"
    return f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_rows,
       count(DISTINCT {c}) AS distinct_values,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({c}) AS n FROM {table} GROUP BY {c})) AS top_value_rows,
       {shown.format("min")} AS min_value, {shown.format("max")} AS max_value FROM {table}"""


PROFILE_SHOP_TABLES_SQL = "\nUNION ALL ".join(_column_sql(table, f) for table, schema in (SHOP_TABLES | FEED_TABLES).items() for f in schema)
