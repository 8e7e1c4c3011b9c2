"""Read the four shop tables from a folder, checked against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.schemas import FEED_TABLES, SHOP_TABLES, conform


def table_path(root: str, name: str) -> str:
    """Location of a shop table under a folder: <root>/<name>.parquet (file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_shop_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one shop table or feed, failing if a declared column is missing or mistyped."""
    known = SHOP_TABLES | FEED_TABLES
    if name not in known:
        raise KeyError(f"unknown shop table {name!r}")
    df = spark.read.parquet(table_path(root, name))
    return conform(df, known[name], name)


def read_shop_tables(spark: SparkSession, root: str,
                     names: tuple[str, ...] = tuple(SHOP_TABLES)) -> dict[str, DataFrame]:
    """Read several shop tables into a name -> DataFrame dictionary."""
    return {name: read_shop_table(spark, root, name) for name in names}
