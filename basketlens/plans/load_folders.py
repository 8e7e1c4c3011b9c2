"""Stored tables that grow load by load, each load in a numbered folder beside the earlier ones.

A folder counts once its last part, ``done``, is written, so all tables of a load appear at once, and a
load that stopped on the way has no effect. A merged load holds whole tables: folders before it are no
longer read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _found(spark: SparkSession, pattern: str) -> list:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    return [s.getPath() for s in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []]


def complete_loads(spark: SparkSession, root: str) -> tuple[list[int], int]:
    """Numbers of the complete loads, and the first number that no load has begun to use."""
    begun = [int(p.getName()) for p in _found(spark, f"{root}/*")]
    done = [int(p.getParent().getParent().getName()) for p in _found(spark, f"{root}/*/done/_SUCCESS")]
    return sorted(done), max(begun, default=-1) + 1


def read_loads(spark: SparkSession, root: str, table: str, schema) -> DataFrame:
    """The rows of a table in all folders that count, with the number of their folder as ``load``."""
    done, _ = complete_loads(spark, root)
    if not done:
        return spark.createDataFrame([], schema).withColumn("load", F.lit(0))
    merged = spark.read.parquet(*[f"{root}/{n}/done" for n in done]).where("merged").agg(F.max("load")).first()[0]
    parts = [spark.read.schema(schema).parquet(f"{root}/{n}/{table}").withColumn("load", F.lit(n)) for n in done if n >= (merged or 0)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def latest_rows(rows: DataFrame, key: str) -> DataFrame:
    """Of each key the rows of the last load that has it."""
    last = F.max("load").over(Window.partitionBy(key))
    return rows.withColumn("_last", last).where("load = _last").drop("_last", "load")


def finish_load(spark: SparkSession, root: str, number: int, merged: bool) -> None:
    """Let a load count, now that all its tables are written."""
    spark.createDataFrame([(number, merged)], "load int, merged boolean").coalesce(1).write.parquet(f"{root}/{number}/done")
