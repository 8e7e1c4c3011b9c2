"""Table maintenance jobs: deduplicated copies, quarantine split, incremental KPI merge
and keyed upserts. Each job can be rerun, also after a stop, with the same result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.common import delivered_orders
from basketlens.operators.quality import classify_orders
from basketlens.operators.revenue import daily_kpi_rows
from basketlens.schemas import SHOP_ORDERS, TABLE_KEYS
from basketlens.session import checkpoint_root
from basketlens.sources.shop_tables import read_shop_table, table_path
from basketlens.sources.storage import path_exists
from basketlens.sources.outputs import replace_parquet


def _with(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    """schema plus one more nullable column (a copy; the original is unchanged)."""
    return T.StructType([*schema.fields, T.StructField(name, dtype)])


def _dynamic_overwrite(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace only the partitions present in df, leaving the others as stored."""
    replace_parquet(df, path, partition_cols, only_written_partitions=True)


def _in_out_counts(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    marks = (before.select(F.lit(1).alias("_in"), F.lit(0).alias("_out"))
             .unionByName(after.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))))
    return marks.agg(F.lit(name).alias("table_name"),
                     F.coalesce(F.sum("_in"), F.lit(0)).cast("bigint").alias("rows_in"),
                     F.coalesce(F.sum("_out"), F.lit(0)).cast("bigint").alias("rows_out"))


def dedup_shop_tables(spark: SparkSession, tables: dict[str, DataFrame], target_root: str,
                      names=("sessions", "funnel_events", "shop_orders")) -> DataFrame:
    """Write one row per key of each table to <target_root>/<name>.parquet, replacing
    earlier copies. Returns (table_name, rows_in, rows_out).

    Dropping duplicates by key is an aggregation that combines map-side, so a
    key repeated millions of times is reduced in each task before the shuffle.
    """
    out = None
    for name in names:
        df = tables[name]
        replace_parquet(df.dropDuplicates([TABLE_KEYS[name]]), table_path(target_root, name))
        part = _in_out_counts(name, df, read_shop_table(spark, target_root, name))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_orders(spark: SparkSession, orders: DataFrame, sessions: DataFrame,
                      clean_path: str, quarantine_path: str) -> DataFrame:
    """Write orders fit for reporting to clean_path and the others, with the first rule
    they break, to quarantine_path. Returns (order_id, reason) read back from both."""
    classified = classify_orders(orders, sessions)
    replace_parquet(classified.where(F.col("reason").isNull()).drop("reason"), clean_path)
    replace_parquet(classified.where(F.col("reason").isNotNull()), quarantine_path)
    clean = spark.read.parquet(clean_path).select("order_id", F.lit(None).cast("string").alias("reason"))
    held = spark.read.parquet(quarantine_path).select("order_id", "reason")
    return clean.unionByName(held)


KPI_COLUMNS = ("order_date", "orders", "customers", "revenue", "aov")


def merge_daily_kpis(spark: SparkSession, batch: DataFrame, batch_id: str, store_root: str) -> DataFrame:
    """Merge a batch of orders into a stored daily KPI table, rewriting only its days.

    The store keeps the delivered rows of every merged batch (partitioned by
    batch, so merging the same batch again replaces it) and the KPI table
    partitioned by day. Days that occur among the batch's delivered rows are
    recomputed from the stored rows of all batches; other days keep their row.
    Returns the stored KPI table after the merge.
    """
    root = store_root.rstrip("/")
    rows_path, kpi_path = f"{root}/delivered_rows", f"{root}/daily_kpis"
    delivered = delivered_orders(batch).select(*[f.name for f in SHOP_ORDERS.fields])
    _dynamic_overwrite(delivered.withColumn("batch_id", F.lit(str(batch_id))), rows_path, "batch_id")
    touched = delivered.select(F.col("order_date").alias("_day")).distinct()
    if not path_exists(spark, rows_path):
        return read_daily_kpis(spark, kpi_path)
    stored_rows = spark.read.schema(_with(SHOP_ORDERS, "batch_id", T.StringType())).parquet(rows_path)
    affected = stored_rows.join(touched, stored_rows["order_date"].eqNullSafe(touched["_day"]),
                                "left_semi")
    recomputed = daily_kpi_rows(affected.drop("batch_id")).select(*KPI_COLUMNS)
    # Days whose recomputed row equals the stored one are left alone, so merging the
    # same batch again rewrites nothing. The changed rows are checkpointed first, so
    # the write does not read the table it replaces partitions of.
    stored = read_daily_kpis(spark, kpi_path)
    same = F.lit(True)
    for c in KPI_COLUMNS:
        same = same & recomputed[c].eqNullSafe(stored[c])
    changed = recomputed.join(stored, same, "left_anti")
    checkpoint_root(spark)
    changed = changed.checkpoint(eager=True)
    # One task per touched day writes that day's single row: one file per partition.
    _dynamic_overwrite(changed.repartition("order_date"), kpi_path, "order_date")
    return read_daily_kpis(spark, kpi_path)


KPI_SCHEMA = "order_date date, orders bigint, customers bigint, revenue double, aov double"


def read_daily_kpis(spark: SparkSession, kpi_path: str) -> DataFrame:
    """The stored daily KPI table in its column order, sorted by day (empty before any day)."""
    if not path_exists(spark, kpi_path):
        return spark.createDataFrame([], KPI_SCHEMA)
    stored = spark.read.schema(KPI_SCHEMA).parquet(kpi_path)
    return (stored.select(F.col("order_date").cast("date").alias("order_date"),
                          *[F.col(c) for c in KPI_COLUMNS[1:]])
            .orderBy(F.asc_nulls_last("order_date")))


def upsert_orders(spark: SparkSession, batch: DataFrame, table_root: str, buckets: int = 64) -> DataFrame:
    """Upsert a batch into a stored orders table keyed by order_id; returns the table.

    The table consists of hash buckets of order_id. The buckets that the batch touches are written
    once, as new versions beside the old ones, and then a small list of the current versions is
    written. A stop before the list is complete leaves the table as it was, so the batch can be
    applied again. The bucket count is set by the first batch. Old versions stay in the folder.
    """
    root = table_root.rstrip("/")
    number, versions = _current_versions(spark, root)
    if versions:
        buckets = versions[0]["buckets"]
    cols = [f.name for f in SHOP_ORDERS.fields]
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
    incoming = batch.select(*cols).dropDuplicates(["order_id"]).withColumn("bucket", bucket)
    touched = {r[0] for r in incoming.select("bucket").distinct().collect()}  # at most the bucket count
    old = [v for v in versions if v["bucket"] in touched]
    kept = _read_versions(spark, root, old).join(incoming.select("order_id"), "order_id", "left_anti")
    version = uuid.uuid4().hex
    content = kept.select(*cols).withColumn("bucket", bucket).unionByName(incoming)
    content.write.partitionBy("bucket").parquet(f"{root}/data/{version}")
    rows = [(v["bucket"], v["version"], buckets) for v in versions if v["bucket"] not in touched]
    rows += [(b, version, buckets) for b in touched]
    (spark.createDataFrame(rows, "bucket int, version string, buckets int").coalesce(1)
     .write.mode("overwrite").parquet(f"{root}/versions/{number + 1:09d}"))
    return read_upserted_orders(spark, table_root)


def _current_versions(spark: SparkSession, root: str) -> tuple[int, list]:
    """Number and rows of the last complete list of bucket versions; (0, []) before the first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/versions/*/_SUCCESS")
    done = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    numbers = [int(s.getPath().getParent().getName()) for s in done or []]
    if not numbers:
        return 0, []
    return max(numbers), spark.read.parquet(f"{root}/versions/{max(numbers):09d}").collect()


def _read_versions(spark: SparkSession, root: str, versions: list) -> DataFrame:
    paths = [f"{root}/data/{v['version']}/bucket={v['bucket']}" for v in versions]
    return spark.read.schema(SHOP_ORDERS).parquet(*paths) if paths else spark.createDataFrame([], SHOP_ORDERS)


def read_upserted_orders(spark: SparkSession, table_root: str) -> DataFrame:
    """The stored orders table of upsert_orders with its ten declared columns."""
    root = table_root.rstrip("/")
    return _read_versions(spark, root, _current_versions(spark, root)[1])


DEDUP_SHOP_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_in, count(DISTINCT {TABLE_KEYS[t]}) AS rows_out FROM {t}"
    for t in ("sessions", "funnel_events", "shop_orders")) + "\n"
