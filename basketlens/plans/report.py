"""The whole reporting run: store raw tables, save the nine analyses, save the findings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators import findings, funnel, quality, retention, revenue, shipping
from basketlens.sources.shop_tables import read_shop_tables
from basketlens.sources.storage import counts_table, export_csv, load_csv, load_shop_tables

_D, _L, _S, _F = T.DateType(), T.LongType(), T.StringType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Saved result names of the nine analyses, in run order, with their result schemas.
RESULT_SCHEMAS: dict[str, T.StructType] = {
    "01_daily_kpis": _schema(("order_date", _D), ("orders", _L), ("customers", _L),
                             ("revenue", _F), ("aov", _F)),
    "02_funnel_counts": _schema(("step", _S), ("events", _L), ("sessions", _L)),
    "03_conversion_by_channel": _schema(("channel", _S), ("total_sessions", _L),
                                        ("purchasing_sessions", _L), ("conversion_rate", _F)),
    "04_cohort_retention": _schema(("cohort_month", _D), ("months_since", _L), ("cohort_size", _L),
                                   ("active_customers", _L), ("retention_rate", _F)),
    "05_shipping_speed_impact": _schema(("delivery_bucket", _S), ("orders", _L),
                                        ("refund_rate", _F), ("cancel_rate", _F)),
    "06_repeat_purchase_rate": _schema(("customers_with_delivered_orders", _L),
                                       ("repeat_customers", _L), ("repeat_purchase_rate", _F)),
    "07_aov_by_channel": _schema(("channel", _S), ("orders", _L), ("customers", _L), ("aov", _F),
                                 ("revenue", _F), ("first_order_date", _D), ("last_order_date", _D)),
    "08_integrity_orders_session_match": _schema(("orders_total", _L),
                                                 ("orders_missing_session", _L),
                                                 ("missing_rate", _F)),
    "09_weekly_revenue_by_channel": _schema(("week_start", _D), ("channel", _S), ("orders", _L),
                                            ("revenue", _F), ("aov", _F)),
}


def kpi_results(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The nine shop analyses keyed by their saved result names."""
    c, s, e, o = (tables["customers"], tables["sessions"], tables["funnel_events"],
                  tables["shop_orders"])
    return {
        "01_daily_kpis": revenue.daily_kpis(o),
        "02_funnel_counts": funnel.funnel_counts(e),
        "03_conversion_by_channel": funnel.conversion_by_channel(s, e),
        "04_cohort_retention": retention.cohort_retention(c, o),
        "05_shipping_speed_impact": shipping.shipping_speed_impact(o),
        "06_repeat_purchase_rate": retention.repeat_purchase_rate(o),
        "07_aov_by_channel": revenue.aov_by_channel(o, s),
        "08_integrity_orders_session_match": quality.order_session_integrity(o, s),
        "09_weekly_revenue_by_channel": revenue.weekly_revenue_by_channel(o, s),
    }


def read_results(spark: SparkSession, results_dir: str) -> dict[str, DataFrame | None]:
    """Saved analysis results read back with their schemas; None for a missing one."""
    return {name: load_csv(spark, f"{results_dir.rstrip('/')}/{name}", schema)
            for name, schema in RESULT_SCHEMAS.items()}


def export_kpi_results(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Compute the nine analyses, save each as CSV with a header under out_dir, replacing
    earlier copies, and return (result_name, rows_written) counted from the saved files."""
    for name, df in kpi_results(tables).items():
        export_csv(df, f"{out_dir.rstrip('/')}/{name}")
    saved = read_results(spark, out_dir)
    return counts_table(saved, "result_name", "rows_written")


def findings_from_results(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven headline findings computed from the nine analysis results."""
    return {
        "latest_day_kpis": findings.latest_day_kpis(results["01_daily_kpis"]),
        "top_conversion_channel": findings.top_conversion_channel(results["03_conversion_by_channel"]),
        "top_aov_channel": findings.top_aov_channel(results["07_aov_by_channel"]),
        "repeat_summary": findings.repeat_summary(results["06_repeat_purchase_rate"]),
        "funnel_snapshot": findings.funnel_snapshot(results["02_funnel_counts"]),
        "cohort_sample": findings.cohort_sample(results["04_cohort_retention"]),
        "top_refund_bucket": findings.top_refund_bucket(results["05_shipping_speed_impact"]),
    }


def shop_kpi_report(spark: SparkSession, raw_root: str, out_root: str) -> DataFrame:
    """Store the raw tables, save the nine analyses and the seven findings under out_root.

    Layout: <out_root>/tables/<table>.parquet, <out_root>/results/<name>/ (CSV) and
    <out_root>/findings/<name>/ (CSV). Every output replaces its earlier copy, so
    a rerun after a stop gives the same files. Returns (output_name, rows), 20 rows.
    """
    out_root = out_root.rstrip("/")
    stored = load_shop_tables(spark, raw_root, f"{out_root}/tables")
    tables = read_shop_tables(spark, f"{out_root}/tables")
    saved = export_kpi_results(spark, tables, f"{out_root}/results")
    picked = findings_from_results(read_results(spark, f"{out_root}/results"))
    for name, df in picked.items():
        export_csv(df, f"{out_root}/findings/{name}", single_file=True)
    saved_findings = {name: spark.read.option("header", True).schema(df.schema)
                      .csv(f"{out_root}/findings/{name}") for name, df in picked.items()}
    return (stored.select(F.col("table_name").alias("output_name"), F.col("rows_written").alias("rows"))
            .unionByName(saved.select(F.col("result_name").alias("output_name"),
                                      F.col("rows_written").alias("rows")))
            .unionByName(counts_table(saved_findings, "output_name", "rows")))
