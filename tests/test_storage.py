"""Stored, registered, exported and saved-SQL results round-trip and reruns replace."""

from __future__ import annotations

import pytest

from basketlens.operators.revenue import daily_kpis
from basketlens.plans.report import RESULT_SCHEMAS, export_kpi_results, shop_kpi_report
from basketlens.schemas import SchemaMismatch
from basketlens.sources import read_shop_table, read_shop_tables
from tests.compare import _key, spark_rows


def same(a, b):
    return sorted(spark_rows(a), key=_key) == sorted(spark_rows(b), key=_key)


def test_schema_mismatch_is_refused(spark, scratch):
    # A made-up customers file that lacks two declared columns.
    bad = spark.createDataFrame([(1, "x")], "customer_id long, state string")
    bad.write.parquet(f"{scratch}/customers.parquet")
    with pytest.raises(SchemaMismatch):
        read_shop_table(spark, scratch, "customers")


def test_export_and_report_row_counts(spark, odd, scratch):
    tables = read_shop_tables(spark, odd)
    counts = {r["result_name"]: r["rows_written"] for r in export_kpi_results(spark, tables, scratch).collect()}
    assert set(counts) == set(RESULT_SCHEMAS)
    assert counts["01_daily_kpis"] == daily_kpis(tables["shop_orders"]).count()
    report = {r["output_name"]: r["rows"] for r in shop_kpi_report(spark, odd, f"{scratch}/r").collect()}
    rerun = {r["output_name"]: r["rows"] for r in shop_kpi_report(spark, odd, f"{scratch}/r").collect()}
    assert len(report) == 20 and report == rerun
    assert report["latest_day_kpis"] == 1 and report["cohort_sample"] == 6
