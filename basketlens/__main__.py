"""Command line: run the shop jobs over a folder of raw tables.

    python -m basketlens report   RAW_DIR OUT_DIR   # store tables, 9 CSV results, 7 findings
    python -m basketlens load     RAW_DIR OUT_DIR   # store the four tables as Parquet
    python -m basketlens export   RAW_DIR OUT_DIR   # save the nine analyses as CSV
    python -m basketlens run-sql  RAW_DIR SQL_DIR OUT_DIR
    python -m basketlens dedup    RAW_DIR OUT_DIR
    python -m basketlens quarantine RAW_DIR OUT_DIR
    python -m basketlens show     RAW_DIR REPORT    # print one report, e.g. daily_kpis
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from basketlens.plans import folder_jobs, maintenance, report
from basketlens.session import build_session
from basketlens.sources import read_shop_table, read_shop_tables, saved_queries, storage


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["report", "load", "export", "run-sql", "dedup",
                                            "quarantine", "show"])
    parser.add_argument("paths", nargs="+")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    started_here = SparkSession.getActiveSession() is None
    spark = build_session(master=args.master)
    raw, rest = args.paths[0], args.paths[1:]
    if args.command == "report":
        out = report.shop_kpi_report(spark, raw, rest[0])
    elif args.command == "load":
        out = storage.load_shop_tables(spark, raw, rest[0])
    elif args.command == "export":
        out = report.export_kpi_results(spark, read_shop_tables(spark, raw), rest[0])
    elif args.command == "run-sql":
        storage.register_tables(spark, read_shop_tables(spark, raw))
        out = saved_queries.run_saved_queries(spark, rest[0], rest[1])
    elif args.command == "dedup":
        out = maintenance.dedup_shop_tables(spark, read_shop_tables(spark, raw), rest[0])
    elif args.command == "quarantine":
        out = maintenance.quarantine_orders(spark, read_shop_table(spark, raw, "shop_orders"),
                                            read_shop_table(spark, raw, "sessions"),
                                            f"{rest[0]}/clean_orders", f"{rest[0]}/quarantined_orders")
        out = out.groupBy("reason").count()
    else:
        out = getattr(folder_jobs, rest[0])(spark, raw)
    out.show(100, truncate=False)
    if started_here:
        spark.stop()


if __name__ == "__main__":
    main()
