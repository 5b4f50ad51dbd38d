"""Command line: run the migration over a folder of landed tables into a target folder.

    python -m migrakit --data DIR --target DIR [--receipts-and-shipments] [--sheet FILE.csv]
                       [--export DIR] [--run-ts 'YYYY-MM-DD HH:MM:SS']

Prints the per-job report (job, target_table, inserted, rejected). Run it under spark-submit
on a cluster; locally it starts a local session.
"""

from __future__ import annotations

import argparse
from datetime import datetime

from pyspark.sql import SparkSession

from migrakit.operators.columns import run_timestamp
from migrakit.plans.runner import migrate_all
from migrakit.session import apply_recommended, ensure_checkpoint_dir
from migrakit.sources.files import csv_scan
from migrakit.sources.schemas import STOCK_SHEET_COLUMNS
from migrakit.sources.store import TargetStore
from migrakit.sources.tables import legacy_database, target_database


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="migrakit", description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of landed Parquet tables")
    parser.add_argument("--target", required=True, help="folder the target loads are written to")
    parser.add_argument(
        "--receipts-and-shipments",
        action="store_true",
        help="also migrate goods receipts and shipments: headers, lines and opening inventory",
    )
    parser.add_argument(
        "--sheet", help="stock sheet CSV with header Code,Area,Particular,Qty,Rate, or a folder of such files sharing one header"
    )
    parser.add_argument("--export", help="folder for the CSV snapshot of the legacy tables")
    parser.add_argument("--run-ts", help="audit time; default now")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("migrakit").getOrCreate()
    apply_recommended(spark)
    ensure_checkpoint_dir(spark)
    run_ts = run_timestamp(datetime.fromisoformat(args.run_ts) if args.run_ts else None)
    sheet = csv_scan(spark, args.sheet, STOCK_SHEET_COLUMNS) if args.sheet else None
    store = TargetStore(spark, args.target, target_database(spark, args.data))
    report = migrate_all(
        legacy_database(spark, args.data),
        store,
        run_ts,
        receipts_and_shipments=args.receipts_and_shipments,
        sheet=sheet,
        sheet_order="line_no",
        export_root=args.export,
    )
    report.show(truncate=False)


if __name__ == "__main__":
    main()
