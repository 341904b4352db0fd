"""Command line: run the load, the dashboard refresh or the audits.

    python -m crashlens load RAW_FOLDER OUT_FOLDER [--database NAME]
    python -m crashlens refresh RAW_FOLDER [--fact FACT_FOLDER] [--device V ...] [--lighting V ...]
    python -m crashlens audit RAW_FOLDER

Run it with ``spark-submit`` on a cluster (set ``spark.checkpoint.dir``); on
one machine plain ``python`` starts a local session.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from crashlens.session import apply_recommended


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="land, clean and join the raw tables; store every table")
    load.add_argument("raw_folder")
    load.add_argument("out_folder")
    load.add_argument("--database", help="also register the stored tables in this catalog database")
    refresh = sub.add_parser("refresh", help="print every dashboard chart")
    refresh.add_argument("raw_folder")
    refresh.add_argument("--fact", help="read a stored fact folder instead of joining the raw tables")
    refresh.add_argument("--device", nargs="*", help="device conditions to keep")
    refresh.add_argument("--lighting", nargs="*", help="lighting conditions to keep")
    audit = sub.add_parser("audit", help="print rows per stage and rows dropped per cleaning rule")
    audit.add_argument("raw_folder")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = apply_recommended(SparkSession.builder.appName(f"crashlens-{args.command}")).getOrCreate()
    if args.command == "load":
        from crashlens.plans.etl import run_load
        out = run_load(spark, args.raw_folder, args.out_folder, args.database)
        print(f"stored the load under {out.folder}")
    elif args.command == "refresh":
        from crashlens.plans import dashboard, reports
        if args.fact:
            rows = reports.dashboard_refresh(reports.StoredFact(spark.read.parquet(args.fact)),
                                             args.device, args.lighting)
        else:
            rows = dashboard.refresh(spark, args.raw_folder, args.device, args.lighting)
        print(*rows.columns, sep="\t")
        for row in rows.orderBy("chart", "label", "label2").toLocalIterator():
            print(*row, sep="\t")
    else:
        from crashlens.plans import audits
        audits.row_counts_job(spark, args.raw_folder).show(truncate=False)
        audits.drop_reasons_job(spark, args.raw_folder).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
