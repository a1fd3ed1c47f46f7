"""Command-line entry point for scheduled runs.

    python -m dailyseries refresh TABLES STORE [--format parquet]
    python -m dailyseries refresh-from-files MANIFEST STORE [--format parquet]
    python -m dailyseries refresh-run MANIFEST STORE CHANNEL RUN_AT [--format parquet]
    python -m dailyseries merge-files TABLES MERGED [--by day]
    python -m dailyseries export-monthly TABLES OUT [--start 2020-12]

``refresh`` cleans both feeds of the TABLES folder, stores the ``cases`` and
``doses`` collections in STORE, consolidates them and stores ``daily``; it
exits non-zero at the first failing step. ``refresh-from-files`` does the same from
the delivered files that the MANIFEST table lists. ``refresh-run`` loads only the
files that a run of CHANNEL started at RUN_AT (local time, ``2021-03-01T16:05``) has to
load. ``merge-files`` applies the files that are not applied yet to the daily and
monthly tables in MERGED, which is what a frequent run should do. ``export-monthly`` writes the
cumulative monthly table as ';'-separated text. The session comes from
``spark-submit`` (master, memory, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime

from pyspark.sql import functions as F

from dailyseries.plans import jobs, merge, monthly_merge
from dailyseries.session import build_session
from dailyseries.sources.collections import Store


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="dailyseries")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="clean, store and consolidate the feeds")
    refresh.add_argument("tables")
    refresh.add_argument("store")
    refresh.add_argument("--format", default="parquet")
    from_files = sub.add_parser("refresh-from-files", help="land delivered files, then refresh from them")
    from_files.add_argument("manifest", help="Parquet table of the files: file_id, kind, uri, encoding")
    from_files.add_argument("store")
    from_files.add_argument("--format", default="parquet")
    one_run = sub.add_parser("refresh-run", help="load, clean, store and consolidate the files of one scheduled run")
    one_run.add_argument("manifest", help="Parquet table of the files, with channel, published_on and received_at")
    one_run.add_argument("store")
    one_run.add_argument("channel")
    one_run.add_argument("run_at", type=datetime.fromisoformat)
    one_run.add_argument("--format", default="parquet")
    merged = sub.add_parser("merge-files", help="apply new files to the merged daily and monthly tables")
    merged.add_argument("tables")
    merged.add_argument("merged")
    merged.add_argument("--by", choices=["day", "quarter", "year"], default="quarter", help="arrival period that makes a batch")
    export = sub.add_parser("export-monthly", help="write the cumulative monthly table as text")
    export.add_argument("tables")
    export.add_argument("out")
    export.add_argument("--start", default="2020-12")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "refresh":
        daily = jobs.refresh_collections(spark, args.tables, Store(args.store, args.format))
        print(f"daily rows: {daily.count()}")
    elif args.command == "refresh-from-files":
        daily = jobs.refresh_from_files(spark, spark.read.parquet(args.manifest), Store(args.store, args.format))
        print(f"daily rows: {daily.count()}")
    elif args.command == "refresh-run":
        daily = jobs.refresh_run(spark, args.channel, args.run_at, spark.read.parquet(args.manifest), Store(args.store, args.format))
        print(f"daily rows: {daily.count()}")
    elif args.command == "merge-files":
        periods = {"day": F.date_format("received_at", "yyyy-MM-dd"), "quarter": merge.quarter_of(), "year": merge.year_of()}
        months = monthly_merge.upsert_monthly_from_files(spark, args.tables, args.merged, periods[args.by])
        print(f"monthly rows: {months.count()}")
    else:
        rows = jobs.export_monthly_csv(spark, args.tables, args.start, args.out)
        print(f"monthly rows written: {rows.count()}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
