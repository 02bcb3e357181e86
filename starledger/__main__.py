"""Command line: run the daily ETL, a refresh, or any query.

    python -m starledger etl --input /data/input --output /data/star --date 2024-06-30
    python -m starledger refresh --input /data/input --output /data/star --date 2024-06-29 --date 2024-06-30
    python -m starledger query daily_active_users --tables /data/drop --out /data/reports/dau

The same file works with ``spark-submit``; the session comes from the
launcher's settings (master, executors, ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from starledger.plans import jobs, star
from starledger.session import create_session
from starledger.sources.readers import READ_FORMATS
from starledger.sources.sinks import WRITE_FORMATS, save_table


def _query_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starledger")
    sub = parser.add_subparsers(dest="command", required=True)

    etl = sub.add_parser("etl", help="build and save the star of one logical date")
    etl.add_argument("--input", required=True, help="input root holding <tier>/<year>/<month>/<day>/")
    etl.add_argument("--output", required=True, help="output root for snapshots")
    etl.add_argument("--date", required=True, help="logical date, YYYY-MM-DD")
    etl.add_argument("--tier", default="full", choices=["full", "sample"])
    etl.add_argument("--format", default="parquet", choices=WRITE_FORMATS)

    refresh = sub.add_parser("refresh", help="rebuild the snapshots of several logical dates")
    refresh.add_argument("--input", required=True)
    refresh.add_argument("--output", required=True)
    refresh.add_argument("--date", required=True, action="append", help="repeat for each date")
    refresh.add_argument("--tier", default="full", choices=["full", "sample"])
    refresh.add_argument("--format", default="parquet", choices=WRITE_FORMATS)

    for command in (etl, refresh):
        command.add_argument("--input-format", default="parquet", choices=READ_FORMATS)
        command.add_argument(
            "--file", action="append", default=[], metavar="TABLE=NAME", help="file of an input that isn't TABLE.FORMAT"
        )

    query = sub.add_parser("query", help="run one query over a folder of tables")
    query.add_argument("name", choices=_query_names())
    query.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    query.add_argument("--out", help="save the result here instead of printing it")
    query.add_argument("--format", default="parquet", choices=WRITE_FORMATS)
    query.add_argument("--show", type=int, default=20, help="rows to print when not saving")

    args = parser.parse_args(argv)
    spark = create_session(f"starledger-{args.command}")
    if args.command in ("etl", "refresh"):
        build = star.run_daily_etl if args.command == "etl" else star.daily_refresh
        paths = dict(x.split("=", 1) for x in args.file)
        build(
            spark, args.input, args.output, args.date, args.tier, args.format, args.input_format, paths=paths
        ).show(100)
    else:
        result = getattr(jobs, args.name)(spark, args.tables)
        if args.out:
            save_table(result, args.out, args.format)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
