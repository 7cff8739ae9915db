"""Command line: run the batch job, the analysis job, or any query over a data folder.

    python -m reelpulse refresh --data /data/viewing [--csv] [--as-of 2027-01-09]
    python -m reelpulse analyse [--store /shared/tables]
    python -m reelpulse query top_genre_by_country --data /data/viewing [--out /shared/out] [--rows 20]
    python -m reelpulse list
"""

from __future__ import annotations

import argparse
import inspect
import logging
import posixpath
import sys

from .config import DEFAULT_AS_OF
from .plans import etl, jobs, report
from .session import STORE_CONF, build_session


def _queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelpulse", description=__doc__.splitlines()[0])
    parser.add_argument("--master", help="Spark master; leave unset when a launcher sets it")
    parser.add_argument("--store", help=f"table store folder (default: {STORE_CONF} or the warehouse)")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="clean the inputs and replace the five reporting tables")
    refresh.add_argument("--data", required=True, help="folder holding watch_logs, movies and users parquet")
    refresh.add_argument("--as-of", default=DEFAULT_AS_OF, help="reporting day, against which tenure is measured (default: %(default)s)")
    refresh.add_argument("--csv", action="store_true", help="read watch_logs.csv, movies.csv and users.csv instead, and write the JSON report too")
    sub.add_parser("analyse", help="read the stored tables and write the JSON report")
    query = sub.add_parser("query", help="run one query")
    query.add_argument("name")
    query.add_argument("--data", required=True)
    query.add_argument("--out", help="write the result here as Parquet instead of showing it")
    query.add_argument("--rows", type=int, default=20)
    sub.add_parser("list", help="list the query names")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(_queries().items()):
            print(f"{name:34} {(fn.__doc__ or '').strip()}")
        return 0
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(master=args.master)
    if args.store:
        spark.conf.set(STORE_CONF, args.store)
    if args.command == "refresh":
        if args.csv:
            files = [posixpath.join(args.data, f"{name}.csv") for name in ("watch_logs", "movies", "users")]
            report.csv_refresh_report(spark, *files, as_of=args.as_of).show(200, truncate=False)
        else:
            etl.etl_marts_refresh(spark, args.data, as_of=args.as_of).show(truncate=False)
    elif args.command == "analyse":
        report.run_analysis(spark).show(200, truncate=False)
    else:
        queries = _queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name}; see 'list'")
        result = queries[args.name](spark, args.data)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
