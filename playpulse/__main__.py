"""Run one query or job and write its result as Parquet.

    spark-submit --py-files playpulse.zip playpulse/__main__.py sessions_mart /data/export /data/out/sessions
    python -m playpulse --list

The session is configured by the submitting environment (master, checkpoint folder, AQE);
only the session time zone is pinned to UTC, which every query assumes for display.
"""

from __future__ import annotations

import argparse
import inspect

from playpulse.plans import event_queries, io_queries, jobs, mart_queries, report_queries

MODULES = (event_queries, mart_queries, report_queries, io_queries, jobs)


def available() -> dict:
    out = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "base_dir"]:
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="playpulse", description="Run a playpulse query or job.")
    parser.add_argument("name", nargs="?", help="query or job name")
    parser.add_argument("base_dir", nargs="?", help="folder holding the export tables (<name>.parquet)")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the available queries and jobs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.name:
        for name, fn in sorted(table.items()):
            print(f"{name}: {(inspect.getdoc(fn) or '').splitlines()[0] if inspect.getdoc(fn) else ''}")
        return
    if args.name not in table or not args.base_dir or not args.output:
        parser.error("give a known name, the export folder and an output folder (see --list)")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"playpulse-{args.name}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    table[args.name](spark, args.base_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
