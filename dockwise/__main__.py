"""Run one job from the command line and write its result.

    python -m dockwise JOB ROOT OUTPUT [--format parquet|csv|json] [--folder FOLDER]

JOB is a job name (``city_hourly``, ``refresh_kpi_marts``, ``stream_station_feeds``,
...), ROOT the folder holding the raw tables, OUTPUT a new folder for the result.
An existing OUTPUT is never overwritten.  FOLDER keeps the tables and the progress
of ``scheduled_run`` and of the streaming jobs; the next call with it goes on from there.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from dockwise.plans import jobs, runs, streams, writes


def find_job(name: str):
    """The job function called ``name`` in the modules of ``dockwise.plans``."""
    for module in (jobs, writes, streams, runs):
        fn = getattr(module, name, None)
        if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                and not name.startswith("_")):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m dockwise", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("output")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--folder", help="shared folder that lasts between calls")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = SparkSession.builder.appName(f"dockwise-{args.job}").getOrCreate()
    lasting = {"folder": args.folder} if args.folder else {}
    result = job(spark, args.root, **lasting)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)


if __name__ == "__main__":
    main()
