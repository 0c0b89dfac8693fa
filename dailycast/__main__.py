"""Run one job from the command line.

    python -m dailycast JOB --data DIR [--warehouse DIR] [--as-of DAY] [--forecast-day DAY]
                         [--out PATH] [--show N] [--master URL]

DIR holds the raw tables as ``<name>.parquet``; for stream jobs it is the folder of
landed files. Jobs that keep state use the warehouse named, which a first daily run
backfills, or else a new one under ``spark.checkpoint.dir``. With ``--out`` the result
is written there as Parquet; otherwise the first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from dailycast.plans.registry import JOBS, STREAMS
from dailycast.session import build_session
from dailycast.sources.store import Warehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dailycast", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS | STREAMS))
    parser.add_argument("--data", required=True, help="folder with the raw tables, or with landed files")
    parser.add_argument("--warehouse", help="folder where the job keeps its tables from run to run")
    parser.add_argument("--as-of", help="last census day that a daily run takes, as yyyy-MM-dd")
    parser.add_argument("--forecast-day", help="day to forecast, or the first of several, as yyyy-MM-dd")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master; left to spark-submit when omitted")
    args = parser.parse_args(argv)
    job = (JOBS | STREAMS)[args.job]
    options = {"warehouse": args.warehouse and Warehouse(args.warehouse), "as_of": args.as_of}
    options["first_day" if args.job == "multi_day_forecast" else "forecast_day"] = args.forecast_day
    options = {name: value for name, value in options.items() if value}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} takes no --{name.replace('_', '-')}")
    if args.job in STREAMS and not args.warehouse:
        parser.error(f"{args.job} needs --warehouse")
    spark = build_session(f"dailycast-{args.job}", args.master)
    result = job(spark, args.data, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
