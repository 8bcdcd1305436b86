"""Run one named job from the command line.

    python -m playmetrics <job> <raw_dir> [--out PATH] [--format parquet|csv] [--show N]

Without ``--out`` the first rows are printed. ``--out`` names a new folder (it must not
exist); the job's result is written there. Jobs that keep state (the build, the streaming
jobs) use the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from playmetrics import jobs
from playmetrics.sinks.tables import write_csv


def job_names() -> list[str]:
    return sorted(
        n for n, f in inspect.getmembers(jobs, inspect.isfunction)
        if f.__module__ == jobs.__name__ and not n.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="playmetrics", description="Run one named job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("raw_dir", help="folder holding the raw tables as <name>.parquet")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"playmetrics-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.raw_dir)
    if args.out:
        if args.format == "csv":
            write_csv(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
