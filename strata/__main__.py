"""Run one job from the command line, for example under spark-submit.

    spark-submit -m strata travel_end_to_end /data/warehouse --output /data/out/latest

The job reads its tables from the data folder and its result is written as
Parquet to ``--output`` (or counted when no output is given). Working tables
go under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata.plans import ddl, feeds_jobs, keyed_jobs, posts_jobs, report_jobs, travel_jobs, upkeep_jobs

MODULES = (travel_jobs, upkeep_jobs, posts_jobs, feeds_jobs, keyed_jobs, report_jobs, ddl)


def jobs() -> dict:
    """Every public job taking ``(spark, data_dir)``, by name."""
    out = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "data_dir"):
                    out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    available = jobs()
    parser = argparse.ArgumentParser(prog="strata", description="Run one strata job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--output", help="folder to write the result to, as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"strata-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
