"""Run one job from the command line.

    spark-submit -m stakeflow JOB SOURCE_DIR [--output PATH] [--show N]
    python -m stakeflow JOB SOURCE_DIR [--output PATH] [--show N]

``SOURCE_DIR`` holds the source tables as ``<name>.parquet``. With
``--output`` the result is stored as a versioned Parquet table at PATH;
otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from stakeflow import jobs, session
from stakeflow.sources import store


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "warehouse"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stakeflow", description="Run one stakeflow job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir")
    parser.add_argument("--output", help="store the result as a table at this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not storing")
    args = parser.parse_args(argv)
    spark = session.configure(SparkSession.builder.appName(f"stakeflow-{args.job}").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.source_dir)
    if args.output:
        version, rows = store.overwrite_table_counted(result, args.output)
        print(f"{rows} rows written to {version}")
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
