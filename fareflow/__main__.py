"""Run a fareflow job from the command line.

    python -m fareflow JOB DATA_FOLDER [--output PATH] [--format parquet] [--show N]

The job reads the trip tables of DATA_FOLDER; its result is written to PATH
(replacing it) or, without --output, shown. ``python -m fareflow --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fareflow.plans import jobs
from fareflow.workspace import remove_stages


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_")
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fareflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("--output", help="folder to write the result to (replaced)")
    parser.add_argument("--format", default="parquet", help="output format (default parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to show without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.data_folder:
        parser.error(f"give a job ({', '.join(names)}) and a data folder")
    spark = SparkSession.builder.appName(f"fareflow-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_folder)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    remove_stages(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
