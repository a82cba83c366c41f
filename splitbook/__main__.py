"""Run one report from the command line.

    python -m splitbook <report> <data_dir> [--out PATH] [--show N]

``<report>`` is a job name of ``splitbook.plans.jobs`` without its ``_job``
suffix (for example ``debt_ledger``); ``<data_dir>`` holds the raw Parquet
tables. With ``--out`` the result is written as Parquet to a new PATH;
otherwise the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    from pyspark.sql import SparkSession

    from splitbook.plans import jobs

    names = sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))
    parser = argparse.ArgumentParser(prog="python -m splitbook", description="Run one splitbook report.")
    parser.add_argument("report", choices=names)
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the result as Parquet to this new path (must not exist)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"splitbook-{args.report}").getOrCreate()
    df = getattr(jobs, f"{args.report}_job")(spark, args.data_dir)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
